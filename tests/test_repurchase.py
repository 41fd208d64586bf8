"""Repurchase scores: what they may depend on, and how well they rank customers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from petstar.operators.repurchase import repurchase_scores
from petstar.plans import analytics

SCHEMA = "customer_email string, sale_date date"
CUTOFF = dt.date(2024, 1, 1)


def made_sales(days: range, seed: int = 5) -> list[tuple[str, dt.date]]:
    """Made up for the test: customers who buy at rates of their own, a third of whom left at some point."""
    draw = random.Random(seed)
    rows = []
    for i in range(1500):
        rate = draw.paretovariate(1.2) / 900
        left = draw.choice([days.stop, days.stop, draw.randrange(days.start, 0)])
        rows += [(f"c{i}@shop", CUTOFF + dt.timedelta(day)) for day in days if day < left and draw.random() < rate]
    return rows


def ranking_quality(rows, score) -> float:
    """Share of (buyer, other) pairs in which the buyer scores higher; ties count half."""
    buyers, others = ([score(r) for r in rows if r.bought_again == x] for x in (True, False))
    return sum((a > b) + (a == b) / 2 for a in buyers for b in others) / (len(buyers) * len(others))


@pytest.fixture(scope="module")
def sales():
    return made_sales(range(-1500, 200))


def test_ranks_customers_better_than_their_number_of_sales(spark, sales):
    rows = repurchase_scores(spark.createDataFrame(sales, SCHEMA), CUTOFF).collect()
    past, later = {}, set()
    for email, day in sales:
        if day < CUTOFF:
            past[email] = past.get(email, 0) + 1
        elif day < CUTOFF + dt.timedelta(180):
            later.add(email)
    assert {r.customer_email: (r.past_sales, r.bought_again) for r in rows} == {e: (n, e in later) for e, n in past.items()}
    assert all(0 <= r.score <= 1 for r in rows)
    assert ranking_quality(rows, lambda r: r.score) > ranking_quality(rows, lambda r: r.past_sales) + 0.02


def test_later_sales_change_no_score(spark, sales):
    before = [x for x in sales if x[1] < CUTOFF]
    changed = before + [(f"c{i}@shop", CUTOFF + dt.timedelta(i % 400)) for i in range(0, 3000, 3)]
    scores = lambda rows: {r.customer_email: r.score for r in repurchase_scores(spark.createDataFrame(rows, SCHEMA), CUTOFF).collect()}
    assert scores(before) == scores(sales) == scores(changed)


def test_short_history_and_odd_rows(spark):
    day = dt.date(2023, 12, 31)
    rows = [("a", day)] * 5 + [("b", day), ("", day), (None, day), ("c", None), ("d", CUTOFF), ("b", CUTOFF + dt.timedelta(180))]
    found = {r.customer_email: r for r in repurchase_scores(spark.createDataFrame(rows, SCHEMA), CUTOFF).collect()}
    assert {e: (r.past_sales, r.bought_again) for e, r in found.items()} == {"a": (5, False), "b": (1, False)}
    assert 0 <= found["b"].score < found["a"].score <= 1
    assert repurchase_scores(spark.createDataFrame([], SCHEMA), CUTOFF).count() == 0


def test_sample_sales(spark, sf_small):
    rows = analytics.customer_repurchase_score(spark, sf_small).collect()
    assert len({r.customer_email for r in rows}) == len(rows) > 0
