"""Association rules against sets counted one by one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from petstar.operators.baskets import basket_rules

SCHEMA = "basket_id long, product_name string, product_category string, sale_quantity string"


def counted(lines, share):
    """Rules of all frequent sets, by counting every subset of every basket."""
    baskets = {}
    for basket, name, category, _ in lines:
        name, category = (name or "").strip(" "), (category or "").strip(" ")
        if name and category:
            baskets.setdefault(basket, set()).add(f"{category} / {name}")
    sets = Counter(frozenset(s) for items in baskets.values() for n in range(1, len(items) + 1) for s in combinations(items, n))
    least, rules = share * len(baskets), {}
    for items, n in sets.items():
        if len(items) > 1 and n >= least:
            for one in items:
                confidence = n / sets[items - {one}]
                rules[" + ".join(sorted(items - {one})), one] = (n, confidence, confidence / (sets[frozenset([one])] / len(baskets)))
    return rules


@pytest.mark.parametrize("support, share", [("0.01", 0.01), ("0.03", 0.03)])
def test_rules(spark, support, share):
    draw = random.Random(6)
    # Made-up receipts: one product in most of them, repeated and blank lines, names that differ in case and script.
    products = [("Kibble", "Food"), (" Kibble", "Food "), ("kibble", "Food"), ("Ball", "Toys"), ("Мяч", "Toys"), ("Bed", "Home"), ("\tBed", "Home"),
                (None, "Toys"), ("", "Food"), ("  ", "Food"), ("Leash", None), ("Comb", "Care")]
    lines = []
    for basket in range(600):
        if draw.random() < 0.8:
            lines.append((basket, "Kibble", "Food", "1"))
        lines += [(basket, *draw.choice(products), "2") for _ in range(draw.randint(0, 5))]
    found = {(r.antecedent, r.consequent): (r.baskets, r.confidence, r.lift) for r in basket_rules(spark.createDataFrame(lines, SCHEMA), support).collect()}
    expected = counted(lines, share)
    assert found.keys() == expected.keys() and any(" + " in a for a, _ in found)
    for rule, (n, confidence, lift) in expected.items():
        assert found[rule][0] == n and found[rule][1:] == pytest.approx((confidence, lift))


def test_shares_are_exact(spark):
    # 7 of 1400 baskets are a share of exactly 0.005.
    lines = [(i, name, "Toys", "1") for i in range(1400) for name in (("Ball", "Bone") if i < 7 else ("Ball",))]
    assert basket_rules(spark.createDataFrame(lines, SCHEMA)).count() == 2
    assert basket_rules(spark.createDataFrame(lines[:0], SCHEMA)).count() == 0
