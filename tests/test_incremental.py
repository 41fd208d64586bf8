"""Incremental loads equal a full build, in any number of runs, and survive a stop at any point."""

from __future__ import annotations

import tempfile

import pytest
from oracle import rows_spark
from petstar.operators import cleaning, marts as mart_ops, star as star_ops
from petstar.plans import incremental
from petstar.schema import MART_NAMES, STAR_TABLES
from petstar.sources.tables import sale_rows


def _landing_cutoffs(raw, parts: int = 3):
    times = sorted(r[0] for r in raw.select("landed_at").distinct().collect())
    step = max(1, len(times) // parts)
    return times[step - 1 :: step][: parts - 1] + [None]


def _same_star(spark, root, raw):
    full = star_ops.star_tables(cleaning.typed_sales(raw))
    stored = incremental.stored_star(spark, root)
    for name in STAR_TABLES:
        assert rows_spark(stored[name].select(*full[name].columns)) == rows_spark(full[name]), name


def test_loads_in_waves_equal_one_full_build(spark, odd):
    raw = sale_rows(spark, odd)
    root = tempfile.mkdtemp(prefix="incr-")
    for until in _landing_cutoffs(raw):
        incremental.load_new_files(spark, raw, root, until)
    assert incremental.load_new_files(spark, raw, root) is None
    _same_star(spark, root, raw)
    log = {r[0]: r[2] for r in incremental.load_log(spark, root).collect()}
    per_file = {r[0]: r[1] for r in raw.groupBy("source_file").count().collect()}
    assert log == per_file


def test_a_stop_before_commit_repeats_nothing(spark, odd):
    raw = sale_rows(spark, odd)
    root = tempfile.mkdtemp(prefix="incr-")
    cut = _landing_cutoffs(raw)[0]
    incremental.load_new_files(spark, raw, root, cut)

    def stop(*_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        incremental.load_new_files(spark, raw, root, on_loaded=stop)
    incremental.load_new_files(spark, raw, root)
    _same_star(spark, root, raw)
    assert incremental.load_log(spark, root).count() == raw.select("source_file").distinct().count()


def test_refreshed_marts_equal_a_full_rebuild(spark, odd):
    raw = sale_rows(spark, odd)
    root = tempfile.mkdtemp(prefix="incr-")
    for until in _landing_cutoffs(raw):
        incremental.load_new_files(
            spark, raw, root, until, on_loaded=lambda b, t: incremental.refresh_marts(spark, root, b, t)
        )
    current = incremental.current_marts(spark, root)
    full = mart_ops.build_marts(star_ops.sales_from_typed(cleaning.typed_sales(raw)))
    for name in MART_NAMES:
        assert rows_spark(current[name]) == rows_spark(full[name]), name


def test_a_stop_between_mart_refresh_and_commit_counts_nothing_twice(spark, odd):
    raw = sale_rows(spark, odd)
    root = tempfile.mkdtemp(prefix="incr-")
    refresh = lambda b, t: incremental.refresh_marts(spark, root, b, t)
    incremental.load_new_files(spark, raw, root, _landing_cutoffs(raw)[0], on_loaded=refresh)
    before = rows_spark(incremental.current_marts(spark, root)["mart_time"])

    def stop(b, t):
        refresh(b, t)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        incremental.load_new_files(spark, raw, root, on_loaded=stop)
    assert rows_spark(incremental.current_marts(spark, root)["mart_time"]) == before
    incremental.load_new_files(spark, raw, root, on_loaded=refresh)
    full = mart_ops.build_marts(star_ops.sales_from_typed(cleaning.typed_sales(raw)))
    assert rows_spark(incremental.current_marts(spark, root)["mart_time"]) == rows_spark(full["mart_time"])


def test_merged_product_snapshots_equal_the_dimension_over_all_rows(spark, odd):
    target = f"{tempfile.mkdtemp(prefix='snapshots-')}/table"
    merged = incremental.merge_product_snapshots(spark, odd, target=target)
    typed = cleaning.typed_sales(sale_rows(spark, odd), keep=["landed_at"])
    expected = incremental.product_snapshots(typed)
    assert rows_spark(merged) == rows_spark(expected)
    again = incremental.merge_snapshots(expected, target)
    assert rows_spark(again) == rows_spark(expected)


def test_a_load_keeps_the_list_of_files_and_no_sales(spark, odd, monkeypatch):
    raw, kept = sale_rows(spark, odd), []
    persist = type(raw).persist
    monkeypatch.setattr(type(raw), "persist", lambda frame, *level: kept.append(frame.columns) or persist(frame, *level))
    root = tempfile.mkdtemp(prefix="incr-")
    assert incremental.load_new_files(spark, raw, root)
    assert kept == [["source_file", "landed_at", "rows_loaded"]]
    _same_star(spark, root, raw)
