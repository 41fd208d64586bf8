"""Files merged one by one, late, or twice give the table that all rows give at once."""

from __future__ import annotations

import tempfile

import pytest
from oracle import rows_spark
from pyspark.sql import functions as F

from petstar.operators import cleaning, profiles
from petstar.plans import analytics
from petstar.sinks import keyed
from petstar.sinks.keyed import KeyedTables
from petstar.sources.tables import sale_rows

JOBS = [
    (analytics.merge_customer_profiles, lambda typed: profiles.latest_profiles(profiles.profile_states(typed)), "profiles"),
    (analytics.merge_customer_history, lambda typed: profiles.history(profiles.file_states(typed)), "history"),
]


@pytest.mark.parametrize("merge, at_once, name", JOBS)
def test_any_order_of_files(spark, odd, merge, at_once, name):
    typed = cleaning.typed_sales(sale_rows(spark, odd), keep=["landed_at"])
    files = [r.source_file for r in typed.select("source_file").distinct().orderBy(F.xxhash64("source_file")).collect()]
    parts = [files[i::4] for i in range(4)]
    root = f"{tempfile.mkdtemp(prefix='merged-')}/table"
    for part in (*parts, parts[1]):  # files land in no order, and some twice
        found = merge(typed.where(F.col("source_file").isin(part)), root)
    assert rows_spark(found) == rows_spark(at_once(typed)) != []


def test_only_touched_buckets_change_and_a_stop_changes_none(spark, odd, monkeypatch):
    typed = cleaning.typed_sales(sale_rows(spark, odd), keep=["landed_at"]).where("customer_email <> ''")
    table = KeyedTables(f"{tempfile.mkdtemp(prefix='merged-')}/table", "customer_email")
    analytics.merge_customer_profiles(typed, table.root)
    before, rows = table.versions(spark), rows_spark(table.read(spark, "profiles"))
    one = typed.orderBy("customer_email", "source_file").limit(1).withColumn("customer_country", F.lit("made-up country"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed.time, "time_ns", stop)
        analytics.merge_customer_profiles(one, table.root)
    assert table.versions(spark) == before and rows_spark(table.read(spark, "profiles")) == rows
    analytics.merge_customer_profiles(one, table.root)
    after = table.versions(spark)
    assert after.keys() == before.keys() and sum(after[b] != before[b] for b in before) == 1
    assert table.read(spark, "profiles").count() == len(rows)


def test_no_rows(spark, odd):
    typed = cleaning.typed_sales(sale_rows(spark, odd), keep=["landed_at"]).where(F.lit(False))
    for merge, _, _ in JOBS:
        assert merge(typed, f"{tempfile.mkdtemp(prefix='merged-')}/table").count() == 0
