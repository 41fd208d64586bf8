"""Files taken out of the stored star and marts leave what a build over the other files gives."""

from __future__ import annotations

import tempfile

import pytest
from oracle import rows_spark
from pyspark.sql import functions as F

from petstar.operators import cleaning, marts as mart_ops, quality, star as star_ops
from petstar.plans import incremental
from petstar.schema import MART_NAMES, STAR_TABLES
from petstar.sources.tables import sale_rows


def _stored(spark, root):
    return incremental.stored_star(spark, root) | incremental.current_marts(spark, root)


def _assert_built_from(spark, root, raw):
    typed = cleaning.typed_sales(raw)
    expected = star_ops.star_tables(typed) | mart_ops.build_marts(star_ops.sales_from_typed(typed))
    stored = _stored(spark, root)
    for name in (*STAR_TABLES, *MART_NAMES):
        assert rows_spark(stored[name].select(*expected[name].columns)) == rows_spark(expected[name]), name


def test_copies_leave_no_trace_whenever_a_run_stops(spark, odd):
    raw = sale_rows(spark, odd)
    # One more copy, of the file with fewest rows, so that there are at least two in different loads.
    smallest = raw.groupBy("source_file").count().orderBy("count", "source_file").first()["source_file"]
    copy = raw.where(F.col("source_file") == smallest).withColumns(
        {"source_file": F.lit("made-up copy.csv"), "landed_at": F.col("landed_at") + F.expr("INTERVAL 900 DAYS")}
    )
    raw = raw.unionByName(copy)
    root = tempfile.mkdtemp(prefix="retract-")
    refresh = lambda b, t: incremental.refresh_marts(spark, root, b, t)
    middle = sorted(r[0] for r in sale_rows(spark, odd).select("landed_at").distinct().collect())
    incremental.load_new_files(spark, raw, root, middle[len(middle) // 2], on_loaded=refresh)
    incremental.load_new_files(spark, raw, root, on_loaded=refresh)
    copies = quality.redelivered_files(raw)
    assert copies.where(F.col("source_file") == "made-up copy.csv").count() == 1
    before = {name: rows_spark(table) for name, table in _stored(spark, root).items() if name in ("fact_sales", "mart_time")}

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        incremental.retract_files(spark, raw, root, copies, before_commit=stop)
    assert {name: rows_spark(_stored(spark, root)[name]) for name in before} == before

    assert incremental.retract_files(spark, raw, root, copies)
    rest = raw.join(copies.select("source_file"), "source_file", "left_anti")
    _assert_built_from(spark, root, rest)
    # A second run and a new load find nothing to do.
    assert incremental.retract_files(spark, raw, root, copies) is None
    assert incremental.load_new_files(spark, raw, root, on_loaded=refresh) is None
    assert incremental.retracted_files(spark, root).count() == copies.count()


def test_emptied_sums_are_null_again(spark):
    sales = spark.createDataFrame(
        [("a", "a.csv", 5, None), ("a", "b.csv", None, 2), ("b", "b.csv", 1, 1), ("c", "a.csv", 0, 0)],
        "product_name string, file string, quantity int, total_price int",
    ).selectExpr("*", "'x' product_category", "CAST(NULL AS decimal(18,2)) product_rating", "3 product_reviews").withColumn(
        "total_price", F.col("total_price").cast("decimal(18,2)")
    )
    part = lambda files: mart_ops.product_partials(sales.where(F.col("file").isin(files)))
    left = mart_ops.subtract_partials("products", part(["a.csv", "b.csv"]), part(["b.csv"]))
    assert rows_spark(left) == rows_spark(part(["a.csv"]).select(*left.columns))
    assert {r.product_name: r.revenue for r in left.collect()}["a"] is None


def test_figures_before_and_after(spark, sf_small):
    raw = sale_rows(spark, sf_small)
    rest = raw.join(quality.redelivered_files(raw), "source_file", "left_anti")
    figures = {}
    for place, rows in enumerate((raw, rest)):
        for r in mart_ops.mart_time(star_ops.sales_from_typed(cleaning.typed_sales(rows))).collect():
            figures.setdefault((r.period_type, r.period_start), [None] * 2)[place] = (r.order_count, r.revenue)
    found = incremental.retract_redelivered_files(spark, sf_small).collect()
    assert {(r[0], r[1]): [(r[2], r[4]), (r[3], r[5])] for r in found} == figures
