"""Named tables switch together or not at all, and the stored fact lets readers skip most files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from petstar.operators import checks
from petstar.plans import etl, marts, star
from petstar.schema import MART_NAMES, MART_NULLABLE_COLUMNS, STAR_TABLES
from petstar.sinks import builds
from petstar.sinks.builds import Build, published_builds
from petstar.sinks.clustering import digest_range, write_clustered


class Stop(Exception):
    """Stands for a run that is ended from outside."""


def test_names_stay_on_one_build_wherever_a_run_stops(spark, sf_small, odd, monkeypatch):
    root, names = tempfile.mkdtemp(prefix="tables-"), "stopped"
    found = {r.table_name: r for r in etl.publish_sql_tables(spark, sf_small, root, names).collect()}
    assert list(found) == list(etl.TABLES) and len(found) == 14
    rows = {name: r.row_count for name, r in found.items()}
    assert rows["fact_sales"] == rows["mock_data"] == spark.read.parquet(f"{sf_small}/pet_sale_rows.parquet").count()
    assert found["mock_data"].column_count == 52 and found["mock_data"].null_warnings is None
    shown = published_builds(spark, root)

    def stop(*_, **__):
        raise Stop

    steps = [(etl, "write_star"), (etl, "write_marts"), (etl, "verify_star"), (etl, "mart_null_warnings"), (builds, "_log_entry")]
    for module, step in steps:
        with monkeypatch.context() as patch:
            patch.setattr(module, step, stop)
            with pytest.raises(Stop):
                etl.publish_sql_tables(spark, odd, root, names)
        assert published_builds(spark, root) == shown and len(set(shown.values())) == 1
        assert {name: spark.table(f"{names}.{name}").count() for name in etl.TABLES} == rows

    other = {r.table_name: r.row_count for r in etl.publish_sql_tables(spark, odd, root, names).collect()}
    assert {name: spark.table(f"{names}.{name}").count() for name in etl.TABLES} == other != rows
    # A session that was open all the time sees the switch too.
    assert spark.newSession().table(f"{names}.mock_data").count() == other["mock_data"]


def test_null_warnings_count_the_values(spark, odd):
    build = Build(tempfile.mkdtemp(prefix="tables-"))
    built = marts.all_marts(spark, odd)
    marts.write_marts(spark, built, build)
    expected = {}
    for name in MART_NAMES:
        required = [c for c in built[name].columns if c not in MART_NULLABLE_COLUMNS]
        expected[name] = sum(value is None for row in built[name].select(required).collect() for value in row)
    assert etl.mart_null_warnings(spark, build) == expected and any(expected.values())


def test_star_and_marts_replace_what_their_names_show(spark, sf_small):
    root, names = tempfile.mkdtemp(prefix="tables-"), "replaced"
    first = star.build_star_schema(spark, sf_small, root, names).collect()
    again = star.build_star_schema(spark, sf_small, root, names).collect()
    assert first == again == [(t, spark.table(f"{names}.{t}").count()) for t in STAR_TABLES]
    built = marts.build_marts(spark, sf_small, root, names).collect()
    assert built == [(m, spark.table(f"{names}.{m}").count()) for m in MART_NAMES]
    assert len(set(published_builds(spark, root).values())) == 1
    with pytest.raises(ValueError, match="name another database"):
        star.build_star_schema(spark, sf_small, tempfile.mkdtemp(prefix="tables-"), names)


def test_a_name_reads_only_its_own_build(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    for rows in (3, 5):
        build = Build(root)
        spark.range(rows).write.parquet(build.path("numbers"))
        builds.publish(spark, build, ["numbers"], "pruned")
    table = spark.table("pruned.numbers")
    assert table.count() == 5
    files = table.select(F.col("id"), F.input_file_name().alias("file")).select("file").distinct().collect()
    assert files and all(build.id in r.file for r in files)


def _files_to_read(folder, column, value):
    """How many files' footers leave open whether they hold ``value``."""
    open_files = 0
    for path in Path(folder).glob("*.parquet"):
        footer = pq.ParquetFile(path).metadata
        place = footer.schema.names.index(column)
        ranges = [footer.row_group(i).column(place).statistics for i in range(footer.num_row_groups)]
        open_files += any(s.has_min_max and s.min <= value <= s.max for s in ranges)
    return open_files


def test_one_date_customer_or_product_skips_most_files(spark, sf_mid):
    build = Build(tempfile.mkdtemp(prefix="tables-"))
    typed = star.typed_sales(spark, sf_mid)
    total = typed.count()
    star.write_star(typed, build, rows_per_file=total // 64)
    fact = build.read(spark, "fact_sales")
    assert fact.count() == total and checks.check_foreign_keys(fact, star.read_star(spark, build)).count() == 0
    folder = build.path("fact_sales")
    files = len(list(Path(folder).glob("*.parquet")))
    assert files >= 60
    for column in ("sale_date", "customer_key", "product_key"):
        values = [r[0] for r in fact.where(F.col(column).isNotNull()).select(column).distinct().orderBy(F.xxhash64(column)).limit(40).collect()]
        read = sum(_files_to_read(folder, column, value) for value in values) / len(values)
        assert read < 0.5 * files, (column, read, files)


def test_a_large_fact_is_written_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = spark.range(1000).select(F.sha2(F.col("id").cast("string"), 256).alias("sale_key"))
    # The number of rows decides on the files; so many rows need not exist for that.
    write_clustered(rows, f"{folder}/fact", [F.lit(0)], 1_000_000, "sale_key")
    stored = spark.read.parquet(f"{folder}/fact")
    assert stored.columns == ["sale_key"] and stored.count() == 1000
    assert len(list(Path(f"{folder}/fact").glob("*.parquet"))) >= 4


def test_the_star_is_written_without_keeping_typed_rows(spark, sf_small, monkeypatch):
    typed = star.typed_sales(spark, sf_small)
    monkeypatch.setattr(type(typed), "persist", lambda *_: pytest.fail("keeps rows"))
    counts = {r.table_name: r.row_count for r in star.write_star(typed, Build(tempfile.mkdtemp(prefix="tables-"))).collect()}
    assert counts["fact_sales"] == typed.count()


def test_fact_rows_are_computed_once_while_they_are_written(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(value: int) -> int:
        computed.add(1)
        return value

    rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("sale_key"), F.udf(count, "long")("id").alias("value"))
    folder = tempfile.mkdtemp(prefix="tables-")
    write_clustered(rows, f"{folder}/fact", [digest_range("sale_key")], 400_000, "sale_key", rows_per_file=50_000)
    stored = spark.read.parquet(f"{folder}/fact")
    assert stored.select("value").distinct().count() == stored.count() == 400_000
    assert computed.value == 400_000
    sizes = [pq.read_metadata(file).num_rows for file in Path(f"{folder}/fact").glob("*.parquet")]
    assert len(sizes) == 8 and max(sizes) < 60_000


def test_a_fact_of_which_no_row_is_sampled_is_written_whole(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = spark.range(1000).select(F.sha2(F.col("id").cast("string"), 256).alias("sale_key"), F.lit("one").alias("source_file"))
    # Rows of one file without ids are all chosen or none; so few are chosen here that none is.
    write_clustered(rows, f"{folder}/fact", [digest_range("sale_key")], 10**12, "sale_key", 10**11, ["source_file"])
    assert spark.read.parquet(f"{folder}/fact").count() == 1000
    assert len(list(Path(f"{folder}/fact").glob("*.parquet"))) == 10
