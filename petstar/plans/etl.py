"""The whole job: delivered sales to fourteen named tables that switch together.

A run writes everything (raw rows, the seven star tables, the six marts) as a
new build, checks it, and only then publishes it. A run that fails or is
stopped leaves the published tables as they were, and a rerun simply writes
another build: nothing is appended to earlier output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.operators import checks
from petstar.operators.cleaning import raw_projection, typed_sales
from petstar.plans.marts import marts_from_star, write_marts
from petstar.plans.star import read_star, write_star
from petstar.schema import MART_NAMES, RAW_TABLE, STAR_TABLES
from petstar.session import published_root
from petstar.sinks.builds import Build, publish
from petstar.sources import csv_extracts
from petstar.sources.tables import extract_files, sale_rows

TABLES = (RAW_TABLE, *STAR_TABLES, *MART_NAMES)
_log = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """The star failed an integrity check, so the run is not published."""


def verify_star(spark: SparkSession, build: Build) -> None:
    """Raise :class:`IntegrityError` when keys repeat, required keys are NULL or facts are orphaned.

    Repeated sale keys come from records repeated within a file, which the
    data keeps on purpose; they are reported by the uniqueness check but do
    not stop publishing. Every other violation does.
    """
    t = read_star(spark, build)
    dup = checks.check_unique(t).where(F.col("key_column") != "sale_key").limit(1).count()
    nulls = checks.check_not_null(t).where(F.col("column_name") != "source_row").limit(1).count()
    orphans = checks.check_foreign_keys(t["fact_sales"], t).limit(1).count()
    if dup or nulls or orphans:
        raise IntegrityError(f"star failed checks: repeated keys={dup}, nulls={nulls}, orphans={orphans}")


def mart_null_warnings(spark: SparkSession, build: Build) -> dict[str, int]:
    """For each stored mart, the NULL values in its required columns. They don't stop publishing."""
    found = checks.check_not_null({name: build.read(spark, name) for name in MART_NAMES})
    counts = {row.table_name: row.null_rows for row in found.groupBy("table_name").agg(F.sum("null_rows").alias("null_rows")).collect()}
    return {name: counts.get(name, 0) for name in MART_NAMES}


def write_and_publish(raw: DataFrame, root: str, database: str | None = None) -> tuple[Build, dict[str, int]]:
    """Store the raw rows, star and marts of ``raw`` as a new build, check it and switch all fourteen names to it.

    Returns the build and the NULL warnings of its marts.
    """
    spark = raw.sparkSession
    build = Build(root)
    raw_projection(raw).write.parquet(build.path(RAW_TABLE))
    write_star(typed_sales(build.read(spark, RAW_TABLE)), build)
    write_marts(spark, marts_from_star(spark, build), build)
    verify_star(spark, build)
    warnings = mart_null_warnings(spark, build)
    for name, nulls in warnings.items():
        if nulls:
            _log.warning("%s has %d NULL values in required columns", name, nulls)
    publish(spark, build, TABLES, database)
    return build, warnings


def publish_sql_tables(spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Publish raw rows, star and marts of the landed sales under fourteen SQL names, and describe each table by name.

    One row per table: table_name, column_count, row_count and, for marts,
    null_warnings: the NULL values in columns that should have none.
    """
    raw = sale_rows(spark, data_dir)
    _, warnings = write_and_publish(raw.withColumn("source_row", F.col("id")), root or published_root(spark), database)
    found = None
    for name in TABLES:
        table = spark.table(f"`{database}`.`{name}`" if database else name)
        own = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            "row_count",
            F.lit(warnings.get(name)).cast("long").alias("null_warnings"),
        )
        found = own if found is None else found.union(own)
    return found


def run_full_etl(spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Land the delivered CSV files, model, aggregate, check and publish; one row of layer counts."""
    landed = csv_extracts.land_records(extract_files(spark, data_dir))
    build, _ = write_and_publish(landed, root or published_root(spark), database)
    return layer_counts(spark, build)


def layer_counts(spark: SparkSession, build: Build) -> DataFrame:
    """One row: raw rows, fact rows, mart count and all mart rows of a finished build (each count a scalar subquery)."""
    rows = lambda *tables: build.row_counts(spark, tables).agg(F.sum("row_count")).scalar().cast("long")
    return spark.range(1).select(
        rows(RAW_TABLE).alias("raw_rows"),
        rows("fact_sales").alias("fact_rows"),
        F.lit(len(MART_NAMES)).alias("mart_count"),
        rows(*MART_NAMES).alias("mart_rows"),
    )
