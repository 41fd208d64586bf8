"""Source-quality jobs over the landing tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.operators import cleaning, quality
from petstar.session import run_dir
from petstar.sources.tables import file_manifest, sale_rows


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_quality_profile(sale_rows(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_records(sale_rows(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivered_files(sale_rows(spark, data_dir))


def late_rows_by_file(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    return quality.late_rows_by_file(cleaning.typed_sales(sale_rows(spark, data_dir), keep=["landed_at"]), lag_days)


def late_row_impact(spark: SparkSession, data_dir: str, grace_days: int = 3) -> DataFrame:
    return quality.late_row_impact(cleaning.typed_sales(sale_rows(spark, data_dir), keep=["landed_at"]), grace_days)


def quarantine_bad_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store clean and quarantined typed rows apart in the new folder ``target``; return the quarantined ones' reasons.

    One pass over the raw rows writes both tables: ``outcome=clean`` and ``outcome=quarantined`` under ``target``.
    Each task keeps a file of both open, where it would otherwise sort its rows by outcome first, which
    spills whole rows to disk. The settings for that hold in a session of their own.
    """
    target = target or run_dir(spark, "quarantine")
    writing = spark.newSession()
    writing.conf.set("spark.sql.optimizer.plannedWrite.enabled", "false")
    writing.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    rows = quality.with_outcome(sale_rows(writing, data_dir))
    rows.write.partitionBy("outcome").parquet(target)
    stored = spark.read.schema(rows.schema).parquet(target)
    return stored.where("outcome = 'quarantined'").select("source_file", "source_row", "reasons")


def reconcile_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_file_manifest(file_manifest(spark, data_dir), sale_rows(spark, data_dir))


def email_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.email_variants(sale_rows(spark, data_dir))
