"""File jobs: header validation and landing of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.session import run_dir
from petstar.sources import csv_extracts
from petstar.sources.tables import extract_files


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_extracts.validate_headers(extract_files(spark, data_dir))


def land_csv_extracts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the raw rows of every accepted file, and the rejected files with their missing fields; return the rows."""
    target = target or run_dir(spark, "landed")
    files = extract_files(spark, data_dir)
    csv_extracts.rejected_files(files).write.parquet(f"{target}/rejected_files")
    csv_extracts.land_records(files).write.parquet(f"{target}/raw_sales")
    return spark.read.schema(csv_extracts.RAW_SCHEMA).parquet(f"{target}/raw_sales")
