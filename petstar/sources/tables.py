"""Parquet tables of the landing zone, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_ROWS = "pet_sale_rows"
EXTRACT_FILES = "extract_files"
FILE_MANIFEST = "file_manifest"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(data_dir, name))


def sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales records: 50 text fields, ``source_file`` and ``landed_at``."""
    return read_table(spark, data_dir, SALE_ROWS)


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per file with its whole text."""
    return read_table(spark, data_dir, EXTRACT_FILES)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery notices."""
    return read_table(spark, data_dir, FILE_MANIFEST)
