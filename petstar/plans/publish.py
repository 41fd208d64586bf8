"""Publishing jobs: marts as JSON lines, sent in batches to an external store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.plans.marts import all_marts
from petstar.session import run_dir
from petstar.sinks.json_lines import BATCH_SIZE, json_rows as encode_rows, publish_json, write_json_batches


def json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mart_name, json_line) for every row of the six marts."""
    return encode_rows(all_marts(spark, data_dir))


def publish_marts_json(spark: SparkSession, data_dir: str, store=None, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Send all six marts to ``store`` and count rows sent; without one, each run writes files to its own new folder."""
    built = all_marts(spark, data_dir)
    if store is None:
        return write_json_batches(built, run_dir(spark, "json_store"), batch_size)
    return publish_json(built, store, batch_size)
