"""Frequent items without an exact count per group: mergeable Misra-Gries summaries.

Each task reduces its rows to at most ``k`` (group, count) counters whose
counts undershoot the task's true counts by at most n_task / (k + 1)
(Misra-Gries, merged batch by batch). Spark then adds the counters of all
tasks per group, a shuffle of at most ``k`` rows per task, so the total
undercount of any group is at most N / (k + 1) whatever the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

SUMMARY_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("est", LongType()),
        StructField("rows", LongType()),
        StructField("is_total", BooleanType()),
    ]
)


ARROW_SCHEMA = pa.schema(
    [
        ("product_name", pa.string()),
        ("product_category", pa.string()),
        ("est", pa.int64()),
        ("rows", pa.int64()),
        ("is_total", pa.bool_()),
    ]
)


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count from all, keep what stays positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _encode(values: pd.Series) -> pd.Series:
    """Keys as non-null text (NULL as one marker character) so pandas aligns them exactly."""
    return values.map(lambda v: "\x00" if v is None else "\x01" + v)


def _decode(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v == "\x00" else v[1:])


def _summaries(k: int):
    keys = ["product_name", "product_category"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: pd.Series | None = None
        rows = 0
        for batch in batches:
            frame = batch.to_pandas()
            rows += len(frame)
            local = pd.DataFrame({c: _encode(frame[c]) for c in keys}).groupby(keys).size()
            counts = local if counts is None else counts.add(local, fill_value=0)
            counts = _prune(counts.astype("int64"), k)
        out = pd.DataFrame(columns=[*keys, "est"]) if counts is None else counts.rename("est").reset_index()
        for c in keys:
            out[c] = _decode(out[c])
        out["rows"] = 0
        out["is_total"] = False
        # One extra row carries the task's row count, so N needs no second scan.
        total = pd.DataFrame({"product_name": [None], "product_category": [None], "est": [0], "rows": [rows], "is_total": [True]})
        frame = pd.concat([out, total], ignore_index=True).astype({"est": "int64", "rows": "int64", "is_total": "bool"})
        yield pa.RecordBatch.from_pandas(frame, schema=ARROW_SCHEMA, preserve_index=False)

    return run


def heavy_groups(typed: DataFrame, share: float = 0.01, k: int = 1999) -> DataFrame:
    """Product groups holding more than ``share`` of all rows, with estimated row counts.

    Estimates undercount by at most N / (k + 1) (0.0005 N by default), so a
    cut at ``share`` minus that bound keeps every group above ``share`` and
    drops every group well below it.
    """
    summaries = typed.select("product_name", "product_category").mapInArrow(_summaries(k), SUMMARY_SCHEMA)
    n = summaries.where("is_total").agg(F.sum("rows")).scalar()
    merged = (
        summaries.where(~F.col("is_total"))
        .groupBy("product_name", "product_category")
        .agg(F.sum("est").alias("est_sales"))
    )
    slack = 1.0 / (k + 1)
    # ``n`` (all rows) is a scalar subquery, computed once.
    return merged.where(F.col("est_sales") > n * F.lit(share - slack)).select(
        "product_name", "product_category", F.col("est_sales").cast("long").alias("est_sales")
    )
