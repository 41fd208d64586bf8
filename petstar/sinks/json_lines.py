"""JSON-lines encoding of table rows and batched delivery of the lines to an external store.

Encoding is one ``to_json`` over a struct of the row, so it runs in the JVM:
every key is written (NULL as null), decimals become strings with all their
scale digits, dates ISO strings, and non-finite doubles null.

Files go through Spark's own writer. Delivery to any other store runs on the
executors: each task cuts its lines into batches of at
most ``batch_size`` and hands each batch to a store. Batches are named by
(partition, batch number), so a store that writes a batch under its name
makes a retried task overwrite, not duplicate, what it sent before.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, LongType, StructField, StructType

BATCH_SIZE = 1000


def _json_value(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, DecimalType):
        return c.cast("string")
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return c


def json_lines(df: DataFrame) -> Column:
    """One JSON object per row, keys in column order, every key present."""
    return F.to_json(
        F.struct(*[_json_value(df, n).alias(n) for n in df.columns]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )


def json_rows(marts: Mapping[str, DataFrame]) -> DataFrame:
    """(mart_name, json_line) for every row of every table given."""
    frames = [df.select(F.lit(name).alias("mart_name"), json_lines(df).alias("json_line")) for name, df in marts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_json_batches(tables: Mapping[str, DataFrame], target: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write each table's rows to ``target``/<table> in files of at most ``batch_size`` JSON lines.

    ``target`` must be a new folder, in any file system that Spark writes to.
    Spark commits each task's files once, so retries leave no duplicates.
    Returns the stored lines per table: (mart_name, rows_sent).
    """
    counts = []
    for name, df in tables.items():
        df.select(json_lines(df).alias("value")).write.option("maxRecordsPerFile", batch_size).text(f"{target}/{name}")
        stored = df.sparkSession.read.text(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows_sent"))
        counts.append(stored.select(F.lit(name).alias("mart_name"), "rows_sent"))
    return reduce(DataFrame.union, counts)


SENT_SCHEMA = StructType([StructField("partition", LongType()), StructField("rows_sent", LongType())])


def _sender(store, table: str, batch_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        pending: list[str] = []
        sent = 0
        number = 0

        def flush() -> None:
            nonlocal pending, sent, number
            if pending:
                store.send(table, f"{part:05d}-{number:06d}", "".join(line + "\n" for line in pending))
                sent += len(pending)
                number += 1
                pending = []

        for batch in batches:
            for line in batch.column(0).to_pylist():
                pending.append(line)
                if len(pending) >= batch_size:
                    flush()
        flush()
        yield pa.RecordBatch.from_pydict({"partition": [part], "rows_sent": [sent]}, schema=pa.schema(
            [("partition", pa.int64()), ("rows_sent", pa.int64())]
        ))

    return run


def publish_json(tables: Mapping[str, DataFrame], store, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Send every row of every table as JSON lines in batches; one (mart_name, rows_sent) row per table.

    Each table's target is reset once, on the driver, before its first batch.
    ``store`` has ``reset(table)`` and ``send(table, batch_id, lines)``. Delivery
    is at least once: a store that keeps batches under their ids turns retries
    into overwrites.
    """
    spark = next(iter(tables.values())).sparkSession
    results = []
    for name, df in tables.items():
        store.reset(name)
        lines = df.select(json_lines(df).alias("line"))
        sent = lines.mapInArrow(_sender(store, name, batch_size), SENT_SCHEMA).agg(F.sum("rows_sent").alias("n")).collect()
        results.append((name, int(sent[0]["n"] or 0)))
    return spark.createDataFrame(results, "mart_name string, rows_sent bigint")
