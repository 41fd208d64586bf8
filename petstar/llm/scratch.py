"""Intermediate tables in the cluster's shared checkpoint folder.

A stored table cuts lineage like a checkpoint, but as compressed columns that
several later stages can read in part. If executors are lost, later reads find
every file. The folder is deleted when the Spark application ends, or earlier by
``discard``.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from petstar.session import checkpoint_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet under the checkpoint folder, and read back."""
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned and that nothing will read again."""
    for table in tables:
        spark = table.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the stored table ``ids`` (or is not, with ``left_anti``).

    ``ids`` holds nothing else and is read from files of known size, so Spark
    sends it to every task while it is small and shuffles both sides by doc_id
    beyond its broadcast threshold.
    """
    return docs.join(ids, "doc_id", how)
