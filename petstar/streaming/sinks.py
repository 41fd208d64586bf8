"""Result tables kept by streaming jobs: versions written per micro-batch, read at the newest.

A micro-batch writes the whole new state of a small result table (one bounded
by the calendar, such as days times countries) to ``<root>/v=<batch id>``. Spark replays a batch after a restart under the same
id, so the replay overwrites its own version and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.session import is_missing


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id:012d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest version of a table kept by :func:`write_version`, or None before the first.

    With ``before``, the newest one of an earlier micro-batch: what a batch, also a replayed one, goes on from.
    """
    try:
        stored = spark.read.parquet(root)
        if before is not None:
            stored = stored.where(F.col("v") < before)
        versions = stored.select("v").distinct().orderBy(F.col("v").desc()).limit(1).collect()
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    if not versions:
        return None
    return spark.read.parquet(version_path(root, int(versions[0]["v"])))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def stored_version(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """``df`` written as a version and read back, so that what follows does not compute it again."""
    write_version(df, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(version_path(root, batch_id))
