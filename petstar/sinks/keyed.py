"""Stored tables that new rows merge into by key, rewriting only the buckets that they touch.

Rows lie in buckets by a hash of their key. A merge writes new versions of the
buckets that have new rows, then one log entry that makes them current. A stop
before leaves the table as it was. Old versions stay until removed by hand.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.session import is_missing

LOG = "versions"


@dataclass(frozen=True)
class KeyedTables:
    """Tables under ``root`` that are bucketed by ``key`` and always change together.

    ``buckets`` must stay the same for the tables' life. Choose it so that a
    bucket of the largest table is no more than a few tasks' work.
    """

    root: str
    key: str
    buckets: int = 64

    def versions(self, spark: SparkSession) -> dict[int, str]:
        """The current version of each bucket that has rows."""
        try:
            log = spark.read.parquet(f"{self.root}/{LOG}")
        except AnalysisException as error:
            if is_missing(error):
                return {}
            raise
        entries = log.select(F.explode("buckets").alias("bucket"), F.struct("sequence", "version").alias("entry"))
        return {r.bucket: r.version for r in entries.groupBy("bucket").agg(F.max("entry")["version"].alias("version")).collect()}

    def read(self, spark: SparkSession, table: str, only: Iterable[int] | None = None) -> DataFrame | None:
        """Current rows of ``table``, of the buckets ``only`` if given; None if there are none yet."""
        current = self.versions(spark)
        wanted = current if only is None else current.keys() & set(only)
        paths = [f"{self.root}/{table}/version={current[b]}/bucket={b}" for b in sorted(wanted)]
        return spark.read.parquet(*paths) if paths else None

    def merge(
        self, state: str, incoming: DataFrame, combine: Callable[[DataFrame], DataFrame], derived: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> list[int]:
        """Merge ``incoming`` into the table ``state`` and rewrite the ``derived`` tables; returns the buckets rewritten.

        ``combine`` reduces old and new rows of whole keys to the new state; each
        derived table is computed from that, by key too.
        """
        spark = incoming.sparkSession
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = sorted(r.bucket for r in incoming.select(bucket.alias("bucket")).distinct().collect())
        if not touched:
            return []
        stored = self.read(spark, state, touched)
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

        def write(rows: DataFrame, table: str) -> None:
            placed = rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
            placed.write.partitionBy("bucket").parquet(f"{self.root}/{table}/version={version}")

        write(combine(incoming if stored is None else stored.unionByName(incoming)), state)
        merged = spark.read.parquet(f"{self.root}/{state}/version={version}").drop("bucket")
        for table, derive in derived.items():
            write(derive(merged), table)
        entry = spark.createDataFrame([(time.time_ns(), version, touched)], "sequence long, version string, buckets array<int>")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")
        return touched
