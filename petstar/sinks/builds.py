"""Named SQL tables that switch to a new build together.

Each run writes its tables as a build of its own: a partition ``build=<id>`` in
every table's folder. The names that SQL reads are views over the build that
the newest entry of one log names for them. Adding an entry is one file that
appears whole or not at all, so all names that it lists switch at once, and a
run that stops before leaves every name as it was.

Nothing is overwritten or deleted. Old builds stay until their folders are
removed by hand; the newest entry's build must stay.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petstar.session import is_missing

LOG = "published"
ROOT_PROPERTY = "petstar.root"


def _new_id() -> str:
    return f"b{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Build:
    """One build of the tables under ``root``."""

    root: str
    id: str = field(default_factory=_new_id)

    def path(self, table: str) -> str:
        """The folder of this build's ``table``."""
        return f"{self.root.rstrip('/')}/{table}/build={self.id}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def row_counts(self, spark: SparkSession, tables: Sequence[str], name_column: str = "table_name") -> DataFrame:
        """(name, row_count) of each of this build's ``tables``, read back from its files."""
        counts = None
        for table in tables:
            own = self.read(spark, table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias(name_column), "row_count")
            counts = own if counts is None else counts.union(own)
        return counts


def _log_entry(spark: SparkSession, build: Build, tables: Sequence[str]) -> None:
    row = [(int(time.time() * 1000), build.id, list(tables))]
    entry = spark.createDataFrame(row, "published_at long, build string, tables array<string>").coalesce(1)
    entry.write.mode("append").parquet(f"{build.root.rstrip('/')}/{LOG}")


def published_builds(spark: SparkSession, root: str) -> dict[str, Build]:
    """The build that each table under ``root`` shows now; none before the first publication."""
    try:
        log = spark.read.parquet(f"{root.rstrip('/')}/{LOG}")
    except AnalysisException as error:
        if is_missing(error):
            return {}
        raise
    newest = log.select(F.explode("tables").alias("table"), F.struct("published_at", "build").alias("entry")).groupBy("table")
    return {row.table: Build(root, row.build) for row in newest.agg(F.max("entry")["build"].alias("build")).collect()}


def _qualified(table: str, database: str | None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def ensure_names(spark: SparkSession, root: str, schemas: Mapping[str, StructType], database: str | None = None) -> None:
    """Let SQL read each table under ``root`` by its name, with its declared types; tables never published are empty.

    Raises ValueError if a name already reads something else: pointing names
    elsewhere one by one could leave them on different builds.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    shown = published_builds(spark, root)
    new = [table for table in schemas if table not in shown]
    if new:
        empty = Build(root)
        for table in new:
            spark.createDataFrame([], schemas[table]).write.parquet(empty.path(table))
        _log_entry(spark, empty, new)
    for table, schema in schemas.items():
        name = _qualified(table, database)
        if spark.catalog.tableExists(name):
            # A table without the property gives one row of two words that say so.
            owner = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == ROOT_PROPERTY).collect()
            if not owner or owner[0]["value"] != root:
                raise ValueError(f"{name} does not read the tables under {root}; name another database")
            continue
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        newest = f"SELECT max(struct(published_at, build)).build FROM parquet.`{root.rstrip('/')}/{LOG}` WHERE array_contains(tables, '{table}')"
        spark.sql(
            f"CREATE VIEW {name} TBLPROPERTIES ('{ROOT_PROPERTY}' = '{root}') AS "
            f"SELECT {columns} FROM parquet.`{root.rstrip('/')}/{table}` WHERE build = ({newest})"
        )


def publish(spark: SparkSession, build: Build, tables: Sequence[str], database: str | None = None) -> None:
    """Switch the names of ``tables``, all written in ``build``, to it in one step."""
    ensure_names(spark, build.root, {table: build.read(spark, table).schema for table in tables}, database)
    _log_entry(spark, build, tables)
