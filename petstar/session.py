"""Locations a job takes from its Spark session.

Jobs never invent storage locations: durable intermediate results go to the
cluster's shared checkpoint directory (``spark.checkpoint.dir``) and tables a
job writes go under a warehouse root (``petstar.warehouse.dir``, else
``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

WAREHOUSE_CONF = "petstar.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, registered with the context.

    Lineage is cut on the shared folder the cluster names in
    ``spark.checkpoint.dir``. Only when the session names none is a
    ``_checkpoints`` folder under the warehouse root used. On a cluster whose
    warehouse is a machine's own disk, that raises ValueError.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
        if configured.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which jobs write their tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the warehouse root."""
    return f"{warehouse_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def published_root(spark: SparkSession) -> str:
    """The folder of the tables that SQL reads by name."""
    return f"{warehouse_dir(spark)}/tables"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path yet, and for no other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
