"""Incremental loading: new files into the star exactly once, and marts refreshed from stored partials.

A load is a batch of not-yet-loaded files. Every table keeps one folder per
batch (``<table>/batch=<id>``); the batch becomes visible only when its load-log
entry is written, last and as one file. Readers see committed batches only, so
what a stopped run has written is never read; the next run loads its files again
as a new batch.

Files can be taken out again. The rows that stay of the batches that held them
are written as a new batch, whose log entry says which batches it replaces.

Mart refresh keeps the additive partial aggregates of every mart; a new
batch's partials are added to them and the marts are finished from the merged
partials (one row per mart group), never from the history of sales.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.operators import cleaning, marts, quality, star
from petstar.functions.keys import hash_key
from petstar.schema import DIM_PRODUCT, MART_NAMES, STAR_TABLES
from petstar.session import is_missing, run_dir, warehouse_dir
from petstar.sources.tables import sale_rows

LOG = "load_log"
# The batch column of the stored log comes from its ``batch=<id>`` folders. A retracted file has a second entry, which
# lists the batches whose fact rows its own batch replaces.
LOG_SCHEMA = (
    "source_file string, landed_at timestamp_ntz, rows_loaded bigint, sequence bigint, retracted boolean, "
    "replaces array<string>, batch string"
)
# Key of each star table, by which a batch adds only rows not stored yet.
STAR_KEYS = {
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_product": "product_key",
    "dim_store": "store_key",
    "dim_supplier": "supplier_key",
    "dim_date": "date_key",
}


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if is_missing(error):
            return False
        raise


def _log(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/{LOG}"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if _exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """Committed files: (source_file, landed_at, rows_loaded, batch); retracted ones stay listed, so they never load again."""
    return _log(spark, root).where("retracted IS NOT TRUE").select("source_file", "landed_at", "rows_loaded", "batch")


def retracted_files(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, landed_at, rows_loaded) of the files taken out again."""
    return _log(spark, root).where("retracted").select("source_file", "landed_at", "rows_loaded")


def latest_batch(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and id of the batch committed last; (0, None) before the first commit."""
    last = _log(spark, root).agg(F.max(F.struct("sequence", "batch")).alias("last")).first()["last"]
    return (last["sequence"], last["batch"]) if last else (0, None)


def committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of ``table`` from committed batches only (None before the first commit), with their ``batch``."""
    path = f"{root}/{table}"
    if not _exists(spark, path):
        return None
    log = _log(spark, root)
    done = log.select("batch").distinct()
    if table == "fact_sales":
        done = done.join(log.select(F.explode("replaces").alias("batch")).distinct(), "batch", "left_anti")
    # One row per load.
    return spark.read.parquet(path).join(F.broadcast(done), "batch", "left_semi")


def pending_files(raw: DataFrame, root: str, until=None) -> DataFrame:
    """Files not yet loaded (optionally only those landed at or before ``until``)."""
    files = raw.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows_loaded"))
    if until is not None:
        files = files.where(F.col("landed_at") <= F.lit(until))
    return files.join(load_log(raw.sparkSession, root).select("source_file"), "source_file", "left_anti")


def _commit(files: DataFrame, root: str, bid: str, sequence: int, replaces: list[str] | None = None) -> None:
    """Log ``files`` as the batch's own; with ``replaces``, as taken out of those batches."""
    entry = files.select(
        "source_file",
        "landed_at",
        F.col("rows_loaded").cast("long"),
        F.lit(sequence).cast("long").alias("sequence"),
        F.lit(replaces is not None).alias("retracted"),
        F.lit(replaces).cast("array<string>").alias("replaces"),
    )
    # One file appears at once: a stop leaves all of the batch's files logged, or none.
    entry.coalesce(1).write.parquet(f"{root}/{LOG}/batch={bid}")


def _batch_id(sequence: int) -> str:
    return f"b{sequence:08d}-{uuid.uuid4().hex[:12]}"


def load_new_files(spark: SparkSession, raw: DataFrame, root: str, until=None, on_loaded=None) -> str | None:
    """Load every pending file as one batch; return its id, or None when nothing is pending.

    ``on_loaded(batch_id, typed_rows)`` runs after the star rows of the batch
    are written and before the batch is committed (used to refresh marts).
    """
    files = pending_files(raw, root, until).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if files.isEmpty():
            return None
        sequence = latest_batch(spark, root)[0] + 1
        bid = _batch_id(sequence)
        # One name per file. Each table scans and parses only its own fields of the files' rows.
        typed = cleaning.typed_sales(raw.join(F.broadcast(files.select("source_file")), "source_file", "left_semi"))
        tables = star.star_tables(typed)
        for name in STAR_TABLES:
            new = tables[name]
            if name in STAR_KEYS:
                stored = committed(spark, root, name)
                if stored is not None:
                    new = new.join(stored.select(STAR_KEYS[name]), STAR_KEYS[name], "left_anti")
            new.write.parquet(f"{root}/{name}/batch={bid}")
        if on_loaded is not None:
            on_loaded(bid, typed)
        _commit(files, root, bid, sequence)
        return bid
    finally:
        files.unpersist()


def stored_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: committed(spark, root, name).drop("batch") for name in STAR_TABLES}


def incremental_root(spark: SparkSession, job: str) -> str:
    return f"{warehouse_dir(spark)}/{job}/run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def incremental_file_load(spark: SparkSession, data_dir: str, root: str | None = None, until=None) -> DataFrame:
    """Load the files not yet loaded into the star under ``root``; return the load log."""
    root = root or incremental_root(spark, "incremental_star")
    load_new_files(spark, sale_rows(spark, data_dir), root, until)
    return load_log(spark, root).drop("batch")


# ---- marts kept up to date from stored partial aggregates ----------------------------------


def _partials_path(root: str, bid: str, kind: str) -> str:
    return f"{root}/partials/batch={bid}/{kind}"


def refresh_marts(spark: SparkSession, root: str, bid: str, typed: DataFrame, removed: bool = False) -> None:
    """Add the partial aggregates of ``typed`` to the stored ones, then write the six marts from them.

    With ``removed``, they are subtracted. Both partials and marts go to the
    batch's own folders and become current with its load-log entry. After a
    stop in the middle, readers still see the previous marts, and the next run
    starts from the partials of the last committed batch.
    """
    previous = latest_batch(spark, root)[1]
    new_parts = marts.all_partials(star.sales_from_typed(typed))
    combine = marts.subtract_partials if removed else marts.merge_partials
    merged = {}
    for kind, part in new_parts.items():
        if previous is not None:
            part = combine(kind, spark.read.parquet(_partials_path(root, previous, kind)), part)
        part.write.parquet(_partials_path(root, bid, kind))
        merged[kind] = spark.read.parquet(_partials_path(root, bid, kind))
    built = marts.finish_all(merged)
    mart_dir = f"{root}/marts/batch={bid}"
    for name in MART_NAMES:
        built[name].write.parquet(f"{mart_dir}/{name}")


def current_marts(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    batch = latest_batch(spark, root)[1]
    if batch is None:
        return None
    return {name: spark.read.parquet(f"{root}/marts/batch={batch}/{name}") for name in MART_NAMES}


def incremental_marts_refresh(spark: SparkSession, data_dir: str, root: str | None = None, until=None) -> DataFrame:
    """Load pending files, refresh the marts from partials, and return rows per current mart."""
    root = root or incremental_root(spark, "incremental_marts")
    load_new_files(spark, sale_rows(spark, data_dir), root, until, on_loaded=lambda b, t: refresh_marts(spark, root, b, t))
    current = current_marts(spark, root)
    counts = [
        current[m].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("mart_name"), "row_count")
        for m in MART_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.union(c)
    return out


# ---- files taken out again ---------------------------------------------------------------------


def retract_files(spark: SparkSession, raw: DataFrame, root: str, files: DataFrame, before_commit=None) -> str | None:
    """Take the loaded ``files`` (source_file) out of the star and the marts under ``root``; return the batch's id.

    ``raw`` holds their delivered rows. Only batches that hold such files are
    rewritten, and marts change by subtracting the files' own sums. Dimensions
    stay as they are: use this for files whose records other files hold too.
    Returns None when all of them are out already. Readers see the earlier
    tables until the entry in the load log, which is written last; with
    ``before_commit``, that is called before it.
    """
    loaded = load_log(spark, root).join(files.select("source_file").distinct(), "source_file", "left_semi")
    due = loaded.join(retracted_files(spark, root).select("source_file"), "source_file", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if due.isEmpty():
            return None
        sequence = latest_batch(spark, root)[0] + 1
        bid = _batch_id(sequence)
        out = due.select("source_file")
        fact = committed(spark, root, "fact_sales")
        # A batch that was rewritten before holds the rest of the files of the batches that it replaced.
        touched = [row.batch for row in fact.join(out, "source_file", "left_semi").select("batch").distinct().collect()]
        stay = fact.where(F.col("batch").isin(touched)).drop("batch").join(out, "source_file", "left_anti")
        stay.write.parquet(f"{root}/fact_sales/batch={bid}")
        refresh_marts(spark, root, bid, cleaning.typed_sales(raw.join(out, "source_file", "left_semi")), removed=True)
        if before_commit is not None:
            before_commit()
        _commit(due, root, bid, sequence, touched)
        return bid
    finally:
        due.unpersist()


def retract_redelivered_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all files, then take out those that were delivered before under another name; return the periods' figures.

    One row per period of mart_time: order_count_before and revenue_before with
    the copies, order_count and revenue without them.
    """
    root = root or incremental_root(spark, "retraction")
    raw = sale_rows(spark, data_dir)
    load_new_files(spark, raw, root, on_loaded=lambda b, t: refresh_marts(spark, root, b, t))
    figures = ["order_count", "revenue"]
    before = current_marts(spark, root)["mart_time"].select(
        "period_type", "period_start", *[F.col(f).alias(f"{f}_before") for f in figures]
    )
    retract_files(spark, raw, root, quality.redelivered_files(raw))
    after = current_marts(spark, root)["mart_time"].select(
        F.col("period_type").alias("type"), F.col("period_start").alias("start"), *figures
    )
    same = (F.col("period_type") == F.col("type")) & F.col("period_start").eqNullSafe(F.col("start"))
    return before.join(after, same, "left").select(
        "period_type", "period_start", "order_count_before", "order_count", "revenue_before", "revenue"
    )


# ---- product snapshots merged by key ----------------------------------------------------------


def product_snapshots(typed: DataFrame) -> DataFrame:
    """dim_product rows of ``typed`` with the earliest landing time of any row giving each key."""
    attrs = [F.col(s).alias(a) for a, s in DIM_PRODUCT.attributes]
    names = [a for a, _ in DIM_PRODUCT.attributes]
    keyed = typed.select(*attrs, "landed_at").groupBy(*names).agg(F.min("landed_at").alias("first_landed_at"))
    return keyed.select(hash_key(*names).alias("product_key"), *names, "first_landed_at")


def merge_snapshots(incoming: DataFrame, target: str) -> DataFrame:
    """Append the snapshots whose key the table at ``target`` lacks, and return the table; stored rows never change."""
    spark = incoming.sparkSession
    if _exists(spark, target):
        stored = spark.read.schema(incoming.schema).parquet(target)
        incoming = incoming.join(stored.select("product_key"), "product_key", "left_anti")
    incoming.write.mode("append").parquet(target)
    return spark.read.schema(incoming.schema).parquet(target)


def merge_product_snapshots(spark: SparkSession, data_dir: str, cutoff=None, target: str | None = None) -> DataFrame:
    """Store the snapshots of rows landed before ``cutoff``, merge those of later rows, and return the table.

    Without a cutoff the midpoint of the landing times is used. The table is
    stored at ``target``, by default a new folder in the warehouse.
    """
    target = target or run_dir(spark, "product_snapshots")
    typed = cleaning.typed_sales(sale_rows(spark, data_dir), keep=["landed_at"])
    if cutoff is None:
        span = typed.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).collect()[0]
        cutoff = span["lo"] + (span["hi"] - span["lo"]) / 2
    merge_snapshots(product_snapshots(typed.where(F.col("landed_at") < F.lit(cutoff))), target)
    return merge_snapshots(product_snapshots(typed.where(F.col("landed_at") >= F.lit(cutoff))), target)
