"""Exact duplicates by an extendible-hash index of normalised texts, in DataFrame operations only.

Texts are equal when they are identical after each run of ASCII white space
became one space. The index has one row per distinct text. It is kept in
buckets of the hash's leading bits: a directory starts with one bucket and
doubles while a bucket is overfull, so each owner task gets a range of hashes
of bounded size. Texts whose hashes collide form a chain and are told apart by
their bytes, because the text itself is part of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.scratch import stored

BUCKET_TEXTS = 1_000_000
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bucket_depths(cells: dict[int, int], bucket_texts: int, max_depth: int) -> dict[int, int]:
    """The number of leading bits that name the bucket of each cell.

    ``cells`` counts texts by their first ``max_depth`` bits. A bucket that
    holds more than ``bucket_texts`` splits in two, up to ``max_depth``.
    """
    depths: dict[int, int] = {}
    full = set(cells)
    for depth in range(max_depth + 1):
        sizes: dict[int, int] = {}
        for cell in full:
            bucket = cell >> (max_depth - depth)
            sizes[bucket] = sizes.get(bucket, 0) + cells[cell]
        fits = {c for c in full if sizes[c >> (max_depth - depth)] <= bucket_texts or depth == max_depth}
        depths |= dict.fromkeys(fits, depth)
        full -= fits
    return depths


def text_index(
    docs: DataFrame, bucket_texts: int = BUCKET_TEXTS, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """(bucket, hash, text_sha256, keep_id, group_size) for each distinct text of ``docs``.

    Copies are combined before the shuffle, so a text that makes up a third of
    all rows costs one row per task. The directory has at most ``2**max_depth``
    entries, whatever the input.
    """
    text = normalised(F.col("text"))
    texts = stored(
        docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "distinct-texts",
    ).withColumn("cell", F.shiftrightunsigned("hash", 64 - max_depth))
    cells = {row.cell: row.texts for row in texts.groupBy("cell").agg(F.count(F.lit(1)).alias("texts")).collect()}
    depths = bucket_depths(cells, bucket_texts, max_depth)
    directory = docs.sparkSession.createDataFrame(
        [(cell, f"{depth}:{cell >> (max_depth - depth)}") for cell, depth in depths.items()], "cell long, bucket string"
    )
    return stored(
        texts.join(F.broadcast(directory), "cell")
        .select("bucket", "hash", "text_sha256", "keep_id", "group_size")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "hash"),
        "text-index",
    )


def exact_duplicates(
    docs: DataFrame, bucket_texts: int = BUCKET_TEXTS, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Columns: doc_id, keep_id (smallest doc_id with an equal text), group_size
    (rows with that text), kept (doc_id = keep_id), text_sha256 (digest of the
    normalised text). Null texts equal empty ones. Rows that repeat a doc_id
    with the same text are one document and share its decision. Rows without a
    doc_id stay only if no row with one has their text. Other columns of
    ``docs`` are ignored.
    """
    index = text_index(docs, bucket_texts, max_depth).where("group_size > 1")
    text = normalised(F.col("text"))
    entries = docs.select("doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    return entries.join(index, ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
