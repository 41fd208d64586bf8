"""Training batches of texts of similar length, with as little padding as possible.

All texts of a batch are padded to its bucket's length. Dynamic programming
over the histogram of all lengths finds the bucket lengths that minimise the
padding in total. Inside a bucket, batches take texts up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Lengths above this are rounded up to so many significant steps per power of two.
EXACT_STEPS = 64
#: Texts that one task numbers when it forms batches.
GROUP_TEXTS = 200_000


def length_step(length: Column) -> Column:
    """The length rounded up to one of 64 steps per power of two, so that a histogram of any corpus stays small."""
    grain = F.greatest(F.lit(1.0), F.pow(2.0, F.floor(F.log2(F.greatest(length, F.lit(1)))) - np.log2(EXACT_STEPS)))
    return (F.ceil(length / grain) * grain).cast("long")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths with the least padding for ``counts`` texts of ascending ``lengths``."""
    texts = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    # cost[j] of the best split of the first j lengths; a bucket i..j pads its texts to lengths[j - 1].
    cost = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        total = cost[:, None] + (texts[None, 1:] - texts[:, None]) * lengths[None, :]
        total[np.arange(len(lengths) + 1)[:, None] > np.arange(len(lengths))[None, :]] = np.inf
        cuts.append(total.argmin(axis=0))
        cost = np.concatenate([[0.0], total.min(axis=0)])
    found, end = [], len(lengths)
    for cut in reversed(cuts):
        if end:
            found.append(int(lengths[end - 1]))
            end = int(cut[end - 1])
    return found[::-1]


def length_batches(
    texts: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, group_texts: int = GROUP_TEXTS
) -> DataFrame:
    """One row per batch of the stored table ``texts`` (doc_id, length).

    Columns: bucket_length, batch_id (unique), n_texts, n_tokens, n_padding
    (bucket_length * n_texts - n_tokens) and texts, an array of (doc_id,
    length). Every row of ``texts`` is in one batch, repeated and null ids
    included; a null length counts as 0. A batch takes bucket_length * n_texts
    <= batch_tokens, but a text longer than that gets one of its own, uncut.
    Each bucket is dealt out to groups of about ``group_texts`` texts, and each
    group leaves at most one batch part empty.
    """
    texts = texts.select("doc_id", F.coalesce("length", F.lit(0)).alias("length"))
    histogram = texts.groupBy(length_step(F.col("length")).alias("step")).agg(F.count(F.lit(1)).alias("texts"))
    rows = sorted((row.step, row.texts) for row in histogram.collect())
    steps, counts = np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows])
    bounds = bucket_lengths(steps, counts, buckets)
    groups = [
        max(1, -(-int(counts[(steps > low) & (steps <= high)].sum()) // group_texts))
        for low, high in zip([-1, *bounds], bounds)
    ]
    pick = lambda values: F.coalesce(*(F.when(F.col("length") <= b, F.lit(v)) for b, v in zip(bounds, values)), F.lit(0))
    dealt = texts.withColumns(
        {
            "bucket_length": pick(bounds).cast("long"),
            "group": F.pmod(F.xxhash64("doc_id", "length"), pick(groups)).cast("long"),
        }
    )
    place = F.row_number().over(Window.partitionBy("bucket_length", "group").orderBy("doc_id", "length")) - 1
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1))))
    return (
        dealt.withColumn("batch", F.floor(place / size))
        .groupBy("bucket_length", "group", "batch")
        .agg(
            F.count(F.lit(1)).alias("n_texts"),
            F.sum("length").alias("n_tokens"),
            F.collect_list(F.struct("doc_id", "length")).alias("texts"),
        )
        .select(
            "bucket_length",
            F.concat_ws("-", "bucket_length", "group", "batch").alias("batch_id"),
            "n_texts",
            "n_tokens",
            (F.col("bucket_length") * F.col("n_texts") - F.col("n_tokens")).alias("n_padding"),
            "texts",
        )
    )
