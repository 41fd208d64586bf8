"""Global ranks and group totals that scale past one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. :func:`global_rank` instead range-partitions on the full ordering,
numbers rows inside each sorted partition and adds the row counts of the
partitions before it. The sorted rows are checkpointed first, because range
bounds are sampled and a second evaluation could cut the partitions
differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.session import checkpoint_dir

_PART = "__rank_part"
_ROW = "__rank_row"
_OFFSET = "__rank_offset"


def global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows 1..n by ``order`` (which must be a total order), as bigint column ``name``.

    Equals ``row_number().over(Window.orderBy(*order))`` without a
    single-partition exchange: the sort is a distributed range sort, and only
    one row per partition (its count) is combined across partitions.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table, safe to broadcast.
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    position = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), _PART).withColumn(name, (F.col(_OFFSET) + position + 1).cast("long"))
    return ranked.drop(_PART, _ROW, _OFFSET)


def group_total(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    name: str,
    how: str = "sum",
) -> DataFrame:
    """Repeat a per-group aggregate of ``measure`` on every row of the group (NULL keys form a group).

    Aggregating and joining back, instead of a window partitioned by the keys,
    keeps a hot group from landing in one task: the aggregate is combined
    map-side, and the join back is split by adaptive skew handling.
    """
    agg = F.sum(measure) if how == "sum" else F.count(F.lit(1))
    totals = df.groupBy(*keys).agg(agg.alias(name))
    renamed = totals.select(*[F.col(k).alias(f"__gt_{k}") for k in keys], name)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"__gt_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"__gt_{k}" for k in keys])
