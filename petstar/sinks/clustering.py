"""Storage of a large table so that a filter on any one of several columns skips most of its files.

Sorting helps filters on the first sort column only. Here each column's values
are cut into ranges of about as many rows, and the bits of the range numbers
take turns in one number. Rows are stored in its order, so a file holds a narrow
range of every column, which the smallest and largest values in its footer tell
any reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each column is cut into 2**RANGE_BITS ranges.
RANGE_BITS = 4
ROWS_PER_FILE = 250_000
SAMPLED_ROWS = 100_000


def digest_range(key: str) -> Column:
    """The range of a hexadecimal digest: its first digit, as digests are spread evenly. NULL is in the first one."""
    return F.coalesce(F.conv(F.substring(key, 1, 1), 16, 10).cast("int"), F.lit(0))


def value_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """The range of each number or date column, between quantiles of its values in ``df``. NULL is in the first one."""
    shares = [i / (1 << RANGE_BITS) for i in range(1, 1 << RANGE_BITS)]
    as_number = lambda name: F.unix_date(name) if dict(df.dtypes)[name] == "date" else F.col(name)
    bounds = df.agg(*[F.percentile_approx(as_number(name), shares).alias(name) for name in columns]).first()
    return {
        name: F.coalesce(sum(((as_number(name) > bound).cast("int") for bound in sorted(set(bounds[name] or []))), F.lit(0)), F.lit(0))
        for name in columns
    }


def interleaved(ranges: Sequence[Column]) -> Column:
    """One number from the ranges of several columns, their highest bits first."""
    place = F.lit(0)
    for bit in reversed(range(RANGE_BITS)):
        for own in ranges:
            place = place * 2 + F.shiftright(own, bit).bitwiseAND(F.lit(1))
    return place


def _place_shares(placed: DataFrame, rows: int, spread: Sequence[str], places: int) -> DataFrame:
    """(__place, start, width): the part of all rows that lies before each place and in it, as fractions of 1.

    They only decide how large files get, so they are estimated from about
    ``SAMPLED_ROWS`` rows. ``spread`` selects those before anything else is computed.
    """
    sampled = placed.where(F.pmod(F.xxhash64(*spread), F.lit(max(1, rows // SAMPLED_ROWS))) == 0)
    # Places without sampled rows get a trace of width, which matters only if no row was sampled at all.
    found = sampled.groupBy("__place").agg(F.count(F.lit(1)).alias("found"))
    every = placed.sparkSession.range(places).select(F.col("id").cast("int").alias("__place")).join(found, "__place", "left")
    width = F.coalesce("found", F.lit(0)) + F.lit(1e-6)
    # One row per place.
    so_far = Window.orderBy("__place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(width).over(Window.partitionBy())
    return every.select("__place", ((F.sum(width).over(so_far) - width) / total).alias("start"), (width / total).alias("width"))


def write_clustered(
    df: DataFrame,
    path: str,
    ranges: Sequence[Column],
    rows: int,
    tie: str,
    rows_per_file: int = ROWS_PER_FILE,
    spread: Sequence[str] | None = None,
) -> None:
    """Write ``df``, which has ``rows`` rows, to the new folder ``path`` in the order of its interleaved ``ranges``.

    ``tie`` is a column of many values; it splits rows that agree in all ranges over several files.
    ``spread`` names columns that together have many values and that ``df`` takes from its source unchanged
    (default: ``tie``). Each row is computed once: file sizes are estimated from rows chosen by those columns.
    """
    files = max(1, -(-rows // rows_per_file))
    # A sort evaluates its expressions in every comparison, so the number is a column while rows are sorted.
    placed = df.withColumn("__place", interleaved(ranges).cast("int"))
    shares = _place_shares(placed, rows, spread or [tie], 1 << (RANGE_BITS * len(ranges)))
    within = F.pmod(F.xxhash64(tie), F.lit(1 << 20)) / F.lit(1 << 20)
    file = F.least(F.floor((F.col("start") + F.col("width") * within) * files), F.lit(files - 1)).cast("int")
    dealt = placed.join(F.broadcast(shares), "__place").repartitionById(files, file)
    dealt.sortWithinPartitions("__place", tie).select(*df.columns).write.parquet(path)
