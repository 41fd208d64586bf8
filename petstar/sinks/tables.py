"""Stored tables laid out for their reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_sorted_table(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write ``df`` to the new folder ``path``, range-partitioned and sorted by ``keys``.

    Range partitioning keeps files ordered across one another, so min/max
    statistics let readers skip whole files on key filters.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
