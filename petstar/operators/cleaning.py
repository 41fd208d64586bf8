"""Raw extract projection and typing (the ``typed_sales`` layer).

Typing is one ``select`` generated from the field specification, so Catalyst
sees a single projection it can prune and fuse into the scan's code-generated
stage; no row is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.parse import blank_to_null, parse_date, parse_decimal, parse_int, trim_spaces
from petstar.schema import (
    BLANK_AS_NULL_FIELDS,
    DATE_FIELDS,
    DECIMAL_FIELDS,
    EXTRACT_FIELDS,
    INTEGER_FIELDS,
)


def require_columns(df: DataFrame, names: Iterable[str] = EXTRACT_FIELDS) -> DataFrame:
    """Return ``df`` unchanged, or raise ValueError naming the missing columns in sorted order."""
    present = set(df.columns)
    missing = sorted(n for n in names if n not in present)
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df


def raw_projection(df: DataFrame, lineage: Iterable[str] = ("source_file", "source_row")) -> DataFrame:
    """The 50 extract fields as strings in extract order, then the lineage columns present."""
    require_columns(df)
    keep = [F.col(n).cast("string").alias(n) for n in EXTRACT_FIELDS]
    keep += [F.col(n) for n in lineage if n in df.columns]
    return df.select(*keep)


def typed_field(name: str, raw: Column | None = None) -> Column:
    """The typed value of one extract field, following the field specification."""
    c = F.col(name) if raw is None else raw
    if name in INTEGER_FIELDS:
        return parse_int(c)
    if name in DECIMAL_FIELDS:
        return parse_decimal(c, DECIMAL_FIELDS[name])
    if name in DATE_FIELDS:
        return parse_date(c)
    t = trim_spaces(c)
    return blank_to_null(t) if name in BLANK_AS_NULL_FIELDS else t


def typed_sales(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Type every raw sales row: 50 typed fields, then ``source_file`` and ``source_row``.

    ``source_row`` is the record id exactly as delivered (untrimmed). Extra
    raw columns named in ``keep`` (such as ``landed_at``) are carried along.
    """
    require_columns(raw)
    cols = [typed_field(n).alias(n) for n in EXTRACT_FIELDS]
    cols.append(F.col("source_file"))
    source_row = F.col("source_row") if "source_row" in raw.columns else F.col("id")
    cols.append(source_row.cast("string").alias("source_row"))
    cols += [F.col(k) for k in keep]
    return raw.select(*cols)


def typed_columns(raw: DataFrame, names: Iterable[str]) -> DataFrame:
    """Type only the named fields (plus any non-extract columns named), for narrow jobs.

    Selecting only what a job reads lets the Parquet scan prune every other
    column, which matters for the multi-kilobyte description field.
    """
    out = []
    for n in names:
        if n in EXTRACT_FIELDS:
            out.append(typed_field(n).alias(n))
        elif n == "source_row" and "source_row" not in raw.columns:
            out.append(F.col("id").cast("string").alias("source_row"))
        else:
            out.append(F.col(n))
    return raw.select(*out)
