"""Deterministic surrogate keys and record digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between hashed values (unit separator) and the text standing for NULL.
KEY_SEPARATOR = "\u001f"
NULL_TOKEN = "<null>"


def hash_key(*cols: Column | str) -> Column:
    """Lowercase hex SHA-256 of the values as text, joined by U+001F, NULL as '<null>'.

    Integers hash in plain decimal, decimals with all their scale digits and
    dates as yyyy-MM-dd, which is what Spark's cast to string writes.
    """
    return F.sha2(_key_text(cols), 256)


def hash_keys(*tuples: Sequence[Column | str]) -> Column:
    """An array of the :func:`hash_key` of each tuple.

    One call over the texts of all tuples keeps Spark's generated code short
    where a row has several keys; long methods are not compiled by the JVM.
    """
    return F.transform(F.array(*[_key_text(cols) for cols in tuples]), lambda text: F.sha2(text, 256))


def _key_text(cols: Sequence[Column | str]) -> Column:
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def record_text(*cols: Column | str) -> Column:
    """An injective text encoding of a tuple of values: a JSON array, NULL as null.

    Unlike a separator-joined string it cannot confuse NULL with any text, so
    equal encodings mean equal tuples.
    """
    return F.to_json(F.array(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]))


def record_digest(*cols: Column | str) -> Column:
    """SHA-256 of :func:`record_text`; a compact identity for a whole record."""
    return F.sha2(record_text(*cols), 256)
