"""Column expressions that clean and type raw extract text.

All parsing is expressed with built-in functions so it stays inside
whole-stage code generation, and every parser is total: malformed text gives
NULL rather than an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters accepted as surrounding white space around numerals.
WS = r"[ \t\n\f\r\x0B]"
# Integer text: optional sign and digits, an optional fraction that is dropped.
INTEGER_PATTERN = rf"^{WS}*([+-]?[0-9]+)(\.[0-9]*)?{WS}*$"
# Decimal text: plain or exponent numerals.
DECIMAL_PATTERN = rf"^{WS}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){WS}*$"
# Date text: month/day/year, one or two digit month and day, four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only; tabs and line breaks stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """NULL for a value that is empty (after any trimming the caller did)."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_int(c: Column | str) -> Column:
    """32-bit integer from text; the fraction is dropped, anything else is NULL."""
    c = _col(c)
    # Text that an integer is written as needs no pattern.
    plain = c.try_cast("int")
    digits = F.regexp_extract(c, INTEGER_PATTERN, 1)
    return F.when(plain.cast("string") == c, plain).otherwise(digits.try_cast("int"))


def parse_decimal(c: Column | str, scale: int) -> Column:
    """DECIMAL(18, scale) from plain or exponent numerals, rounded half-up."""
    # Text that does not match gives an empty numeral, which casts to NULL.
    return F.regexp_extract(_col(c), DECIMAL_PATTERN, 1).try_cast(f"decimal(18,{scale})")


def parse_date(c: Column | str) -> Column:
    """Date from M/d/yyyy text naming a real date; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value that is empty once outer spaces are removed."""
    return trim_spaces(c) == F.lit("")
