"""Exact decimal arithmetic for means, tickets and percentage changes.

Spark's decimal division rounds its quotient at an intermediate scale before
any final ``round``, which can round twice. These helpers divide scaled
integers and round half-up (away from zero) exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scaled(c: Column, scale_of_c: int, scale: int) -> Column:
    """A decimal with ``scale_of_c`` places as an exact integer count of 10^-scale units."""
    if scale < scale_of_c:
        raise ValueError("target scale must not be below the input scale")
    unscaled = (c * F.lit(10**scale_of_c)).cast(_INT) if scale_of_c else c.cast(_INT)
    return unscaled * F.lit(10 ** (scale - scale_of_c)).cast(_INT) if scale > scale_of_c else unscaled


def div_half_up(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    numerator_scale: int = 0,
    denominator_scale: int = 0,
) -> Column:
    """numerator / denominator rounded half-up to ``scale`` places, as DECIMAL(18, scale).

    ``numerator`` has ``numerator_scale`` decimal places (0 for integers) and
    ``denominator`` has ``denominator_scale``. NULL when either is NULL or the
    denominator is zero.
    """
    # n / d = (N / 10^ns) / (D / 10^ds); scale the numerator so that the
    # integer quotient counts units of 10^-scale.
    num = _col(numerator)
    den = _col(denominator)
    d = (den * F.lit(10**denominator_scale)).cast(_INT) if denominator_scale else den.cast(_INT)
    n = _scaled(num, numerator_scale, scale + denominator_scale)
    a = F.abs(n) * F.lit(2) + F.abs(d)
    b = F.when(d != F.lit(0), F.abs(d) * F.lit(2))
    # Exact integer quotient: subtracting the remainder first leaves nothing to round.
    q = ((a - a % b) / b).cast(_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / F.lit(10**scale).cast(_INT)).cast(f"decimal(18,{scale})")


def pct_change(current: Column | str, previous: Column | str, scale: int = 6, value_scale: int = 2) -> Column:
    """(current - previous) / previous * 100, rounded half-up; NULL when previous is NULL or 0."""
    cur, prev = _col(current), _col(previous)
    change = cur - prev
    return div_half_up(change * F.lit(100), prev, scale, numerator_scale=value_scale, denominator_scale=value_scale)
