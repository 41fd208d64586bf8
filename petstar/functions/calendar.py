"""Calendar attributes of dates, computed without any time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(d: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.weekday(_col(d)).isin(5, 6)


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def year_start(d: Column | str) -> Column:
    """First day of the date's year, as a date."""
    return F.trunc(_col(d), "year")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one month to another."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
