"""UTC calendar buckets of epoch-second times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """DATE of an epoch-second time in UTC."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month_label(ts) -> Column:
    """``'YYYY-MM'`` of an epoch-second time in UTC."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def month_index(day: Column) -> Column:
    """Months since 0000-01 of a date, for month arithmetic."""
    return F.year(day) * F.lit(12) + F.month(day) - F.lit(1)
