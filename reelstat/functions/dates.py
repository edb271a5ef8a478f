"""Release dates and periods.

A release date is the calendar date written in the first ten characters of the
exported text as ``YYYY-MM-DD``; any time or zone suffix is ignored, so the
result does not depend on the session time zone. Anything else (NULL, empty,
short, junk, impossible dates such as ``0000-00-00``) has no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_day(text) -> Column:
    """DATE from the first ten characters, or NULL."""
    prefix = F.substring(_col(text), 1, 10)
    return F.when(prefix.rlike(DATE_PREFIX_PATTERN), F.try_to_date(prefix, "yyyy-MM-dd"))


def release_year(text) -> Column:
    """Integer release year, or NULL."""
    return F.year(release_day(text))


def year_prefilter(text, min_year: int) -> Column:
    """A necessary condition for ``release_year >= min_year`` on the raw text.

    Every string whose year is at least ``min_year`` sorts at or after the
    four-digit year, so this plain string comparison can be pushed to the Parquet
    scan; the exact year test still runs afterwards.
    """
    return _col(text) >= F.lit(f"{min_year:04d}")


def period_start(year, width: int = 5, origin: int = 2000) -> Column:
    """First year of the ``width``-year period holding ``year`` (periods start at ``origin``)."""
    y = _col(year)
    return y - F.pmod(y - F.lit(origin), F.lit(width))


def period_label(year, width: int = 5, origin: int = 2000) -> Column:
    """Label ``'s-(s+width-1)'``, e.g. ``'2020-2024'``; NULL for a NULL year."""
    start = period_start(year, width, origin)
    return F.concat(start.cast("string"), F.lit("-"), (start + F.lit(width - 1)).cast("string"))


def decade(year) -> Column:
    y = _col(year)
    return y - F.pmod(y, F.lit(10))
