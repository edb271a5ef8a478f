"""Rating-event checks.

A star rating is one of 0.5, 1.0, ..., 5.0. Event times are epoch seconds; a
negative value or one of at least 10,000,000,000 (a time in milliseconds) is
invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
MAX_EPOCH_SECONDS = 10_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_star(rating="rating") -> Column:
    """True for a half-step star rating, false otherwise (NULL included)."""
    r = _col(rating)
    return F.coalesce(r.isin(STAR_VALUES), F.lit(False))


def is_epoch_seconds(ts="rated_at") -> Column:
    t = _col(ts)
    return F.coalesce((t >= 0) & (t < MAX_EPOCH_SECONDS), F.lit(False))


def invalid_reason(movie_id="movie_id", rating="rating", rated_at="rated_at") -> Column:
    """First failing rule, in order, or NULL for a valid event."""
    return (F.when(_col(movie_id).isNull(), F.lit("movie_id_null"))
            .when(~is_star(rating), F.lit("rating_invalid"))
            .when(~is_epoch_seconds(rated_at), F.lit("rated_at_invalid")))


def is_valid_event(movie_id="movie_id", rating="rating", rated_at="rated_at") -> Column:
    return _col(movie_id).isNotNull() & is_star(rating) & is_epoch_seconds(rated_at)
