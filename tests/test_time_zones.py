"""Calendar buckets are UTC whatever the session time zone is."""

import pytest

from reelstat.plans import activity, catalog, genres, summaries
from reelstat.plans.common import load


@pytest.mark.parametrize("job", [
    activity.monthly_rating_activity, activity.user_first_rating_cohorts,
    activity.movie_rolling_weekly_ratings, summaries.movie_release_periods, catalog.movies_typed,
])
def test_results_do_not_depend_on_session_zone(spark, sf_small, job):
    name = "movies" if job in (summaries.movie_release_periods, catalog.movies_typed) else "ratings"
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(repr, job(load(spark, sf_small, name)).collect())))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_quarterly_drift_does_not_depend_on_session_zone(spark, sf_small):
    ratings, labels = load(spark, sf_small, "ratings", "movie_genres")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append(sorted(map(repr, genres.genre_rating_drift(ratings, labels).collect())))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
