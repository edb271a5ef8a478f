"""Users and movies with a large share of all ratings do not gather in one task. Made-up ratings."""

import pytest
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.operators.joins import equi_join
from reelstat.plans import genres, movies, users
from reelstat.plans.activity import peak_concurrent_sessions, user_rating_sessions
from reelstat.plans.segments import user_tastes
from reelstat.streaming.ratings import genre_counts, movie_counts


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def crowded_ratings(spark):
    return spark.createDataFrame([(7, m % 3, 3.0, 60 * m) for m in range(200)] + [(None, 1, 3.0, 5), (8, 1, 3.0, 9_000)], schemas.RATINGS)


def test_ratings_are_summed_up_before_sessions_are_ordered(spark):
    found = user_rating_sessions(crowded_ratings(spark))
    assert sorted(map(tuple, found.collect())) == [(7, 0, 199 * 60, 200), (8, 9_000, 9_000, 1)]
    plan = plan_of(found)
    # What stands lower in the plan runs first.
    assert plan.rindex("Window") < plan.rindex("Aggregate")


def test_sessions_are_found_once_for_the_daily_peaks(spark):
    found = peak_concurrent_sessions(crowded_ratings(spark))
    assert [tuple(r)[1:] for r in found.collect()] == [(2, 9_000)]
    assert "session_start" not in plan_of(found)


@pytest.mark.parametrize("job", [
    lambda r, g, m: users.user_best_worst_movies(r, m),
    lambda r, g, m: users.user_genre_affinity(r, g),
    lambda r, g, m: movies.ratings_with_titles(r, m),
    lambda r, g, m: movies.rating_genre_facts(r, g, m),
    lambda r, g, m: movies.orphan_ratings_report(r, m, g),
    lambda r, g, m: user_tastes(r, g),
    lambda r, g, m: genres.genre_top_raters(r, g, m),
    lambda r, g, m: equi_join(r, g, "movie_id")])
def test_ratings_of_a_heavily_rated_movie_are_joined_in_several_places(spark, job):
    labels = spark.createDataFrame([(1, "Drama"), (2, "Drama")], schemas.MOVIE_GENRES)
    catalogue = spark.createDataFrame([(1, "A title", "", "2001-01-01", 90.0, 0, 0, 1.0)], schemas.MOVIES)
    found = job(crowded_ratings(spark), labels, catalogue)
    assert "_salt" in found._jdf.queryExecution().analyzed().toString()


def test_stream_keeps_totals_per_movie(spark):
    per_movie = movie_counts(crowded_ratings(spark).withColumn("rated_at", F.lit(5)))
    assert {r.movie_id: r.n_ratings for r in per_movie.collect()} == {0: 67, 1: 69, 2: 66}
    labels = spark.createDataFrame([(1, "Drama"), (2, "Drama"), (2, "Comedy"), (2, None)], schemas.MOVIE_GENRES)
    assert {r.genre: r.n_ratings for r in genre_counts(per_movie, labels).collect()} == {"Drama": 135, "Comedy": 66}
