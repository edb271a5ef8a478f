"""Samples and ranks that do not depend on how the rating log is split. Made-up ratings."""

import random

import pytest

from reelstat import schemas
from reelstat.plans.approximate import sampled_genre_mean_rating
from reelstat.plans.movies import movie_rating_leaderboard


def test_copies_of_a_row_are_sampled_one_by_one(spark):
    ratings = spark.range(25_000).selectExpr("7L AS user_id", "1L AS movie_id", "4.0D AS rating", "5L AS rated_at")
    genres = spark.createDataFrame([(1, "Drama")], schemas.MOVIE_GENRES)
    found = sampled_genre_mean_rating(ratings, genres).collect()
    assert found == sampled_genre_mean_rating(ratings.repartition(5), genres).collect()
    assert found[0].n_sampled == pytest.approx(2_500, rel=0.1)


def test_ranks_do_not_depend_on_the_order_of_the_log(spark):
    draw = random.Random(8)
    stars = [0.1, 3.7, 4.2, 2.3, 0.7, 5.0] * 10
    rows = [(u, m, s, 0) for m in range(30) for u, s in enumerate(draw.sample(stars, len(stars)))]
    movies = spark.createDataFrame([], schemas.MOVIES)
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        found = movie_rating_leaderboard(spark.createDataFrame(rows, schemas.RATINGS).repartition(seed + 1), movies).collect()
        assert [r.movie_id for r in found] == list(range(30))
