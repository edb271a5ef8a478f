"""Publishing tables together, the published catalogue, and segments of taste."""

import os

import pytest
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.plans.publish import movie_catalog_publish_job
from reelstat.plans.segments import segment_profiles, user_taste_segments, user_tastes
from reelstat.sources.releases import publish_tables, read_release


def test_a_stopped_run_leaves_the_old_release_whole(spark, scratch):
    old, new = spark.range(3), spark.range(5)
    assert publish_tables(spark, {"a": old, "b": old}, scratch) == 1
    broken = new.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"a": new, "b": broken}, scratch)
    assert [df.count() for df in read_release(spark, scratch).values()] == [3, 3]
    # A manifest that is still being written does not count, but its number is taken.
    with open(os.path.join(scratch, "releases", "000000002.json"), "w") as f:
        f.write('{"a": ')
    assert [df.count() for df in read_release(spark, scratch).values()] == [3, 3]
    assert publish_tables(spark, {"a": new, "b": new}, scratch) == 3
    assert [df.count() for df in read_release(spark, scratch).values()] == [5, 5]


def test_no_release_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_release(spark, scratch)


def test_users_are_in_the_segment_of_the_nearest_mean_taste(spark, sf_small):
    tastes = user_tastes(*[spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("ratings", "movie_genres")])
    taste = {r.user_id: r.taste for r in tastes.collect()}
    segmented = user_taste_segments(tastes)
    segment = {r.user_id: r.segment for r in segmented.collect()}
    assert segment.keys() == taste.keys() and set(segment.values()) == set(range(1, 9))
    profile = segment_profiles(segmented, tastes).collect()
    centre = {s: {r.genre: r.mean_share for r in profile if r.segment == s} for s in range(1, 9)}
    names = {r.genre for r in profile}
    overall = {g: sum(t.get(g, 0) for t in taste.values()) / len(taste) for g in names}

    def distance(a, b):
        return sum((a.get(g, 0) - b.get(g, 0)) ** 2 for g in names)

    own = {u: distance(t, centre[segment[u]]) for u, t in taste.items()}
    nearest = sum(own[u] <= min(distance(t, c) for c in centre.values()) + 1e-9 for u, t in taste.items())
    assert nearest >= 0.99 * len(taste)
    assert sum(own.values()) <= 0.85 * sum(distance(t, overall) for t in taste.values())
    assert {r.segment: r.n_users for r in profile} == {s: list(segment.values()).count(s) for s in range(1, 9)}


def test_few_tastes_get_a_segment_each(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 0), (2, 1, 1.0, 0), (3, 2, 3.0, 0), (4, 9, 3.0, 0)], schemas.RATINGS)
    genres = spark.createDataFrame([(1, " Drama"), (1, "drama"), (2, "Comedy"), (9, None)], schemas.MOVIE_GENRES)
    found = {r.user_id: r.segment for r in user_taste_segments(user_tastes(ratings, genres)).collect()}
    assert found.keys() == {1, 2, 3} and found[1] == found[2] != found[3] and set(found.values()) == {1, 2}
