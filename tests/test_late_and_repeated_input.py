"""Inputs that come late, again, in several files or with odd characters."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions.money import profit_pct
from reelstat.plans import catalog, movies, streams
from reelstat.plans.approximate import sampled_genre_mean_rating
from reelstat.plans.common import load
from reelstat.sources.sinks import write_result
from reelstat.sources.tables import read_csv
from reelstat.sources.text import strict_long

DAY = dt.datetime(2026, 1, 1)


def movie(movie_id, title, day=None, kind=None, **fields):
    row = dict.fromkeys(schemas.MOVIE_COLUMNS) | {"movie_id": movie_id, "title": title} | fields
    return tuple(row.values()) + ((DAY + dt.timedelta(days=day), kind) if kind else ())


def test_streams_read_tables_of_several_files(spark, sf_small, scratch):
    for name in ("ratings", "movie_genres"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.ratings_stream_ingest_job, streams.ratings_stream_hourly_windows_job):
        one, many = (sorted(map(tuple, job(spark, d).collect()), key=repr) for d in (sf_small, scratch))
        assert one and len(one) == len(many) and [r[:2] for r in one] == [r[:2] for r in many]


def test_hours_before_a_far_future_event_stay_open(spark, scratch):
    rows = [(1, 1, 4.0, 9_000_000_000), (1, 2, 3.0, 1_500_000_000), (2, 2, 5.0, 1_500_000_001)]
    os.makedirs(f"{scratch}/ratings.parquet")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schemas.RATINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings.parquet")
    counts = streams.ratings_stream_hourly_windows_job(spark, scratch).collect()
    assert sorted(r.n_ratings for r in counts) == [1, 2]


def test_older_change_batches_do_not_undo_newer_ones(spark, scratch):
    feed = lambda *rows: spark.createDataFrame(rows, schemas.MOVIE_UPDATES)
    old = feed(movie(1, "old", 1, "upsert"), movie(2, "old", 1, "upsert"))
    new = feed(movie(1, "new", 2, "upsert"), movie(2, None, 2, "delete"))
    table = f"{scratch}/catalog"
    catalog.write_versioned(spark.createDataFrame([movie(3, "kept")], schemas.MOVIES), table)
    for batch in (old, new, old):
        catalog.merge_catalog_changes(spark, table, batch)
    titles = {r.movie_id: r.title for r in catalog.current_movies(catalog.read_versioned(spark, table)).collect()}
    assert titles == {1: "new", 3: "kept"}


def test_change_history_names_the_fields_that_changed(spark):
    stored = spark.createDataFrame([movie(1, "a", cost=5), movie(1, "a", cost=6)], schemas.MOVIES)
    first = spark.createDataFrame([movie(1, "a", 1, "upsert", cost=6), movie(1, "a", 1, "upsert", cost=6),
                                   movie(2, "x", 1, "upsert")], schemas.MOVIE_UPDATES)
    second = spark.createDataFrame([movie(1, "A", 2, "upsert", cost=6), movie(1, None, 3, "delete")], schemas.MOVIE_UPDATES)
    got = catalog.catalog_change_history(stored, first, second).collect()
    assert {(r.movie_id, r.version): r.changed_fields for r in got} == {
        (1, 1): [], (1, 2): ["title"], (1, 3): ["title", "cost"], (2, 1): ["title"]}


def test_leaderboard_ignores_a_users_general_level(spark):
    rows = [(u, m, r + shift, 0) for u, shift in ((1, 0.0), (2, 2.0)) for m, r in ((10, 1.0), (20, 2.0), (30, 3.0))]
    rows += [(3, 10, 5.0, 0), (3, 20, 5.0, 0), (3, None, 5.0, 0), (4, 10, None, 0)]
    got = movies.normalised_leaderboard(spark.createDataFrame(rows, schemas.RATINGS),
                                        spark.createDataFrame([movie(30, "b"), movie(30, "a")], schemas.MOVIES), 2)
    # A ranking function over all movies would sort them in one task.
    assert "row_number" not in got._jdf.queryExecution().optimizedPlan().toString()
    got = got.collect()
    assert [(r["rank"], r.movie_id, r.title, r.n_ratings) for r in got] == [(1, 30, "a", 2), (2, 20, None, 3), (3, 10, None, 3)]
    assert got[0].mean_z == pytest.approx(1.5 ** 0.5) and got[2].mean_z == pytest.approx(-(1.5 ** 0.5) * 2 / 3)


def test_csv_keeps_line_ends_and_text_like_the_null_marker(spark, scratch):
    rows = [movie(1, "\\N", summary="a\r\nb"), movie(2, "\\\\N", summary=None), movie(3, "", summary="c\nd\r")]
    write_result(spark.createDataFrame(rows, schemas.MOVIES), f"{scratch}/m", "csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/m", schemas.MOVIES).collect())) == rows


def test_numbers_with_a_carriage_return_or_65_bits(spark):
    df = spark.createDataFrame([("123\r", -5, 2 ** 63 - 1)], "t string, cost long, income long")
    row = df.select(strict_long(F.col("t")).alias("n"), profit_pct().alias("p")).first()
    assert row.n is None and row.p == pytest.approx(-100 * (2 ** 63 + 4) / 5)


def test_a_seed_samples_the_same_rows_for_any_file_split(spark, sf_small):
    ratings, genres = load(spark, sf_small, "ratings", "movie_genres")
    one, two = (sorted(map(tuple, sampled_genre_mean_rating(r, genres).select("genre", "n_sampled").collect()))
                for r in (ratings.coalesce(1), ratings.repartition(7)))
    assert one and one == two
