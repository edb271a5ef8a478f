"""Streaming jobs: restart after new files land, no loss and no duplicates."""

import os

from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.plans.common import load
from reelstat.streaming import catalog as catalog_stream
from reelstat.streaming import ratings as rating_stream
from reelstat.streaming.sources import stream_table


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_resumes_without_loss_or_duplicates(spark, sf_small, scratch):
    ratings = load(spark, sf_small, "ratings")
    first, second = ratings.randomSplit([0.5, 0.5], seed=1)
    landing = os.path.join(scratch, "landing")
    clean, quarantine, ckpt = (os.path.join(scratch, x) for x in ("clean", "quarantine", "ckpt"))
    _land(first, landing, "batch1")
    stream = stream_table(spark, landing + "/*", "ratings")
    rating_stream.ingest_ratings(stream, clean, quarantine, ckpt)
    _land(second, landing, "batch2")
    rating_stream.ingest_ratings(stream_table(spark, landing + "/*", "ratings"), clean, quarantine, ckpt)
    rating_stream.ingest_ratings(stream_table(spark, landing + "/*", "ratings"), clean, quarantine, ckpt)
    from reelstat.functions.ratings import is_valid_event
    expected = sorted(map(tuple, ratings.filter(is_valid_event()).collect()), key=repr)
    assert sorted(map(tuple, spark.read.parquet(clean).collect()), key=repr) == expected
    assert spark.read.parquet(quarantine).count() == ratings.count() - len(expected)


def test_dedup_remembers_rows_across_restarts(spark, sf_small, scratch):
    ratings = load(spark, sf_small, "ratings")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _land(ratings, landing, "a")
    rating_stream.dedup_ratings(stream_table(spark, landing + "/*", "ratings"), out, ckpt)
    _land(ratings.limit(500), landing, "b")
    rating_stream.dedup_ratings(stream_table(spark, landing + "/*", "ratings"), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == ratings.distinct().count() == got.distinct().count()


def test_hourly_windows_count_late_events(spark, sf_small, scratch):
    from reelstat.functions.ratings import is_valid_event
    ratings = load(spark, sf_small, "ratings")
    valid = ratings.filter(is_valid_event())
    newest = valid.agg(F.max("rated_at")).collect()[0][0]
    # Events 20 to 25 days behind the newest one land in a later batch.
    late = valid.filter((F.col("rated_at") <= newest - 20 * 86400) & (F.col("rated_at") > newest - 25 * 86400))
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _land(ratings, landing, "a")
    rating_stream.publish_hourly_windows(stream_table(spark, landing + "/*", "ratings"), out, ckpt)
    _land(late, landing, "b")
    rating_stream.publish_hourly_windows(stream_table(spark, landing + "/*", "ratings"), out, ckpt)
    got = {r.window_start: r.n_ratings for r in rating_stream.read_hourly_windows(spark, out).collect()}
    both = valid.unionByName(late)
    expected = {r.w: r.n for r in both.groupBy(F.timestamp_seconds(F.col("rated_at") - F.col("rated_at") % 3600)
                                               .alias("w")).agg(F.count("*").alias("n")).collect()}
    assert late.count() > 0 and got == expected


def test_csv_landing_processes_each_file_once(spark, sf_small, scratch):
    lines = load(spark, sf_small, "movie_csv_lines")
    landing, movies, bad, ckpt = (os.path.join(scratch, x) for x in ("landing", "movies", "bad", "ckpt"))
    _land(lines.filter("line_id % 2 = 0"), landing, "f1")
    catalog_stream.load_landed_movie_lines(stream_table(spark, landing + "/*", "movie_csv_lines"), movies, bad, ckpt)
    _land(lines.filter("line_id % 2 = 1"), landing, "f2")
    for _ in range(2):
        catalog_stream.load_landed_movie_lines(stream_table(spark, landing + "/*", "movie_csv_lines"),
                                               movies, bad, ckpt)
    assert spark.read.parquet(movies).count() + spark.read.parquet(bad).count() == lines.count()
    assert spark.read.parquet(movies).select("line_id").distinct().count() == spark.read.parquet(movies).count()
    assert set(spark.read.parquet(movies).columns) == {"line_id", *schemas.MOVIE_COLUMNS}
