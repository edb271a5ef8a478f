"""The genre rating summary at the end of each month, kept up to date as ratings arrive.

A rating is in force from its month on, until the same user rates the movie again. What a month
changes in a movie's number and sum of ratings is therefore a signed step, and steps of different users add up.
Newly arrived ratings, late ones included, only change the steps of the (user, movie) pairs they name:
their old steps are taken back and their new ones added. The stored rating log is never counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.calendar import utc_month_label
from reelstat.functions.ratings import is_valid_event
from reelstat.plans.common import labelled, load
from reelstat.session import materialize, scratch_path
from reelstat.sources.releases import publish_tables, read_all_releases, read_release
from reelstat.streaming.sources import run_until_caught_up, stream_landed_table

_PAIR_MONTH = ("user_id", "movie_id", "month")
SUMMARY_SCHEMA = "genre string, month string, n_movies bigint, n_ratings bigint, mean_rating double"


def last_of_month(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, month, last``: each user's last valid rating of a movie in each month, the higher
    one of several in the same second."""
    return (ratings.filter(is_valid_event()).withColumn("month", utc_month_label("rated_at"))
            .groupBy(*_PAIR_MONTH).agg(F.max(F.struct("rated_at", "rating")).alias("last")))


def movie_steps(last: DataFrame, sign: int = 1) -> DataFrame:
    """``movie_id, month, ratings, half_stars``: by how much the month changes the movie's number of ratings in
    force and their sum, times ``sign``. A window holds one row for each month in which a user rated a movie."""
    half_stars = (F.col("last.rating") * 2).cast("bigint")
    before = F.lag(half_stars).over(Window.partitionBy("user_id", "movie_id").orderBy("month"))
    return last.select("movie_id", "month", (before.isNull().cast("bigint") * sign).alias("ratings"),
                       ((half_stars - F.coalesce(before, F.lit(0))) * sign).alias("half_stars"))


def add_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy("movie_id", "month").agg(F.sum("ratings").alias("ratings"), F.sum("half_stars").alias("half_stars"))


def summarise(steps: DataFrame, genres: DataFrame) -> DataFrame:
    """The summary from each movie's steps: ``genre, month, n_movies, n_ratings, mean_rating``."""
    movie = Window.partitionBy("movie_id").orderBy("month")
    ratings, half_stars = (F.sum(c).over(movie) for c in ("ratings", "half_stars"))
    # Means are summed as decimals: their differences then cancel out, in any order.
    means = add_steps(steps).select("movie_id", "month", "ratings", (half_stars / (ratings * 2)).cast("decimal(38,18)").alias("_mean"))
    before = F.lag("_mean").over(movie)
    changes = means.select("movie_id", "month", "ratings", before.isNull().cast("bigint").alias("movies"),
                           (F.col("_mean") - F.coalesce(before, F.lit(0))).cast("decimal(38,18)").alias("_mean"))
    by_month = (changes.join(labelled(genres), "movie_id").groupBy("genre", "month")
                .agg(*[F.sum(c).alias(c) for c in ("movies", "ratings", "_mean")]))
    so_far = Window.partitionBy("genre").orderBy("month")
    movies, ratings, mean = (F.sum(c).over(so_far) for c in ("movies", "ratings", "_mean"))
    return by_month.select("genre", "month", movies.alias("n_movies"), ratings.alias("n_ratings"),
                           (mean.cast("double") / movies).alias("mean_rating"))


def update_genre_months(arrived: DataFrame, genres: DataFrame, root: str) -> int:
    """Bring the summary stored under ``root`` up to date with newly ``arrived`` ratings; returns the number of
    the new release. One update at a time may run on a ``root``.

    A release adds the arrived ratings that can be in force and the steps they change, and holds the whole summary.
    Ratings that have been seen before change nothing, so an update that stopped can simply be run again.
    """
    spark = arrived.sparkSession
    last = materialize(last_of_month(arrived), "arrived_ratings")
    steps = movie_steps(last)
    stored = read_all_releases(spark, root, "last_ratings")
    if stored is not None:
        touched = stored.join(last.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_semi")
        old = materialize(touched.groupBy(*_PAIR_MONTH).agg(F.max("last").alias("last")), "touched_ratings")
        new = old.unionByName(last).groupBy(*_PAIR_MONTH).agg(F.max("last").alias("last"))
        steps = movie_steps(new).unionByName(movie_steps(old, sign=-1))
    steps = materialize(add_steps(steps), "movie_steps")
    known = read_all_releases(spark, root, "movie_steps")
    summary = summarise(steps if known is None else known.unionByName(steps), genres)
    return publish_tables(spark, {"last_ratings": last, "movie_steps": steps, "summary": summary}, root)


def follow_ratings(stream: DataFrame, genres: DataFrame, root: str, checkpoint: str) -> None:
    """Update the summary under ``root`` with every batch of rating files that has landed since the last call."""
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, _: update_genre_months(batch, genres, root) and None), checkpoint)


def genre_summary_changes_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The summary under ``root``, by default a new folder in the checkpoint folder, after all landed ratings."""
    root = root or scratch_path(spark, "genre_months")
    follow_ratings(stream_landed_table(spark, data_dir, "ratings"), load(spark, data_dir, "movie_genres"), root, f"{root}/_checkpoint")
    try:
        return read_release(spark, root)["summary"]
    except FileNotFoundError:  # nothing has landed yet
        return spark.createDataFrame([], SUMMARY_SCHEMA)


GENRE_SUMMARY_CHANGES_SQL = """
WITH v AS (SELECT *, strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month FROM ratings
           WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
             AND rated_at >= 0 AND rated_at < 10000000000),
f AS (SELECT m.month, v.user_id, v.movie_id, arg_max(v.rating, v.rated_at * 20 + CAST(v.rating * 2 AS BIGINT)) AS rating
      FROM (SELECT DISTINCT month FROM v) m JOIN v ON v.month <= m.month GROUP BY ALL),
s AS (SELECT month, movie_id, count(*) AS n, avg(rating) AS mean FROM f GROUP BY ALL)
SELECT genre, month, count(*) AS n_movies, CAST(sum(n) AS BIGINT) AS n_ratings, avg(mean) AS mean_rating
FROM s JOIN movie_genres USING (movie_id)
WHERE (genre, month) IN (SELECT (genre, month) FROM v JOIN movie_genres USING (movie_id) WHERE genre IS NOT NULL)
GROUP BY ALL
"""
