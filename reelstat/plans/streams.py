"""Entry points that run the streaming jobs over a folder of landed tables and
return their final tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.plans.common import load
from reelstat.session import scratch_path
from reelstat.streaming import catalog as catalog_stream
from reelstat.streaming import ratings as rating_stream
from reelstat.streaming.sources import stream_landed_table


def _read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a job's output folder; a stream that received no rows wrote no files."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ratings_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "ratings_stream_ingest")
    stream = stream_landed_table(spark, data_dir, "ratings")
    rating_stream.ingest_ratings(stream, f"{out}/clean", f"{out}/quarantine", f"{out}/_checkpoint")
    return _read_output(spark, f"{out}/clean", schemas.RATINGS)


def ratings_stream_genre_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "ratings_stream_genre_counts")
    stream = stream_landed_table(spark, data_dir, "ratings")
    rating_stream.publish_genre_counts(stream, load(spark, data_dir, "movie_genres"), f"{out}/totals",
                                       f"{out}/_checkpoint")
    totals = _read_output(spark, f"{out}/totals", "genre string, n_ratings bigint, rating_sum double")
    return rating_stream.genre_means(totals)


def ratings_stream_hourly_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "ratings_stream_hourly_windows")
    stream = stream_landed_table(spark, data_dir, "ratings")
    rating_stream.publish_hourly_windows(stream, f"{out}/updates", f"{out}/_checkpoint")
    log = _read_output(spark, f"{out}/updates",
                       "window_start timestamp, n_ratings bigint, rating_sum double, batch_id long")
    return rating_stream.latest_window_values(log)


def ratings_stream_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "ratings_stream_dedup")
    stream = stream_landed_table(spark, data_dir, "ratings")
    rating_stream.dedup_ratings(stream, f"{out}/distinct", f"{out}/_checkpoint")
    return _read_output(spark, f"{out}/distinct", schemas.RATINGS).select(*schemas.RATING_COLUMNS)


def ratings_stream_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "ratings_stream_sessions")
    rating_stream.publish_visits(stream_landed_table(spark, data_dir, "ratings"), f"{out}/visits", f"{out}/_checkpoint")
    return _read_output(spark, f"{out}/visits", rating_stream.VISIT_FIELDS)


def movie_csv_stream_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "movie_csv_stream_load")
    lines = stream_landed_table(spark, data_dir, "movie_csv_lines")
    catalog_stream.load_landed_movie_lines(lines, f"{out}/movies", f"{out}/quarantine", f"{out}/_checkpoint")
    return _read_output(spark, f"{out}/movies", T.StructType(
        [T.StructField("line_id", T.LongType())] + schemas.MOVIES.fields))


_VALID = """movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND rated_at IS NOT NULL AND rated_at >= 0 AND rated_at < 10000000000"""

RATINGS_STREAM_INGEST_SQL = f"SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID}"

RATINGS_STREAM_GENRE_COUNTS_SQL = f"""
SELECT g.genre, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN movie_genres g ON g.movie_id = r.movie_id
WHERE g.genre IS NOT NULL AND {_VALID.replace('movie_id', 'r.movie_id')}
GROUP BY g.genre
"""

RATINGS_STREAM_HOURLY_WINDOWS_SQL = f"""
SELECT make_timestamp((rated_at - rated_at % 3600) * 1000000) AS window_start, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM ratings WHERE {_VALID} GROUP BY 1
"""

RATINGS_STREAM_DEDUP_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings"

RATINGS_STREAM_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID}),
s AS (SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800, true) AS starts FROM e),
n AS (SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit FROM s)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM n GROUP BY user_id, visit
"""
