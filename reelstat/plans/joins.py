"""Joining the genre table to the rating log with a chosen strategy, the
100-row genre extract, and the positional join of two delimited text inputs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import equi_join
from reelstat.plans.common import load
from reelstat.sources.sinks import write_json_lines, write_result
from reelstat.sources.text import read_delimited

PAIR_COLUMNS = ["movie_id", "genre", "user_id", "rating", "rated_at"]
AUTO_BROADCAST_MODES = ("enabled", "disabled")


def genres_ratings_join(genres: DataFrame, ratings: DataFrame, strategy: str = "auto") -> DataFrame:
    """Every (genre row, rating row) pair with equal non-NULL movie_id.

    ``broadcast`` sends the genre table whole to every task after a row-count
    check and leaves the rating log where it is; ``salted`` shuffles both sides
    by movie id with the heavily rated movies spread over salt buckets, so no
    task receives all pairs of one movie; ``merge`` and ``shuffle_hash`` shuffle
    both sides plainly.
    """
    r = ratings.filter(F.col("movie_id").isNotNull())
    g = genres.filter(F.col("movie_id").isNotNull())
    return equi_join(r, g, "movie_id", strategy=strategy).select(*PAIR_COLUMNS)


def genre_sample_extract(genres: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` genre rows by movie_id, then genre with NULL first."""
    return genres.orderBy(F.col("movie_id").asc(), F.col("genre").asc_nulls_first()).limit(n).select("movie_id", "genre")


def save_genre_sample(genres: DataFrame, path: str, n: int = 100) -> str:
    """Write the extract as headerless CSV to a new folder (one file)."""
    return write_result(genre_sample_extract(genres, n).coalesce(1), path, "csv")


def genre_sample_ratings_join(genres: DataFrame, ratings: DataFrame, auto_broadcast: str = "enabled",
                              n: int = 100) -> DataFrame:
    """The extract joined to every rating of its movies.

    ``enabled`` leaves the strategy to the optimizer, which broadcasts the
    100-row extract; ``disabled`` pins a sort-merge join for this join alone,
    as turning automatic broadcasting off would, without touching the session.
    """
    if auto_broadcast not in AUTO_BROADCAST_MODES:
        raise ValueError(f"auto_broadcast must be one of {AUTO_BROADCAST_MODES}")
    extract = genre_sample_extract(genres, n)
    if auto_broadcast == "disabled":
        extract = extract.hint("merge")
    r = ratings.filter(F.col("movie_id").isNotNull())
    return r.join(extract, "movie_id").select(*PAIR_COLUMNS)


def timed_run(df: DataFrame) -> float:
    """Run ``df`` to completion without collecting it; return wall seconds."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def positional_text_join(spark: SparkSession, left_path: str, left_key: int, right_path: str,
                         right_key: int, strategy: str = "auto") -> DataFrame:
    """Join two comma-separated text inputs on fields given by position.

    Every comma splits; keys compare as text and an empty key never matches.
    ``left`` and ``right`` hold each side's other fields in order.
    """
    def keyed(path, pos, side):
        fields = F.col("fields")
        return (read_delimited(spark, path, ",")
                .select(F.get(fields, pos).alias("key"),
                        F.filter(fields, lambda x, i: i != pos).alias(side))
                .filter(F.col("key").isNotNull() & (F.col("key") != "")))
    joined = equi_join(keyed(right_path, right_key, "right"), keyed(left_path, left_key, "left"),
                       "key", strategy=strategy)
    return joined.select("key", "left", "right")


def save_positional_join(df: DataFrame, path: str) -> str:
    """Write one JSON line per joined row to a new folder."""
    return write_json_lines(df, path)


def genres_ratings_broadcast_join_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genres_ratings_join(*load(spark, data_dir, "movie_genres", "ratings", fmt=fmt), strategy="broadcast")


def genres_ratings_shuffle_join_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genres_ratings_join(*load(spark, data_dir, "movie_genres", "ratings", fmt=fmt), strategy="salted")


def genre_sample_extract_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_sample_extract(load(spark, data_dir, "movie_genres", fmt=fmt))


def genre_sample_ratings_join_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_sample_ratings_join(*load(spark, data_dir, "movie_genres", "ratings", fmt=fmt))


GENRES_RATINGS_JOIN_SQL = """
SELECT g.movie_id, g.genre, r.user_id, r.rating, r.rated_at
FROM movie_genres g JOIN ratings r ON r.movie_id = g.movie_id
"""

GENRE_SAMPLE_EXTRACT_SQL = """
SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre NULLS FIRST LIMIT 100
"""

GENRE_SAMPLE_RATINGS_JOIN_SQL = f"""
SELECT e.movie_id, e.genre, r.user_id, r.rating, r.rated_at
FROM ({GENRE_SAMPLE_EXTRACT_SQL}) e JOIN ratings r ON r.movie_id = e.movie_id
"""
