"""Shared inputs of the jobs: table loading and the standard rating/genre pairs.

The ``duck_*`` helpers build fragments of the DuckDB restatements that each job keeps
beside its code; those queries restate the job's result in DuckDB SQL over the
same tables and serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, *names: str, fmt: str = "parquet"):
    """Load the named tables; returns one DataFrame or a tuple in argument order."""
    frames = tuple(read_table(spark, data_dir, n, fmt) for n in names)
    return frames[0] if len(frames) == 1 else frames


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a movie and a rating."""
    return ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def labelled(genres: DataFrame) -> DataFrame:
    """Genre rows with a label."""
    return genres.filter(F.col("genre").isNotNull() & F.col("movie_id").isNotNull())


def per_movie_rating_totals(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Count and sum of non-NULL ratings per movie (and extra keys).

    Collapsing the rating log to one row per movie before it meets the genre table
    makes the join small and removes the skew of a heavily rated movie.
    """
    return (rated(ratings).groupBy("movie_id", *extra_keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))


def duck_release_day(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(substr({col}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE END)")


def duck_release_year(col: str) -> str:
    return f"CAST(year({duck_release_day(col)}) AS INTEGER)"


def duck_word_count(col: str) -> str:
    return (f"CAST(len(list_filter(string_split({col}, ' '), "
            f"lambda w: regexp_matches(w, '[A-Za-z]'))) AS INTEGER)")


def duck_period(year_sql: str) -> str:
    start = f"({year_sql} - (({year_sql} - 2000) % 5 + 5) % 5)"
    return f"(CAST({start} AS VARCHAR) || '-' || CAST({start} + 4 AS VARCHAR))"


DUCK_PROFIT = ("(CASE WHEN cost IS NOT NULL AND income IS NOT NULL AND cost <> 0 AND income <> 0 "
               "THEN 100 * CAST(income - cost AS DOUBLE) / CAST(cost AS DOUBLE) END)")
