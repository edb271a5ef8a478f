"""Return on cost: per movie, the best movie of each release year, and per genre
and decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.dates import decade, release_year, year_prefilter
from reelstat.functions.money import has_finances, profit_pct
from reelstat.plans.common import (DUCK_PROFIT, duck_release_year, labelled, load)


def qualifying_profits(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """Movies with a release year >= ``min_year`` and known finances, with their return."""
    return (movies
            .filter(year_prefilter("release_date", min_year) & has_finances())
            .select("movie_id", "title", release_year("release_date").alias("year"),
                    profit_pct().alias("profit_pct"))
            .filter(F.col("year") >= min_year))


def top_profit_per_year(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """Each year's most profitable movie or movies (ties kept), ordered by year, title.

    The per-year maxima have at most one row per four-digit year, a proven bound,
    so they are broadcast back to the qualifying rows instead of shuffling them.
    """
    q = qualifying_profits(movies, min_year)
    best = q.groupBy("year").agg(F.max("profit_pct").alias("_best"))
    return (q.join(F.broadcast(best), "year")
            .filter(F.col("profit_pct") == F.col("_best"))
            .select(F.col("year").cast("int").alias("year"), "title", "profit_pct")
            .orderBy("year", "title"))


def top_profit_per_year_single(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """Exactly one movie per year: highest return, then lower movie_id, then title."""
    q = qualifying_profits(movies, min_year)
    # Larger wins: higher profit, then lower id (negated), then the smaller title,
    # which a second aggregate cannot negate, so it is ranked with min over ties.
    best = q.groupBy("year").agg(F.min(F.struct(
        (-F.col("profit_pct")).alias("p"), F.col("movie_id").alias("movie_id"),
        F.col("title").alias("title"))).alias("_b"))
    return (best.select(F.col("year").cast("int").alias("year"),
                        F.col("_b.movie_id").alias("movie_id"), F.col("_b.title").alias("title"),
                        (-F.col("_b.p")).alias("profit_pct"))
            .orderBy("year"))


def movie_profit_pct(movies: DataFrame) -> DataFrame:
    """Return on cost per catalogue row, NULL where cost or income is unknown."""
    return movies.select("movie_id", "cost", "income", profit_pct().alias("profit_pct"))


def genre_profitability_by_decade(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Pooled return on cost per genre and release decade over movies with known finances."""
    known = (movies.filter(has_finances())
             .select("movie_id", "cost", "income", release_year("release_date").alias("year"))
             .filter(F.col("year").isNotNull()))
    return (known.join(labelled(genres), "movie_id")
            .groupBy("genre", decade("year").cast("int").alias("decade"))
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("cost").alias("total_cost"),
                 F.sum("income").alias("total_income"))
            .withColumn("roi_pct", F.lit(100.0) * (F.col("total_income") - F.col("total_cost"))
                        / F.col("total_cost").cast("double")))


def top_profit_per_year_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return top_profit_per_year(load(spark, data_dir, "movies", fmt=fmt))


def top_profit_per_year_single_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return top_profit_per_year_single(load(spark, data_dir, "movies", fmt=fmt))


def movie_profit_pct_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_profit_pct(load(spark, data_dir, "movies", fmt=fmt))


def genre_profitability_by_decade_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_profitability_by_decade(*load(spark, data_dir, "movies", "movie_genres", fmt=fmt))


_QUALIFYING = f"""
  SELECT movie_id, title, {duck_release_year('release_date')} AS year, {DUCK_PROFIT} AS profit_pct
  FROM movies"""

TOP_PROFIT_PER_YEAR_SQL = f"""
WITH q AS (SELECT * FROM ({_QUALIFYING}) WHERE year >= 2000 AND profit_pct IS NOT NULL)
SELECT year, title, profit_pct FROM q
WHERE profit_pct = (SELECT max(profit_pct) FROM q AS q2 WHERE q2.year = q.year)
ORDER BY year, title
"""

TOP_PROFIT_PER_YEAR_SINGLE_SQL = f"""
WITH q AS (SELECT * FROM ({_QUALIFYING}) WHERE year >= 2000 AND profit_pct IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY profit_pct DESC, movie_id, title) AS rn FROM q)
SELECT year, movie_id, title, profit_pct FROM r WHERE rn = 1 ORDER BY year
"""

MOVIE_PROFIT_PCT_SQL = f"SELECT movie_id, cost, income, {DUCK_PROFIT} AS profit_pct FROM movies"

GENRE_PROFITABILITY_BY_DECADE_SQL = f"""
WITH m AS (
  SELECT movie_id, cost, income, {duck_release_year('release_date')} AS year FROM movies
  WHERE cost IS NOT NULL AND income IS NOT NULL AND cost <> 0 AND income <> 0)
SELECT g.genre, CAST(m.year - m.year % 10 AS INTEGER) AS decade, count(*) AS n_movies,
       CAST(sum(m.cost) AS BIGINT) AS total_cost, CAST(sum(m.income) AS BIGINT) AS total_income,
       100 * CAST(sum(m.income) - sum(m.cost) AS DOUBLE) / CAST(sum(m.cost) AS DOUBLE) AS roi_pct
FROM m JOIN movie_genres g ON g.movie_id = m.movie_id
WHERE m.year IS NOT NULL AND g.genre IS NOT NULL
GROUP BY 1, 2
"""
