"""Catalogue text and release periods: word lists, vocabulary, summary length
per five-year period (in the DataFrame API and in SQL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.dates import period_label, release_year, year_prefilter
from reelstat.functions.sql import register_sql_functions, register_views
from reelstat.functions.text import clean_words, word_count
from reelstat.plans.common import duck_period, duck_release_year, duck_word_count, load


def movie_release_periods(movies: DataFrame) -> DataFrame:
    year = release_year("release_date")
    return movies.select("movie_id", year.alias("release_year"), period_label(year).alias("period"))


def summary_word_counts(movies: DataFrame) -> DataFrame:
    words = clean_words("summary")
    return movies.select("movie_id", words.alias("words"), F.size(words).alias("_n")).select(
        "movie_id", "words", F.when(F.col("words").isNotNull(), F.col("_n")).cast("int").alias("n_words"))


def summary_vocabulary_counts(movies: DataFrame) -> DataFrame:
    """Case-insensitive word frequencies over all summaries.

    Occurrences are summed per (word, movie) first, so the distinct-movie count is
    a count of rows in the second aggregate.
    """
    words = (movies.filter(F.col("summary").isNotNull())
             .select("movie_id", F.explode(clean_words("summary")).alias("word"))
             .select("movie_id", F.lower("word").alias("word")))
    per_movie = words.groupBy("word", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_movie.groupBy("word").agg(
        F.sum("_n").alias("n_occurrences"),
        F.count("movie_id").alias("n_movies"))


def summary_length_by_period(movies: DataFrame, genres: DataFrame, genre: str = "Drama",
                             min_year: int = 2000) -> DataFrame:
    """Mean summary length in words per five-year period for one genre's movies.

    Each (movies row, matching genre row) pair counts. The year pre-filter and the
    genre equality reach the Parquet scans.
    """
    kept = (movies
            .filter(F.col("summary").isNotNull() & (F.col("summary") != "")
                    & year_prefilter("release_date", min_year))
            .select("movie_id", release_year("release_date").alias("year"),
                    word_count("summary").alias("n_words"))
            .filter(F.col("year") >= min_year))
    in_genre = genres.filter(F.col("genre") == genre).select("movie_id")
    return (kept.join(in_genre, "movie_id")
            .groupBy(period_label("year").alias("period"))
            .agg(F.avg("n_words").alias("avg_words"))
            .orderBy("period"))


# The same answer as SQL over named views; word_count, release_year and
# period_label are the SQL functions registered by register_sql_functions.
SUMMARY_LENGTH_BY_PERIOD_SPARK_SQL = """
SELECT period_label(release_year(m.release_date)) AS period, avg(word_count(m.summary)) AS avg_words
FROM movies m JOIN movie_genres g ON g.movie_id = m.movie_id
WHERE g.genre = 'Drama' AND m.summary IS NOT NULL AND m.summary <> ''
  AND release_year(m.release_date) >= 2000
GROUP BY 1
ORDER BY 1
"""


def summary_length_by_period_sql(spark: SparkSession, movies: DataFrame, genres: DataFrame) -> DataFrame:
    register_views(spark, {"movies": movies, "movie_genres": genres})
    register_sql_functions(spark)
    return spark.sql(SUMMARY_LENGTH_BY_PERIOD_SPARK_SQL)


def movie_release_periods_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_release_periods(load(spark, data_dir, "movies", fmt=fmt))


def summary_word_counts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return summary_word_counts(load(spark, data_dir, "movies", fmt=fmt))


def summary_vocabulary_counts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return summary_vocabulary_counts(load(spark, data_dir, "movies", fmt=fmt))


def summary_length_by_period_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return summary_length_by_period(*load(spark, data_dir, "movies", "movie_genres", fmt=fmt))


def summary_length_by_period_sql_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return summary_length_by_period_sql(spark, *load(spark, data_dir, "movies", "movie_genres", fmt=fmt))


MOVIE_RELEASE_PERIODS_SQL = f"""
SELECT movie_id, {duck_release_year('release_date')} AS release_year,
       {duck_period(duck_release_year('release_date'))} AS period
FROM movies
"""

SUMMARY_WORD_COUNTS_SQL = """
SELECT movie_id, w AS words, CAST(len(w) AS INTEGER) AS n_words
FROM (SELECT movie_id,
             list_filter(string_split(regexp_replace(summary, '[^A-Za-z ]', '', 'g'), ' '), lambda x: x <> '') AS w
      FROM movies)
"""

SUMMARY_VOCABULARY_COUNTS_SQL = """
WITH w AS (
  SELECT movie_id, lower(unnest(list_filter(string_split(regexp_replace(summary, '[^A-Za-z ]', '', 'g'), ' '),
                                              lambda x: x <> ''))) AS word
  FROM movies WHERE summary IS NOT NULL)
SELECT word, count(*) AS n_occurrences, count(DISTINCT movie_id) AS n_movies FROM w GROUP BY word
"""

SUMMARY_LENGTH_BY_PERIOD_SQL = f"""
WITH k AS (
  SELECT m.movie_id, {duck_release_year('m.release_date')} AS year, {duck_word_count('m.summary')} AS n_words
  FROM movies m JOIN movie_genres g ON g.movie_id = m.movie_id
  WHERE g.genre = 'Drama' AND m.summary IS NOT NULL AND m.summary <> '')
SELECT {duck_period('year')} AS period, avg(n_words) AS avg_words
FROM k WHERE year >= 2000 GROUP BY 1 ORDER BY 1
"""
