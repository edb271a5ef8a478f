"""Per-user rating behaviour: means, shares above a threshold, spreads,
favourite and least favourite movies, genre affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.aggregates import conditional_share
from reelstat.operators.joins import salted_join
from reelstat.operators.ranking import best_row, top_rows_with_ties
from reelstat.plans.common import labelled, load, rated


def user_means(ratings: DataFrame) -> DataFrame:
    """Mean of each user's non-NULL ratings (NULL if the user has none)."""
    return (ratings.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.avg("rating").alias("mean_rating")))


def high_rater_share(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Percentage of distinct users whose mean rating is strictly above ``threshold``.

    One row; NULL on empty input. Users with only NULL ratings count in the
    denominator.
    """
    return user_means(ratings).agg(conditional_share(F.col("mean_rating") > threshold).alias("percentage"))


def high_rater_users(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Users whose mean rating is strictly above ``threshold``, with the mean."""
    return user_means(ratings).filter(F.col("mean_rating") > threshold)


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


def rating_zscores_per_user(ratings: DataFrame) -> DataFrame:
    """Each rating relative to its user's mean and population standard deviation.

    The per-user statistics are an aggregate joined back to the rows, so a very
    active user's rows stay spread over all tasks.
    """
    r = ratings.filter(F.col("rating").isNotNull())
    stats = r.groupBy("user_id").agg(F.avg("rating").alias("_mean"),
                                     F.stddev_pop("rating").alias("_std"))
    z = F.when(F.col("_std") == 0, F.lit(0.0)).otherwise(
        (F.col("rating") - F.col("_mean")) / F.col("_std"))
    return (r.join(stats, "user_id")
            .select("user_id", "movie_id", "rated_at", "rating", z.alias("z")))


def _rating_movie_candidates(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return salted_join(rated(ratings).select("user_id", "movie_id", "rating"),
                       movies.select("movie_id", "title", "popularity"), "movie_id")


def user_best_worst_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, best and worst rated movie; ties go to higher popularity (NULL
    lowest), then lower movie_id."""
    c = _rating_movie_candidates(ratings, movies)
    tie_break = [F.col("popularity"), -F.col("movie_id"), F.col("title")]
    payload = ["movie_id", "title", "rating"]
    agg = c.groupBy("user_id").agg(best_row([F.col("rating"), *tie_break], payload, "_b"),
                                   best_row([-F.col("rating"), *tie_break], payload, "_w"))
    return agg.select("user_id",
                      F.col("_b.movie_id").alias("best_movie_id"), F.col("_b.title").alias("best_title"),
                      F.col("_b.rating").alias("best_rating"),
                      F.col("_w.movie_id").alias("worst_movie_id"), F.col("_w.title").alias("worst_title"),
                      F.col("_w.rating").alias("worst_rating"))


def user_favorite_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's top-rated rows, narrowed to the most popular of them (ties kept).

    The top rating is found over all the user's rows before movies is consulted;
    NULL popularity never wins.
    """
    r = rated(ratings).select("user_id", "movie_id", "rating")
    top = top_rows_with_ties(r, "user_id", "rating")
    cand = top.join(movies.select("movie_id", "title", "popularity"), "movie_id")
    return top_rows_with_ties(cand, "user_id", "popularity").select("user_id", "title", "rating")


def user_genre_affinity(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (user, genre): rating pairs, share of the user's pairs, mean rating.

    Most users rate a movie once, so the ratings meet the genres as they are and are
    then summed up on every task. The share is a window over one user's genres, which
    is bounded by the number of genres.
    """
    g = (salted_join(rated(ratings).select("user_id", "movie_id", "rating"), labelled(genres), "movie_id")
         .groupBy("user_id", "genre")
         .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum")))
    total = F.sum("n_ratings").over(Window.partitionBy("user_id"))
    return g.select("user_id", "genre", "n_ratings",
                    (F.col("n_ratings") / total).alias("share"),
                    (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"))


def high_rater_share_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return high_rater_share(load(spark, data_dir, "ratings", fmt=fmt))


def high_rater_users_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return high_rater_users(load(spark, data_dir, "ratings", fmt=fmt))


def user_rating_stats_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return user_rating_stats(load(spark, data_dir, "ratings", fmt=fmt))


def rating_zscores_per_user_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return rating_zscores_per_user(load(spark, data_dir, "ratings", fmt=fmt))


def user_best_worst_movies_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return user_best_worst_movies(*load(spark, data_dir, "ratings", "movies", fmt=fmt))


def user_favorite_movies_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return user_favorite_movies(*load(spark, data_dir, "ratings", "movies", fmt=fmt))


def user_genre_affinity_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return user_genre_affinity(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


HIGH_RATER_SHARE_SQL = """
WITH u AS (SELECT user_id, avg(rating) AS m FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * CAST(count(*) FILTER (WHERE m > 3.0) AS DOUBLE) / CAST(count(*) AS DOUBLE) END
       AS percentage
FROM u
"""

HIGH_RATER_USERS_SQL = """
SELECT user_id, avg(rating) AS mean_rating FROM ratings GROUP BY user_id HAVING avg(rating) > 3.0
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY user_id
"""

RATING_ZSCORES_PER_USER_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT user_id, avg(rating) AS mu, stddev_pop(rating) AS sd FROM r GROUP BY user_id)
SELECT r.user_id, r.movie_id, r.rated_at, r.rating,
       CASE WHEN s.sd = 0 THEN 0.0 ELSE (r.rating - s.mu) / s.sd END AS z
FROM r JOIN s USING (user_id)
"""

USER_BEST_WORST_MOVIES_SQL = """
WITH c AS (
  SELECT r.user_id, r.movie_id, r.rating, m.title, m.popularity
  FROM ratings r JOIN movies m ON m.movie_id = r.movie_id WHERE r.rating IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, popularity DESC NULLS LAST, movie_id, title DESC) AS rn FROM c),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating ASC, popularity DESC NULLS LAST, movie_id, title DESC) AS rn FROM c)
SELECT b.user_id, b.movie_id AS best_movie_id, b.title AS best_title, b.rating AS best_rating,
       w.movie_id AS worst_movie_id, w.title AS worst_title, w.rating AS worst_rating
FROM b JOIN w ON b.user_id = w.user_id AND w.rn = 1 WHERE b.rn = 1
"""

USER_FAVORITE_MOVIES_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL),
t AS (SELECT * FROM r WHERE rating = (SELECT max(rating) FROM r r2 WHERE r2.user_id = r.user_id)),
c AS (SELECT t.user_id, m.title, t.rating, m.popularity FROM t JOIN movies m ON m.movie_id = t.movie_id)
SELECT user_id, title, rating FROM c
WHERE popularity = (SELECT max(popularity) FROM c c2 WHERE c2.user_id = c.user_id)
"""

USER_GENRE_AFFINITY_SQL = """
WITH p AS (
  SELECT r.user_id, g.genre, r.rating FROM ratings r JOIN movie_genres g ON g.movie_id = r.movie_id
  WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL),
a AS (SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating FROM p GROUP BY 1, 2)
SELECT user_id, genre, n_ratings,
       CAST(n_ratings AS DOUBLE) / CAST(sum(n_ratings) OVER (PARTITION BY user_id) AS DOUBLE) AS share,
       mean_rating
FROM a
"""
