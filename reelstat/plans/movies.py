"""Movie-level rating statistics, leaderboards and the wide fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.ratings import is_star
from reelstat.operators.aggregates import conditional_share
from reelstat.operators.joins import salted_join
from reelstat.operators.ranking import global_top_k, number_rows
from reelstat.plans.common import load, rated


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id: ratings, mean rating and distinct raters.

    The distinct count is planned as a two-level aggregate keyed by (movie, user)
    first, so a heavily rated movie is de-duplicated on every task.
    """
    return (ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                 F.count_distinct("user_id").alias("n_users")))


def movie_rating_median(ratings: DataFrame) -> DataFrame:
    """Exact median rating per movie (mean of the two middle values for even counts).

    Ratings are reduced to a count per (movie, value) with partial aggregation;
    the median then comes from the cumulative counts of one movie's distinct
    values, which are few (a rating scale), so no movie's raw ratings are ever
    gathered in one task.
    """
    per_value = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("movie_id").orderBy("rating")
    cum = (per_value
           .withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy("movie_id")))
           .withColumn("_lo", F.col("_hi") - F.col("_c")))
    # The value at 1-based rank k is the one with _lo < k <= _hi.
    lower_k = F.floor((F.col("_n") + 1) / 2)
    upper_k = F.floor(F.col("_n") / 2) + 1
    return (cum.groupBy("movie_id").agg(
        F.first("_n").alias("n_ratings"),
        F.max(F.when((F.col("_lo") < lower_k) & (lower_k <= F.col("_hi")), F.col("rating"))).alias("_a"),
        F.max(F.when((F.col("_lo") < upper_k) & (upper_k <= F.col("_hi")), F.col("rating"))).alias("_b"))
        .select("movie_id", "n_ratings", ((F.col("_a") + F.col("_b")) / 2).alias("median")))


def movie_rating_leaderboard(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50,
                             k: int = 100) -> DataFrame:
    """The ``k`` best-rated movies with at least ``min_ratings`` ratings, with a title.

    Ratings are counted per value and added up in order of value, so a mean, and with it a rank, does
    not depend on how the log is split.
    """
    values = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    total = F.aggregate("_values", F.lit(0.0), lambda done, value: done + value["rating"] * value["_n"])
    stats = (values.groupBy("movie_id")
             .agg(F.sum("_n").alias("n_ratings"), F.array_sort(F.collect_list(F.struct("rating", "_n"))).alias("_values"))
             .filter(F.col("n_ratings") >= min_ratings)
             .select("movie_id", "n_ratings", (total / F.col("n_ratings")).alias("mean_rating")))
    top = global_top_k(stats, [F.col("mean_rating").desc(), F.col("n_ratings").desc(),
                               F.col("movie_id").asc()], k)
    titles = (movies.join(top.select("movie_id"), "movie_id", "left_semi")
              .groupBy("movie_id").agg(F.min("title").alias("title")))
    return (top.join(titles, "movie_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "mean_rating")
            .orderBy("rank"))


def movie_rating_polarization(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50,
                              k: int = 100) -> DataFrame:
    """The ``k`` most divisive movies: population standard deviation of their valid
    star ratings, among movies with at least ``min_ratings`` of them; ties to
    more ratings, then lower movie_id. Also the share of 1-star-or-less and
    5-star ratings, and the title (smallest by code point, NULL if none)."""
    # Star ratings are half steps, so twice the rating is an integer and the
    # moments are exact integer sums: equal spreads compare equal, whatever the
    # order in which the rows were added up.
    half_steps = (F.col("rating") * 2).cast("bigint")
    stars = ratings.filter(F.col("movie_id").isNotNull() & is_star("rating")).withColumn("_x", half_steps)
    wide = "decimal(38,0)"
    n = F.col("n_ratings")
    variance_num = n.cast(wide) * F.col("_s2").cast(wide) - F.col("_s1").cast(wide) * F.col("_s1").cast(wide)
    stats = (stars.groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("_x").alias("_s1"),
                  F.sum(F.col("_x") * F.col("_x")).alias("_s2"),
                  conditional_share(F.col("rating") <= 1.0).alias("low_pct"),
                  conditional_share(F.col("rating") == 5.0).alias("high_pct"))
             .filter(n >= min_ratings)
             .select("movie_id", "n_ratings",
                     (F.col("_s1").cast("double") / (F.lit(2.0) * n)).alias("mean_rating"),
                     (F.sqrt(variance_num.cast("double")) / (F.lit(2.0) * n)).alias("spread"),
                     "low_pct", "high_pct"))
    top = global_top_k(stats, [F.col("spread").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()], k)
    titles = (movies.join(top.select("movie_id"), "movie_id", "left_semi")
              .groupBy("movie_id").agg(F.min("title").alias("title")))
    return (top.join(titles, "movie_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "mean_rating",
                    "spread", "low_pct", "high_pct")
            .orderBy("rank"))


def normalised_leaderboard(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Movies ranked by how far their raters rate them above their own average.

    Each rating becomes a z-score by its user's mean and population standard deviation (0 if
    all the user's ratings are equal), so harsh and generous raters weigh alike. Movies
    need ``min_ratings`` ratings. Ties on the mean z-score, to nine decimals, go to the movie
    with more ratings, then to the smaller id.
    """
    given = ratings.filter(F.col("rating").isNotNull())
    users = given.groupBy("user_id").agg(F.avg("rating").alias("_mean"), F.stddev_pop("rating").alias("_spread"),
                                         (F.min("rating") == F.max("rating")).alias("_even"))
    z = F.when(F.col("_even"), 0.0).otherwise((F.col("rating") - F.col("_mean")) / F.col("_spread"))
    scores = (given.filter(F.col("movie_id").isNotNull()).join(users, "user_id").groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(z).alias("mean_z")).filter(F.col("n_ratings") >= min_ratings))
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    ranked = number_rows(scores, F.round("mean_z", 9).desc(), F.desc("n_ratings"), "movie_id")
    return (ranked.join(titles, "movie_id", "left")
            .select(F.col("position").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "mean_z")
            .orderBy("rank"))


def normalised_leaderboard_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return normalised_leaderboard(*load(spark, data_dir, "ratings", "movies", fmt=fmt))


def most_popular_movies(movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most popular catalogue rows: popularity desc, movie_id, title."""
    ranked = global_top_k(movies.filter(F.col("popularity").isNotNull()),
                          [F.col("popularity").desc(), F.col("movie_id").asc(), F.col("title").asc()], k)
    return (ranked.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "popularity")
            .orderBy("rank"))


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with its movie's title and popularity (inner join)."""
    return (salted_join(ratings.filter(F.col("movie_id").isNotNull()), movies.select("movie_id", "title", "popularity"), "movie_id")
            .select("user_id", "movie_id", "rating", "rated_at", "title", "popularity"))


def rating_genre_facts(ratings: DataFrame, genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with genre, title and popularity: one row per matching triple.

    The two catalogue tables are joined to each other first (both are per-movie
    and small next to the log), so the rating log takes part in one join only.
    """
    catalogue = (genres.filter(F.col("movie_id").isNotNull())
                 .join(movies.select("movie_id", "title", "popularity"), "movie_id"))
    return (salted_join(ratings.filter(F.col("movie_id").isNotNull()), catalogue, "movie_id")
            .select("user_id", "movie_id", "rating", "rated_at", "genre", "title", "popularity"))


def orphan_ratings_report(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, with row and user counts.

    The log is first cut to the rows of uncatalogued movies (an anti-join with
    the catalogue's ids), so the distinct-user count only shuffles those rows.
    """
    catalogued = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    named = ratings.filter(F.col("movie_id").isNotNull()).select("movie_id", "user_id")
    orphan_rows = salted_join(named, catalogued, "movie_id", "left").filter(F.col("_known").isNull())
    orphans = (orphan_rows.groupBy("movie_id")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")))
    genre_ids = genres.select("movie_id").distinct().withColumn("in_genres", F.lit(True))
    return (orphans.join(genre_ids, "movie_id", "left")
            .select("movie_id", "n_rows", "n_users",
                    F.coalesce(F.col("in_genres"), F.lit(False)).alias("in_genres")))


def movie_rating_stats_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_rating_stats(load(spark, data_dir, "ratings", fmt=fmt))


def movie_rating_median_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_rating_median(load(spark, data_dir, "ratings", fmt=fmt))


def movie_rating_leaderboard_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_rating_leaderboard(*load(spark, data_dir, "ratings", "movies", fmt=fmt))


def movie_rating_polarization_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_rating_polarization(*load(spark, data_dir, "ratings", "movies", fmt=fmt))


def most_popular_movies_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return most_popular_movies(load(spark, data_dir, "movies", fmt=fmt))


def ratings_with_titles_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return ratings_with_titles(*load(spark, data_dir, "ratings", "movies", fmt=fmt))


def rating_genre_facts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return rating_genre_facts(*load(spark, data_dir, "ratings", "movie_genres", "movies", fmt=fmt))


def orphan_ratings_report_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return orphan_ratings_report(*load(spark, data_dir, "ratings", "movies", "movie_genres", fmt=fmt))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MOVIE_RATING_MEDIAN_SQL = """
SELECT movie_id, count(*) AS n_ratings, CAST(median(rating) AS DOUBLE) AS median
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""

MOVIE_RATING_LEADERBOARD_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 50),
r AS (SELECT *, row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, movie_id) AS rk FROM s),
t AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id)
SELECT CAST(rk AS INTEGER) AS rank, r.movie_id, t.title, r.n_ratings, r.mean_rating
FROM r LEFT JOIN t ON t.movie_id = r.movie_id WHERE rk <= 100 ORDER BY rk
"""

MOST_POPULAR_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, movie_id, title) AS INTEGER) AS rank,
       movie_id, title, popularity
FROM movies WHERE popularity IS NOT NULL
ORDER BY popularity DESC, movie_id, title LIMIT 100
"""

RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.popularity
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
"""

RATING_GENRE_FACTS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, g.genre, m.title, m.popularity
FROM ratings r JOIN movie_genres g ON g.movie_id = r.movie_id JOIN movies m ON m.movie_id = r.movie_id
"""

ORPHAN_RATINGS_REPORT_SQL = """
SELECT r.movie_id, count(*) AS n_rows, count(DISTINCT r.user_id) AS n_users,
       r.movie_id IN (SELECT movie_id FROM movie_genres WHERE movie_id IS NOT NULL) AS in_genres
FROM ratings r
WHERE r.movie_id IS NOT NULL AND r.movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY r.movie_id
"""

MOVIE_RATING_POLARIZATION_SQL = """
WITH m AS (
  SELECT movie_id, count(*) AS n, sum(CAST(rating * 2 AS BIGINT)) AS s1,
         sum(CAST(rating * 2 AS BIGINT) * CAST(rating * 2 AS BIGINT)) AS s2,
         100.0 * CAST(count(*) FILTER (WHERE rating <= 1.0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS low_pct,
         100.0 * CAST(count(*) FILTER (WHERE rating = 5.0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS high_pct
  FROM ratings
  WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  GROUP BY movie_id HAVING count(*) >= 50),
s AS (
  SELECT movie_id, n AS n_ratings, CAST(s1 AS DOUBLE) / (2.0 * n) AS mean_rating,
         sqrt(CAST(CAST(n AS HUGEINT) * s2 - CAST(s1 AS HUGEINT) * s1 AS DOUBLE)) / (2.0 * n) AS spread,
         low_pct, high_pct
  FROM m),
r AS (SELECT *, row_number() OVER (ORDER BY spread DESC, n_ratings DESC, movie_id) AS rk FROM s),
t AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id)
SELECT CAST(rk AS INTEGER) AS rank, r.movie_id, t.title, r.n_ratings, r.mean_rating, r.spread, r.low_pct, r.high_pct
FROM r LEFT JOIN t ON t.movie_id = r.movie_id WHERE rk <= 100 ORDER BY rk
"""
