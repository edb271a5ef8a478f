"""Genre-level analyses of the rating log.

Genre labels are compared exactly as stored: ``'drama'`` and ``'Drama'`` are
different genres. Whenever a result only needs per-movie totals, the rating log
is collapsed to one row per movie before it meets ``movie_genres``; the join then
handles one row per movie instead of every rating, and a heavily rated movie
is reduced by partial aggregation on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.calendar import utc_day
from reelstat.functions.ratings import is_valid_event
from reelstat.functions.dates import release_year
from reelstat.operators.aggregates import group_collect, mean_of_means, percentage
from reelstat.operators.joins import salted_join
from reelstat.operators.ranking import best_row, top_k_per_group, top_rows_with_ties
from reelstat.plans.common import labelled, load, per_movie_rating_totals, rated


def genre_rating_summary(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Unweighted mean of per-movie mean ratings and number of rated movies, per genre."""
    return (mean_of_means(rated(ratings), "movie_id", "genre", "rating", labelled(genres),
                          mean_col="mean_rating", count_col="n_movies")
            .orderBy("genre"))


def genre_high_rating_share(ratings: DataFrame, genres: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """Per genre, rating pairs and the percentage of them at ``min_stars`` or more."""
    per_movie = (rated(ratings).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("rating") >= min_stars).alias("_high")))
    return (per_movie.join(labelled(genres), "movie_id")
            .groupBy("genre")
            .agg(F.sum("_n").alias("n_ratings"), F.sum("_high").alias("_high"))
            .select("genre", "n_ratings", percentage(F.col("_high"), F.col("n_ratings")).alias("share_pct")))


def rating_histogram_per_genre(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Number of rating pairs per (genre, rating value), odd values as their own bins."""
    per_value = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.join(labelled(genres), "movie_id")
            .groupBy("genre", "rating").agg(F.sum("_n").alias("n")))


def top_movies_per_genre(ratings: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies of each genre (ties to lower movie_id), ranked 1..k."""
    per_movie = rated(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (per_movie.join(labelled(genres), "movie_id")
              .groupBy("genre", "movie_id").agg(F.sum("_n").alias("n_ratings")))
    ranked = top_k_per_group(counts, "genre", [F.col("n_ratings").desc(), F.col("movie_id").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "n_ratings")


def genre_year_rating_trends(ratings: DataFrame, genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count and mean per genre and movie release year."""
    totals = per_movie_rating_totals(ratings)
    years = (movies.select("movie_id", release_year("release_date").alias("year"))
             .filter(F.col("year").isNotNull()))
    catalogue = labelled(genres).join(years, "movie_id")
    return (totals.join(catalogue, "movie_id")
            .groupBy("genre", "year")
            .agg(F.sum("_n").alias("n_ratings"), F.sum("_sum").alias("_sum"))
            .select("genre", F.col("year").cast("int").alias("year"), "n_ratings",
                    (F.col("_sum") / F.col("n_ratings")).alias("mean_rating")))


def genre_pairs(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Every rating with a rating value paired with every labelled genre row of its movie."""
    return salted_join(rated(ratings).select("user_id", "movie_id", "rating"), labelled(genres), "movie_id")


def genre_top_raters(ratings: DataFrame, genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the users with most rating pairs (ties kept), each with their
    favourite and least favourite movie in the genre.

    Winners are found first from counts per (genre, user); only the winners'
    pairs are then joined to movies. Favourite and worst break rating ties toward
    higher popularity (NULL lowest), then lower movie_id.
    """
    counts = genre_pairs(ratings, genres).groupBy("genre", "user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    winners = top_rows_with_ties(counts, "genre", "n_ratings")
    # Second pass over the log, restricted to the winning users before any join;
    # the winners' counts ride along, so no join back is needed at the end.
    mine = (rated(ratings).select("user_id", "movie_id", "rating")
            .join(winners.select("user_id").distinct(), "user_id", "left_semi"))
    cand = (mine.join(labelled(genres), "movie_id")
            .join(winners, ["genre", "user_id"])
            .join(movies.select("movie_id", "title", "popularity"), "movie_id"))
    tie_break = [F.col("popularity"), -F.col("movie_id"), F.col("title")]
    extremes = cand.groupBy("genre", "user_id", "n_ratings").agg(
        best_row([F.col("rating"), *tie_break], ["title", "rating"], "_f"),
        best_row([-F.col("rating"), *tie_break], ["title", "rating"], "_w"))
    return (extremes
            .select("genre", "user_id", "n_ratings",
                    F.col("_f.title").alias("favorite_title"), F.col("_f.rating").alias("favorite_rating"),
                    F.col("_w.title").alias("worst_title"), F.col("_w.rating").alias("worst_rating"))
            .orderBy("genre", "user_id"))


def user_genre_extremes(ratings: DataFrame, genres: DataFrame, movies: DataFrame,
                        user_id: int = 7, genre: str = "Drama") -> DataFrame:
    """Favourite and least favourite movie of one user in one genre.

    Favourite: highest rating, then higher popularity, then lower movie_id.
    Worst: lowest rating, then lower popularity (NULL lowest), then higher movie_id.
    """
    mine = ratings.filter((F.col("user_id") == user_id) & F.col("rating").isNotNull())
    in_genre = genres.filter(F.col("genre") == genre).select("movie_id")
    cand = (mine.join(in_genre, "movie_id", "left_semi")
            .join(movies.select("movie_id", "title", "popularity"), "movie_id"))
    order = [F.col("rating").alias("s"), F.col("popularity").alias("p"), (-F.col("movie_id")).alias("m")]
    payload = [F.col("title").alias("t")]
    agg = cand.agg(F.max(F.struct(*order, *payload)).alias("_f"),
                   F.min(F.struct(*order, *payload)).alias("_w"),
                   F.count(F.lit(1)).alias("_n"))
    return (agg.filter(F.col("_n") > 0)
            .select(F.lit(genre).alias("genre"), F.lit(user_id).cast("bigint").alias("user_id"),
                    F.col("_f.t").alias("favorite_title"), F.col("_f.s").alias("favorite_rating"),
                    F.col("_w.t").alias("worst_title"), F.col("_w.s").alias("worst_rating")))


def movie_genre_lists(genres: DataFrame) -> DataFrame:
    """Each movie's non-NULL labels as stored, repeats kept, sorted by code point.

    One movie's labels are a handful of rows, so collecting them is bounded.
    """
    lists = group_collect(genres.filter(F.col("movie_id").isNotNull()), "movie_id", "genre", "genres")
    return lists.select("movie_id", "genres", F.size("genres").alias("n_genres"))


def genre_label_audit(genres: DataFrame) -> DataFrame:
    """Labels that differ only in case or surrounding white space, with the
    preferred spelling (most rows, ties to the smallest label by code point)."""
    labels = (labelled(genres).groupBy("genre").agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("normalized", F.lower(F.regexp_replace("genre", r"^\s+|\s+$", ""))))
    groups = labels.groupBy("normalized").agg(
        F.min(F.struct((-F.col("n_rows")).alias("n"), F.col("genre").alias("g"))).alias("_pref"),
        F.count(F.lit(1)).cast("int").alias("variants"))
    return (labels.join(groups, "normalized")
            .select("genre", "normalized", "n_rows", F.col("_pref.g").alias("preferred"), "variants"))


def genre_rating_drift(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and UTC calendar quarter of rating time: rating pairs, mean rating,
    and the change of the mean from the genre's previous quarter with ratings.

    Valid events only. The log is reduced to one row per (movie, quarter) before
    the genre join; the change is a window over one genre's quarters, which are
    bounded by the time span.
    """
    valid = ratings.filter(is_valid_event())
    quarter = F.date_format(F.trunc(utc_day("rated_at"), "quarter"), "yyyy-MM")
    per_movie = (valid.groupBy("movie_id", quarter.alias("quarter"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    per_genre = (per_movie.join(labelled(genres), "movie_id")
                 .groupBy("genre", "quarter").agg(F.sum("_n").alias("n_ratings"), F.sum("_s").alias("_s"))
                 .withColumn("mean_rating", F.col("_s") / F.col("n_ratings")))
    previous = F.lag("mean_rating").over(Window.partitionBy("genre").orderBy("quarter"))
    return per_genre.select("genre", "quarter", "n_ratings", "mean_rating",
                            (F.col("mean_rating") - previous).alias("change"))


def genre_rating_drift_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_rating_drift(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def genre_rating_summary_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_rating_summary(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def genre_high_rating_share_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_high_rating_share(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def rating_histogram_per_genre_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return rating_histogram_per_genre(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def top_movies_per_genre_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return top_movies_per_genre(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def genre_year_rating_trends_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_year_rating_trends(*load(spark, data_dir, "ratings", "movie_genres", "movies", fmt=fmt))


def genre_top_raters_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_top_raters(*load(spark, data_dir, "ratings", "movie_genres", "movies", fmt=fmt))


def user_genre_extremes_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return user_genre_extremes(*load(spark, data_dir, "ratings", "movie_genres", "movies", fmt=fmt))


def movie_genre_lists_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_genre_lists(load(spark, data_dir, "movie_genres", fmt=fmt))


def genre_label_audit_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return genre_label_audit(load(spark, data_dir, "movie_genres", fmt=fmt))


_PAIRS = """
  SELECT r.user_id, r.movie_id, r.rating, g.genre
  FROM ratings r JOIN movie_genres g ON g.movie_id = r.movie_id
  WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL"""

GENRE_RATING_SUMMARY_SQL = """
WITH mm AS (SELECT movie_id, avg(rating) AS m FROM ratings
            WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id)
SELECT g.genre, avg(mm.m) AS mean_rating, count(*) AS n_movies
FROM mm JOIN movie_genres g ON g.movie_id = mm.movie_id
WHERE g.genre IS NOT NULL
GROUP BY g.genre ORDER BY g.genre
"""

GENRE_HIGH_RATING_SHARE_SQL = f"""
SELECT genre, count(*) AS n_ratings,
       100.0 * CAST(count(*) FILTER (WHERE rating >= 4.0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share_pct
FROM ({_PAIRS}) GROUP BY genre
"""

RATING_HISTOGRAM_PER_GENRE_SQL = f"SELECT genre, rating, count(*) AS n FROM ({_PAIRS}) GROUP BY 1, 2"

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH c AS (SELECT genre, movie_id, count(*) AS n_ratings FROM ({_PAIRS}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS rk FROM c)
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, n_ratings FROM r WHERE rk <= 10
"""

GENRE_YEAR_RATING_TRENDS_SQL = """
SELECT g.genre, CAST(year(CASE WHEN regexp_full_match(substr(m.release_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(substr(m.release_date, 1, 10), '%Y-%m-%d')::DATE END) AS INTEGER) AS year,
       count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN movie_genres g ON g.movie_id = r.movie_id JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL
GROUP BY 1, 2 HAVING year IS NOT NULL
"""

GENRE_TOP_RATERS_SQL = f"""
WITH p AS ({_PAIRS}),
c AS (SELECT genre, user_id, count(*) AS n_ratings FROM p GROUP BY 1, 2),
w AS (SELECT * FROM c WHERE n_ratings = (SELECT max(n_ratings) FROM c c2 WHERE c2.genre = c.genre)),
x AS (SELECT p.genre, p.user_id, p.rating, m.title, m.popularity, p.movie_id
      FROM p JOIN w ON w.genre = p.genre AND w.user_id = p.user_id JOIN movies m ON m.movie_id = p.movie_id),
f AS (SELECT *, row_number() OVER (PARTITION BY genre, user_id
                 ORDER BY rating DESC, popularity DESC NULLS LAST, movie_id, title DESC) AS rn FROM x),
l AS (SELECT *, row_number() OVER (PARTITION BY genre, user_id
                 ORDER BY rating ASC, popularity DESC NULLS LAST, movie_id, title DESC) AS rn FROM x)
SELECT w.genre, w.user_id, w.n_ratings, f.title AS favorite_title, f.rating AS favorite_rating,
       l.title AS worst_title, l.rating AS worst_rating
FROM w JOIN f ON f.genre = w.genre AND f.user_id = w.user_id AND f.rn = 1
       JOIN l ON l.genre = w.genre AND l.user_id = w.user_id AND l.rn = 1
ORDER BY w.genre, w.user_id
"""

USER_GENRE_EXTREMES_SQL = """
WITH x AS (
  SELECT r.rating, m.title, m.popularity, r.movie_id FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
  WHERE r.user_id = 7 AND r.rating IS NOT NULL
    AND r.movie_id IN (SELECT movie_id FROM movie_genres WHERE genre = 'Drama')),
f AS (SELECT * FROM x ORDER BY rating DESC, popularity DESC NULLS LAST, movie_id, title DESC LIMIT 1),
l AS (SELECT * FROM x ORDER BY rating ASC, popularity ASC NULLS FIRST, movie_id DESC, title ASC LIMIT 1)
SELECT 'Drama' AS genre, CAST(7 AS BIGINT) AS user_id, f.title AS favorite_title, f.rating AS favorite_rating,
       l.title AS worst_title, l.rating AS worst_rating
FROM f, l
"""

MOVIE_GENRE_LISTS_SQL = """
SELECT movie_id, list_sort(coalesce(list(genre) FILTER (WHERE genre IS NOT NULL), [])) AS genres,
       CAST(count(genre) AS INTEGER) AS n_genres
FROM movie_genres WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

GENRE_LABEL_AUDIT_SQL = """
WITH l AS (SELECT genre, lower(regexp_replace(genre, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS n_rows
           FROM movie_genres WHERE genre IS NOT NULL GROUP BY genre),
r AS (SELECT *, row_number() OVER (PARTITION BY normalized ORDER BY n_rows DESC, genre) AS rn,
             CAST(count(*) OVER (PARTITION BY normalized) AS INTEGER) AS variants FROM l)
SELECT r.genre, r.normalized, r.n_rows, p.genre AS preferred, r.variants
FROM r JOIN r AS p ON p.normalized = r.normalized AND p.rn = 1
"""

GENRE_RATING_DRIFT_SQL = """
WITH v AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL
             AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
             AND rated_at IS NOT NULL AND rated_at >= 0 AND rated_at < 10000000000),
q AS (SELECT g.genre, strftime(date_trunc('quarter', make_timestamp(v.rated_at * 1000000)), '%Y-%m') AS quarter,
             count(*) AS n_ratings, avg(v.rating) AS mean_rating
      FROM v JOIN movie_genres g ON g.movie_id = v.movie_id WHERE g.genre IS NOT NULL GROUP BY 1, 2)
SELECT genre, quarter, n_ratings, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY genre ORDER BY quarter) AS change
FROM q
"""
