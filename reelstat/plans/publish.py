"""The published catalogue: one row per current movie, from everything that has landed."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions.dates import release_day
from reelstat.functions.ratings import is_valid_event
from reelstat.plans.common import duck_release_day, labelled, load
from reelstat.plans.ingest import ratings_latest_per_pair
from reelstat.session import scratch_path
from reelstat.sources.csv_lines import parse_movie_lines, split_good_bad
from reelstat.sources.releases import publish_tables, read_release

log = logging.getLogger(__name__)

_PUBLISHED = ("title", "release_day", "popularity")


def current_records(records: DataFrame, *feeds: DataFrame) -> DataFrame:
    """One record per movie (movie_id, title, release_day, popularity) after the change ``feeds``.

    A movie's latest change decides, that of the later feed if the times are equal: it removes the movie or takes
    the place of its records. Of several records the most popular stays, then the first by title, then
    the latest released; NULL comes last.
    """
    def published(df: DataFrame, *more) -> DataFrame:
        return df.select("movie_id", "title", release_day("release_date").alias("release_day"), "popularity", *more)

    changes = reduce(DataFrame.unionByName, [published(feed, "updated_at", "change_kind", F.lit(i).alias("_feed"))
                                             for i, feed in enumerate(feeds)])
    latest = (changes.groupBy("movie_id").agg(F.max(F.struct("updated_at", "_feed", "change_kind", *_PUBLISHED)).alias("_last"))
              .select("movie_id", "_last.*"))
    kept = published(records).join(latest.select("movie_id"), "movie_id", "left_anti")
    upserts = latest.filter(F.col("change_kind") == "upsert").select("movie_id", *_PUBLISHED)
    preferred = F.min(F.struct(F.col("popularity").isNull(), -F.col("popularity"), F.col("title").isNull(), "title",
                               F.col("release_day").isNull(), -F.unix_date("release_day"),
                               F.struct(*_PUBLISHED).alias("record")))
    return (kept.unionByName(upserts).groupBy("movie_id").agg(preferred.alias("_best"))
            .select("movie_id", "_best.record.*"))


def published_catalog(records: DataFrame, feeds: list[DataFrame], genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """The current movies with their genres (trimmed, lower-cased, sorted) and the number and mean of
    their raters' latest ratings."""
    label = F.lower(F.trim("genre"))
    by_movie = (labelled(genres).filter(label != "").groupBy("movie_id")
                .agg(F.sort_array(F.collect_set(label)).alias("genres")))
    rated = (ratings_latest_per_pair(ratings.filter(is_valid_event())).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_raters"), F.avg("rating").alias("mean_rating")))
    return (current_records(records, *feeds).join(by_movie, "movie_id", "left").join(rated, "movie_id", "left")
            .select("movie_id", "title", "release_day", "popularity",
                    F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                    F.coalesce("n_raters", F.lit(0)).alias("n_raters"), "mean_rating"))


def publish_catalog(spark: SparkSession, movies: DataFrame, lines: DataFrame, feeds: list[DataFrame],
                    genres: DataFrame, ratings: DataFrame, root: str) -> int:
    """Publish the tables ``catalog`` and ``bad_lines`` (the quarantine of CSV lines that hold no record) as one
    release under ``root``, and return its number. The same input gives the same tables again."""
    good, bad = split_good_bad(parse_movie_lines(lines))
    records = movies.select(*schemas.MOVIE_COLUMNS).unionByName(good.drop("line_id"))
    return publish_tables(spark, {"catalog": published_catalog(records, feeds, genres, ratings), "bad_lines": bad}, root)


def movie_catalog_publish_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Publish the catalogue under ``root``, by default a new folder in the checkpoint folder, and return it."""
    root = root or scratch_path(spark, "published_catalog")
    movies, lines, updates, edits, genres, ratings = load(
        spark, data_dir, "movies", "movie_csv_lines", "movie_updates", "movie_edits", "movie_genres", "ratings", fmt=fmt)
    number = publish_catalog(spark, movies, lines, [updates, edits], genres, ratings, root)
    log.info("release %d under %s", number, root)
    return read_release(spark, root)["catalog"]


# What the published catalogue holds, given the records of good CSV lines as the table landed_movies.
MOVIE_CATALOG_PUBLISH_SQL = f"""
WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, feed DESC) AS place
  FROM (SELECT *, 0 AS feed FROM movie_updates UNION ALL SELECT *, 1 AS feed FROM movie_edits)) WHERE place = 1),
r AS (
  SELECT movie_id, title, release_date, popularity FROM (FROM movies UNION ALL BY NAME FROM landed_movies)
  WHERE movie_id NOT IN (SELECT movie_id FROM c)
  UNION ALL SELECT movie_id, title, release_date, popularity FROM c WHERE change_kind = 'upsert'),
m AS (SELECT movie_id, title, {duck_release_day('release_date')} AS release_day, popularity FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY popularity DESC NULLS LAST, title NULLS LAST,
                                   release_day DESC NULLS LAST) AS place FROM m),
g AS (SELECT movie_id, list_sort(list(DISTINCT lower(trim(genre, ' ')))) AS genres FROM movie_genres
      WHERE trim(genre, ' ') <> '' GROUP BY movie_id),
l AS (SELECT movie_id, rating, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS place
      FROM ratings WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
        AND rated_at >= 0 AND rated_at < 10000000000),
n AS (SELECT movie_id, count(*) AS n_raters, avg(rating) AS mean_rating FROM l WHERE place = 1 GROUP BY movie_id)
SELECT movie_id, title, release_day, popularity, coalesce(genres, []) AS genres, coalesce(n_raters, 0) AS n_raters, mean_rating
FROM b LEFT JOIN g USING (movie_id) LEFT JOIN n USING (movie_id) WHERE b.place = 1
"""
