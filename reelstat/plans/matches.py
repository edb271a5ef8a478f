"""Landed movies that the catalogue already holds under another id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.dates import release_year
from reelstat.operators.edit_distance import near_texts
from reelstat.operators.ranking import top_k_per_group
from reelstat.plans.common import load
from reelstat.sources.csv_lines import parse_movie_lines, split_good_bad


def landed_title_matches(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """For each landed line that holds a movie, the catalogue movie of the same release year and another id
    with the nearest title: ``line_id, movie_id, match_id, distance``, the last two NULL without one.

    Titles may differ in case, outer spaces, and up to two characters, one in five at most. Of equally near
    movies the lowest id counts. Lines without a title or release date match nothing.
    """
    def titled(df: DataFrame, *more: str) -> DataFrame:
        return df.select(*more, "movie_id", release_year("release_date").alias("year"), F.lower(F.trim("title")).alias("text"))

    good, _ = split_good_bad(parse_movie_lines(lines))
    landed, held = titled(good, "line_id"), titled(movies).filter("year IS NOT NULL AND text <> ''").distinct()
    found = near_texts(landed.select("year", "text").distinct(), held.select("year", "text").distinct(), "year")
    # A line rules out one id, its own, so two candidates are enough at each step.
    ids = top_k_per_group(held, ["year", "text"], [F.col("movie_id").asc()], 2)
    near = (found.join(ids.select("year", F.col("text").alias("right_text"), "movie_id"), ["year", "right_text"])
            .groupBy("year", F.col("left_text").alias("text"), "movie_id").agg(F.min("distance").alias("distance")))
    best = (top_k_per_group(near, ["year", "text"], [F.col("distance").asc(), F.col("movie_id").asc()], 2)
            .groupBy("year", "text").agg(F.array_sort(F.collect_list(F.struct("distance", "movie_id"))).alias("_best")))
    match = F.get(F.filter("_best", lambda m: m["movie_id"] != F.col("movie_id")), 0)
    return (landed.join(best, ["year", "text"], "left").withColumn("_match", match)
            .select("line_id", "movie_id", F.col("_match.movie_id").alias("match_id"), F.col("_match.distance").alias("distance")))


def landed_title_matches_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return landed_title_matches(*load(spark, data_dir, "movie_csv_lines", "movies", fmt=fmt))
