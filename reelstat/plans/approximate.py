"""Approximate genre statistics and heavy hitters: fixed-size sketches
instead of exact distinct counts, sorts or full scans where the answer allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.sketches import distinct_through_mapping, frequent_items
from reelstat.plans.common import labelled, load, rated


def approx_distinct_raters_per_genre(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimated distinct raters per genre (within 5%; exact under 100).

    One sketch of raters per movie is unioned over each genre's movies, so the
    rating log is never joined to the genre table row by row.
    """
    return distinct_through_mapping(rated(ratings), "movie_id", "user_id", labelled(genres), "genre",
                                    exact_below=100, alias="n_users_est")


def approx_rating_quantiles_per_genre(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Quartiles of the rating values per genre, each a value that occurs.

    Ratings are counted per movie and value before they meet the genres, so the join
    is as small as the catalogue. Each quartile is the first value whose cumulative
    count reaches its rank; star ratings have few distinct values per genre to sort.
    """
    counts = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    values = (counts.join(labelled(genres), "movie_id")
              .groupBy("genre", "rating").agg(F.sum("_n").alias("_n")))
    genre = Window.partitionBy("genre")
    ranked = values.select("genre", "rating", F.sum("_n").over(genre.orderBy("rating")).alias("_rank"),
                           F.sum("_n").over(genre).alias("_total"))
    quartile = lambda q: F.min(F.when(F.col("_rank") >= F.ceil(F.col("_total") * q), F.col("rating")))
    return ranked.groupBy("genre").agg(quartile(0.25).alias("q25"), quartile(0.5).alias("q50"),
                                       quartile(0.75).alias("q75"))


def sampled_genre_mean_rating(ratings: DataFrame, genres: DataFrame, fraction: float = 0.1,
                              seed: int = 42) -> DataFrame:
    """Per-genre mean rating from a Bernoulli sample of the rating rows.

    Equal rows are counted first, and each copy is then drawn by a hash of the seed, the row and the copy's
    number. Copies are thus kept independently, and a seed gives the same rows however the files are split.
    """
    # Numbers come in runs, so that no row holds a list as long as its number of copies.
    run = 10_000
    counted = rated(ratings).groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(run).cast("long")))
    copies = (counted.withColumn("_first", first)
              .withColumn("_copy", F.explode(F.sequence("_first", F.least(F.col("_first") + run, "_copies") - 1))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *ratings.columns, "_copy"), F.lit(1 << 40))
    sample = copies.filter(draw < int(fraction * (1 << 40))).select("movie_id", "rating")
    per_movie = sample.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    return (per_movie.join(labelled(genres), "movie_id")
            .groupBy("genre").agg(F.sum("_n").alias("n_sampled"), F.sum("_s").alias("_s"))
            .select("genre", "n_sampled", (F.col("_s") / F.col("n_sampled")).alias("mean_est")))


def approx_most_rated_movies(ratings: DataFrame, phi: float = 0.01) -> DataFrame:
    """Movies with at least ``phi`` of all rating rows, found with bounded memory."""
    found = frequent_items(ratings.filter(F.col("movie_id").isNotNull()), "movie_id", phi)
    return found.select("movie_id", F.col("count_est").cast("bigint"))


def approx_distinct_raters_per_genre_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return approx_distinct_raters_per_genre(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def approx_rating_quantiles_per_genre_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return approx_rating_quantiles_per_genre(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def sampled_genre_mean_rating_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return sampled_genre_mean_rating(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt))


def approx_most_rated_movies_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return approx_most_rated_movies(load(spark, data_dir, "ratings", fmt=fmt))
