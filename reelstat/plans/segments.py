"""Segments of users with a similar genre taste."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import salted_join
from reelstat.plans.common import labelled, load, rated
from reelstat.session import materialize, scratch_path

log = logging.getLogger(__name__)

SEGMENTS = 8
# Of several starts, the one with the least total distance wins.
SEEDS = (1, 2, 3)
MAX_ROUNDS = 200


def user_tastes(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """``user_id, taste``: a map from genre to the share of the user's rating-genre pairs, without
    genres of share 0. Labels that differ in case or outer spaces are one genre."""
    labels = (labelled(genres).groupBy("movie_id", F.lower(F.trim("genre")).alias("genre"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    counts = (salted_join(rated(ratings).select("user_id", "movie_id"), labels, "movie_id").groupBy("user_id", "genre")
              .agg(F.sum("_copies").alias("_n")))
    # A user has at most one entry per genre.
    return (counts.groupBy("user_id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("genre", "_n")))).alias("_counts"), F.sum("_n").alias("_all"))
            .select("user_id", F.transform_values("_counts", lambda _, n: n / F.col("_all")).alias("taste")))


def user_taste_segments(tastes: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``user_id, segment``: the users of ``tastes`` in ``segments`` groups numbered from 1, each user in
    the group whose mean taste is nearest. With fewer distinct tastes, each gets a group.

    k-means with parallel seeding; only the centres reach the driver. If the centres have not come to
    rest after the last round, an error is raised.
    """
    names = sorted(r.genre for r in tastes.select(F.explode(F.map_keys("taste")).alias("genre")).distinct().collect())
    if not names:
        return tastes.select("user_id", F.lit(0).alias("segment"))
    shares = F.array(*[F.coalesce(F.try_element_at("taste", F.lit(name)), F.lit(0.0)) for name in names])
    points = materialize(tastes.select("user_id", shares.alias("_shares")), "taste_points")
    distinct = points.select("_shares").distinct().limit(segments + 1)
    if distinct.count() <= segments:
        own = [F.struct(F.lit(i + 1).alias("segment"), F.array(*map(F.lit, r[0])).alias("_shares"))
               for i, r in enumerate(distinct.collect())]
        return points.join(F.broadcast(tastes.sparkSession.range(1).select(F.inline(F.array(*own)))), "_shares").select("user_id", "segment")
    vectors = materialize(points.select("user_id", array_to_vector("_shares").alias("features")), "taste_vectors")
    fits = [KMeans(k=segments, seed=seed, maxIter=MAX_ROUNDS, tol=1e-6).fit(vectors) for seed in SEEDS]
    settled = [m for m in fits if m.summary.numIter < MAX_ROUNDS and min(m.summary.clusterSizes) > 0]
    if not settled:
        raise RuntimeError(f"no {segments} segments came to rest within {MAX_ROUNDS} rounds")
    best = min(settled, key=lambda m: m.summary.trainingCost)
    return best.transform(vectors).select("user_id", (F.col("prediction") + 1).cast("int").alias("segment"))


def segment_profiles(segmented: DataFrame, tastes: DataFrame) -> DataFrame:
    """``segment, n_users, genre, mean_share``: each segment's size and mean taste, genres that none
    of its users has left out."""
    users = segmented.join(tastes, "user_id")
    sizes = users.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"))
    shares = users.select("segment", F.explode("taste").alias("genre", "share")).groupBy("segment", "genre").agg(F.sum("share").alias("_sum"))
    return (shares.join(F.broadcast(sizes), "segment")
            .select("segment", "n_users", "genre", (F.col("_sum") / F.col("n_users")).alias("mean_share")))


def user_taste_segments_job(spark: SparkSession, data_dir: str, fmt: str = "parquet", profile_path: str | None = None) -> DataFrame:
    """Each user's segment. The segments' profiles are written to ``profile_path``, by default a new
    folder in the checkpoint folder."""
    profile_path = profile_path or scratch_path(spark, "taste_segments")
    tastes = materialize(user_tastes(*load(spark, data_dir, "ratings", "movie_genres", fmt=fmt)), "user_tastes")
    segmented = materialize(user_taste_segments(tastes), "user_segments")
    segment_profiles(segmented, tastes).write.mode("errorifexists").parquet(profile_path)
    log.info("segment profiles in %s", profile_path)
    return segmented
