"""Streaming jobs over the rating log: validated ingestion, running genre
counts, hourly windows with late events, and de-duplication.

Every job writes through a checkpoint folder, so a stopped job restarted with
the same folders continues after the last committed batch: no row is lost and
none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions.ratings import invalid_reason, is_valid_event
from reelstat.operators.sessions import sessionize
from reelstat.streaming.sources import run_until_caught_up

RATING_FIELDS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
VISIT_FIELDS = "user_id bigint, session_start bigint, session_end bigint, n_ratings bigint, n_movies bigint, mean_rating double"

def ingest_ratings(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Append valid events to the clean table and invalid ones, with a reason, to
    the quarantine. Both are exactly-once file sinks."""
    checked = stream.withColumn("reason", invalid_reason())
    run_until_caught_up(checked.filter(F.col("reason").isNull()).select(*schemas.RATING_COLUMNS)
                        .writeStream.format("parquet").option("path", clean_path), f"{checkpoint}/clean")
    run_until_caught_up(checked.filter(F.col("reason").isNotNull())
                        .writeStream.format("parquet").option("path", quarantine_path),
                        f"{checkpoint}/quarantine")


def movie_counts(stream: DataFrame) -> DataFrame:
    """Running count and rating sum of valid events per movie."""
    return (stream.filter(is_valid_event()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")))


def genre_counts(per_movie: DataFrame, genres: DataFrame) -> DataFrame:
    """Count and rating sum per genre from those of the movies."""
    labels = genres.filter(F.col("genre").isNotNull() & F.col("movie_id").isNotNull())
    return (per_movie.join(labels, "movie_id").groupBy("genre")
            .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")))


def publish_genre_counts(stream: DataFrame, genres: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep running totals per movie in the checkpoint's state store and publish the full
    table of genres after each batch (complete output, overwritten per batch).

    The ratings never meet the genres one by one, so a heavily rated movie is summed up
    on every task. All totals follow the labels in ``genres`` at the time of the batch."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        genre_counts(batch, genres).write.mode("overwrite").parquet(out_path)

    run_until_caught_up(movie_counts(stream).writeStream.outputMode("complete").foreachBatch(publish),
                        checkpoint)


def genre_means(totals: DataFrame) -> DataFrame:
    """Published running totals as count and mean per genre."""
    return totals.select("genre", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"))


def read_genre_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return genre_means(spark.read.parquet(out_path))


def hourly_windows(stream: DataFrame) -> DataFrame:
    """Count and rating sum per UTC hour of event time for valid events.

    There is no watermark: one event with a time far ahead would close all windows
    before it. The state is one row per hour with events, so it stays small."""
    valid = (stream.filter(is_valid_event())
             .select(F.timestamp_seconds("rated_at").alias("event_time"), "rating"))
    return (valid.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"))
            .select(F.col("w.start").alias("window_start"), "n_ratings", "rating_sum"))


def publish_hourly_windows(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append every window update with its batch id; a replayed batch rewrites its
    own folder, so the log stays exactly-once."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_path}/batch={batch_id:012d}")

    run_until_caught_up(hourly_windows(stream).writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def read_hourly_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest update of each window: its final count and mean."""
    return latest_window_values(spark.read.parquet(out_path))


def latest_window_values(log: DataFrame) -> DataFrame:
    """From the log of window updates, each window's latest count and mean."""
    latest = log.groupBy("window_start").agg(F.max(F.struct("batch_id", "n_ratings", "rating_sum")).alias("_l"))
    return latest.select("window_start", F.col("_l.n_ratings").alias("n_ratings"),
                         (F.col("_l.rating_sum") / F.col("_l.n_ratings")).alias("mean_rating"))


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:012d}"


def _batches(spark: SparkSession, path: str, schema: str, last: int) -> DataFrame:
    """What the batches up to ``last`` have written, with their number in ``batch``."""
    return spark.read.schema(f"{schema}, batch bigint").parquet(path).filter(F.col("batch") <= last)


def dedup_ratings(stream: DataFrame, out_path: str, checkpoint: str, watermark: str | None = None) -> None:
    """Append each distinct event once; copies agree on all four columns (NULL
    equals NULL).

    Without ``watermark`` the output table itself tells which events were seen, however
    long ago: a batch drops its own copies, looks up the rest in what earlier batches
    wrote, and writes a folder of its own, which a replay of the batch rewrites. The
    table then has the number of the ``batch`` as a further column. With a
    watermark (e.g. ``"31 days"``), seen events live in the checkpoint's state store and
    are dropped once older than the watermark, so no stored event is read again; only events with a time can be
    de-duplicated that way.
    """
    if watermark:
        rows = (stream.withColumn("_t", F.timestamp_seconds("rated_at")).withWatermark("_t", watermark)
                .dropDuplicatesWithinWatermark(schemas.RATING_COLUMNS).drop("_t"))
        run_until_caught_up(rows.writeStream.format("parquet").option("path", out_path), checkpoint)
        return

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(schemas.RATING_COLUMNS)
        if batch_id:
            # The stored events are only filtered by the batch, which Spark broadcasts if it is small.
            stored = _batches(batch.sparkSession, out_path, RATING_FIELDS, batch_id - 1)
            fresh = _matching(fresh, _matching(stored, fresh, "left_semi"), "left_anti")
        fresh.write.mode("overwrite").parquet(_batch_folder(out_path, batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(append), checkpoint)


def _matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of events by all four columns, NULL equal to NULL."""
    others = others.select([F.col(c).alias(f"_{c}") for c in schemas.RATING_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in schemas.RATING_COLUMNS]
    return rows.join(others, same, how)


def rating_visits(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's visits: valid events that follow each other by at most ``gap_seconds``, re-sent copies once."""
    visits = sessionize(events.filter(is_valid_event()).select(*schemas.RATING_COLUMNS), "user_id", "rated_at", gap_seconds,
                        total="rating", members="movie_id", once=True)
    return visits.select("user_id", "session_start", "session_end", F.col("n_rows").alias("n_ratings"),
                         F.col("n_members").alias("n_movies"), (F.col("total") / F.col("n_rows")).alias("mean_rating"))


def publish_visits(stream: DataFrame, out_path: str, checkpoint: str, gap_seconds: int = 1800) -> None:
    """Keep all visits and their events in the checkpoint folder and publish the whole table after each batch.

    No event is too late: a batch finds the visits of its users anew from all their events, so an event of
    any age extends a visit or joins two into one. Each batch writes folders of its own, which a replay
    rewrites; a user's visits are those of the last batch with the user."""
    events, visits = f"{checkpoint}/events", f"{checkpoint}/visits"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.filter(is_valid_event()).select(*schemas.RATING_COLUMNS)
         .write.mode("overwrite").parquet(_batch_folder(events, batch_id)))
        theirs = _batches(spark, events, RATING_FIELDS, batch_id)
        if batch_id:
            theirs = theirs.join(theirs.filter(F.col("batch") == batch_id).select("user_id").distinct(), "user_id", "left_semi")
        rating_visits(theirs, gap_seconds).write.mode("overwrite").parquet(_batch_folder(visits, batch_id))
        found = _batches(spark, visits, VISIT_FIELDS, batch_id)
        if batch_id:
            found = found.join(found.groupBy("user_id").agg(F.max("batch").alias("batch")), ["user_id", "batch"], "left_semi")
        found.drop("batch").write.mode("overwrite").parquet(out_path)

    run_until_caught_up(stream.writeStream.foreachBatch(publish), f"{checkpoint}/progress")
