"""Gap-based sessionisation that never orders one key's whole history in one task.

Rows of a key that fall into the same bucket of time, no wider than the gap, always
belong to the same session. So rows are first summed up per key and bucket, with
partial aggregation on every task and no sort. A window over one key's buckets (bounded
by the time span, not by the volume) then starts a session where a bucket follows the
one before it by more than the gap, and the buckets of a session are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import materialize


def sessionize(df: DataFrame, key: str, ts: str, gap: int, bucket_seconds: int = 86_400,
               total: str | None = None, members: str | None = None, once: bool = False) -> DataFrame:
    """Sessions per ``key``: a new one starts where ``ts`` exceeds the previous
    row's ``ts`` by more than ``gap``. Returns ``key, session_start,
    session_end, n_rows``, and if asked for, ``total``: the sum of that column, and
    ``n_members``: the distinct values of ``members``. ``ts`` is an integer time; rows with NULL ``ts`` or key are
    ignored, and with ``once`` so are copies of a row. Buckets are as wide as the gap allows, and at most ``bucket_seconds``.
    """
    width = min(gap + 1, bucket_seconds)
    # A given number of partitions keeps the window's tasks small; adaptive execution would merge them by compressed size.
    places = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.filter(F.col(ts).isNotNull() & F.col(key).isNotNull())
            .withColumnRenamed(key, "_k").withColumn("_b", F.floor(F.col(ts) / F.lit(width))))
    if once:
        # Copies share a bucket, so they are found where the bucket is summed up.
        rows = rows.repartition(places, "_k", "_b").distinct()
    extra = [F.sum(total).alias("total")] if total else []
    ends = [F.min(members).alias("_low"), F.max(members).alias("_high")] if members else []
    buckets = (rows.groupBy("_k", "_b")
               .agg(F.min(ts).alias("_s"), F.max(ts).alias("_e"), F.count(F.lit(1)).alias("_n"), *extra, *ends)
               .repartition(places, "_k"))
    by_key = Window.partitionBy("_k").orderBy("_b")
    starts = F.coalesce(F.col("_s") - F.lag("_e").over(by_key) > gap, F.lit(True)).cast("int")
    if total:
        extra = [F.sum("total").alias("total")]
    if members:
        ends = [F.min("_low").alias("_low"), F.max("_high").alias("_high")]
    found = (buckets.withColumn("_new", starts).withColumn("_sid", F.sum("_new").over(by_key))
             .groupBy("_k", "_sid")
             .agg(F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
                  F.sum("_n").alias("n_rows"), *extra, *ends).drop("_sid"))
    if members:
        found = _count_members(materialize(found, "sessions"), rows, width, members)
    return found.withColumnRenamed("_k", key)


def _count_members(sessions: DataFrame, rows: DataFrame, width: int, members: str) -> DataFrame:
    """Add ``n_members``. Only the rows of sessions with several members are read again; no session's rows are gathered."""
    columns = [c for c in sessions.columns if c not in ("_low", "_high")]
    several = F.coalesce(F.col("_low") < F.col("_high"), F.lit(False))
    one = sessions.filter(~several).select(*columns, F.col("_low").isNotNull().cast("bigint").alias("n_members"))
    places = F.sequence(F.floor(F.col("session_start") / width), F.floor(F.col("session_end") / width))
    more = (rows.select("_k", "_b", members).join(sessions.filter(several).select(*columns, F.explode(places).alias("_b")), ["_k", "_b"])
            .groupBy(*columns).agg(F.count_distinct(members).alias("n_members")))
    return one.unionByName(more)


def peak_open(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """``day, peak, peak_at``: for each UTC day, the most ``intervals`` open in the same second, and the
    first second of the day with that many. Both ends, in epoch seconds, count as open.

    Starts and ends are summed per second first. A day's sweep then orders at most its 86,400
    seconds, from what one summary row per earlier day leaves open.
    """
    day = 86_400
    days = F.sequence(F.floor(F.col(start) / day), F.floor(F.col(end) / day))
    # An interval may be open on a day without starting or ending there, so each of its days gets a moment.
    moments = F.transform(days, lambda d: F.struct(F.greatest(d * day, F.col(start)).alias("_t"), F.lit(0).alias("_step")))
    ends = F.array(F.struct(F.col(start).alias("_t"), F.lit(1).alias("_step")),
                   F.struct((F.col(end) + 1).alias("_t"), F.lit(-1).alias("_step")))
    # Both the days and their seconds are summed from the steps, so the intervals are read once.
    steps = materialize(intervals.select(F.inline(F.concat(ends, moments)))
                        .groupBy("_t").agg(F.sum("_step").alias("_step")).withColumn("_day", F.floor(F.col("_t") / day)), "open_steps")
    left_open = (steps.groupBy("_day").agg(F.sum("_step").alias("_open"))
                 .select("_day", F.coalesce(F.sum("_open").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0)).alias("_before")))
    sweep = F.sum("_step").over(Window.partitionBy("_day").orderBy("_t"))
    return (steps.withColumn("_open", sweep).join(left_open, "_day")
            .groupBy("_day").agg(F.max(F.struct((F.col("_open") + F.col("_before")).alias("n"), (-F.col("_t")).alias("t"))).alias("_peak"))
            .filter("_peak.n > 0")
            .select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), F.col("_peak.n").alias("peak"),
                    (-F.col("_peak.t")).alias("peak_at")))
