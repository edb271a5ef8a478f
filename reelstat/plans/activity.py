"""Rating activity over time: sessions, calendar months, first-rating cohorts
and trailing seven-day counts. All calendar buckets are UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.calendar import month_index, utc_day
from reelstat.functions.ratings import is_epoch_seconds
from reelstat.operators.sessions import peak_open, sessionize
from reelstat.plans.common import load


def timed(ratings: DataFrame) -> DataFrame:
    """Rating rows with a plausible epoch-second time."""
    return ratings.filter(is_epoch_seconds("rated_at"))


def user_rating_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Per user, sessions separated by more than ``gap`` seconds without a rating."""
    s = sessionize(timed(ratings), "user_id", "rated_at", gap)
    return s.select("user_id", "session_start", "session_end", F.col("n_rows").alias("n_ratings"))


def peak_concurrent_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Per UTC day, the most rating sessions open in the same second, and when that was first."""
    return peak_open(user_rating_sessions(ratings, gap), "session_start", "session_end")


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: rows, distinct users, mean rating."""
    months = timed(ratings).withColumn("_m", F.trunc(utc_day("rated_at"), "month"))
    return (months.groupBy("_m")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating"))
            .select(F.date_format("_m", "yyyy-MM").alias("month"), "n_rows", "n_users", "mean_rating"))


def user_first_rating_cohorts(ratings: DataFrame) -> DataFrame:
    """Retention by first-rating month: distinct cohort users active N months later."""
    active = (timed(ratings).select("user_id", month_index(utc_day("rated_at")).alias("_m"))
              .distinct())
    first = active.groupBy("user_id").agg(F.min("_m").alias("_c"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (active.join(first, "user_id")
                .groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since"))
                .agg(F.count(F.lit(1)).alias("n_users")))
    label = F.date_format(F.make_date(F.floor(F.col("_c") / 12).cast("int"),
                                      (F.pmod(F.col("_c"), F.lit(12)) + 1).cast("int"), F.lit(1)), "yyyy-MM")
    return (retained.join(sizes, "_c")
            .select(label.alias("cohort_month"), F.col("months_since").cast("int"), "n_users", "cohort_size"))


def movie_rolling_weekly_ratings(ratings: DataFrame) -> DataFrame:
    """Per (movie, UTC day with ratings): the day's rows and the rows over that day
    and the six before it. The window runs over one movie's daily counts, which
    are bounded by the number of days."""
    daily = (timed(ratings).filter(F.col("movie_id").isNotNull())
             .groupBy("movie_id", utc_day("rated_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_day")))
    w = (Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select("movie_id", "day", "n_day", F.sum("n_day").over(w).alias("n_7d"))


def user_rating_sessions_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return user_rating_sessions(load(spark, data_dir, "ratings", fmt=fmt))


def peak_concurrent_sessions_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return peak_concurrent_sessions(load(spark, data_dir, "ratings", fmt=fmt))


def monthly_rating_activity_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return monthly_rating_activity(load(spark, data_dir, "ratings", fmt=fmt))


def user_first_rating_cohorts_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return user_first_rating_cohorts(load(spark, data_dir, "ratings", fmt=fmt))


def movie_rolling_weekly_ratings_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_rolling_weekly_ratings(load(spark, data_dir, "ratings", fmt=fmt))


_TIMED = "SELECT * FROM ratings WHERE rated_at IS NOT NULL AND rated_at >= 0 AND rated_at < 10000000000"

USER_RATING_SESSIONS_SQL = f"""
WITH t AS (SELECT user_id, rated_at, lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS prev
           FROM ({_TIMED})),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR rated_at - prev > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING) AS sid FROM t)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_ratings
FROM s GROUP BY user_id, sid
"""

MONTHLY_RATING_ACTIVITY_SQL = f"""
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ({_TIMED}) GROUP BY 1
"""

USER_FIRST_RATING_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS m FROM ({_TIMED})),
f AS (SELECT user_id, min(m) AS c FROM a GROUP BY user_id),
z AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT strftime(f.c, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.c, a.m) AS INTEGER) AS months_since,
       count(*) AS n_users, any_value(z.cohort_size) AS cohort_size
FROM a JOIN f USING (user_id) JOIN z ON z.c = f.c
GROUP BY 1, 2
"""

MOVIE_ROLLING_WEEKLY_RATINGS_SQL = f"""
WITH d AS (SELECT movie_id, CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, count(*) AS n_day
           FROM ({_TIMED}) WHERE movie_id IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, day, n_day,
       CAST(sum(n_day) OVER (PARTITION BY movie_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d
FROM d
"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({USER_RATING_SESSIONS_SQL}),
days AS (SELECT DISTINCT unnest(range(session_start // 86400, session_end // 86400 + 1)) AS d FROM s),
-- The number of open sessions only rises where one starts.
moments AS (SELECT session_start AS t FROM s UNION SELECT d * 86400 FROM days),
open AS (SELECT t, count(*) AS n FROM moments JOIN s ON session_start <= t AND session_end >= t GROUP BY t)
SELECT CAST(make_timestamp(t // 86400 * 86400 * 1000000) AS DATE) AS day, max(n) AS peak,
       arg_min(t, (-n, t)) AS peak_at
FROM open GROUP BY day
"""
