"""Catalogue maintenance: typed loading, sorted export, change-feed merge,
duplicate reports, and lossless CSV / JSON-lines exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions.dates import release_day
from reelstat.operators.ranking import number_rows
from reelstat.operators.sets import union_tagged
from reelstat.plans.common import duck_release_day, load
from reelstat.session import scratch_path
from reelstat.sources.sinks import json_lines, write_json_lines, write_result
from reelstat.sources.tables import name_columns, read_csv
from reelstat.sources.versioned import read_versioned, write_versioned

def release_order():
    """Release day newest first (NULL last), then title, then movie id."""
    return [F.col("release_day").desc_nulls_last(), F.col("title").asc(), F.col("movie_id").asc()]


def movies_typed(movies: DataFrame) -> DataFrame:
    """The catalogue with ``release_date`` as a DATE from its first ten characters."""
    return movies.withColumn("release_date", release_day("release_date")).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.MOVIES_TYPED.fields])


def movies_typed_load(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a movies table from CSV or Parquet, positional columns named by the schema."""
    if fmt == "csv":
        raw = read_csv(spark, path, schemas.MOVIES)
    elif fmt == "parquet":
        raw = name_columns(spark.read.parquet(path), schemas.MOVIES)
    else:
        raise ValueError(f"unsupported format {fmt!r}; expected 'parquet' or 'csv'")
    return movies_typed(raw)


def catalog_sorted_by_release(movies: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The whole catalogue numbered by release day (newest first, NULL last), title, id.

    The result is partitioned and sorted by position, so writing it produces part
    files in sort order.
    """
    keyed = movies.select("movie_id", "title", release_day("release_date").alias("release_day"))
    numbered = number_rows(keyed, *release_order(), num_partitions=num_partitions)
    ranged = (numbered.repartitionByRange(num_partitions, "position") if num_partitions
              else numbered.repartitionByRange("position"))
    return ranged.sortWithinPartitions("position")


def write_catalog_sorted(df: DataFrame, path: str) -> str:
    """Write the numbered catalogue as Parquet whose part files follow ``position``."""
    df.sortWithinPartitions("position").write.mode("errorifexists").parquet(path)
    return path


def catalog_union_tagged(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Catalogue rows and change-feed upserts stacked, repeats kept, tagged by source."""
    upserts = updates.filter(F.col("change_kind") == "upsert").drop("change_kind")
    stacked = union_tagged(movies, upserts, tags=("catalog", "update"))
    return stacked.select(*schemas.MOVIE_COLUMNS, F.col("updated_at").cast("timestamp"), "side")


def movie_duplicate_ids_report(movies: DataFrame) -> DataFrame:
    """Ids on two or more rows, their number of distinct versions (NULL equals NULL).

    Repeated ids are found from the id column alone; only their rows, a small
    part of the catalogue, are then shuffled whole to compare versions.
    """
    repeated = (movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .filter(F.col("n_rows") >= 2))
    versions = (movies.join(repeated.select("movie_id"), "movie_id", "left_semi")
                .select(*schemas.MOVIE_COLUMNS).distinct().groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("n_versions")))
    return (repeated.join(versions, "movie_id")
            .select("movie_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")))


def latest_changes(updates: DataFrame) -> DataFrame:
    """The change with the largest ``updated_at`` per movie (copies are identical)."""
    record = [c for c in schemas.MOVIE_COLUMNS if c != "movie_id"]
    latest = updates.groupBy("movie_id").agg(F.max(F.struct(
        "updated_at", "change_kind", *record)).alias("_c"))
    return latest.select("movie_id", *[F.col(f"_c.{c}").alias(c) for c in record],
                         F.col("_c.updated_at").alias("updated_at"),
                         F.col("_c.change_kind").alias("change_kind"))


def merge_changes(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalogue after a change batch, with ``updated_at`` and ``deleted``.

    The latest change per movie wins over the stored state unless that is newer, so
    batches can be applied late or again. An upsert replaces all rows of its movie
    with one record. A delete leaves one marker row (``deleted``, no record), by which an
    older upsert that comes later is recognised. Untouched movies keep their rows.
    """
    stored = movies
    for name, kind in (("updated_at", "timestamp"), ("deleted", "boolean")):
        stored = stored.withColumn(name, F.col(name).cast(kind) if name in movies.columns else F.lit(None).cast(kind))
    stored = stored.withColumn("deleted", F.coalesce("deleted", F.lit(False)))
    stamps = stored.groupBy("movie_id").agg(F.max("updated_at").alias("_stored_at"))
    changes = (latest_changes(updates).join(stamps, "movie_id", "left")
               .filter(F.col("_stored_at").isNull() | (F.col("updated_at") >= F.col("_stored_at"))))
    columns = [*schemas.MOVIE_COLUMNS, "updated_at", "deleted"]
    kept = stored.join(changes.select("movie_id"), "movie_id", "left_anti").select(*columns)
    changed = (changes.withColumn("deleted", F.col("change_kind") == "delete")
               .withColumn("updated_at", F.col("updated_at").cast("timestamp")).select(*columns))
    return kept.unionByName(changed)


def current_movies(merged: DataFrame) -> DataFrame:
    """The movies of a merged catalogue, without the markers of deleted ones."""
    return merged.filter(~F.coalesce("deleted", F.lit(False))).drop("deleted") if "deleted" in merged.columns else merged


def apply_catalog_changes(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """The movies that remain after :func:`merge_changes`, with ``updated_at``, NULL for
    untouched ones. Applying the same changes to the result gives the result again.
    """
    return current_movies(merge_changes(movies, updates))


def merge_catalog_changes(spark: SparkSession, table: str, updates: DataFrame) -> int:
    """Apply a change batch to the catalogue stored as versioned snapshots at
    ``table`` and return the new snapshot number.

    The merged table is written as a new snapshot, so an interrupted run leaves
    the previous one current and a rerun starts from it. Snapshots hold the markers of
    deleted movies; read them through :func:`current_movies`.
    """
    return write_versioned(merge_changes(read_versioned(spark, table), updates), table)


def catalog_change_history(movies: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Every change of the ``feeds`` as a numbered version of its movie, with the fields that
    it altered.

    Versions follow ``updated_at``, then the order of the feeds; re-sent copies count
    once. A version is compared with the one before it, the first with the catalogue: a
    field changed if none of the movie's rows holds its value (for a movie that the
    catalogue lacks, if it is not NULL). NULL equals NULL, and text compares exactly.
    """
    fields = [c for c in schemas.MOVIE_COLUMNS if c != "movie_id"]
    changes = None
    for i, feed in enumerate(feeds):
        # Rows with the same movie and time are copies.
        part = feed.dropDuplicates(["movie_id", "updated_at"]).withColumn("_feed", F.lit(i))
        changes = part if changes is None else changes.unionByName(part)
    in_time = Window.partitionBy("movie_id").orderBy("updated_at", "_feed")
    held = (movies.join(changes.select("movie_id").distinct(), "movie_id", "left_semi").groupBy("movie_id")
            .agg(*[F.collect_set(F.struct(F.col(c).alias("v"))).alias(f"_held_{c}") for c in fields]))

    def altered(c: str) -> Column:
        in_catalogue = F.coalesce(F.exists(f"_held_{c}", lambda h: h["v"].eqNullSafe(F.col(c))), F.col(c).isNull())
        return F.when(F.col("version") == 1, ~in_catalogue).otherwise(~F.col(c).eqNullSafe(F.col(f"_before_{c}")))

    versions = (changes.withColumn("version", F.row_number().over(in_time))
                .withColumns({f"_before_{c}": F.lag(c).over(in_time) for c in fields}).join(held, "movie_id", "left"))
    names = F.array(*[F.when(altered(c), F.lit(c)) for c in fields])
    return versions.select("movie_id", "version", F.col("updated_at").cast("timestamp").alias("updated_at"), "change_kind",
                           F.filter(names, lambda c: c.isNotNull()).alias("changed_fields"), *fields)


def movies_csv_round_trip(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as headerless CSV to a new folder and read it back typed."""
    write_result(movies.select(*schemas.MOVIE_COLUMNS), path, "csv")
    return read_csv(spark, path, schemas.MOVIES)


def movies_json_lines(movies: DataFrame) -> DataFrame:
    """One JSON object per catalogue row, keys named by the columns."""
    return json_lines(movies.select(*schemas.MOVIE_COLUMNS))


def movies_json_lines_export(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    """Write the JSON lines as text files to a new folder and return the written lines."""
    write_json_lines(movies.select(*schemas.MOVIE_COLUMNS), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def movies_typed_load_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movies_typed_load(spark, f"{data_dir.rstrip('/')}/movies.{fmt}", fmt)


def catalog_sorted_by_release_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return catalog_sorted_by_release(load(spark, data_dir, "movies", fmt=fmt))


def catalog_union_tagged_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return catalog_union_tagged(*load(spark, data_dir, "movies", "movie_updates", fmt=fmt))


def movie_duplicate_ids_report_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movie_duplicate_ids_report(load(spark, data_dir, "movies", fmt=fmt))


def movie_catalog_upsert_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store the catalogue, merge the change feed into the stored table and return its movies."""
    movies, updates = load(spark, data_dir, "movies", "movie_updates", fmt=fmt)
    table = scratch_path(spark, "movie_catalog")
    write_versioned(movies, table)
    merge_catalog_changes(spark, table, updates)
    return current_movies(read_versioned(spark, table))


def catalog_change_history_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return catalog_change_history(*load(spark, data_dir, "movies", "movie_updates", "movie_edits", fmt=fmt))


def movies_csv_round_trip_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movies_csv_round_trip(spark, load(spark, data_dir, "movies", fmt=fmt),
                                 scratch_path(spark, "movies_csv"))


def movies_json_lines_export_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return movies_json_lines_export(spark, load(spark, data_dir, "movies", fmt=fmt),
                                    scratch_path(spark, "movies_json"))


MOVIES_TYPED_LOAD_SQL = f"""
SELECT movie_id, title, summary, {duck_release_day('release_date')} AS release_date,
       duration, cost, income, popularity
FROM movies
"""

CATALOG_SORTED_BY_RELEASE_SQL = f"""
SELECT row_number() OVER (ORDER BY release_day DESC NULLS LAST, title, movie_id) AS position,
       movie_id, title, release_day
FROM (SELECT movie_id, title, {duck_release_day('release_date')} AS release_day FROM movies)
"""

CATALOG_UNION_TAGGED_SQL = """
SELECT movie_id, title, summary, release_date, duration, cost, income, popularity,
       CAST(NULL AS TIMESTAMP) AS updated_at, 'catalog' AS side FROM movies
UNION ALL
SELECT movie_id, title, summary, release_date, duration, cost, income, popularity,
       CAST(updated_at AS TIMESTAMP) AS updated_at, 'update' AS side
FROM movie_updates WHERE change_kind = 'upsert'
"""

MOVIE_DUPLICATE_IDS_REPORT_SQL = """
WITH v AS (SELECT movie_id, title, summary, release_date, duration, cost, income, popularity, count(*) AS n
           FROM movies GROUP BY ALL)
SELECT movie_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM v GROUP BY movie_id HAVING sum(n) >= 2
"""

MOVIE_CATALOG_UPSERT_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC) AS rn
                 FROM movie_updates) WHERE rn = 1)
SELECT movie_id, title, summary, release_date, duration, cost, income, popularity,
       CAST(NULL AS TIMESTAMP) AS updated_at
FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM l)
UNION ALL
SELECT movie_id, title, summary, release_date, duration, cost, income, popularity,
       CAST(updated_at AS TIMESTAMP) AS updated_at
FROM l WHERE change_kind = 'upsert'
"""

# A lossless round trip returns the catalogue unchanged.
MOVIES_CSV_ROUND_TRIP_SQL = """
SELECT movie_id, title, summary, release_date, duration, cost, income, popularity FROM movies
"""
