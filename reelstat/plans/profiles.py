"""Column profiles of the landed tables: gaps, blanks, distinct values and range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.plans.common import load


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``, from a single scan: rows, NULLs, blank texts, exact distinct
    non-NULL values, and the range of number columns as doubles.

    Texts are told apart by their SHA-256 digest, so that long ones are not shuffled. An empty table
    gives its rows with 0 counts.
    """
    measures, rows = [F.count(F.lit(1)).alias("n_rows")], []
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        is_text, is_number = isinstance(field.dataType, T.StringType), isinstance(field.dataType, T.NumericType)
        number = column.cast("double") if is_number else F.lit(None).cast("double")
        measures += [F.count_if(column.isNull()).alias(f"null_{i}"),
                     F.count_if(F.trim(column) == "" if is_text else F.lit(False)).alias(f"blank_{i}"),
                     F.count_distinct(F.unhex(F.sha2(column, 256)) if is_text else column).alias(f"distinct_{i}"),
                     F.min(number).alias(f"min_{i}"), F.max(number).alias(f"max_{i}")]
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "n_rows",
                             F.col(f"null_{i}").alias("n_null"), F.col(f"blank_{i}").alias("n_blank"),
                             F.col(f"distinct_{i}").alias("n_distinct"), F.col(f"min_{i}").alias("min_value"),
                             F.col(f"max_{i}").alias("max_value")))
    return df.agg(*measures).select(F.inline(F.array(*rows)))


def landed_data_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The column profiles of all ``tables``, by table name."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def landed_data_profile_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return landed_data_profile({name: load(spark, data_dir, name, fmt=fmt) for name in schemas.TABLES})


def _profile_sql(table: str, field: T.StructField) -> str:
    blank = f"count(*) FILTER (WHERE trim({field.name}, ' ') = '')" if isinstance(field.dataType, T.StringType) else "0"
    low, high = (f"{f}({field.name})::DOUBLE" if isinstance(field.dataType, T.NumericType) else "NULL::DOUBLE" for f in ("min", "max"))
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({field.name}) AS n_null, {blank} AS n_blank, count(DISTINCT {field.name}) AS n_distinct, "
            f"{low} AS min_value, {high} AS max_value FROM {table}")


LANDED_DATA_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_sql(table, field) for table, schema in schemas.TABLES.items() for field in schema.fields)
