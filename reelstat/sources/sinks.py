"""Result sinks: headerless CSV, Parquet, JSON lines and sorted Parquet.

Writers default to ``errorifexists`` so a job never overwrites an earlier
result by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.sources.tables import CSV_WRITE_OPTIONS, check_format, escape_null_marks


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a result as headerless CSV or Parquet to a new folder."""
    check_format(fmt)
    if fmt == "csv":
        escape_null_marks(df).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        df.write.mode(mode).parquet(path)
    return path


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``line``; NULL fields are omitted."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("line"))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write each row as one JSON text line (nested structs and arrays included)."""
    json_lines(df).write.mode(mode).text(path)
    return path


def write_sorted_parquet(df: DataFrame, path: str, order_by, num_partitions: int | None = None,
                         mode: str = "errorifexists") -> str:
    """Write Parquet files whose part order follows ``order_by``.

    Range partitioning puts the smallest keys in the first part file and each part
    is sorted within, so reading the parts in name order yields the global order.
    """
    ordered = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
               else df.repartitionByRange(*order_by))
    ordered.sortWithinPartitions(*order_by).write.mode(mode).parquet(path)
    return path


def write_extract(df: DataFrame, path: str, n: int, order_by, fmt: str = "csv",
                  mode: str = "errorifexists") -> str:
    """Save the first ``n`` rows under a total order as a new table.

    ``orderBy().limit(n)`` keeps a top-``n`` heap per task, so only ``n`` rows per
    task are merged and no rows pass through the driver.
    """
    return write_result(df.orderBy(*order_by).limit(n).coalesce(1), path, fmt, mode)
