"""Typed loading of the catalogue tables from Parquet or headerless CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas

FORMATS = ("parquet", "csv")
FREE_TEXT_TABLES = ("movies", "movie_updates", "movie_edits", "movie_csv_lines")

# CSV dialect used for every CSV this library writes and reads: RFC-4180 quoting
# with doubled quotes, \N for NULL so that NULL, "" and blank text stay distinct,
# no white-space trimming, and timestamps to the microsecond with their offset.
CSV_NULL = "\\N"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_WRITE_OPTIONS = {
    "lineSep": "\n",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}
CSV_READ_OPTIONS = {
    # Without it, the reader turns CRLF inside quoted text into LF.
    "lineSep": "\n",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def escape_null_marks(df: DataFrame) -> DataFrame:
    """Put one more backslash before text that reads like the NULL marker, so that it stays text."""
    return df.select([F.regexp_replace(c, r"^(\\+N)\z", r"\\$1").alias(c) if kind == "string" else F.col(c)
                      for c, kind in df.dtypes])


def unescape_null_marks(df: DataFrame) -> DataFrame:
    """Undo :func:`escape_null_marks`."""
    return df.select([F.regexp_replace(c, r"^\\(\\+N)\z", "$1").alias(c) if kind == "string" else F.col(c)
                      for c, kind in df.dtypes])


def check_format(fmt: str) -> str:
    """Accept only the formats the jobs read and write."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    return fmt


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{check_format(fmt)}"


def name_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give positional columns (``_c0``, ``_c1``, ...) the schema's names and types."""
    names = [f.name for f in schema.fields]
    if df.columns != names:
        if len(df.columns) != len(names):
            raise ValueError(f"expected {len(names)} columns, found {df.columns}")
        df = df.toDF(*names)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read headerless CSV with a declared schema (no inference pass).

    ``multiline`` lets quoted fields hold newlines; it stops a single file from
    being split across tasks, so turn it off for inputs known to be one record per
    line.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return unescape_null_marks(reader.schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV and infer column types; columns are named ``_c0``.."""
    return (spark.read.option("header", "false").option("inferSchema", "true")
            .option("quote", '"').option("escape", '"').csv(path))


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load one catalogue table as ``{data_dir}/{name}.{fmt}`` with its declared schema.

    Parquet files whose columns are still positional are renamed by the schema.
    """
    schema = schemas.TABLES[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return name_columns(spark.read.parquet(path), schema)
    # Only free text holds newlines; files of other tables can be split.
    return read_csv(spark, path, schema, multiline=name in FREE_TEXT_TABLES)


def read_tables(spark: SparkSession, data_dir: str, names, fmt: str = "parquet") -> list[DataFrame]:
    return [read_table(spark, data_dir, n, fmt) for n in names]


def convert_table(spark: SparkSession, data_dir: str, out_dir: str, name: str, src_fmt: str = "csv",
                  dst_fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Convert one catalogue table between headerless CSV and Parquet, keeping the
    declared schema, e.g. a CSV landing folder to a Parquet copy."""
    from reelstat.sources.sinks import write_result

    df = read_table(spark, data_dir, name, src_fmt)
    return write_result(df, table_path(out_dir, name, dst_fmt), dst_fmt, mode)
