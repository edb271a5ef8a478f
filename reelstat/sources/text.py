"""Delimited text lines: split on a separator with no quoting rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column, sep: str = ",") -> Column:
    """Every separator splits; k separators give k + 1 fields, an empty line one."""
    return F.split(line, _regex_quote(sep), -1)


def strict_long(text: Column) -> Column:
    """Base-10 64-bit integer from text, NULL for anything else (spaces included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read text files into one ``fields`` array per line."""
    return spark.read.text(path).select(split_fields(F.col("value"), sep).alias("fields"))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
