"""Bag set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(left: DataFrame, right: DataFrame, tags=("left", "right"), tag_col: str = "side") -> DataFrame:
    """Bag union by column name; columns missing on one side are NULL; each row is tagged."""
    return (left.withColumn(tag_col, F.lit(tags[0]))
            .unionByName(right.withColumn(tag_col, F.lit(tags[1])), allowMissingColumns=True))
