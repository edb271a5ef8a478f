"""Bounded-memory estimates: distinct counts with an exact path for small
groups, and frequent items from a sketch with an exact recount of the
candidates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_through_mapping(df: DataFrame, item: str, value: str, mapping: DataFrame, group: str,
                             exact_below: int = 100, lg_config_k: int = 14,
                             alias: str = "n_est") -> DataFrame:
    """Estimated distinct ``value`` per ``group``, where rows reach groups through
    a many-to-many ``mapping`` of ``item`` to ``group``; exact for small groups.

    One HyperLogLog sketch is built per item with partial aggregation (a heavily
    used item is just one sketch), the per-item sketches are joined to the
    mapping and unioned per group. No (item, value) pair is ever shuffled. With
    ``lg_config_k`` = 14 the relative standard error is about 0.8%. Groups whose
    estimate is under twice ``exact_below`` are recounted exactly over their own
    rows.
    """
    sketches = (df.filter(F.col(value).isNotNull()).groupBy(item)
                .agg(F.hll_sketch_agg(value, lg_config_k).alias("_sk")))
    est = (sketches.join(mapping.select(item, group), item)
           .groupBy(group).agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("_est")))
    small = est.filter(F.col("_est") < 2 * exact_below).select(group)
    small_items = mapping.join(small, group).select(item, group)
    exact = (df.select(item, value).join(small_items, item).groupBy(group)
             .agg(F.count_distinct(value).alias("_exact")))
    return (est.join(exact, group, "left")
            .select(group, F.coalesce("_exact", "_est").cast("bigint").alias(alias)))


def frequent_items(df: DataFrame, column: str, support: float, max_tracked: int = 10_000) -> DataFrame:
    """Items holding at least ``support`` of the non-NULL rows, with exact counts.

    ``approx_top_k`` keeps one fixed-size frequent-items sketch per task
    (``max_tracked`` counters, count error about ``3.5 / max_tracked`` of the
    rows) and merges them like any partial aggregate. Every item with at least
    ``support`` of the rows ranks among the top ``2 / support`` estimates, so
    those candidates (a proven-bounded list) are recounted exactly in one
    filtered aggregate.
    """
    present = df.filter(F.col(column).isNotNull()).select(column)
    k = math.ceil(2.0 / support)
    sketch = present.agg(F.expr(f"approx_top_k(`{column}`, {k}, {max_tracked})").alias("_top"),
                         F.count(F.lit(1)).alias("_n")).collect()[0]
    candidates = [row["item"] for row in (sketch["_top"] or [])]
    if not candidates:
        return present.limit(0).withColumn("count_est", F.lit(0).cast("bigint"))
    counts = (present.filter(F.col(column).isin(candidates))
              .groupBy(column).agg(F.count(F.lit(1)).alias("count_est")))
    return counts.filter(F.col("count_est") >= support * sketch["_n"])
