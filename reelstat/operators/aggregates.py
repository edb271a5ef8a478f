"""Grouped aggregates used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def percentage(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def conditional_share(condition: Column) -> Column:
    """Percentage of rows meeting ``condition`` (aggregate expression)."""
    return percentage(F.count_if(condition), F.count(F.lit(1)))


def mean_of_means(df: DataFrame, item_keys, group_keys, value: str, mapping: DataFrame,
                  mean_col: str = "mean_value", count_col: str = "n_items") -> DataFrame:
    """Average ``value`` per item, attach items to groups through ``mapping``, then
    average the item means and count the (item, group) pairs per group.

    The per-item aggregate runs before the join, so only one row per item is joined.
    """
    item_keys = [item_keys] if isinstance(item_keys, str) else list(item_keys)
    group_keys = [group_keys] if isinstance(group_keys, str) else list(group_keys)
    item_means = df.groupBy(*item_keys).agg(F.avg(value).alias("_item_mean"))
    return (item_means.join(mapping, item_keys)
            .groupBy(*group_keys)
            .agg(F.avg("_item_mean").alias(mean_col), F.count(F.lit(1)).alias(count_col)))


def group_collect(df: DataFrame, keys, value: str, alias: str) -> DataFrame:
    """Sorted list of a group's non-NULL values. Only for groups of bounded size."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(alias))
