"""Equi-joins with a selectable physical strategy and skew handling.

``auto`` leaves the choice to Catalyst and adaptive execution, which broadcast a
side whose measured size is under ``spark.sql.autoBroadcastJoinThreshold``; should
both sides be shuffled, hot keys are split as in ``salted``. The other strategies
pin the plan:

- ``broadcast``: ship the small side whole to every task; the large side is not
  shuffled. The small side's rows and bytes are summed first, and a side over
  either bound falls back to a shuffle join.
- ``merge`` (also ``shuffle``) / ``shuffle_hash``: shuffle both sides by key
  (sort-merge or shuffled hash join).
- ``salted``: shuffle both sides, but split keys that hold a large share of the
  large side over several salt buckets, copying the small side's rows of those
  keys to each bucket, so no task receives a whole hot key.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

STRATEGIES = ("auto", "broadcast", "shuffle", "merge", "shuffle_hash", "salted")
# A broadcast side is held in memory by every executor; cap it by rows and bytes.
DEFAULT_MAX_BROADCAST_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 512 << 20
# What a row and each of its columns take beside the values, about.
ROW_BYTES, COLUMN_BYTES = 16, 8
DEFAULT_HOT_FRACTION = 0.01


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and takes at most about ``max_bytes``.

    Both are summed in every task, so the check moves one row a task, whatever the size of ``df``.
    """
    values = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name in df.columns]
    row_bytes = sum(values, F.lit(ROW_BYTES + COLUMN_BYTES * len(values)).cast("long"))
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    return size["rows"] <= max_rows and size["bytes"] <= max_bytes


def hot_keys(df: DataFrame, on, min_fraction: float = DEFAULT_HOT_FRACTION) -> dict[tuple, float]:
    """Key values holding at least ``min_fraction`` of the rows of ``df``, and their shares.

    There can be at most ``1 / min_fraction`` of them, so the result is bounded.
    Rows with a NULL key are ignored (they never match in an equi-join). A
    single key column is found in one pass with the ``approx_top_k``
    frequent-items sketch (the choice only affects how work is spread, never
    the join's rows); composite keys use an exact grouped count.
    """
    keys = _keys(on)
    non_null = df.select(*keys).dropna()
    if len(keys) == 1:
        k = max(1, math.ceil(2.0 / min_fraction))
        row = non_null.agg(F.expr(f"approx_top_k(`{keys[0]}`, {k}, {max(10_000, 4 * k)})").alias("_top"),
                           F.count(F.lit(1)).alias("_n")).collect()[0]
        threshold = min_fraction * row["_n"]
        return {(item["item"],): item["count"] / row["_n"] for item in (row["_top"] or [])
                if row["_n"] and item["count"] >= threshold}
    total = non_null.count()
    if total == 0:
        return {}
    threshold = max(1, int(min_fraction * total))
    rows = (non_null.groupBy(*keys).count()
            .filter(F.col("count") >= threshold).select(*keys, "count").collect())
    return {tuple(r)[:-1]: r[-1] / total for r in rows}


def _is_hot(keys: list[str], hot: list[tuple]):
    if not hot:
        return F.lit(False)
    if len(keys) == 1:
        return F.coalesce(F.col(keys[0]).isin([h[0] for h in hot]), F.lit(False))
    cond = F.lit(False)
    for h in hot:
        match = F.lit(True)
        for k, v in zip(keys, h):
            match = match & (F.col(k) == F.lit(v))
        cond = cond | F.coalesce(match, F.lit(False))
    return cond


def _salt_buckets(df: DataFrame, keys: list[str], hot: dict[tuple, float], buckets: int | None):
    """Salt buckets of a row's key: 1 unless it is hot, else ``buckets``, by default as many
    as the key's share of the shuffle partitions, rounded up to a power of two."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_by_count: dict[int, list[tuple]] = {}
    for key, share in hot.items():
        count = buckets or max(2, 1 << (math.ceil(share * partitions) - 1).bit_length())
        keys_by_count.setdefault(count, []).append(key)
    found = F.lit(1)
    for count, group in keys_by_count.items():
        found = F.when(_is_hot(keys, group), count).otherwise(found)
    return found


def salted_join(large: DataFrame, small: DataFrame, on, how: str = "inner",
                hot: dict[tuple, float] | None = None, buckets: int | None = None,
                min_fraction: float = DEFAULT_HOT_FRACTION, hint: str | None = None) -> DataFrame:
    """Inner or left join of ``large`` to ``small`` with hot keys split over salt buckets.

    A hot key's rows on the large side are spread by a hash of the whole row, so
    the placement is deterministic and a re-run task sends every row to the same
    bucket. The small side's rows of that key are copied once per bucket. A key gets
    ``buckets`` of them, or by default a number that follows its share of the rows.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = _keys(on)
    if hot is None:
        hot = hot_keys(large, keys, min_fraction)
    if hint:
        small = small.hint(hint)
    if not hot:
        return large.join(small, keys, how)
    salt = "_salt"
    count = _salt_buckets(large, keys, hot, buckets)
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    large_s = large.withColumn(salt, F.pmod(row_hash, count).cast("int"))
    small_s = small.withColumn(salt, F.explode(F.sequence(F.lit(0), count - 1)))
    if hint:
        small_s = small_s.hint(hint)
    return large_s.join(small_s, keys + [salt], how).drop(salt)


def equi_join(left: DataFrame, right: DataFrame, on, how: str = "inner", strategy: str = "auto",
              max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
              salt_buckets: int | None = None,
              hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Join ``left`` (the large side) to ``right`` on key columns ``on``.

    NULL keys never match. ``strategy`` is one of :data:`STRATEGIES`.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    keys = _keys(on)
    if strategy == "auto":
        return (salted_join(left, right, keys, how, buckets=salt_buckets, min_fraction=hot_fraction)
                if how in ("inner", "left") else left.join(right, keys, how))
    if strategy == "shuffle":
        strategy = "merge"
    if strategy == "broadcast":
        if fits_broadcast(right, max_broadcast_rows):
            return left.join(F.broadcast(right), keys, how)
        log.warning("the broadcast side is over %d rows or %d bytes; using a sort-merge join", max_broadcast_rows, MAX_BROADCAST_BYTES)
        strategy = "merge"
    if strategy in ("merge", "shuffle_hash"):
        return left.join(right.hint(strategy), keys, how)
    return salted_join(left, right, keys, how, buckets=salt_buckets, min_fraction=hot_fraction,
                       hint="merge")
