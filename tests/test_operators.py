"""Operators against brute-force Python on small built inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstat.operators.joins import equi_join, hot_keys, salted_join
from reelstat.operators.sessions import sessionize


def test_sessionize_matches_sequential_scan(spark):
    rnd = random.Random(3)
    rows = []
    for user in range(6):
        t = rnd.randrange(0, 10 * 86400)
        for _ in range(rnd.randrange(1, 60)):
            t += rnd.choice([0, 5, 600, 1800, 1801, 40000, 86400 * 2])
            rows.append((user, t))
    rows.append((2, rows[5][1]))  # an exact repeat
    df = spark.createDataFrame(rows, "user_id long, ts long")
    got = sorted(tuple(r) for r in sessionize(df, "user_id", "ts", 1800, bucket_seconds=3600).collect())
    expected = []
    for user in sorted({u for u, _ in rows}):
        times = sorted(t for u, t in rows if u == user)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > 1800:
                expected.append((user, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        expected.append((user, start, last, n))
    assert got == sorted(expected)


def test_join_strategies_agree_and_null_keys_never_match(spark):
    large = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")] + [(1, f"x{i}") for i in range(50)],
                                  "k long, lv string")
    small = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (3, 13)], "k long, sv long")
    results = {s: sorted(tuple(r) for r in equi_join(large, small, "k", strategy=s).collect())
               for s in ("auto", "broadcast", "merge", "shuffle_hash", "salted")}
    expected = sorted((1, lv, sv) for lv in ["a", "b"] + [f"x{i}" for i in range(50)] for sv in (10, 11))
    for strategy, got in results.items():
        assert got == expected, strategy


def test_hot_keys_and_salted_join_plan(spark):
    large = spark.range(1000).select(F.when(F.col("id") < 400, 7).otherwise(F.col("id")).alias("k"))
    small = spark.createDataFrame([(7, "hot"), (900, "cold")], "k long, v string")
    assert list(hot_keys(large, "k", 0.1)) == [(7,)]
    joined = salted_join(large, small, "k", hint="merge")
    assert joined.count() == 401
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
