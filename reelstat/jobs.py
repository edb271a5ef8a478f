"""Catalogue of the runnable jobs: name -> ``f(spark, data_dir[, fmt])``.

Every job reads the catalogue tables under ``data_dir`` and returns a
DataFrame; ``fmt`` selects Parquet or headerless CSV input where the job reads
tables directly.
"""

from __future__ import annotations

import inspect

from reelstat.plans import (activity, approximate, catalog, genre_months, genres, graphs, history, ingest, joins,
                            matches, models, movies, profiles, profit, publish, segments, similarity, streams, summaries, users)

_MODULES = (activity, approximate, catalog, genre_months, genres, graphs, history, ingest, joins, matches, models, movies,
            profiles, profit, publish, segments, similarity, streams, summaries, users)


def available_jobs() -> dict:
    """All ``*_job`` functions of the plan modules, by job name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def run_job(spark, name: str, data_dir: str, fmt: str = "parquet"):
    """Build the DataFrame of job ``name`` over the tables in ``data_dir``."""
    jobs = available_jobs()
    if name not in jobs:
        raise KeyError(f"unknown job {name!r}; see available_jobs()")
    fn = jobs[name]
    if "fmt" in inspect.signature(fn).parameters:
        return fn(spark, data_dir, fmt=fmt)
    if fmt != "parquet":
        raise ValueError(f"job {name!r} reads Parquet input only")
    return fn(spark, data_dir)
