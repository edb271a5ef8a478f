"""A table stored as numbered Parquet snapshots under one folder.

Each write creates a new snapshot folder ``v=<number>.<id>``; Spark's commit
writes ``_SUCCESS`` last, so a snapshot without it is an interrupted write and
is ignored. Readers take the complete snapshot with the highest number. A
change applied this way replaces the table in place from a reader's point of
view, and a write stopped midway leaves the previous snapshot current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _snapshots(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    fs, root, jvm = file_system(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        number = name[2:].split(".", 1)[0]
        if number.isdigit():
            found.append((int(number), status.getPath().toString()))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> int:
    snaps = _snapshots(spark, table)
    return snaps[-1][0] if snaps else 0


def read_versioned(spark: SparkSession, table: str) -> DataFrame:
    """The current snapshot of the table."""
    snaps = _snapshots(spark, table)
    if not snaps:
        raise FileNotFoundError(f"no complete snapshot under {table}")
    return spark.read.parquet(snaps[-1][1])


def write_versioned(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next snapshot and return its number."""
    version = current_version(df.sparkSession, table) + 1
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/v={version:09d}.{uuid.uuid4().hex}")
    return version
