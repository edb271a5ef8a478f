"""Several tables published as one: readers see all of a release or all of the one before.

The tables of a release are written to new folders first. A manifest that names them then
makes the release current. A run that stops earlier leaves the last release as it is, and of two
runs that publish at once each gets a number of its own.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from reelstat.sources.versioned import file_system


def _manifests(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, folder, _ = file_system(spark, f"{root.rstrip('/')}/releases")
    if not fs.exists(folder):
        return []
    paths = [status.getPath() for status in fs.listStatus(folder)]
    return sorted((int(path.getName().split(".")[0]), path.toString()) for path in paths)


def _manifest(spark: SparkSession, path: str) -> dict | None:
    """The content of a manifest, None while it is being written."""
    text = "".join(r.value for r in spark.read.text(path).collect())
    return json.loads(text) if text.endswith("}") else None


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> int:
    """Write ``tables`` and make them the current release under ``root``; returns its number."""
    data = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{data}/{name}")
    content = json.dumps({name: f"{data}/{name}" for name in tables}).encode()
    number = max((n for n, _ in _manifests(spark, root)), default=0)
    while True:
        number += 1
        fs, path, _ = file_system(spark, f"{root.rstrip('/')}/releases/{number:09d}.json")
        try:
            stream = fs.create(path, False)
        except Py4JJavaError:
            if not fs.exists(path):
                raise
            continue  # another run has taken the number
        stream.write(bytearray(content))
        stream.close()
        return number


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current release, by name."""
    for _, path in reversed(_manifests(spark, root)):
        tables = _manifest(spark, path)
        if tables is not None:
            return {name: spark.read.parquet(folder) for name, folder in tables.items()}
    raise FileNotFoundError(f"no release under {root}")


def read_all_releases(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The rows that all releases together hold in table ``name``, for tables to which each release only
    adds; None before the first release."""
    manifests = [_manifest(spark, path) for _, path in _manifests(spark, root)]
    folders = [tables[name] for tables in manifests if tables]
    return spark.read.parquet(*folders) if folders else None
