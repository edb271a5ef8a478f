"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew
# splitting, no web UI, and streaming state kept in RocksDB on local disk
# (de-duplication with a watermark can hold more state than fits in memory).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelstat", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    ``conf`` entries override the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized so one shuffle partition holds roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the SparkContext checkpoint folder or ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh local temporary folder, because
    on a cluster every executor must see the same path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="reelstat-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/reelstat/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and
    read it back: the result has no lineage, survives lost executors, and the
    data is computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
