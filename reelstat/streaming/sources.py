"""Streaming file sources for the catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat import schemas


def stream_table(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 batch_bytes: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``folder``.

    Files are picked up once each (the stream's checkpoint remembers them).
    ``pattern`` restricts the file names, e.g. ``"ratings*.parquet"`` when
    several tables land in one folder. ``batch_bytes`` (e.g. ``"500g"``) limits a
    batch; without it a batch takes all that has landed.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def stream_landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream all of ``{data_dir}/{name}.parquet``, be it one file or a folder of files."""
    # A streaming source takes folders; a pattern lets it take a single file as well.
    return stream_table(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", name)


def run_until_caught_up(writer, checkpoint: str):
    """Start a streaming write that processes everything available, then stops.

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
