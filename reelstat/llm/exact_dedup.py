"""Exact de-duplication by a tree merge of sorted digest runs.

Each scan task sorts its digests into a run and keeps one row for each text, with the winning id
and the number of rows. Runs are then merged in rounds: in each round
``FAN_IN`` neighbouring runs become one, and of equal digests only the winner goes
on, so a text with many copies shrinks at every level before it can gather anywhere.
Runs are cut by digest into ranges that are merged apart, so no task ever holds
the digests of the whole corpus, and texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import materialize

FAN_IN = 8
RUN_ORDER = ["part", "run", "digest", "n_bytes"]


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, n_bytes, run``: SHA-256 and length of each text with A-Z
    lower-cased (null: empty), and the number of the scan task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode().lower() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                 pa.array(list(map(len, texts)), pa.int64())], names=["doc_id", "digest", "n_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, digest binary, n_bytes bigint")
            .withColumn("run", F.spark_partition_id()))


def _keep_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of sorted runs: its first, with the group sizes of all summed."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        # The last text may go on in the next batch.
        rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks().to_batches()[0]
        same = reduce(pc.and_, (pc.equal(rows[c][1:], rows[c][:-1]) for c in RUN_ORDER))
        starts = np.flatnonzero(np.append(True, ~same.to_numpy(zero_copy_only=False)))
        sizes = np.add.reduceat(rows["group_size"].to_numpy(), starts)
        merged = rows.take(pa.array(starts))
        merged = merged.set_column(merged.schema.get_field_index("group_size"), batch.schema.field("group_size"), pa.array(sizes))
        held = merged[-1:]
        yield merged[:-1]
    if held is not None:
        yield held


def merge_runs(digests: DataFrame, keep: str = "largest", ranges: int | None = None) -> DataFrame:
    """``digest, n_bytes, keep_id, group_size``, one row per distinct text, from the
    output of :func:`text_digests`.

    Two texts are equal if digest and length are. ``keep`` says which id of a group
    wins, ``"largest"`` or ``"smallest"``; a null id wins only over none.
    """
    winner = {"largest": F.desc_nulls_last, "smallest": F.asc_nulls_last}[keep]("keep_id")
    spark = digests.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    # The first two bytes of a digest are evenly spread, so equal parts of them are equal ranges.
    part = F.floor(F.conv(F.hex(F.substring("digest", 1, 2)), 16, 10).cast("int") * ranges / 65536).cast("int")
    merged = lambda runs: runs.sortWithinPartitions(*RUN_ORDER, winner).mapInArrow(_keep_winners, runs.schema)
    runs = merged(digests.select(part.alias("part"), "run", "digest", "n_bytes", F.col("doc_id").alias("keep_id"),
                                 F.lit(1).cast("long").alias("group_size")))
    while True:
        runs = merged(runs.withColumn("run", F.expr(f"cast(run div {FAN_IN} as int)")).repartition(ranges, "part", "run"))
        n_runs = -(-n_runs // FAN_IN)
        if n_runs == 1:
            return runs.select("digest", "n_bytes", "keep_id", "group_size")


def duplicate_groups(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest``, one row per row of ``docs``.

    Texts are equal if identical after lower-casing A-Z. Of equal texts the row with
    the largest (or smallest) doc_id stays. Rows that repeat the winning id with the
    same text all count as kept; a null id is kept only where its whole group has none.
    """
    digests = materialize(text_digests(docs), "text_digests")
    groups = merge_runs(digests, keep)
    return (digests.join(groups, ["digest", "n_bytes"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` without the rows that :func:`duplicate_groups` does not keep; rows with a null id are left out."""
    kept = duplicate_groups(docs, keep).filter("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_id"), "left_semi")
