"""Streams that find earlier events in their tables: copies, stops and replays, on made-up ratings."""

import os

import pytest

from reelstat import schemas
from reelstat.streaming.ratings import dedup_ratings, publish_visits
from reelstat.streaming.sources import stream_table

FIRST = [(1, 10, 4.0, 0), (1, 10, 4.0, 0), (1, None, None, 50), (2, 20, 3.0, 100)]
SECOND = [(1, None, None, 50), (1, 10, 4.0, 0), (1, 11, 2.0, 1800), (1, 10, 5.0, 3600), (3, 30, 1.0, 7)]


@pytest.mark.parametrize("write, expected", [
    (dedup_ratings, {*FIRST, *SECOND}),
    (publish_visits, {(1, 0, 3600, 3, 2, 11 / 3), (2, 100, 100, 1, 1, 3.0), (3, 7, 7, 1, 1, 1.0)}),
])
def test_a_replayed_batch_changes_nothing(spark, scratch, write, expected):
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    for i, part in enumerate((FIRST, SECOND)):
        spark.createDataFrame(part, schemas.RATINGS).coalesce(1).write.parquet(f"{landing}/{i}")
        write(stream_table(spark, f"{landing}/*", "ratings"), out, checkpoint)
    # Without its commit, the second batch looks as if the job had stopped before the end of it.
    folders = {name: folder for folder, names, _ in os.walk(checkpoint) for name in names}
    commit = os.path.join(folders["commits"], "commits", "1")
    os.remove(commit)
    os.remove(os.path.join(folders["commits"], "commits", ".1.crc"))
    write(stream_table(spark, f"{landing}/*", "ratings"), out, checkpoint)
    assert os.path.exists(commit)
    found = [tuple(r) for r in spark.read.parquet(out).drop("batch").collect()]
    assert len(found) == len(expected) and set(found) == expected
    # A state store would hold every event ever seen.
    assert "state" not in folders
