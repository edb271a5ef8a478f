"""Near-duplicate documents by SimHash, with an exact search for close fingerprints.

Every document gets a 64-bit fingerprint, the bitwise majority of its word
shingles' hashes. Distinct fingerprints are packed into tiles that share the
population counts of their four 16-bit quarters. Two fingerprints within a distance
cannot have counts that differ by more than it, so only tile pairs whose counts are
that close are compared; those are compared in full, with exclusive-or and bit
counts over whole tiles. So no link is missed, and copies of a text cost nothing
beyond their fingerprint.

The comparisons grow with the square of the number of distinct fingerprints, at
about 1.5% of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import component_roots, star_links
from reelstat.llm.text import rows_with_keys
from reelstat.session import materialize

HASH_SEED = 42
# Fingerprints in a tile at most, about; two tiles are compared in blocks of this many pairs.
TILE = 8192
BLOCK_PAIRS = 1 << 22
# Hashes whose bits are counted at once, so that a very long text needs little memory.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, 0 without words.

    A-Z are lower-cased, words are cut at ASCII white space, and every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one shingle.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long), one row per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _quarter_counts(fp: Column) -> Column:
    return F.array(*[F.bit_count(F.shiftrightunsigned(fp, 16 * q).bitwiseAND(F.lit(0xFFFF))).cast("int")
                     for q in range(4)])


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("left", "right"):
                column = batch[name]
                values, ends = column.values.to_numpy(), column.offsets.to_numpy()
                sides.append([values[i:j] for i, j in zip(ends[:-1], ends[1:])])
            found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for a, b in zip(*sides):
                rows = max(1, BLOCK_PAIRS // len(b))
                for i in range(0, len(a), rows):
                    near = np.nonzero(np.bitwise_count(a[i:i + rows, None] ^ b[None, :]) <= radius)
                    if len(near[0]):
                        # A dense group of near copies has many pairs; a star connects it as well.
                        low_a, low_b = star_links(a[i:i + rows][near[0]], b[near[1]])
                        found_a.append(low_a)
                        found_b.append(low_b)
            links = star_links(np.concatenate(found_a), np.concatenate(found_b))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], names=["a", "b"])

    return run


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all of ``prints`` (column ``fingerprint``, distinct) that
    are within ``radius`` bits of each other, directly or over others."""
    cells = prints.select("fingerprint", _quarter_counts(F.col("fingerprint")).alias("counts"))
    # There are at most 17^4 cells, so this table is always small.
    sizes = cells.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("n_tiles"))
    tiles = materialize(
        cells.join(F.broadcast(sizes), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles")).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints")), "fingerprint_tiles")
    # Half of the count differences within the radius; the others are their mirror images.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4]
    near = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step")
    left = (tiles.select("counts", F.col("tile").alias("left_tile"), F.col("prints").alias("left"), near)
            .select("left", "left_tile", (F.aggregate("step", F.lit(0), lambda n, x: n + F.abs(x)) == 0).alias("same"),
                    F.zip_with("counts", "step", lambda c, s: c + s).alias("counts")))
    pairs = (left.join(tiles.withColumnRenamed("prints", "right"), "counts")
             .filter(~F.col("same") | (F.col("left_tile") <= F.col("tile"))))
    return pairs.select("left", "right").mapInArrow(_compare(radius), "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach, the own one included.
    Documents without words share the fingerprint 0. Null ids get a component like
    others but never name one, unless no other id is in it.
    """
    printed = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = materialize(close_fingerprints(distinct.select("fingerprint"), radius), "fingerprint_links")
    roots = component_roots(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest id. Rows that repeat
    an id are documents of their own; one with a null id stays if its component has no other."""
    keyed = rows_with_keys(docs, "near_duplicate_rows")
    found = near_duplicate_components(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, radius)
    # The smallest id of each component, null last; of rows that share it, the first by text and place.
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"), "key").alias("order")
    kept = (found.select(F.col("doc_id").alias("key"), "component_id").join(keyed.select("key", order), "key")
            .groupBy("component_id").agg(F.min("order").alias("first")).select("first.key"))
    return keyed.join(kept, "key", "left_semi").select("row.*")
