"""Remove long passages that an earlier document already has.

A passage is ``window`` (50) consecutive words. To compare only what can match, each
window is filed under its anchor, the short word sequence in it with the smallest
hash; equal windows have equal anchors wherever they stand. A document's
neighbouring windows with the same anchor form one segment.

1. A first scan counts anchors. Those that two documents have are marked in a bitmap of fixed size.
2. A second scan returns the segments with a marked anchor. Equal segments become
   one, owned by the smallest id, before they are shuffled.
3. Segments are dealt to shards by anchor. Each shard builds a compressed FM-index
   of its segments and streams them through it as queries, which gives the parts of each that occur
   under a smaller id. A shard that is too large, say for a passage with countless variants, is cut into blocks
   that are indexed one by one; all of the shard's queries pass each of them.
4. The parts found are joined to the documents, whose words outside of them stay.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.fm_index import FmIndex
from reelstat.session import materialize

WINDOW, ANCHOR_WORDS = 50, 5
# Words in an index, about; it takes some 200 bytes for each while it is built.
INDEX_WORDS = 1_000_000
# Bits of the anchor bitmap (16 MB). Chance hits only add segments that match nothing.
BITMAP_BITS = 27
# What a shard's task reads, sorted by the first four.
COLUMNS = ["shard", "n_blocks", "block", "is_query", "anchor", "owner", "segment", "words"]


def word_codes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchored_segments(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, first words and ends of the segments of a text."""
    k = min(ANCHOR_WORDS, window)
    if len(codes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    n = len(codes) - k + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(k):
        hashes = (hashes ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    # The minimum of each window's hashes, from minima over 1, 2, 4, ... of them.
    width, smallest = 1, hashes
    while 2 * width <= window - k + 1:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    rest = window - k + 1 - width
    smallest = np.minimum(smallest[:len(smallest) - rest], smallest[rest:])
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    return smallest[first], first, np.append(first[1:], len(smallest)) + window - 1


def _anchor_bitmap(docs: DataFrame, window: int) -> np.ndarray:
    """Bits set for the anchors that two or more documents have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchored_segments(word_codes(t.as_py()), window)[0]) for t in batch["text"]]
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), list(map(len, found)))))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), ids], names=["anchor", "doc_id"])

    bit = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS) + 1
    shared = (docs.mapInArrow(run, "anchor bigint, doc_id bigint").groupBy("anchor")
              .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select(bit.alias("bit")))
    parts = (shared.groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    size = 4096
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for part, bits in parts:
        bitmap[(part - 1) * size:part * size] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap


def _shared_segments(docs: DataFrame, window: int, bitmap) -> DataFrame:
    """Segments with a marked anchor. ``segment`` is a 128-bit digest of their words; ``words``
    has 32 bits for each, so two windows that differ in one word are taken for equal once in four billion times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                codes = word_codes(text.as_py())
                anchors, first, end = anchored_segments(codes, window)
                bit = (anchors >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                for i in np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).tolist():
                    part = codes[first[i]:end[i]]
                    rows.append((anchors[i].astype(np.int64), xxhash.xxh3_128_digest(part.tobytes()), doc_id, first[i], end[i],
                                 (part >> np.uint64(32)).astype(np.uint32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["anchor", "segment", "doc_id", "first", "end", "words"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return docs.mapInArrow(run, "anchor bigint, segment binary, doc_id bigint, first int, end int, words binary")


def _search(window: int):
    def matches(index: FmIndex, asked: list) -> pa.RecordBatch:
        query, first, end = index.earlier_matches([w for *_, w in asked], np.array([owner for _, owner, *_ in asked]), window)
        return pa.RecordBatch.from_arrays([pa.array([asked[q][2] for q in query.tolist()], pa.binary()),
                                           pa.array(first, pa.int32()), pa.array(end, pa.int32())], names=["segment", "from", "to"])

    def build(entries: list) -> FmIndex:
        return FmIndex([w for *_, w in entries], np.array([owner for _, owner, *_ in entries]))

    def own_matches(entries: list, first_owner: dict, n_entries: Counter) -> Iterator[pa.RecordBatch]:
        """A shard of one block: its entries are its queries. Only segments with the same anchor share a window."""
        asked = [e for e in entries if first_owner[e[0]] < e[1]]
        if asked:
            yield matches(build([e for e in entries if n_entries[e[0]] > 1]), asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, index, entries, first_owner, n_entries = None, None, [], {}, Counter()
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in COLUMNS))
            for (*new_key, is_query), group in groupby(rows, lambda r: r[:4]):
                if new_key != key:
                    if key and key[1] == 1:
                        yield from own_matches(entries, first_owner, n_entries)
                    key, index, entries, first_owner, n_entries = new_key, None, [], {}, Counter()
                group = [(anchor, owner, segment, np.frombuffer(words, np.uint32)) for *_, anchor, owner, segment, words in group]
                if not is_query:
                    entries += group
                    for anchor, owner, *_ in group:
                        first_owner[anchor] = min(owner, first_owner.get(anchor, owner))
                        n_entries[anchor] += 1
                elif asked := [q for q in group if first_owner.get(q[0], q[1]) < q[1]]:
                    index = index or build(entries)
                    yield matches(index, asked)
        if key and key[1] == 1:
            yield from own_matches(entries, first_owner, n_entries)

    return run


def earlier_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, spans``: the parts of each document, as (first word, end), that consist of
    windows which also start in a document with a smaller id. Documents without such
    a part have no row. Spans may overlap. Rows with equal ids are taken for one document
    and should have the same text; rows with a null id are left out.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    bitmap = spark.sparkContext.broadcast(_anchor_bitmap(docs, window))
    segments = materialize(_shared_segments(docs, window, bitmap), "passage_segments")
    distinct = materialize(segments.groupBy("anchor", "segment").agg(F.min("doc_id").alias("owner"),
                                                                     F.first("words").alias("words")), "distinct_segments")
    n_words = F.octet_length("words") / 4
    total = distinct.agg(F.sum(n_words)).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(int(total // (INDEX_WORDS // 2)) + 1)).alias("shard")
    blocks = distinct.groupBy(shard).agg(F.ceil(F.sum(n_words) / INDEX_WORDS).cast("int").alias("n_blocks"))
    dealt = distinct.select("*", shard).join(blocks, "shard")
    entries = dealt.withColumn("is_query", F.lit(False)).withColumn("block", F.pmod(F.hash("segment"), "n_blocks"))
    # The entries of a shard of one block are its queries too and travel once.
    queries = (dealt.filter("n_blocks > 1").withColumn("is_query", F.lit(True))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total // INDEX_WORDS))
    matches = (entries.select(COLUMNS).unionByName(queries.select(COLUMNS)).repartition(tasks, "shard", "block")
               .sortWithinPartitions("shard", "n_blocks", "block", "is_query")
               .mapInArrow(_search(window), "segment binary, from int, to int"))
    parts = matches.groupBy("segment").agg(F.collect_set(F.struct("from", "to")).alias("parts"))
    found = distinct.select("segment", "owner").join(parts, "segment", "left")
    # An owner loses what the index found; everyone else has the whole segment from the owner.
    whole = F.array(F.struct(F.lit(0).alias("from"), (F.col("end") - F.col("first")).alias("to")))
    return (segments.select("segment", "doc_id", "first", "end").join(found, "segment")
            .withColumn("parts", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("parts")))
            .filter("parts is not null").select("doc_id", "first", F.explode("parts").alias("part"))
            .groupBy("doc_id").agg(F.collect_set(F.struct(
                (F.col("first") + F.col("part.from")).alias("first"), (F.col("first") + F.col("part.to")).alias("end")))
                .alias("spans")))


def drop_earlier_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``text`` cut to its words outside of all spans of :func:`earlier_passages`,
    joined by single spaces, and two more columns, ``n_words`` before the cut and
    ``n_removed`` (columns of these names are replaced). Null texts become empty.
    """
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, parts in zip(texts, spans):
            words = (text.as_py() or "").encode().split()
            n = len(words)
            stays = np.ones(n, bool)
            for part in parts.as_py() or ():
                stays[part["first"]:part["end"]] = False
            words = [w for w, s in zip(words, stays.tolist()) if s]
            out.append({"text": b" ".join(words).decode(), "n_words": n, "n_removed": n - len(words)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    cut = F.arrow_udf(run, "struct<text:string,n_words:bigint,n_removed:bigint>")
    spans = earlier_passages(docs, window).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    return (docs.join(spans, F.col("doc_id") == F.col("_id"), "left").withColumn("_cut", cut("text", "_spans"))
            .withColumns({c: F.col("_cut")[c] for c in ("text", "n_words", "n_removed")}).drop("_id", "_spans", "_cut"))
