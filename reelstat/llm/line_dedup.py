"""Drop lines that recur across documents, keeping one document's copy.

Only hashes, ids and positions of lines are sorted and shuffled; texts meet the
outcome once, as a bitmap of dropped lines per document.

1. Each line that is long enough becomes (128-bit hash of its key, doc_id, position).
2. Keys that hold a large share of all lines are reduced with partial aggregates to
   one small row each (at most ``2 / HOT_SHARE`` keys) and decided beside the scan.
3. All others are range-partitioned by hash and sorted within it by document, the
   latest first. One pass over that order keeps a key's first document and marks
   the rest.
4. The marks of a document are packed into 64-bit words; words without a mark are
   not stored, so a document that loses nothing has no bitmap at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.text import ASCII_SPACE, lower_ascii
from reelstat.operators.joins import hot_keys
from reelstat.session import materialize

HOT_SHARE = 0.01


def _lines():
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, dropped``: which lines of a document are to go.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased. Keys of at least ``min_chars`` code points that occur in at least
    ``min_docs`` documents (2 or more) lose all their lines except in the document with the
    largest id. ``dropped`` maps ``position div 64`` to a word whose bit
    ``position % 64`` is set for each dropped line. Documents that keep every line
    have no row. Rows with the same doc_id are one document; rows with a null
    doc_id keep all lines and do not count.
    """
    raw = (docs.filter(F.col("doc_id").isNotNull())
           .select("doc_id", F.posexplode(_lines()).alias("pos", "line"))
           .withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
           .filter(F.char_length("line") >= min_chars)
           .withColumn("line", lower_ascii(F.col("line"))))
    lines = materialize(raw.select(F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"),
                                   "doc_id", "pos"), "line_hashes")

    hot = [k for (k,) in hot_keys(lines, "key", HOT_SHARE)]
    is_hot = F.col("key").isin(hot) if hot else F.lit(False)
    keepers = (lines.filter(is_hot).groupBy("key", "key2", "doc_id").agg(F.lit(1).alias("one"))
               .groupBy("key", "key2").agg(F.max("doc_id").alias("keeper"), F.count("one").alias("n_docs"))
               .filter(F.col("n_docs") >= min_docs))
    hot_drops = (lines.filter(is_hot).join(F.broadcast(keepers), ["key", "key2"])
                 .filter(F.col("doc_id") < F.col("keeper")).select("doc_id", "pos"))

    by_key = Window.partitionBy("key", "key2")
    latest_first = by_key.orderBy(F.desc("doc_id"))
    drops = (lines.filter(~is_hot).repartitionByRange("key", "key2")
             .withColumn("nth_doc", F.dense_rank().over(latest_first))
             .withColumn("n_docs", F.max("nth_doc").over(by_key))
             .filter((F.col("nth_doc") > 1) & (F.col("n_docs") >= min_docs)).select("doc_id", "pos"))

    word, bit = F.expr("pos div 64"), F.expr("shiftleft(1L, cast(pos % 64 as int))")
    return (hot_drops.unionByName(drops).repartition("doc_id")
            .groupBy("doc_id", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that stay, joined by newlines, and two
    more columns: ``n_lines`` before the cut and ``n_dropped`` (both long; columns
    of these names are replaced). Every row stays, also when no line does; a null
    text becomes an empty one (it has one empty line).
    """
    bitmaps = repeated_line_bitmaps(docs, min_chars, min_docs).select(F.col("doc_id").alias("_id"), "dropped")
    dropped = F.col("_dropped")
    stays = lambda line, i: F.coalesce(
        F.getbit(F.element_at(dropped, F.floor(i / 64)), (i % 64).cast("int")), F.lit(0)) == 0
    joined = docs.join(bitmaps.withColumnRenamed("dropped", "_dropped"), F.col("doc_id") == F.col("_id"), "left")
    return (joined.withColumn("n_lines", F.size(_lines()).cast("long"))
            .withColumn("text", F.when(dropped.isNull(), F.coalesce("text", F.lit("")))
                        .otherwise(F.array_join(F.filter(_lines(), stays), "\n")))
            .withColumn("n_dropped", F.coalesce(F.aggregate(
                F.map_values(dropped), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits)), F.lit(0)).cast("long"))
            .drop("_id", "_dropped"))
