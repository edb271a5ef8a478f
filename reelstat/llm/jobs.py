"""Jobs over a corpus folder: ``(spark, data_dir)`` to one result table.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality, toxic), ``pages.parquet`` (page_id, url, html) and ``embeddings.parquet``
(vec_id, embedding, label). Each job applies one operator to the whole table and returns ids
with counts and digests, by which two runs can be compared without moving texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (byte_bpe, exact_dedup, language, line_dedup, mixing, passages, quality, sharding,
                          simhash, toxicity, trie_bpe, vector_codes)
from reelstat.llm.text import sha256_hex
from reelstat.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated in three or more documents, kept in one of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (line_dedup.drop_repeated_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256")))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 1, 2, 3 in turn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards in two regions of two racks, and where a seventeenth would take rows."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    tree = sharding.cluster_tree()
    placed = sharding.place_documents(docs, tree, grown=sharding.add_shard(tree, 16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: three-word shingles, at most two differing bits."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (simhash.near_duplicate_components(docs, shingle_words=3, radius=2)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the latest document of each stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (exact_dedup.duplicate_groups(docs)
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the bytes that they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", byte_bpe.ByteBpe(spark).encode_and_decode("text").alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        sha256_hex(F.array_join("coded.ids", " ")).alias("ids_sha256"),
                        sha256_hex(F.col("coded.bytes")).alias("decoded_sha256"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents. A fifth of the ids is held out of training, so
    that their labels can measure the scores."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(docs.filter(~held_out), _table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents, and whether each is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs, quality.train_quality(docs, _table(spark, data_dir, "labels")))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page; the documents with a known language teach the texts' part."""
    model = language.train_language(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return language.identify_languages(_table(spark, data_dir, "pages"), model)


def passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words and more that a document with a smaller id already has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (passages.drop_earlier_passages(docs)
            .select("doc_id", "n_words", "n_removed", sha256_hex(F.col("text")).alias("kept_sha256")))


def trie_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the packed ids and of the text that they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", trie_bpe.Tokenizer(spark).encode_and_decode("text").alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        sha256_hex(F.col("coded.ids")).alias("ids_sha256"),
                        sha256_hex(F.col("coded.text")).alias("decoded_sha256"))


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with their error and that of all vectors of the label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors, parts=4, entries=256, rounds=4)
    coded = materialize(coded.drop("embedding"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
