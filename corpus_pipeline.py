"""From raw documents to training tokens, in five stages.

Toxic documents go, lines repeated across documents are kept once, one document of each
group of near duplicates stays, the sources are mixed to their target shares, and the
mixed corpus is encoded. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.byte_bpe import ByteBpe
from reelstat.llm.line_dedup import drop_repeated_lines
from reelstat.llm.mixing import mix_sources
from reelstat.llm.simhash import drop_near_duplicates
from reelstat.llm.toxicity import drop_toxic, train_toxicity
from reelstat.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds toxic; the folder's labels train it."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, train_toxicity(docs, labels))


def drop_lines_seen_elsewhere(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines of three or more documents in one of them; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of documents whose fingerprints are linked."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that sources weigh 1, 2, 3 in turn."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, token_ids, round_trip``: one row per row of the mix;
    ``round_trip`` says whether the ids decode to the text."""
    text = F.coalesce("text", F.lit(""))
    coded = docs.select("doc_id", "source", text.alias("text"), ByteBpe(spark).encode_and_decode(text).alias("coded"))
    return coded.select("doc_id", "source", F.size("coded.ids").cast("long").alias("n_tokens"), F.col("coded.ids").alias("token_ids"),
                        (F.col("coded.bytes") == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_lines_seen_elsewhere),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written as Parquet and
    read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
