"""Texts within a few single-character edits of each other, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _edits(length: Column, fraction: int) -> Column:
    """The most edits allowed when the longer text has ``length`` characters."""
    return F.least(F.floor(length / fraction), F.lit(MAX_EDITS)).cast("int")


def near_texts(left: DataFrame, right: DataFrame, block: str, fraction: int = 5) -> DataFrame:
    """Pairs of texts of the same ``block`` that at most two edits turn into each other, and at most one
    edit per ``fraction`` characters of the longer text. An edit inserts, deletes or replaces a character.

    Both inputs have columns ``block, text`` without repeats; rows with NULL and empty texts are left out.
    Returns ``block, left_text, right_text, distance``, where a pair can repeat.

    A text that allows ``e`` edits is cut into ``e + 1`` pieces. An edit touches one piece, so a near text
    holds another piece unchanged, at most ``e`` places away. Only texts that share such a piece are compared.
    """
    def pieces(df: DataFrame, length: str) -> DataFrame:
        """One row for each piece of a text with ``length`` characters: its number, start and width."""
        count = _edits(F.col(length) + MAX_EDITS, fraction) + 1
        start = lambda i: F.floor(F.col(length) * i / count).cast("int")
        return (df.withColumn("_pieces", F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
                    i.alias("_piece"), start(i).alias("_start"), (start(i + 1) - start(i)).alias("_width"))))
                .select("*", F.inline("_pieces")).drop("_pieces"))

    filled = F.col("text") != ""
    filed = (pieces(right.filter(filled).select(block, F.col("text").alias("right_text"), F.char_length("text").alias("_length")), "_length")
             .withColumn("_part", F.substring("right_text", F.col("_start") + 1, F.col("_width"))))
    own = F.char_length("left_text")
    lengths = F.filter(F.sequence(own - MAX_EDITS, own + MAX_EDITS), lambda n: n > 0)
    sought = pieces(left.filter(filled).select(block, F.col("text").alias("left_text"))
                    .select("*", F.explode(lengths).alias("_length")), "_length")
    places = F.filter(F.sequence(F.col("_start") - MAX_EDITS, F.col("_start") + MAX_EDITS),
                      lambda place: (place >= 0) & (place + F.col("_width") <= own))
    parts = F.array_distinct(F.transform(places, lambda place: F.substring("left_text", place + 1, F.col("_width"))))
    key = [block, "_length", "_piece", "_part"]
    pairs = sought.select("*", F.explode(parts).alias("_part")).select(*key, "left_text").join(filed.select(*key, "right_text"), key)
    distance = F.levenshtein("left_text", "right_text", MAX_EDITS)
    longer = F.greatest(own, F.col("_length"))
    return (pairs.withColumn("distance", distance)
            .filter((F.col("distance") >= 0) & (F.col("distance") <= _edits(longer, fraction)))
            .select(block, "left_text", "right_text", "distance"))
