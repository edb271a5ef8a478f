"""Text rules shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import materialize

# Words are runs of anything but ASCII white space.
ASCII_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(col: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII strings take the faster ``lower``."""
    return (F.when(F.octet_length(col) == F.char_length(col), F.lower(col))
            .otherwise(F.translate(col, _UPPER, _UPPER.lower())))


def count_words(col: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(col, F.lit(WORD)), F.lit(0)).cast("long")


def sha256_hex(col: Column) -> Column:
    return F.sha2(col.cast("binary"), 256)


def rows_with_keys(docs: DataFrame, name: str) -> DataFrame:
    """``key, row``: each row of ``docs`` as a struct, with a number that no other row has, in a
    written table. The numbers stay the same however often they are read, and no column
    of ``docs`` can clash with them."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("key"),
                                   F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), name)
