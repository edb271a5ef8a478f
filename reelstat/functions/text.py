"""Summary words.

Words are the space-separated tokens of a summary that hold an ASCII letter.
Only the space character separates; newlines and tabs do not. The cleaned form
deletes every character that is neither an ASCII letter nor a space, so
``'well-known'`` becomes ``'wellknown'``, ``'42'`` vanishes, ``'café'`` becomes
``'caf'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One match per space-separated token that holds an ASCII letter: the match
# starts at the token's first letter and runs to the token's end.
WORD_PATTERN = "[A-Za-z][^ ]*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_words(text) -> Column:
    """Array of cleaned words in order, case kept; NULL for NULL text."""
    letters = F.regexp_replace(_col(text), "[^A-Za-z ]", "")
    return F.filter(F.split(letters, " "), lambda w: w != "")


def word_count(text) -> Column:
    """Number of words, as an int; NULL for NULL text. No array is built."""
    return F.regexp_count(_col(text), F.lit(WORD_PATTERN)).cast("int")
