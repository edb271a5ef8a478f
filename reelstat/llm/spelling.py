"""Spelling variants: words that differ by one letter, and the common word behind each.

Words that are one inserted, deleted or replaced letter apart share the grams (pieces) that the
edit leaves alone. Grams have variable lengths: one that begins many words is
extended, so that common beginnings split into short lists. For each word, a bound says how many
of its grams one edit can change at most; among one more than that of its rarest grams, at least one
is shared with every near word. Only the lists of those grams are merged, and each pair
that meets in one is verified.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import lower_ascii
from reelstat.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM, LONGEST_GRAM = 2, 6
# A gram is extended if more than one word in this many has it. This bounds the dictionary,
# whatever the number of words.
EXTEND_ABOVE = 2000
MIN_LETTERS = 7
WORDS_AT_ONCE = 2048


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters in the texts, repeats included, with A-Z lower-cased."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), 0)).alias("word"))


def count_words(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 2) -> DataFrame:
    """``word, n``: the distinct words of at least ``min_letters`` letters found ``min_count`` times or more."""
    return (runs.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: in how many places of ``words`` each gram stands, ends marked ^ and $.

    All grams of two letters are in it, and longer ones up to six if what comes before their last letter
    is common.
    """
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("w"))
    common, found = None, {}
    least = words.count() / EXTEND_ABOVE
    for length in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        places = F.sequence(F.lit(1), F.char_length("w") - length + 1)
        grams = (marked.filter(F.char_length("w") >= length)
                 .select(F.explode(F.transform(places, lambda i: F.substring("w", i, F.lit(length)))).alias("gram")))
        if common is not None:
            grams = grams.join(F.broadcast(common), F.expr(f"left(gram, {length - 1})") == F.col("common"), "left_semi")
        counts = {r.gram: r.n for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}
        found |= counts
        extended = [(gram,) for gram, n in counts.items() if n > least]
        if not extended:
            break
        common = words.sparkSession.createDataFrame(extended, "common string")
    return found


class GramIndex:
    """Chooses the lists in which a word must be entered."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        # Pieces of grams with a letter after them, and with one before them.
        self.goes_on, self.came_from = set(), set()
        for gram in counts:
            if len(gram) > SHORTEST_GRAM:
                for i in range(len(gram)):
                    for j in range(i + 1, len(gram) + 1):
                        if j < len(gram):
                            self.goes_on.add(gram[i:j])
                        if i:
                            self.came_from.add(gram[i:j])

    def grams(self, word: str, longest: int) -> list[tuple[int, int]]:
        """Start and end of the word's grams: from each place the longest in the dictionary,
        unless an earlier one covers it."""
        found, covered = [], 0
        for start in range(len(word) - SHORTEST_GRAM + 1):
            end = start + SHORTEST_GRAM
            while end < min(len(word), start + longest) and word[start:end + 1] in self.counts:
                end += 1
            if end > covered:
                found.append((start, end))
                covered = end
        return found

    def changed_at_most(self, word: str, grams: list[tuple[int, int]], longest: int) -> int:
        """The most grams that one inserted, deleted or replaced letter can take from the word. A gram
        goes if the edit is in it, or if a new gram over the edit might cover it."""
        changed = [0] * (len(word) + 1)
        for start, end in grams:
            first, after = start, end
            while first and end - first < longest and word[first:end] in self.came_from:
                first -= 1
            while after < len(word) and after - start < longest and word[start:after] in self.goes_on:
                after += 1
            changed[first] += 1
            changed[after] -= 1
        return max(accumulate(changed))

    def lists(self, word: str, shorter: int) -> set[str]:
        """The lists for pairs whose shorter word has ``shorter`` letters.

        A gram before the edit has all letters before it in common too, one behind the edit all
        letters behind it. The edit is in one half of the rest, so the other half is shared as well,
        and each gram's list can be divided by it.
        """
        marked = f"^{word}$"
        longest = min(LONGEST_GRAM, (shorter + 1) // 2)
        grams = self.grams(marked, longest)
        least = self.changed_at_most(marked, grams, longest) + 1
        rarest = sorted((self.counts.get(marked[i:j], 0), marked[i:j], i) for i, j in grams)[:least]
        if least > len(grams):
            # One edit may change every gram, but it changes two plain pairs of letters at most.
            pairs = [(marked[i:i + 2], i) for i in range(len(marked) - 1)]
            rarest += sorted((self.counts.get(pair, 0), pair, i) for pair, i in pairs)[:3]
        found = set()
        for _, gram, start in rarest:
            end = start + len(gram)
            for head, tail in ((end, 0), (0, len(marked) - start)):
                rest = shorter + 2 - head - tail
                for more_head, more_tail in ((rest // 2, 0), (0, rest - rest // 2)):
                    found.add(f"{shorter} {marked[:head + more_head]}|{marked[len(marked) - tail - more_tail:]}")
        return found


@lru_cache(maxsize=1)
def _gram_index(counts: bytes) -> GramIndex:
    return GramIndex(pickle.loads(counts))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (word, n; distinct) that one inserted, deleted or
    replaced letter turns into each other, both ways round."""
    counts = words.sparkSession.sparkContext.broadcast(pickle.dumps(gram_counts(words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _gram_index(counts.value)
        for batch in batches:
            for first in range(0, len(batch), WORDS_AT_ONCE):
                part = batch.slice(first, WORDS_AT_ONCE)
                lists = [(i, is_longer, name) for i, word in enumerate(part["word"].to_pylist()) for is_longer in (False, True)
                         for name in index.lists(word, len(word) - is_longer)]
                rows, longer, names = zip(*lists) if lists else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(longer, pa.bool_()), part["word"].take(pa.array(rows, pa.int64())),
                     part["n"].take(pa.array(rows, pa.int64()))], names=["list", "longer", "word", "n"])

    # Words are short and their lists take time, so they are spread by number, not by size.
    n_tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (words.select("word", "n").repartition(n_tasks)
               .mapInArrow(run, "list string, longer boolean, word string, n long")
               .select(F.xxhash64("list").alias("list"), "longer", "word", "n").repartition("list"))
    others = entries.toDF("list", "near_longer", "near", "near_n")
    # Each condition needs both sides, so that both read the same shuffled lists.
    in_order = F.when(F.col("longer"), False).when(F.col("near_longer"), True).otherwise(F.col("word") < F.col("near"))
    pairs = (entries.join(others.hint("merge"), "list").filter(in_order)
             .filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct())
    both_ways = F.array(F.struct("word", "near", "near_n"),
                        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both_ways))


def spelling_variants(words: DataFrame, times_commoner: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n``, one row for each of ``words`` (word, n; distinct).

    ``n_near`` counts the words that are one inserted, deleted or replaced letter away. ``form`` is the
    commonest of them, the first by code point among equals, if the word is at least ``times_commoner``
    (2 or more) times as rare; else it is null, as ``form_n`` is. ``root`` is the last word reached over
    forms, the word itself if it has none.
    """
    words = materialize(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    judged = (near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
              .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))
    is_form = F.col("near_n") >= times_commoner * F.col("n")
    judged = materialize(words.join(judged, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "spelling_forms")
    # Each step follows twice as many forms as the one before. A form is always commoner than
    # its word, so the steps end.
    roots, steps = judged.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    most = judged.agg(F.max("form_n")).first()[0] or 0
    while times_commoner ** steps < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                            "spelling_roots")
        steps *= 2
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
