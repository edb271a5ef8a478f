"""Mix sources to target shares of the words, by entropy balancing.

A document has ``max_copies`` places in the mix, and a neutral mix fills one of them. Among all
mixes that give each source its target of words, the one taken strays least from that in relative
entropy, summed over the documents. It tilts the odds of a place exponentially by the document's length:
a source that must grow repeats its long documents most, one that must shrink loses them first.

The tilts solve the convex dual of the problem. Each Newton round sums the words a tilt gives,
and how they change with it, over all lengths of all sources in one aggregation.

Rates then become whole copies. All documents of one source and length are alike,
so copies are settled per (source, length), the longest first; what rounding
leaves over is made up by shorter documents. A hash decides which documents of a
length get the extra copy.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.text import count_words, rows_with_keys
from reelstat.session import materialize

log = logging.getLogger(__name__)

# The tilts are found when every source's words are within this part of its target.
TOLERANCE = 1e-6
MAX_ROUNDS = 200
# Documents up to this length settle what rounding the longer ones leaves over, one
# length after the other; so at most as many lengths of a source meet in one row.
SHORT_WORDS = 1024
# Documents of one source and length are ranked in groups of about this many.
RANKED_TOGETHER = 50_000


def source_targets(sources: DataFrame, weights: list[int], max_copies: int) -> DataFrame:
    """Add ``target`` to ``source, source_size`` (one row per source).

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    sum of all sizes. A target stops at ``max_copies`` times its source's size; the
    rest is shared again by weight until no target is above that limit.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    total = Window.partitionBy(F.lit(0))
    # In ascending order of limit per weight, a source is at its limit if its part of
    # what the ones before it left over exceeds that limit.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * max_copies)
            .withColumn("level", left / weight_left)
            .withColumn("free", F.col("limit") > F.col("weight") * F.col("level"))
            .withColumn("level", F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "level")))
                        .over(total)["level"])
            .select("source", "source_size",
                    F.when(F.col("free"), F.col("weight") * F.col("level"))
                    .otherwise(F.col("limit")).cast("double").alias("target")))


def tilted_rate(size: Column, tilt: Column, max_copies: int) -> Column:
    """Expected copies of a document of ``size`` words. Without a tilt it is one, or a half if one is the most."""
    return max_copies / (1 + max(max_copies - 1, 1) * F.exp(-tilt * size))


def balance_sources(lengths: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``source_key, tilt``: the tilt with which each source's expected words meet its target.

    ``lengths`` has ``source_key, size, n_docs`` and ``targets`` has ``source_key, source_size, target``, the
    target above zero and below ``max_copies`` times the size. Newton's steps are taken on the log odds
    of a word's place, which are close to linear in the tilt. The tilts that gave too few and too many words
    bound the next one; a step that leaves these bounds is replaced by their middle.
    """
    infinite = F.lit(float("inf"))
    tilts = materialize(targets.withColumns({"tilt": F.lit(0.0), "low": -infinite, "high": infinite}), "source_tilts")
    for rounds in range(1, MAX_ROUNDS + 1):
        rate = tilted_rate(F.col("size"), F.col("tilt"), max_copies)
        words = F.col("n_docs") * F.col("size") * rate
        log_odds = lambda words: F.ln(words) - F.ln(F.col("source_size") * max_copies - words)
        free = F.col("words") * (1 - F.col("words") / (F.col("source_size") * max_copies))
        step = F.try_divide((log_odds(F.col("words")) - log_odds(F.col("target"))) * free, F.col("slope"))
        inside = (F.col("tilt") - step > F.col("low")) & (F.col("tilt") - step < F.col("high"))
        sums = lengths.join(tilts, "source_key").groupBy("source_key", "source_size", "target", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(words * F.col("size") * (1 - rate / max_copies)).alias("slope"))
        tilts = materialize(
            sums.withColumn("off", F.abs(F.col("words") - F.col("target")) / F.col("target"))
            .withColumn("low", F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("words") > F.col("target"), F.col("tilt")).otherwise(F.col("high")))
            .withColumn("tilt", F.when(F.col("off") <= TOLERANCE, F.col("tilt")).when(inside, F.col("tilt") - step)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .drop("words", "slope"), "source_tilts")
        if (tilts.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            log.info("sources balanced after %d rounds", rounds)
            return tilts.select("source_key", "tilt")
    raise RuntimeError(f"sources not balanced after {MAX_ROUNDS} rounds")


def _copies_per_length(lengths: DataFrame, max_copies: int) -> DataFrame:
    """``source_key, size, copies`` from ``source_key, size, n_docs, due``, the expected copies of a length."""
    longest_first = Window.partitionBy("source_key").orderBy(F.desc("size"))
    long = (lengths.filter(F.col("size") > SHORT_WORDS)
            .withColumn("running", F.round(F.sum("due").over(longest_first)))
            .withColumn("copies", (F.col("running") - F.lag("running", 1, 0.0).over(longest_first)).cast("long"))
            .withColumn("copies", F.least("copies", F.col("n_docs") * max_copies)))
    rest = long.groupBy("source_key").agg(F.sum(F.col("size") * (F.col("due") - F.col("copies"))).alias("rest"))
    short = (lengths.filter(F.col("size") <= SHORT_WORDS).groupBy("source_key")
             .agg(F.sort_array(F.collect_list(F.struct("size", "n_docs", "due")), asc=False).alias("lengths"))
             .join(rest, "source_key", "left"))

    def settle(state: Column, item: Column) -> Column:
        due = item["due"] * item["size"] + state["rest"]
        copies = F.greatest(F.lit(0), F.least(F.round(due / item["size"]), item["n_docs"] * max_copies)).cast("long")
        return F.struct((due - copies * item["size"]).alias("rest"),
                        F.concat(state["done"], F.array(F.struct(item["size"].alias("size"), copies.alias("copies"))))
                        .alias("done"))

    start = F.struct(F.coalesce("rest", F.lit(0.0)).alias("rest"),
                     F.array().cast("array<struct<size:bigint,copies:bigint>>").alias("done"))
    settled = short.select("source_key", F.explode(F.aggregate("lengths", start, settle)["done"]).alias("l"))
    return long.select("source_key", "size", "copies").unionByName(settled.select("source_key", "l.size", "l.copies"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3,
             keys: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, size, source_size, target, copies``, one row per row of ``docs``.

    ``size`` is the number of words (null text: 0), ``source_size`` and ``target``
    are those of the row's source (see :func:`source_targets`), ``copies`` is how
    often the mix takes the document, 0 to ``max_copies``. Documents without words
    are not taken. A null source is a source of its own. Equal input gives equal
    output; repeated ids are separate documents that may get different numbers. ``keys``
    are more columns of ``docs`` to return, which tell such rows apart.
    """
    # A key that is never null, so that the null source joins like the others.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = materialize(docs.select("doc_id", *keys, F.col("source").cast("string").alias("source"), key.alias("source_key"),
                                    count_words(F.col("text")).alias("size")), "document_sizes")
    lengths = sized.groupBy("source", "source_key", "size").agg(F.count(F.lit(1)).alias("n_docs"))
    sources = lengths.groupBy("source", "source_key").agg(F.sum(F.col("size") * F.col("n_docs")).alias("source_size"))
    targets = materialize(source_targets(sources.select("source", "source_size"), list(weights), max_copies)
                          .select(key.alias("source_key"), "source_size", "target"), "source_targets")
    lengths = materialize(lengths.drop("source"), "source_lengths")
    worded = lengths.filter(F.col("size") > 0)
    most = F.col("source_size") * max_copies
    tilts = balance_sources(worded, targets.filter((F.col("target") > 0) & (F.col("target") < most)), max_copies)
    # A source without a tilt has its target at the limit: all its documents are taken as often as allowed.
    rate = F.coalesce(tilted_rate(F.col("size"), F.col("tilt"), max_copies), F.lit(float(max_copies)))
    due = worded.join(tilts, "source_key", "left").select("source_key", "size", "n_docs", (F.col("n_docs") * rate).alias("due"))
    copies = _copies_per_length(due, max_copies)
    plan = materialize(lengths.join(targets, "source_key").join(copies, ["source_key", "size"], "left")
                       .select("source_key", "size", "n_docs", "source_size", "target",
                               F.coalesce("copies", F.lit(0)).alias("total")), "mix_plan")

    # Documents of one length are ranked in groups, and each group gets its part of the extra copies.
    group = ["source_key", "size", "group"]
    n_groups = F.expr(f"n_docs div {RANKED_TOGETHER}") + 1
    placed = (sized.drop("source").join(plan, ["source_key", "size"])
              .withColumn("group", F.pmod(F.xxhash64(F.lit("group"), "doc_id", *keys), n_groups)))
    so_far = Window.partitionBy("source_key", "size").orderBy("group")
    extra_so_far = F.floor(F.col("total") % F.col("n_docs") * F.sum("n").over(so_far) / F.col("n_docs"))
    quotas = (placed.groupBy(*group, "total", "n_docs").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("extra", extra_so_far)
              .select(*group, (F.col("extra") - F.lag("extra", 1, 0).over(so_far)).alias("quota")))
    shuffled = Window.partitionBy(*group).orderBy(F.xxhash64(F.lit("mix"), "doc_id"), "doc_id", *keys)
    return (placed.withColumn("place", F.row_number().over(shuffled)).join(quotas, group)
            .withColumn("copies", F.expr("total div n_docs") + (F.col("place") <= F.col("quota")).cast("long"))
            .select("doc_id", *keys, "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`plan_mix` takes it, also
    rows with a repeated or null id."""
    keyed = rows_with_keys(docs, "mixed_rows")
    copies = (plan_mix(keyed.select("key", "row.doc_id", "row.text", "row.source"), weights, max_copies, keys=("key",))
              .filter("copies > 0").select("key", F.col("copies").cast("int").alias("copies")))
    return (keyed.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
