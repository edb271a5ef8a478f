"""The language of web pages, from all the evidence that a page gives.

Four kinds of evidence are weighed by Bayes' rule:

- the text, by how likely each language makes its words and their endings;
- the language that the markup declares, by how often such declarations are right;
- the address's suffix (.de, .fr), likewise;
- the host, by the languages of its other pages, drawn towards those of its domain, and
  these towards those of all pages, the more so the fewer pages there are.

The last three are counted over all pages by grouped aggregation, without the page that is
judged: first from what the texts alone say, then again from the languages found so, since
declarations turn out more reliable once other evidence has put the texts right. Hosts
meet as partial sums, so a host with a third of all pages is no burden.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import materialize

LETTERS = re.compile(r"[^\W\d_]+")
SAMPLE, FEATURE_LIMIT = 2000, 20_000
# A page's words are not independent; its text counts as at most this many.
TEXT_WORDS = 5
# Of this share of pages the text misleads: it is a quotation, a list of names or mixed. So
# no text outweighs all other evidence.
MISLEADING = 0.05
# Pages that a domain's (or all pages') languages count as within a host (or a domain).
PRIOR_PAGES = 5.0
# How often the evidence is counted.
COUNTS = 3

_INVISIBLE = r"(?is)<!--.*?-->|<(script|style|nav|head)\b.*?</\1\s*>|<div class=\"ad\">.*?</div>"


def page_text(html: Column) -> Column:
    """A page's visible text: no scripts, styles, head, navigation, advertisements or tags."""
    bare = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), _INVISIBLE, " "), r"<[^>]*>", " ")
    return F.regexp_replace(bare, r"&[#\w]{1,10};", " ")


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id, declared, host, domain, suffix, text`` from ``page_id, url, html``. What a
    page lacks is an empty string."""
    first = lambda c, pattern: F.lower(F.regexp_extract(F.coalesce(c, F.lit("")), pattern, 1))
    host = first("url", r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)")
    return pages.select(
        "page_id", first("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b").alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        page_text(F.col("html")).alias("text"))


def _features(text: str | None) -> set[str]:
    words = set(LETTERS.findall((text or "").lower()))
    return words.union("-" + w[-3:] for w in words)


def train_language(docs: DataFrame, sample: int = SAMPLE, features: int = FEATURE_LIMIT) -> dict[str, dict[str, float]]:
    """Log-likelihoods by language and feature from ``docs`` (doc_id, text, lang), on at most
    ``sample`` texts of each language, chosen by a hash; the features are the
    ``features`` words and endings found in most texts. Without a text of known language the model is empty."""
    known = docs.filter("lang is not null and lang != ''")
    # About twice the sample is drawn from each language, so that only this is ranked.
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n_texts"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 31)).alias("draw")
    drawn = (known.select("doc_id", "lang", "text", draw).join(F.broadcast(sizes), "lang")
             .filter(F.col("draw") * F.col("n_texts") <= 2.0 * sample * (1 << 31)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["lang"], pa.array([sorted(_features(t.as_py())) for t in b["text"]],
                                                                  pa.list_(pa.string()))], names=["lang", "features"])

    rows = materialize(drawn.withColumn("place", place).filter(F.col("place") <= sample).select("lang", "text")
                       .mapInArrow(run, "lang string, features array<string>"), "language_sample")
    texts = dict(rows.groupBy("lang").count().collect())
    langs = sorted(texts)
    if not langs:
        return {}
    counts = (rows.select("lang", F.explode("features").alias("feature")).groupBy("feature")
              .agg(*[F.count_if(F.col("lang") == lang).alias(f"n{i}") for i, lang in enumerate(langs)],
                   F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "feature").limit(features).collect())
    return {lang: {r["feature"]: math.log((r[f"n{i}"] + 0.5) / (texts[lang] + 1)) for r in counts}
            for i, lang in enumerate(langs)}


def text_likelihoods(text: Column | str, model: dict[str, dict[str, float]]) -> Column:
    """An array with the log-likelihood of a text in each language of ``model``, in order.
    A text without known features is as likely in all."""
    tables = list(model.values())

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            found = sorted(x for x in _features(value.as_py()) if x in tables[0])
            weight = min(1.0, TEXT_WORDS / max(1, len(found)))
            out.append([weight * sum(map(table.__getitem__, found)) for table in tables])
        return pa.array(out, pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def _normalised(logs: Column) -> Column:
    """Log values to shares that sum to 1."""
    shares = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))


def _counted(pages: DataFrame, n_langs: int) -> DataFrame:
    """``pages`` with ``all_logs``: the log-likelihood of each language after all evidence, where other
    pages count by their ``share``."""
    sums = [F.sum(F.col("share")[i]).alias(f"s{i}") for i in range(n_langs)]
    by_host = materialize(pages.groupBy("host", "domain", "suffix", "declared").agg(*sums), "host_languages")

    def counts(*keys: str) -> DataFrame:
        total = [F.coalesce(F.sum(f"s{i}"), F.lit(0.0)) for i in range(n_langs)]
        return by_host.groupBy(*keys).agg(F.array(*total).alias(f"n_{keys[-1] if keys else 'all'}"))

    def drawn(counted: Column, prior: Column) -> Column:
        """Counts as shares, with ``PRIOR_PAGES`` more pages that follow ``prior``."""
        n = F.aggregate(counted, F.lit(0.0), lambda a, b: a + b) + PRIOR_PAGES
        return F.zip_with(counted, prior, lambda c, p: (c + PRIOR_PAGES * p) / n)

    # The counts without the page itself; rounding must not take them below zero.
    others = lambda key: F.zip_with(f"n_{key}", "share", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    n_all = counts().select(F.transform("n_all", lambda c: (c + 1) / (F.aggregate("n_all", F.lit(0.0), lambda a, b: a + b)
                                                                      + n_langs)).alias("everywhere"))
    everywhere = F.col("everywhere")
    # How much likelier a declaration or suffix is in a language than in general.
    lean = lambda key: F.zip_with(drawn(others(key), everywhere), everywhere, lambda c, p: F.log(c / p))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    hosts = counts("host").join(by_host.select("host", "domain").distinct(), "host").join(counts("domain"), "domain").drop("domain")
    host_logs = F.transform(drawn(others("host"), drawn(others("domain"), everywhere)), lambda p: F.log(p))
    return (pages.join(hosts, "host").join(counts("declared"), "declared").join(counts("suffix"), "suffix")
            .crossJoin(F.broadcast(n_all))
            .select(*pages.columns, add(add("logs", host_logs), add(lean("declared"), lean("suffix"))).alias("all_logs")))


def identify_languages(pages: DataFrame, model: dict[str, dict[str, float]]) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared, suffix, host``, one row per row of
    ``pages`` (page_id, url, html).

    ``lang`` is the likeliest language of ``model`` after all evidence, the first by name
    on ties, and ``text_lang`` that of the text alone. A page without text, markup and
    address gets the commonest language. Null columns count as empty. With an empty model
    no language is known: ``lang``, ``probability`` and ``text_lang`` are null.
    """
    if not model:
        unknown = F.lit(None).cast("string")
        return page_evidence(pages).select("page_id", unknown.alias("lang"), F.lit(None).cast("double").alias("probability"),
                                           unknown.alias("text_lang"), "declared", "suffix", "host")
    seen = page_evidence(pages).withColumn("logs", text_likelihoods("text", model)).drop("text")
    logs = F.transform(_normalised(F.col("logs")), lambda p: F.log((1 - MISLEADING) * p + MISLEADING / len(model)))
    found = materialize(seen.withColumn("logs", logs), "page_evidence")
    judged = "logs"
    for _ in range(COUNTS):
        shared = found.withColumn("share", _normalised(F.col(judged))).drop("all_logs")
        found, judged = materialize(_counted(shared, len(model)).drop("share"), "page_languages"), "all_logs"
    langs = F.array(*map(F.lit, model))
    likeliest = lambda logs: F.element_at(langs, F.array_position(logs, F.array_max(logs)).cast("int"))
    return found.select("page_id", likeliest(F.col("all_logs")).alias("lang"),
                        F.array_max(_normalised(F.col("all_logs"))).alias("probability"),
                        likeliest(F.col("logs")).alias("text_lang"), "declared", "suffix", "host")
