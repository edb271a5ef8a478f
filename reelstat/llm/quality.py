"""Quality rules: text statistics with fixed limits, then a classifier.

The classifier is a logistic regression over hashed n-grams, words (one and two) and
characters (three), trained on rows labelled good or poor. A part of those rows is kept
back to calibrate its output to a probability, so that a fixed threshold means the same
after each training.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import ASCII_SPACE
from reelstat.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 10, 20, 5
KEEP_PROBABILITY = 0.3
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SAMPLE = 3000
_KNUTH, _PRIME = np.uint32(2654435761), np.uint32(16777619)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside a run of ``window`` words that occurs more than once, the first time included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    if len(np.unique(mixed)) == n:  # equal runs always have equal hashes
        return 0
    runs = list(zip(*(words[i:] for i in range(window))))
    times = Counter(runs)
    ends = np.zeros(len(words) + 1, np.int64)
    for i, run in enumerate(runs):
        if times[run] > 1:
            ends[i] += 1
            ends[i + window] -= 1
    return int((np.cumsum(ends) > 0).sum())


def text_statistics(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, repeated words. A line that
    has a word and equals an earlier line is repeated."""
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def ngram_buckets(text: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the trigrams of code points and of the words and word pairs of a text."""
    c = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    grams = (c[:-2] * _PRIME + c[1:-1]) * _PRIME + c[2:]
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = codes[:-1] * np.uint32(31) + codes[1:]
    shift = np.uint32(32 - BUCKET_BITS)
    return grams * _KNUTH >> shift, np.concatenate([codes, pairs]) * _KNUTH >> shift


@dataclass
class QualityModel:
    """Weights by hash bucket: the character n-grams' mean and the word n-grams' mean, and a bias,
    scaled to a probability by ``slope`` and ``offset``. Without weights every text is good."""

    weights: np.ndarray | None = None
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, text: str, words: list[bytes]) -> float:
        if self.weights is None:
            return 1.0
        total = sum(float(self.weights[i, b].mean()) for i, b in enumerate(ngram_buckets(text, words)) if len(b))
        return float(1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -50, 50))))


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's n-grams as places in the flat weights, and the share of each."""
    places, shares = [], []
    for part, buckets in enumerate(ngram_buckets(text, text.encode().split())):
        found, times = np.unique(buckets, return_counts=True)
        places.append(found.astype(np.int32) + part * BUCKETS)
        shares.append((times / max(1, len(buckets))).astype(np.float32))
    return np.concatenate(places), np.concatenate(shares)


def fit_quality(texts: Iterator[tuple[str, int]], odds: float | None = None, batch: int = 256,
                epochs: int = 12) -> QualityModel:
    """Train on (text, 1 for good or 0 for poor) pairs; every fifth pair calibrates.

    Both classes weigh alike in training; calibration restores their share of the pairs.
    ``odds`` is the number of good texts for each poor one where the model will be used,
    if the pairs were drawn with other odds.
    """
    pairs = [(_shares(text), y) for text, y in texts]
    train, held = [p for i, p in enumerate(pairs) if i % 5], pairs[::5]
    if len({y for _, y in train}) < 2:
        return QualityModel()
    share = np.mean([y for _, y in train])
    theta, bias, squares = np.zeros(2 * BUCKETS), 0.0, np.full(2 * BUCKETS, 1e-8)
    for _ in range(epochs):
        for i in range(0, len(train), batch):
            rows = train[i:i + batch]
            y = np.array([y for _, y in rows])
            owner = np.repeat(np.arange(len(rows)), [len(places) for (places, _), _ in rows])
            places, shares = (np.concatenate([x[part] for x, _ in rows]) for part in (0, 1))
            score = np.bincount(owner, shares * theta[places], len(rows)) + bias
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - y) * np.where(y, 0.5 / share, 0.5 / (1 - share))
            slope = np.bincount(places, shares * error[owner], 2 * BUCKETS) / len(rows)
            squares += slope ** 2
            theta -= 0.5 * slope / np.sqrt(squares)
            bias -= 0.1 * error.mean()
    theta = theta.astype(np.float32)
    score = np.array([float(theta[places] @ shares) for (places, shares), _ in held])
    good = np.array([y for _, y in held], float)
    # Platt scaling by Newton steps, with targets drawn in so that clean classes stay finite.
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    a = np.stack([score, np.ones_like(score)], axis=1)
    scale = np.array([1.0, bias])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ scale, -30, 30)))
        curve = a.T @ (a * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, a.T @ (p - target))
        scale -= step / max(1.0, np.abs(step).max() / 5)
    if odds is not None:
        n_good = sum(y for _, y in pairs)
        scale[1] += np.log(odds * (len(pairs) - n_good) / n_good)
    return QualityModel(theta.reshape(2, BUCKETS), *map(float, scale))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), on at most
    ``sample`` rows of each class, chosen by a hash of the id. Probabilities follow the
    classes' shares of all labelled rows, however many of them are sampled. Without rows
    of both classes the model finds every text good."""
    labelled = labels.filter("quality in (0, 1)").select("doc_id", "quality").join(docs.select("doc_id"), "doc_id")
    n_good, n_poor = labelled.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    if not n_good or not n_poor:
        return QualityModel()
    picked = [labelled.filter(F.col("quality") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .select("quality", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("order"), "doc_id"))
    # One task trains, so the sample's texts never pass through the driver. It reads them
    # from a table of their own; otherwise it would scan all documents by itself.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = sorted((order, text, y) for b in batches for order, text, y in
                       zip(b["order"].to_pylist(), b["text"].to_pylist(), b["quality"].to_pylist()))
        model = fit_quality(((text, y) for _, text, y in pairs), n_good / n_poor)
        weights = b"" if model.weights is None else model.weights.tobytes()
        yield pa.RecordBatch.from_pylist([{"weights": weights, "slope": model.slope, "offset": model.offset}])

    fitted = materialize(rows, "quality_sample").coalesce(1).mapInArrow(run, "weights binary, slope double, offset double").first()
    if fitted is None:
        return QualityModel()
    weights = np.frombuffer(bytes(fitted["weights"]), np.float32).reshape(2, BUCKETS) if fitted["weights"] else None
    return QualityModel(weights, fitted["slope"], fitted["offset"])


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, probability, kept``.

    A text fails outright with under ``MIN_WORDS`` words, or if over
    ``MAX_REPEATED_PERCENT`` of its words are in repeated runs of ``REPEAT_WINDOW`` words. Of the others, those are kept
    whose probability of being good is at least ``KEEP_PROBABILITY``. Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = value.as_py() or ""
                words = text.encode().split()
                found = text_statistics(text, words)
                failed = found[0] < MIN_WORDS or 100 * found[4] > MAX_REPEATED_PERCENT * found[0]
                good = model.probability(text, words)
                rows.append((*found, failed, good, not failed and good >= KEEP_PROBABILITY))
            columns = [batch["doc_id"], *(pa.array(c, k) for c, k in zip(
                zip(*rows), [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]))] if rows else None
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "probability", "kept"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:6])
        + ", base_failed boolean, probability double, kept boolean")
