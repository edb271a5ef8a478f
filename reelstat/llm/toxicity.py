"""Toxic documents, learned from confirmed cases and unlabelled text.

Few documents are ever confirmed as toxic, and the rest are unlabelled rather than
clean. The classifier is therefore trained by non-negative positive-unlabelled learning
(Kiryo et al. 2017): the risk on clean text is estimated as the risk on unlabelled
text less the part that the toxic share of the population accounts for, and that
estimate is kept from going below zero, which is where overfitting would start.

Its inputs are the distinct words of a text and the beginnings of those words, since
insults are inflected and compounded. Both are chosen, and scaled, by how much more
often they occur in confirmed cases than in the sample of all text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import materialize

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)
SAMPLE, FEATURE_LIMIT = 6000, 1024


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and their first letters followed by a dash."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass
class ToxicityModel:
    """``sigmoid(bias + sum of the weights of a text's features)``."""

    bias: float = -2.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        known = text_features(text).intersection(self.weights)
        return float(_sigmoid(self.bias + sum(self.weights[x] for x in sorted(known))))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_nonnegative_pu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                       rate: float = 0.05, penalty: float = 2e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with logistic loss, by Adam.

    ``toxic`` and ``unlabelled`` have a row for each document; ``prior`` is the toxic
    share of the population that ``unlabelled`` was drawn from.
    """
    theta = np.zeros(toxic.shape[1] + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights = theta[:-1].astype(toxic.dtype)
        p_toxic, p_unlabelled = (_sigmoid((rows @ weights).astype(float) + theta[-1]) for rows in (toxic, unlabelled))
        # Gradients of the loss of calling a row clean: its probability of being toxic.
        clean_part = lambda rows, p: np.append(p.astype(rows.dtype) @ rows, p.sum()) / len(rows)
        clean_risk = -np.log(1 - np.minimum(p_unlabelled, 1 - 1e-12)).mean() \
            + prior * np.log(1 - np.minimum(p_toxic, 1 - 1e-12)).mean()
        clean = clean_part(unlabelled, p_unlabelled) - prior * clean_part(toxic, p_toxic)
        found = prior * clean_part(toxic, p_toxic - 1)
        # Below zero the estimate has been overfitted: go back on that part alone.
        gradient = found + clean if clean_risk >= 0 else -clean
        gradient[:-1] += penalty * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _sample_features(docs: DataFrame) -> DataFrame:
    """``sample, features`` from ``sample, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(text_features(t.as_py())) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["sample"], pa.array(found, pa.list_(pa.string()))],
                                             names=["sample", "features"])

    return docs.select("sample", "text").mapInArrow(run, "sample string, features array<string>")


def _place_features(places: dict[str, int]):
    """A column function: the places of a row's known features, sorted."""
    def run(lists: pa.Array) -> pa.Array:
        return pa.array([sorted(places[x] for x in features.as_py() if x in places) for features in lists],
                        pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   features: int = FEATURE_LIMIT) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample`` confirmed cases and ``sample`` documents from all of ``docs``
    are used, chosen by a hash of the id, and at most ``features`` features. The toxic
    share is that of the labelled rows. Without a confirmed case the model finds
    nothing toxic.
    """
    labelled = docs.select("doc_id").join(labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id")
    count, n_toxic = labelled.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    if not n_toxic:
        return ToxicityModel()
    prior = min(max(n_toxic / count, 1e-4), 0.5)

    def pick(ids: DataFrame, name: str) -> DataFrame:
        return (ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                .withColumn("sample", F.lit(name)))

    chosen = pick(labelled.filter("toxic = 1"), "toxic").unionByName(pick(docs.select("doc_id"), "any"))
    rows = materialize(_sample_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")),
                       "toxicity_sample")
    n = dict(rows.groupBy("sample").count().collect())
    share = lambda name: (F.count_if(F.col("sample") == name) + 0.5) / (n[name] + 1)
    # Rank by the evidence that a feature carries: how often it occurs times how telling it is.
    telling = (rows.select("sample", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.log(share("toxic") / share("any")).alias("lift"),
                    F.count_if(F.col("sample") == "toxic").alias("n"))
               .filter((F.col("lift") > 0) & (F.col("n") >= max(2, n["toxic"] / 200)))
               .orderBy(F.desc(F.col("n") * F.col("lift")), "feature").limit(features)
               .select("feature", "lift").collect())
    if not telling:
        return ToxicityModel()
    places = {feature: i for i, (feature, _) in enumerate(telling)}
    scale = np.array([lift for _, lift in telling], np.float32)
    matrix = {name: np.zeros((n[name], len(places)), np.float32) for name in n}
    filled = dict.fromkeys(n, 0)
    for name, present in sorted(rows.select("sample", _place_features(places)("features")).collect()):
        matrix[name][filled[name], present] = scale[present]
        filled[name] += 1
    weights, bias = fit_nonnegative_pu(matrix["toxic"], matrix["any"], prior)
    return ToxicityModel(bias, {feature: float(x) for feature, x in zip(places, weights * scale)})


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, 0 to 1. Null and empty texts get the
    score of a text without telling words."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(run, "double")(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.filter(toxicity_score("text", model) < threshold)
