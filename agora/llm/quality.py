"""Text quality by learning from trusted positives and unlabelled text.

Only documents labelled good are trusted; bad ones are never shown to the
model as such.  A linear classifier minimises the non-negative unbiased risk
of Kiryo and others (2017): with class prior ``p``, positives ``P`` and
unlabelled texts ``U``, the risk on negatives is estimated as
``risk(U as negative) - p * risk(P as negative)`` and kept from going below
zero.  The prior is estimated from the unlabelled texts and the positives.

The features describe form, not vocabulary: how often each pair of adjacent
character classes occurs, and how much of the text repeats itself.

A null text counts as empty; empty texts have all features zero.  Texts are
read whole.  Without trusted positives every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns
from agora.llm.samples import first_by_hash, held_out, labelled_texts

# Bounds of the fit.
MAX_LABELLED = 6_000
MAX_UNLABELLED = 6_000

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
N_CLASSES = 6 + len(PUNCTUATION)
N_FEATURES = N_CLASSES ** 2 + 2


def _character_classes() -> np.ndarray:
    """Class of each byte: other, space, digit, lower, upper, beyond ASCII,
    then one for every punctuation mark."""
    table = np.zeros(256, np.int32)
    table[[9, 10, 11, 12, 13, 32]] = 1
    table[48:58], table[97:123], table[65:91], table[128:] = 2, 3, 4, 5
    for k, mark in enumerate(PUNCTUATION):
        table[ord(mark)] = 6 + k
    return table


CLASSES = _character_classes()


def form_features(text: str | None) -> np.ndarray:
    """Square roots of shares: class pairs, repeated words and repeated triples."""
    data = (text or "").encode("utf-8", "replace")
    out = np.zeros(N_FEATURES, np.float32)
    classes = CLASSES[np.frombuffer(data, np.uint8)]
    if len(classes) > 1:
        pairs = np.bincount(classes[:-1] * N_CLASSES + classes[1:], minlength=N_CLASSES ** 2)
        out[:-2] = pairs / (len(classes) - 1)
    words = data.split()
    if len(words) > 1:
        seen: dict[bytes, int] = {}
        ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
        out[-2] = np.mean(ids[1:] == ids[:-1])
        if len(ids) > 3:
            triples = np.sort((ids[:-2] * 1_000_003 + ids[1:-1]) * 1_000_003 + ids[2:])
            out[-1] = np.mean(triples[1:] == triples[:-1])
    return np.sqrt(out)


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        z = float(form_features(text) @ self.weights) + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 300, rate: float = 0.05, penalty: float = 1e-4) -> LinearModel:
    """Minimise the non-negative risk with the logistic loss.

    Where the estimated risk on negatives falls below zero, the step undoes
    that overfit instead of following the positives further.
    """
    used = np.flatnonzero(positive.any(axis=0) | unlabelled.any(axis=0))
    spread = np.sqrt((unlabelled[:, used] ** 2).mean(axis=0)) + 0.02
    p, u = positive[:, used] / spread, unlabelled[:, used] / spread
    theta = np.append(np.zeros(len(used)), np.log(prior / (1 - prior))).astype(np.float32)
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    prior = np.float32(prior)

    def slope(x: np.ndarray, error: np.ndarray) -> np.ndarray:
        return np.append(error @ x, error.sum()) / np.float32(max(len(x), 1))

    for step in range(1, steps + 1):
        zp, zu = (np.clip(x @ theta[:-1] + theta[-1], -60, 60) for x in (p, u))
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        negative_slope = slope(u, su) - prior * slope(p, sp)
        total = prior * slope(p, sp - 1) + negative_slope if negative >= 0 else -negative_slope
        total[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * total, 0.999 * second + 0.001 * total ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(positive.shape[1], np.float32)
    weights[used] = theta[:-1] / spread
    return LinearModel(weights, float(theta[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.3) -> float:
    """Share of good texts among unlabelled ones, from the features of both.

    Where a ranking has set the bad texts apart, the unlabelled texts above a score are all good,
    so their share is the prior times that of the positives above it.  The smallest such ratio over
    all scores with at least ``least`` of the positives above them is taken, with a margin for chance.
    """
    if not len(unlabelled):
        return 0.5
    ranking = fit_positive_unlabelled(positive, unlabelled, 0.5)
    p, u = (np.sort(x @ ranking.weights) for x in (positive, unlabelled))
    cuts = p[:int(len(p) * (1 - least)) + 1]
    above_p, above_u = (1 - np.searchsorted(x, cuts) / len(x) for x in (p, u))
    margin = np.sqrt(above_u * (1 - above_u) / len(u) + above_p * (1 - above_p) / len(p))
    return float(np.clip(((above_u + margin) / above_p).min(), 0.01, 0.99))


def _features(texts: DataFrame) -> np.ndarray:
    rows = map_columns(texts.select("text"), lambda t: {"x": [form_features(s).astype(np.float16).tobytes() for s in t]},
                       "x binary").toPandas()["x"]
    return np.frombuffer(b"".join(rows), np.float16).reshape(-1, N_FEATURES).astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                max_unlabelled: int = MAX_UNLABELLED) -> LinearModel:
    """Learn from at most so many labelled documents and unlabelled ones."""
    positive = _features(labelled_texts(documents, labels, "quality", max_labelled).where("label = 1").repartition(12))
    if not len(positive):
        return LinearModel(np.zeros(N_FEATURES, np.float32), 0.0)
    web = first_by_hash(documents.select("doc_id").where(F.col("doc_id").isNotNull()), "doc_id", max_unlabelled)
    unlabelled = _features(documents.join(F.broadcast(web.distinct()), "doc_id").repartition(12))
    return fit_positive_unlabelled(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_quality(documents: DataFrame, model: LinearModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents``."""

    def score(ids: list, texts: list) -> dict:
        return {"doc_id": ids, "score": [model.score(t) for t in texts]}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 or more counts as good."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
