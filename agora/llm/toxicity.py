"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

A document is the set of character n-grams of its lower-cased text.  From a
bounded labelled sample come, for each n-gram, the documents of either class
that hold it; the log of the ratio of its smoothed shares scales the feature,
and a logistic regression learns a weight on top (naive Bayes features in a
linear classifier, as Wang and Manning proposed in 2012).

Null and empty texts have no n-grams and get the score of the bias alone.
Texts of any length are read whole, in pieces.  Without labelled rows of both
classes every score is the smoothed share of toxic rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns
from agora.llm.samples import held_out, labelled_texts
from agora.operators.materialize import materialize

SIZES = (3, 4, 5, 6)
SLOT_BITS = 20
PIECE = 1 << 20
# Bounds of the fit: labelled documents, n-grams kept, fewest documents of one.
MAX_LABELLED = 16_000
MAX_FEATURES = 4_000
MIN_DOCUMENTS = 4


def ngram_hashes(text: str, sizes: tuple[int, ...] = SIZES) -> list[np.ndarray]:
    """32-bit hashes of every character n-gram, one array per size and piece."""
    text = f" {' '.join(text.lower().split())} "
    found = []
    for at in range(0, len(text), PIECE):
        piece = text[at:at + PIECE + max(sizes) - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        rolling = np.zeros(len(codes), np.uint32)
        for n in range(1, max(sizes) + 1):
            if len(codes) < n:
                break
            rolling = rolling[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
            if n in sizes:
                mixed = (rolling + np.uint32(n)) * np.uint32(0x9E3779B1)
                found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77))
    return found


@dataclass
class NgramLinearModel:
    """One chosen n-gram per slot of a hash table, with its weight."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slots[self.grams >> np.uint32(32 - SLOT_BITS)] = np.arange(len(self.grams), dtype=np.int32)

    def features(self, text: str | None) -> np.ndarray:
        """Positions of the model's n-grams that ``text`` holds, each once."""
        hits = [np.zeros(0, np.int32)]
        for hashes in ngram_hashes(text or ""):
            at = self.slots[hashes >> np.uint32(32 - SLOT_BITS)]
            known = np.flatnonzero(at >= 0)
            at = at[known]
            hits.append(at[self.grams[at] == hashes[known]])
        return np.unique(np.concatenate(hits))

    def score(self, text: str | None) -> float:
        z = self.bias + float(self.weights[self.features(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def ngram_counts(sample: DataFrame) -> DataFrame:
    """``(gram, toxic, clean)``: documents of either class that hold each n-gram."""

    def count(texts: list, labels: list) -> dict:
        grams, marks = [], []
        for text, label in zip(texts, labels, strict=True):
            own = np.unique(np.concatenate([np.zeros(0, np.uint32), *ngram_hashes(text)]))
            grams.append(own)
            marks.append(np.full(len(own), label))
        grams, marks = np.concatenate(grams), np.concatenate(marks)
        distinct, at = np.unique(grams, return_inverse=True)
        ones = np.bincount(at, marks == 1, len(distinct)).astype(np.int64)
        return {"gram": distinct.astype(np.int64), "toxic": ones,
                "clean": np.bincount(at, minlength=len(distinct)) - ones}

    return (map_columns(sample.select("text", "label"), count, "gram long, toxic long, clean long", 2048)
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, penalty: float = 1e-4,
                 steps: int = 100, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression over sparse scaled features."""
    lengths = np.array([len(r) for r in rows])
    owner, at = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows)
    value = scale[at]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    theta = np.append(np.zeros(len(scale)), np.log(share / (1 - share)))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(owner, value * theta[at], len(rows)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -60, 60))) - labels) / len(rows)
        slope = np.append(np.bincount(at, value * error[owner], len(scale)) + penalty * theta[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1] * scale, float(theta[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                 max_features: int = MAX_FEATURES, min_documents: int = MIN_DOCUMENTS) -> NgramLinearModel:
    """Learn the classifier from at most ``max_labelled`` labelled documents."""
    sample = materialize(labelled_texts(documents, labels, "toxic", max_labelled).repartition(12))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    bias = float(np.log((toxic + 0.5) / (clean + 0.5)))
    none = NgramLinearModel(np.zeros(0, np.uint32), np.zeros(0), bias)
    if not toxic or not clean:
        return none
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    apart = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) + 1e-6)
    chosen = (ngram_counts(sample).where(F.col("toxic") + F.col("clean") >= min_documents)
              .orderBy(apart.desc(), "gram").limit(max_features).toPandas())
    # Of two n-grams in one slot the more telling one, which comes first, stays.
    chosen = chosen.assign(slot=chosen["gram"] // (1 << (32 - SLOT_BITS))).drop_duplicates("slot")
    if chosen.empty:
        return none
    held, lacked = chosen["toxic"].to_numpy() + 1.0, chosen["clean"].to_numpy() + 1.0
    ratio = np.log((held / held.sum()) / (lacked / lacked.sum()))
    model = NgramLinearModel(chosen["gram"].to_numpy().astype(np.uint32), ratio, bias)

    def encode(texts: list, marks: list) -> dict:
        return {"at": [model.features(t).tobytes() for t in texts], "label": marks}

    rows = map_columns(sample.select("text", "label"), encode, "at binary, label int").toPandas()
    weights, bias = fit_logistic([np.frombuffer(r, np.int32) for r in rows["at"]],
                                 rows["label"].to_numpy().astype(float), ratio)
    return NgramLinearModel(model.grams, weights, bias)


def score_toxicity(documents: DataFrame, model: NgramLinearModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents``."""

    def score(ids: list, texts: list) -> dict:
        return {"doc_id": ids, "score": [model.score(t) for t in texts]}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a classifier fitted on ``labels``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
