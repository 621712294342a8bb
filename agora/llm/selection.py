"""Choose the documents most like a target text collection, by importance resampling.

The features of a text are its runs of one to three words, hashed to buckets.
A bucket's gain is the logarithm of its share in the target over its share in the
documents, each smoothed by one.  A document's weight is the sum of the gains of its features,
its score adds Gumbel noise drawn from its id, and the highest scores are drawn:
sampling without replacement in proportion to the weights.

Bucket counts cover every text.  A first pass finds frequent words and word pairs,
whose CRCs all tasks then share; which ones they are affects only the speed.

A null or empty text has no features and weight 0.  Equal scores go to the smaller
id.  Repeated rows are counted, scored and drawn one by one.  A null id is hashed like an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.arrow import map_columns
from agora.llm.ngram_crc import MAX_WORDS, FrequentTerms, Head, NgramHasher
from agora.operators.materialize import materialize

BUCKETS = 10_000
SCALE = 1000
SEED = 42
PERCENT = 5
MIN_WORDS = 20
# Size of the head vocabulary, and the least share of a task's words or pairs that one of it has there.
HEAD_WORDS = 20_000
HEAD_PAIRS = 50_000
MIN_SHARE = 2e-5
_hashers: dict[int, tuple[Head, NgramHasher]] = {}


def frequent_terms(texts: DataFrame) -> Head:
    """The most frequent words and pairs of neighbouring words of the column ``text``."""

    def pack(terms: FrequentTerms) -> pa.RecordBatch:
        found = terms.most_frequent(MIN_SHARE)
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate((pa.binary(), pa.binary(), pa.int64()))],
                                          names=["first", "second", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = FrequentTerms()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                terms.add(batch.column(0).slice(at, 512).to_pylist())
                if len(terms.numbers) + len(terms.pairs) > MAX_WORDS:
                    yield pack(terms)
                    terms = FrequentTerms()
        yield pack(terms)

    counted = materialize(texts.select("text").mapInArrow(count, "first binary, second binary, n long")
                          .groupBy("first", "second").agg(F.sum("n").alias("n")))
    found = []
    for single, most in ((True, HEAD_WORDS), (False, HEAD_PAIRS)):
        own = counted.where((F.octet_length("second") == 0) == single)
        found.append(own.orderBy(F.desc("n"), "first", "second").limit(most).collect())
    return Head([bytes(r["first"]) for r in found[0]], [(bytes(r["first"]), bytes(r["second"])) for r in found[1]])


def _hasher(head: Head) -> NgramHasher:
    """One hasher for all batches of a task."""
    if id(head) not in _hashers:
        _hashers.clear()
        _hashers[id(head)] = head, NgramHasher(head)
    return _hashers[id(head)][1]


def bucket_counts(texts: DataFrame, head: Head, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                for _, states in _hasher(head).hash(batch.column(0).slice(at, 512).to_pylist())[1]:
                    totals += np.bincount(states % np.uint32(buckets), minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(totals[filled])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row a bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's smoothed log ratio of shares, in thousandths, rounded down."""
    n = len(source)
    s_total, t_total = float(source.sum() + n), float(target.sum() + n)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * s_total / ((s + 1.0) * t_total)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document."""
    head = frequent_terms(documents)
    gains = bucket_gains(bucket_counts(documents, head, buckets), bucket_counts(target, head, buckets)).astype(float)

    def weigh(ids: list, texts: list) -> dict:
        counts, found = _hasher(head).hash(texts)
        n_features, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for text, states in found:
            n_features += np.bincount(text, minlength=len(texts))
            weights += np.bincount(text, gains[states % np.uint32(buckets)], minlength=len(texts))
        return {"doc_id": ids, "n_words": counts, "n_features": n_features, "weight": weights.astype(np.int64)}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), weigh,
                       "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document; ``rank`` counts
    the drawn ones from the highest score, others have none.

    Drawn are ``percent`` of a hundred documents of at least ``min_words`` words.
    Ranks come from one sort of narrow rows spread over all tasks.
    """
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(drawn_by.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    score = F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform)))
    weighed = materialize(weigh_documents(documents, target, buckets))  # a sort reads its input twice
    scored = weighed.withColumn("score", score).withColumn("eligible", F.col("n_words") >= min_words)
    ordered = materialize(scored.orderBy(F.desc("eligible"), F.desc("score"), "doc_id").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    most = percent * sum(r["eligible"] for r in sizes) // 100
    before, starts = 0, {}
    for row in sizes:  # one row a partition
        starts[row["part"]], before = before, before + row["n"]
    first = documents.sparkSession.createDataFrame(list(starts.items()), "part long, before long")
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(first), "part", "left")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= most, rank).alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document, with ``benchmark`` as the target."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
