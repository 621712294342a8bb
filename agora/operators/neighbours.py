"""The most similar others of each item, by the cosine of sparse weight vectors.

Items are dealt into blocks of bounded size, and every two blocks meet in one group,
which multiplies their vectors as matrices and keeps each item's best others there.
The best of all groups are then ranked.  Terms that most items use thus
cost no more than rare ones, no pair of items is left out, and a group's memory
does not grow with the number of items.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.operators.materialize import materialize

ITEMS_PER_BLOCK = 200
# Terms that are multiplied at a time.
TERMS_PER_STEP = 10_000


def _cosines(vectors: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The cosine of each of the rows ``left`` with each of ``right``."""
    rows = np.repeat(np.arange(len(vectors)), vectors["terms"].map(len))
    codes = np.unique(np.concatenate(vectors["terms"].to_list()), return_inverse=True)[1]
    x = np.concatenate(vectors["weights"].to_list())
    x = x / np.sqrt(np.bincount(rows, x * x))[rows]
    order = np.argsort(codes, kind="stable")
    rows, codes, x = rows[order], codes[order], x[order]
    found = np.zeros((len(left), len(right)))
    for first in range(0, codes[-1] + 1, TERMS_PER_STEP):
        part = slice(*np.searchsorted(codes, [first, first + TERMS_PER_STEP]))
        dense = np.zeros((len(vectors), min(TERMS_PER_STEP, codes[-1] + 1 - first)))
        dense[rows[part], codes[part] - first] = x[part]
        found += dense[left] @ dense[right].T
    return found


def _best(items: np.ndarray, others: np.ndarray, similarity: np.ndarray, k: int) -> pd.DataFrame:
    """Each item's ``k`` most similar others, which come sorted, so that ties go to the first."""
    order = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    return pd.DataFrame({"item": np.repeat(items, order.shape[1]), "other": others[order].ravel(),
                         "similarity": np.take_along_axis(similarity, order, axis=1).ravel()})


def most_similar(weights: DataFrame, k: int = 10, decimals: int = 9, heavy_share: float | None = None) -> DataFrame:
    """``(item, rank, other, similarity)`` from positive weights ``(item, term, weight)``.

    Similarities are rounded before they are ranked; ties go by ``other``, and those
    of 0 are left out.  ``heavy_share`` is accepted for older callers and changes nothing:
    all terms are compared at once.
    """
    # One item's terms, at most the vocabulary, make one row.
    vectors = materialize(weights.groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("entries"))
                          .select("item", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights")))
    blocks = max(1, -(-vectors.count() // ITEMS_PER_BLOCK))
    block, other = F.col("block"), F.col("other_block")
    meetings = (vectors.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
                .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                .groupBy(F.least(block, other).alias("first"), F.greatest(block, other).alias("second")))

    def compare(key: tuple, met: pd.DataFrame) -> pd.DataFrame:
        met = met.sort_values("item", ignore_index=True)
        items = met["item"].to_numpy()
        left, right = (np.flatnonzero(met["block"] == number) for number in key)
        similarity = np.round(_cosines(met, left, right), decimals)
        if key[0] == key[1]:
            np.fill_diagonal(similarity, 0)
            best = _best(items[left], items[right], similarity, k)
        else:
            best = pd.concat([_best(items[left], items[right], similarity, k), _best(items[right], items[left], similarity.T, k)])
        return best[best["similarity"] > 0]

    kind = weights.schema["item"].dataType
    best = meetings.applyInPandas(compare, T.StructType([T.StructField("item", kind), T.StructField("other", kind),
                                                         T.StructField("similarity", T.DoubleType())]))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "other"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("item", "rank", "other", "similarity")
