"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters.

* Distinct speakers use Spark's HyperLogLog++ (``approx_count_distinct``),
  a fixed-size register array per group.
* Length quantiles use Spark's Greenwald-Khanna sketch
  (``percentile_approx``); with accuracy ``A`` the rank error is at most
  ``n / A``.
* Heavy hitters use a Misra-Gries summary of ``capacity`` counters per
  partition (pandas inside the task), merged by summing: each estimate
  undercounts by at most ``T / (capacity + 1)`` for ``T`` tokens in total,
  whatever the number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.materialize import materialize


def approx_quantiles_by(df: DataFrame, group_cols: Sequence[str], col: str,
                        probs: Sequence[float], names: Sequence[str],
                        accuracy: int = 10_000) -> DataFrame:
    """Per group: the row count and ``percentile_approx`` of ``col``."""
    q = F.percentile_approx(col, list(probs), accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*group_cols, "n",
                      *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def _misra_gries(capacity: int, term_col: str, count_col: str):
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf.groupby(term_col, sort=False)[count_col].sum()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"term": summary.index.astype(object),
                            "count": summary.to_numpy(dtype="int64")})
        # One extra row (term null) carries the partition's token total.
        yield pd.concat([out, pd.DataFrame({"term": [None], "count": [total]})],
                        ignore_index=True)
    return summarise


def heavy_hitters(counts: DataFrame, support: float = 0.001, error: float = 0.0005,
                  term_col: str = "term", count_col: str = "tf") -> DataFrame:
    """Terms with at least ``support`` of all occurrences, in one pass.

    ``counts`` holds ``(term, tf)`` rows (for instance per-document term
    counts, which are local to their partition).  Each partition keeps a
    Misra-Gries summary with ``capacity = ceil(2 / error) - 1`` counters, so
    the summed estimates undercount by at most ``error / 2`` of the total.
    A term is reported when its estimate reaches ``support - error / 2`` of
    the total: every term above ``support`` is reported, none below
    ``support - error`` is, and each estimate is within ``error / 2``.
    """
    capacity = max(1, math.ceil(2.0 / error) - 1)
    partial = counts.select(term_col, count_col).mapInPandas(
        _misra_gries(capacity, term_col, count_col), "term string, count bigint")
    # The merged summaries are small (partitions x capacity rows at most);
    # materialising them keeps the one pass over the data a single pass,
    # although the total is read separately.
    merged = materialize(partial.groupBy("term").agg(F.sum("count").alias("estimate")))
    total = merged.where(F.col("term").isNull()).select("estimate").scalar()
    cut = F.lit(support - error / 2.0) * total
    return (merged.where(F.col("term").isNotNull() & (F.col("estimate") >= cut))
            .select("term", F.col("estimate").cast("bigint").alias("estimate")))
