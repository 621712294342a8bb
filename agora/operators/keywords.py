"""Keywords of group documents.

A group document is all tokens of the speeches that share a key (speaker
and party, or party alone).  Its keywords are its vocabulary terms whose
TF-IDF weight lies strictly *below* a threshold, listed in vocabulary
order: terms that a group uses but that are not dominated by one heavy
weight.  ``keep="above"`` gives the complement (weights at or above).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.features import fit_tfidf

GROUP_KEYS = ("member_name", "political_party")


def threshold_terms(weights: DataFrame, group_cols: Sequence[str],
                    threshold: float = 4.0, keep: str = "below",
                    min_terms: int = 2, out_col: str = "keywords") -> DataFrame:
    """Per group, its terms on one side of ``threshold`` in ``term_id``
    order; only groups with at least ``min_terms`` such terms."""
    if keep == "below":
        picked = weights.where(F.col("weight") < threshold)
    elif keep == "above":
        picked = weights.where(F.col("weight") >= threshold)
    else:
        raise ValueError("keep must be 'below' or 'above'")
    return (picked.groupBy(*group_cols)
            .agg(F.array_sort(F.collect_list(F.struct("term_id", "term"))).alias("_t"))
            .where(F.size("_t") >= min_terms)
            .select(*group_cols, F.col("_t.term").alias(out_col)))


def group_term_weights(corpus: DataFrame, group_cols: Sequence[str] = GROUP_KEYS,
                       scope_cols: Sequence[str] = (), terms_col: str = "tokens",
                       max_df: float = 0.3, size: int = 100):
    """TF-IDF of group documents: returns ``(vocab, weights)``.  The terms
    are ``terms_col`` of the corpus rows (normalised tokens, stop words
    included, by default)."""
    return fit_tfidf(corpus, terms_col, list(group_cols), scope_cols, max_df, size)


def group_keywords(corpus: DataFrame, group_cols: Sequence[str] = GROUP_KEYS,
                   scope_cols: Sequence[str] = (), terms_col: str = "tokens",
                   max_df: float = 0.3, size: int = 100, threshold: float = 4.0,
                   keep: str = "below", min_terms: int = 2,
                   out_col: str = "keywords") -> DataFrame:
    """Keywords per group (and scope) over the cleaned corpus."""
    _, weights = group_term_weights(corpus, group_cols, scope_cols, terms_col, max_df, size)
    return threshold_terms(weights, [*scope_cols, *group_cols], threshold, keep,
                           min_terms, out_col)
