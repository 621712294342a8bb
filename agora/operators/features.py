"""Vocabulary and TF-IDF in long form.

Documents become rows ``(scope..., doc..., term, tf)``: the form aggregates
partially on the map side, needs no UDF and serves single speeches and
merged group documents alike.  Everything is computed per *scope* (a shard,
a parliamentary period, or nothing for the whole corpus) in one plan, so a
scoped run equals separate runs on each scope.

Rules (shared with Spark ML's ``CountVectorizer`` and ``IDF``):

* a term is eligible when ``df <= max_df * N`` (inclusive; ``max_df >= 1``
  is an absolute document count), ``N`` being the scope's documents;
* eligible terms rank by total count, descending, ties by term (code
  point order); ``term_id`` is the 0-based rank and only ``size`` are kept;
* ``idf = ln((N + 1) / (df + 1))`` and ``weight = tf * idf``, unnormalised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.joins import join_keys


def term_frequencies(docs: DataFrame, terms_col: str, doc_cols: Sequence[str],
                     scope_cols: Sequence[str] = ()) -> DataFrame:
    """``(scope..., doc..., term, tf)`` with one row per term present.

    When ``docs`` is already hash-partitioned on a document key (as after
    de-duplication on ``speech_id``) the count needs no further shuffle;
    for group documents it shuffles once on ``(group, term)`` after a
    map-side partial count, so a very large group is spread over terms.
    """
    keys = [*scope_cols, *doc_cols]
    return (docs.select(*keys, F.explode(terms_col).alias("term"))
            .groupBy(*keys, "term")
            .agg(F.count(F.lit(1)).alias("tf")))


def document_counts(docs: DataFrame, doc_cols: Sequence[str],
                    scope_cols: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """``(scope..., n_docs)``: documents per scope.  Null keys count as a
    document of their own.  ``unique`` says rows are already distinct."""
    keys = [*scope_cols, *doc_cols]
    d = docs.select(*keys)
    if not unique:
        d = d.distinct()
    return d.groupBy(*scope_cols).agg(F.count(F.lit(1)).alias("n_docs"))


def _with_doc_count(stats: DataFrame, n_docs: DataFrame,
                    scope_cols: Sequence[str]) -> DataFrame:
    if scope_cols:
        return join_keys(stats, n_docs, scope_cols, "inner", null_safe=True)
    # One number for the whole corpus: a scalar subquery, evaluated once.
    return stats.withColumn("n_docs", n_docs.select("n_docs").scalar())


def term_stats(tf: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """``(scope..., term, total_tf, df)`` over all terms."""
    return (tf.groupBy(*scope_cols, "term")
            .agg(F.sum("tf").alias("total_tf"), F.count(F.lit(1)).alias("df")))


# Slices in which the terms of a scope are ranked before they meet.
TERM_SLICES = 32


def vocabulary(tf: DataFrame, n_docs: DataFrame, scope_cols: Sequence[str] = (),
               max_df: float = 1.0, size: int = 1 << 18) -> DataFrame:
    """``(scope..., term_id, term, total_tf, df, n_docs, idf)``.

    The top-``size`` cut is a distributed top-k: for the whole corpus an
    ``ORDER BY ... LIMIT`` (per-partition top-k, then a merge of bounded
    size); per scope the best of each of :data:`TERM_SLICES` slices of the
    terms, then the best of those, so that no task ranks a whole scope.
    """
    stats = _with_doc_count(term_stats(tf, scope_cols), n_docs, scope_cols)
    bound = (F.lit(float(max_df)) if max_df >= 1.0
             else F.lit(float(max_df)) * F.col("n_docs"))
    eligible = stats.where(F.col("df") <= bound)
    order = [F.desc("total_tf"), F.asc("term")]
    if scope_cols:
        term_slice = F.pmod(F.xxhash64("term"), F.lit(TERM_SLICES))
        sliced = Window.partitionBy(*scope_cols, term_slice).orderBy(*order)
        eligible = (eligible.withColumn("_rank", F.row_number().over(sliced))
                    .where(F.col("_rank") <= size).drop("_rank"))
        w = Window.partitionBy(*scope_cols).orderBy(*order)
        ranked = (eligible.withColumn("_rank", F.row_number().over(w))
                  .where(F.col("_rank") <= size))
    else:
        top = eligible.orderBy(*order).limit(size)
        ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        *scope_cols,
        (F.col("_rank") - 1).cast("int").alias("term_id"),
        "term", "total_tf", "df", "n_docs",
        F.log((F.col("n_docs") + 1) / (F.col("df") + 1)).alias("idf"))


def tfidf(tf: DataFrame, vocab: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """``(scope..., doc..., term_id, term, tf, weight)`` for vocabulary terms.

    The vocabulary has at most ``size`` rows for each of a handful of scopes
    and is broadcast, so the counts, which grow with the corpus, are neither
    shuffled nor sorted.
    """
    v = vocab.select(*scope_cols, "term", "term_id", "idf")
    out = join_keys(tf, v, [*scope_cols, "term"], "inner",
                    broadcast_right=True, null_safe=bool(scope_cols))
    return (out.withColumn("weight", F.col("tf") * F.col("idf"))
            .drop("idf"))


def fit_tfidf(docs: DataFrame, terms_col: str, doc_cols: Sequence[str],
              scope_cols: Sequence[str] = (), max_df: float = 1.0,
              size: int = 1 << 18, unique_docs: bool = False):
    """Vocabulary and weights in one go: returns ``(vocab, weights)``."""
    tf = term_frequencies(docs, terms_col, doc_cols, scope_cols)
    n = document_counts(docs, doc_cols, scope_cols, unique=unique_docs)
    vocab = vocabulary(tf, n, scope_cols, max_df, size)
    return vocab, tfidf(tf, vocab, scope_cols)
