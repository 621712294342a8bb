"""Latent topics: truncated SVD of the TF-IDF matrix, per scope.

The document-term matrix of a scope is factorised by MLlib's distributed
``RowMatrix.computeSVD`` (the rows stay in the JVM; only ``k`` singular
values and the ``terms x k`` right factor, bounded by the vocabulary size,
come back to the driver).  The SVD is uncentred, so it is not PCA.

Conventions:

* topics are numbered by descending singular value; values below
  ``rcond`` times the largest are dropped, so fewer than ``k`` may remain;
* a singular vector's sign is arbitrary, so each right singular vector is
  flipped to make its largest-magnitude entry positive before ranking;
* a topic's terms are its ``n_terms`` largest entries, ties by term id.

Scopes (shards, periods) are factorised one after another: each
factorisation is a series of distributed matrix-vector products over the
scope's rows of one materialised table, steered by ARPACK on the driver,
and ARPACK keeps static state, so two factorisations must not interleave.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Rows per partition of the matrix handed to the solver: each solver
# iteration is one Spark job over these partitions, so small matrices get
# one partition and large ones one per this many rows.
ROWS_PER_PARTITION = 200_000

# A scope whose dense matrix (documents x vocabulary terms) has at most this
# many cells -- 128 MB of doubles -- is factorised exactly on the driver
# (LAPACK), as MLlib itself does for small matrices; larger ones go to the
# distributed solver.  Only the bounded non-zero entries are collected.
LOCAL_MAX_CELLS = 16_000_000


def local_svd(entries, n_rows: int, n_cols: int, k: int, rcond: float = 1e-9):
    """``(sigma, V)`` from the entries of a small matrix: ``(row, col,
    value)`` tuples or a tuple of three NumPy arrays.

    The top ``k`` pairs come from the eigen-decomposition of the smaller
    Gram matrix (``A A^T`` or ``A^T A``), an order of magnitude faster than a
    full SVD of a wide matrix.  Squaring limits the precision of values far
    below the largest, so when a kept value is under 1e-6 of the largest the
    scope is redone with a full SVD.
    """
    a = np.zeros((n_rows, n_cols))
    if isinstance(entries, tuple):
        rows, cols, vals = entries
    else:
        rows, cols, vals = (np.asarray(x) for x in zip(*entries)) if entries else ([], [], [])
    np.add.at(a, (np.asarray(rows, dtype=np.int64), np.asarray(cols, dtype=np.int64)),
              np.asarray(vals, dtype=float))
    sigma, v = _gram_svd(a, k)
    if len(sigma) and sigma[-1] < 1e-6 * sigma[0]:
        _, sigma, vt = np.linalg.svd(a, full_matrices=False)
        sigma, v = sigma[:k], vt[:k].T
    if len(sigma) and sigma[0] > 0:
        keep = sigma >= rcond * sigma[0]
        sigma, v = sigma[keep], v[:, keep]
    else:
        sigma, v = sigma[:0], v[:, :0]
    return sigma, orient(v)


def _gram_svd(a: np.ndarray, k: int):
    m, n = a.shape
    if m <= n:
        w, q = np.linalg.eigh(a @ a.T)
        order = np.argsort(w)[::-1][:k]
        w = np.clip(w[order], 0.0, None)
        sigma = np.sqrt(w)
        nz = sigma > 0
        v = np.zeros((n, len(order)))
        v[:, nz] = (a.T @ q[:, order[nz]]) / sigma[nz]
        return sigma, v
    w, q = np.linalg.eigh(a.T @ a)
    order = np.argsort(w)[::-1][:k]
    return np.sqrt(np.clip(w[order], 0.0, None)), q[:, order]


def truncated_svd(vectors: DataFrame, n_cols: int, k: int = 10,
                  features_col: str = "features", rcond: float = 1e-9,
                  n_rows: int | None = None):
    """``(sigma, V)`` of the matrix whose rows are ``features_col``;
    ``sigma`` descending, tiny values dropped, signs normalised."""
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    k = min(k, n_cols)
    if k <= 0:
        return np.zeros(0), np.zeros((n_cols, 0))
    rows = MLUtils.convertVectorColumnsFromML(vectors.select(features_col), features_col)
    if n_rows is not None:
        rows = rows.repartition(max(1, -(-n_rows // ROWS_PER_PARTITION)))
    matrix = RowMatrix(rows)
    # The solver makes one pass per iteration: keep the JVM-side rows in
    # memory (spilling to disk) for the factorisation, then release them.
    jrows = matrix._java_matrix_wrapper._java_model.rows()
    sc = vectors.sparkSession.sparkContext
    jrows.persist(sc._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK())
    try:
        svd = matrix.computeSVD(k, computeU=False, rCond=rcond)
        v = np.asarray(svd.V.toArray(), dtype=float)
        # The solver takes roots of eigenvalues, which turns rounding errors
        # into small singular values; the length of A v has no such floor.
        lengths = matrix.multiply(svd.V).computeColumnSummaryStatistics().normL2() if v.size else []
    finally:
        jrows.unpersist(False)
    sigma = np.asarray(lengths, dtype=float)
    order = np.argsort(-sigma, kind="stable")
    sigma, v = sigma[order], v[:, order]
    if len(sigma):
        keep = sigma >= rcond * sigma[0]
        sigma, v = sigma[keep], v[:, keep]
    return sigma, orient(v)


def orient(v: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive."""
    v = v.copy()
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return v


def top_terms(v: np.ndarray, n_terms: int = 8) -> list[list[tuple[int, int, float]]]:
    """Per topic, ``(rank, term_id, weight)`` of its largest entries,
    ties by lower term id."""
    out = []
    ids = np.arange(v.shape[0])
    for j in range(v.shape[1]):
        order = np.lexsort((ids, -v[:, j]))[:n_terms]
        out.append([(r + 1, int(t), float(v[t, j])) for r, t in enumerate(order)])
    return out


def scope_values(docs: DataFrame, scope_cols: Sequence[str]) -> list[tuple]:
    """The distinct scope keys (a handful: shards or periods)."""
    if not scope_cols:
        return [()]
    return [tuple(r) for r in docs.select(*scope_cols).distinct().collect()]


def scope_filter(scope_cols: Sequence[str], values: tuple):
    cond = F.lit(True)
    for c, v in zip(scope_cols, values):
        cond = cond & F.col(c).eqNullSafe(F.lit(v))
    return cond


# Scopes factorised locally are collected together, in batches whose dense
# size stays under this many cells in total.
LOCAL_BATCH_CELLS = 4 * LOCAL_MAX_CELLS


def _local_weights(docs: DataFrame, vocab: DataFrame, scope_cols: Sequence[str],
                   terms_col: str, scopes: list[tuple]):
    """``{scope: (rows, term_ids, weights)}`` NumPy arrays for the given
    scopes, rows numbered 0..n-1 per scope, from one Spark job (the caller
    bounds their total size)."""
    from agora.operators.features import term_frequencies, tfidf

    cond = F.lit(False)
    for s in scopes:
        cond = cond | scope_filter(scope_cols, s)
    # Any row number will do: it only tells the documents of a scope apart.
    part = docs.where(cond).withColumn("_doc", F.monotonically_increasing_id())
    tf = term_frequencies(part, terms_col, ["_doc"], scope_cols)
    w = tfidf(tf, vocab.where(cond), scope_cols).select(*scope_cols, "_doc", "term_id",
                                                        "weight")
    pdf = w.toPandas()
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    out: dict[tuple, tuple] = {s: empty for s in scopes}
    if not len(pdf):
        return out
    groups = pdf.groupby(list(scope_cols), sort=False) if scope_cols else [((), pdf)]
    for key, g in groups:
        key = key if isinstance(key, tuple) else (key,)
        rows = np.unique(g["_doc"].to_numpy(), return_inverse=True)[1]
        out[tuple(key)] = (rows, g["term_id"].to_numpy(np.int64), g["weight"].to_numpy(float))
    return out


def factorise_scopes(spark: SparkSession, docs: DataFrame, vocab: DataFrame,
                     scope_cols: Sequence[str], terms_col: str = "kept", k: int = 10,
                     scopes: list[tuple] | None = None, on_done=None) -> dict:
    """Run the truncated SVD of each scope's TF-IDF matrix.

    ``docs`` must hold ``terms_col`` and the scope columns (materialise it
    first: every scope reads it); ``vocab`` is the per-scope vocabulary.
    Scopes whose dense matrix is under :data:`LOCAL_MAX_CELLS` are collected
    together (one job per bounded batch) and factorised exactly with LAPACK;
    the others go to the distributed solver one by one.  Returns
    ``{scope: (terms, sigma, V)}``; ``on_done(pairs)`` is called with the
    ``(scope, result)`` pairs of each finished batch (used to write results
    incrementally, so a restarted job can skip them).
    """
    from agora.operators.vectors import tfidf_vectors

    scopes = scope_values(docs, scope_cols) if scopes is None else scopes
    by_scope: dict[tuple, list] = {s: [] for s in scopes}
    n_docs: dict[tuple, int] = {}
    for r in vocab.select(*scope_cols, "term_id", "term", "idf", "n_docs").collect():
        key = tuple(r[c] for c in scope_cols)
        if key in by_scope:
            by_scope[key].append((r["term_id"], r["term"], float(r["idf"])))
            n_docs[key] = int(r["n_docs"])
    results: dict[tuple, tuple] = {}

    def done(pairs):
        results.update(pairs)
        if on_done is not None and pairs:
            on_done(pairs)

    local, distributed = [], []
    for s in scopes:
        cells = n_docs.get(s, 0) * len(by_scope[s])
        if not by_scope[s]:
            done([(s, ([], np.zeros(0), np.zeros((0, 0))))])
        elif cells <= LOCAL_MAX_CELLS:
            local.append((s, cells))
        else:
            distributed.append(s)

    batch, size = [], 0
    for i, (s, cells) in enumerate(local):
        batch.append(s)
        size += cells
        if size >= LOCAL_BATCH_CELLS or i == len(local) - 1:
            entries = _local_weights(docs, vocab, scope_cols, terms_col, batch)
            pairs = []
            for b in batch:
                terms = [e[1] for e in sorted(by_scope[b])]
                rows, cols, vals = entries[b]
                n_b = int(rows.max()) + 1 if len(rows) else 1
                sigma, v = local_svd((rows, cols, vals), n_b, len(terms), k)
                pairs.append((b, (terms, sigma, v)))
            done(pairs)
            batch, size = [], 0

    for s in distributed:
        entries = sorted(by_scope[s])
        terms = [e[1] for e in entries]
        idf = [e[2] for e in entries]
        part = docs.where(scope_filter(scope_cols, s)).select(terms_col)
        vec = tfidf_vectors(part, terms_col, terms, idf)
        rows = n_docs.get(s, 0)
        # The rank is at most the number of documents: asking for more would
        # return solver noise as singular values.
        sigma, v = truncated_svd(vec, len(terms), min(k, rows), n_rows=rows)
        done([(s, (terms, sigma, v))])
    return {s: results[s] for s in scopes}


def _entries(vectors: DataFrame, features_col: str = "features"):
    """Non-zero ``(row, col, value)`` entries of a small vector table."""
    out = []
    for i, r in enumerate(vectors.select(features_col).collect()):
        x = r[0]
        out.extend((i, int(c), float(v)) for c, v in zip(x.indices, x.values))
    return out


TOPIC_FIELDS = [
    T.StructField("topic", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
]


def topic_rows(scope: tuple, result, n_terms: int = 8) -> list[tuple]:
    terms, sigma, v = result
    rows = []
    for topic, ranked in enumerate(top_terms(v, n_terms) if len(sigma) else []):
        for rank, term_id, weight in ranked:
            rows.append((*scope, topic, rank, terms[term_id], weight, float(sigma[topic])))
    return rows


def topics_frame(spark: SparkSession, results: dict, scope_fields: Sequence[T.StructField],
                 n_terms: int = 8) -> DataFrame:
    """``(scope..., topic, rank, term, weight, sigma)`` from the factors."""
    rows = [row for scope, res in results.items() for row in topic_rows(scope, res, n_terms)]
    return spark.createDataFrame(rows, T.StructType([*scope_fields, *TOPIC_FIELDS]))


def singular_values_frame(spark: SparkSession, results: dict,
                          scope_fields: Sequence[T.StructField]) -> DataFrame:
    rows = [(*scope, t, float(s)) for scope, (_, sigma, _) in results.items()
            for t, s in enumerate(sigma)]
    schema = T.StructType([*scope_fields, T.StructField("topic", T.IntegerType()),
                           T.StructField("sigma", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def right_factor_frame(spark: SparkSession, results: dict,
                       scope_fields: Sequence[T.StructField]) -> DataFrame:
    """``(scope..., term_id, v0, v1, ...)``: the right factors as a table with
    one row per vocabulary term and one column ``v / sigma`` per topic (0 for
    topics that a scope lacks), built column-wise and sent to the JVM through
    Arrow."""
    import pandas as pd

    k = max((len(sigma) for _, sigma, _ in results.values()), default=0)
    frames = []
    for scope, (terms, sigma, v) in results.items():
        if not len(sigma):
            continue
        part = {f.name: [value] * len(terms) for f, value in zip(scope_fields, scope)}
        part["term_id"] = np.arange(len(terms), dtype="int32")
        for j in range(k):
            part[f"v{j}"] = v[:, j] / sigma[j] if j < len(sigma) else np.zeros(len(terms))
        frames.append(pd.DataFrame(part))
    schema = T.StructType([*scope_fields, T.StructField("term_id", T.IntegerType()),
                           *[T.StructField(f"v{j}", T.DoubleType()) for j in range(k)]])
    if not frames:
        return spark.createDataFrame([], schema)
    from agora.operators.materialize import materialize

    # Written once and read as files, rather than embedded in every task's
    # plan as a local relation.
    return materialize(spark.createDataFrame(pd.concat(frames, ignore_index=True), schema))


def document_topics(weights: DataFrame, docs: DataFrame, factors: DataFrame,
                    sigmas: DataFrame, scope_cols: Sequence[str],
                    key: str = "speech_id") -> DataFrame:
    """``(scope..., key, topic, weight)`` with ``weight = x.v / sigma``
    for every document and topic of its scope (0 without vocabulary
    terms): ``U = A V diag(1/sigma)`` without materialising ``U`` in MLlib.

    The factors, bounded by the vocabulary, are broadcast, and a document's
    coordinates are summed side by side in one row."""
    scope_cols = list(scope_cols)
    columns = [c for c in factors.columns if c not in (*scope_cols, "term_id")]
    n_topics = sigmas.groupBy(*scope_cols).agg(F.count(F.lit(1)).cast("int").alias("_k"))
    rows = (docs.select(*scope_cols, key).join(F.broadcast(n_topics), scope_cols)
            if scope_cols else docs.select(key).withColumn("_k", n_topics.select("_k").scalar()))
    if columns:
        sums = (weights.join(F.broadcast(factors), [*scope_cols, "term_id"])
                .groupBy(*scope_cols, key)
                .agg(*[F.sum(F.col("weight") * F.col(c)).alias(c) for c in columns]))
        rows = rows.join(sums, [*scope_cols, key], "left")
    row = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in columns]).cast("array<double>")
    return rows.select(*scope_cols, key, F.posexplode(F.slice(row, F.lit(1), F.col("_k"))).alias("topic", "weight"))
