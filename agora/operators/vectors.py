"""ML vectors from token arrays and a fitted vocabulary.

MLlib estimators (linear SVM, bisecting k-means, SVD, min-max scaling) need
a vector column.  The vectors are made in the JVM from the token arrays:
``CountVectorizerModel.from_vocabulary`` counts the vocabulary terms and
``ElementwiseProduct`` multiplies by the IDF, so no Python touches the rows.
Only the vocabulary (bounded by its size parameter) reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame


def vocabulary_lists(vocab: DataFrame) -> tuple[list[str], list[float]]:
    """Terms and IDF values of a (single-scope) vocabulary, by term_id."""
    terms, idf, _ = vocabulary_with_size(vocab)
    return terms, idf


def vocabulary_with_size(vocab: DataFrame) -> tuple[list[str], list[float], int]:
    """Terms, IDF values and the number of documents the vocabulary was
    fitted on (0 when it is empty), in one small collect."""
    rows = vocab.select("term_id", "term", "idf", "n_docs").orderBy("term_id").collect()
    n_docs = int(rows[0]["n_docs"]) if rows else 0
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows], n_docs


def tfidf_vectors(docs: DataFrame, terms_col: str, terms: list[str], idf: list[float],
                  out_col: str = "features") -> DataFrame:
    """Add a sparse TF-IDF vector over ``terms`` (index = term_id)."""
    counts = CountVectorizerModel.from_vocabulary(
        terms, inputCol=terms_col, outputCol="_tf_counts")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf),
                               inputCol="_tf_counts", outputCol=out_col)
    return scale.transform(counts.transform(docs)).drop("_tf_counts")
