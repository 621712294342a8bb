"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def first_by_hash(ids: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``key``: the same rows
    whatever the partitioning."""
    return ids.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(limit)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled ids outside the held-out fold.

    Null labels are left out; an id labelled twice takes the larger label.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = first_by_hash(known, "doc_id", limit)
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))
