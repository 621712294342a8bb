"""Audits and profiles of the delivered speech table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_audit(df: DataFrame, markers: Sequence[str] = ("NULL", "null")) -> DataFrame:
    """``(column_name, flagged)`` for every column, in one aggregation.

    A string value is flagged when null or containing one of ``markers``
    (case-sensitive substrings, so ``annulled`` counts); other types are
    flagged only when null.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        pred = c.isNull()
        if isinstance(f.dataType, T.StringType):
            for m in markers:
                pred = pred | c.contains(m)
        aggs.append(F.count(F.when(pred, F.lit(1))).alias(f.name))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    return wide.selectExpr(
        f"stack({len(df.schema.fields)}, {pairs}) AS (column_name, flagged)")


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column (empty strings and arrays, and null
    elements inside arrays, are values)."""
    return df.na.drop(how="any")


def like_filter(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches an SQL LIKE ``pattern`` with no escape
    character; null never matches."""
    escape = next(ch for ch in ("\u0001", "\u0002", "\u0003", "\u0004")
                  if ch not in pattern)
    return df.where(F.like(F.col(col), F.lit(pattern), F.lit(escape)))


def unknown_labels(df: DataFrame, labels: DataFrame, col: str = "political_party",
                   label_col: str = "party_name") -> DataFrame:
    """Non-null values of ``col`` that equal no ``labels.label_col``, with
    the number of rows carrying each."""
    known = labels.select(F.col(label_col).alias(col)).distinct()
    return (df.where(F.col(col).isNotNull())
            .join(known, col, "left_anti")
            .groupBy(col).agg(F.count(F.lit(1)).alias("speeches")))


def corpus_profile(cleaned: DataFrame, scope_col: str = "shard",
                   min_kept: int = 2) -> DataFrame:
    """Per scope: ``speeches``, ``kept_speeches`` (at least ``min_kept`` kept
    tokens), ``tokens`` (all speeches), ``kept_tokens`` and distinct
    ``terms`` (kept tokens of kept speeches).

    ``cleaned`` is the corpus of *all* distinct speeches with ``tokens`` and
    ``kept`` (no size filter applied).
    """
    is_kept = F.size("kept") >= min_kept
    per = cleaned.groupBy(scope_col).agg(
        F.count(F.lit(1)).alias("speeches"),
        F.count(F.when(is_kept, F.lit(1))).alias("kept_speeches"),
        F.sum(F.size("tokens")).alias("tokens"),
        F.sum(F.when(is_kept, F.size("kept")).otherwise(F.lit(0))).alias("kept_tokens"))
    terms = (cleaned.where(is_kept)
             .select(scope_col, F.explode("kept").alias("term"))
             .distinct()
             .groupBy(scope_col).agg(F.count(F.lit(1)).alias("terms")))
    return (per.join(terms, scope_col, "left")
            .select(scope_col, "speeches", "kept_speeches",
                    F.col("tokens").cast("bigint").alias("tokens"),
                    F.col("kept_tokens").cast("bigint").alias("kept_tokens"),
                    F.coalesce(F.col("terms"), F.lit(0)).cast("bigint").alias("terms")))


def group_sizes(cleaned: DataFrame, group_cols: Sequence[str], min_kept: int = 2) -> DataFrame:
    """Per group: speeches, kept speeches and their tokens (stop words
    included); ``cleaned`` holds all distinct speeches, unfiltered."""
    is_kept = F.size("kept") >= min_kept
    return cleaned.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("speeches"),
        F.count(F.when(is_kept, F.lit(1))).alias("kept_speeches"),
        F.coalesce(F.sum(F.when(is_kept, F.size("tokens"))), F.lit(0))
        .cast("bigint").alias("tokens"))


def token_rows(corpus: DataFrame, key: str = "speech_id", tokens_col: str = "tokens",
               extra: Sequence[str] = ("member_name",)) -> DataFrame:
    """One row per token occurrence with its 1-based position."""
    return corpus.select(key, F.posexplode(tokens_col).alias("_pos", "token"), *extra) \
        .select(key, (F.col("_pos") + 1).cast("int").alias("position"), *extra, "token")


def label_index(df: DataFrame, col: str = "political_party",
                out_col: str = "label") -> DataFrame:
    """``(col, speeches, label)``: non-null labels numbered 0, 1, ... by
    frequency, most frequent first, ties by value; the label is a double as
    the classifiers expect.  The window runs over distinct labels only."""
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias("speeches")))
    w = Window.orderBy(F.desc("speeches"), F.asc(col))
    return counts.withColumn(out_col, (F.row_number().over(w) - 1).cast("double"))
