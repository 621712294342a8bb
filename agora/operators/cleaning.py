"""Preparation of the speech corpus: de-duplication, stop list, cleaning.

The cleaned corpus is the shared input of every analysis: one row per
distinct speech, its normalised ``tokens`` and its stop-free ``kept``
tokens, restricted to speeches that keep enough tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import drop_short_tokens, normalize_tokens, remove_stopwords

# Above this many distinct stop words the list is not inlined into the plan;
# removal then runs as an anti-join instead.
MAX_INLINE_STOP_WORDS = 50_000

# A task counts the terms of so many speeches in a few hundred MB of memory.
SPEECHES_PER_PARTITION = 10_000


def speech_partitions(speeches: DataFrame) -> int:
    """Partitions for work on whole speeches: the session's shuffle partitions,
    or that many times over when they would hold too many rows."""
    n = int(speeches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return n * max(1, -(-speeches.count() // (n * SPEECHES_PER_PARTITION)))


def distinct_speeches(speeches: DataFrame, key: str = "speech_id", partitions: int | None = None) -> DataFrame:
    """One row per speech: re-deliveries are exact copies, keep any one.

    Rows are hash-partitioned on ``key`` first, so the one sort that the
    de-duplication needs runs after the shuffle, spread over all tasks,
    rather than map-side in each scan task (copies are rare, so a map-side
    pass would shrink almost nothing).  The partition count is given
    explicitly (:func:`speech_partitions` unless set), so adaptive execution
    keeps the hash partitioning instead of coalescing it away: it survives
    materialisation, and later per-speech aggregations reuse it without
    another shuffle.
    """
    return speeches.repartition(partitions or speech_partitions(speeches), key).dropDuplicates([key])


def stop_list(stop_words: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct lower-cased stop-list lines, untrimmed (a blank line is "")."""
    return stop_words.select(F.lower(F.col(line_col)).alias("word")).distinct()


def stop_word_values(stop_words: DataFrame, line_col: str = "line",
                     max_words: int = MAX_INLINE_STOP_WORDS) -> list[str] | None:
    """The stop list as a Python list when it has at most ``max_words``
    distinct words, else ``None`` (the caller then joins instead)."""
    rows = stop_list(stop_words, line_col).limit(max_words + 1).collect()
    if len(rows) > max_words:
        return None
    return [r["word"] for r in rows]


def remove_stopwords_by_join(df: DataFrame, key: str, tokens_col: str,
                             out_col: str, stop_words: DataFrame,
                             line_col: str = "line") -> DataFrame:
    """Stop-word removal for lists too large to inline: explode with
    positions, anti-join the list, and gather the survivors in order."""
    words = stop_list(stop_words, line_col)
    exploded = (df.select(key, F.posexplode(tokens_col).alias("pos", "tok"))
                .join(words, F.col("tok") == F.col("word"), "left_anti"))
    kept = (exploded.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "tok"))).alias("_kept"))
            .select(key, F.col("_kept.tok").alias(out_col)))
    return (df.join(kept, key, "left")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>"))))


def with_kept_tokens(df: DataFrame, stop_words: DataFrame, tokens_col: str = "tokens",
                     out_col: str = "kept", key: str = "speech_id") -> DataFrame:
    """Add the stop-free copy of ``tokens_col`` as ``out_col``."""
    words = stop_word_values(stop_words)
    if words is None:
        return remove_stopwords_by_join(df, key, tokens_col, out_col, stop_words)
    return df.withColumn(out_col, remove_stopwords(tokens_col, words))


def clean_corpus(speeches: DataFrame, stop_words: DataFrame, min_kept: int = 2,
                 min_token_len: int | None = None,
                 columns: Sequence[str] = ("shard", "member_name", "political_party"),
                 key: str = "speech_id", source_col: str = "cleaned_speech",
                 dedupe: bool = True, partitions: int | None = None) -> DataFrame:
    """Cleaned corpus: ``key, *columns, tokens, kept``.

    * ``tokens``: normalised tokens (:func:`normalize_tokens`); with
      ``min_token_len`` only tokens that long survive, and speeches left
      with none are dropped.
    * ``kept``: ``tokens`` without stop words; only speeches with at least
      ``min_kept`` kept tokens are returned.

    The size filter is pushed below the projection by the optimizer, which
    then evaluates the token expressions twice; callers that materialise
    the corpus pass ``min_kept=0`` and filter after materialising.
    """
    df = speeches.select(key, *columns, source_col)
    if dedupe:
        df = distinct_speeches(df, key, partitions)
    df = df.select(key, *columns, normalize_tokens(source_col).alias("tokens"))
    if min_token_len is not None:
        df = (df.withColumn("tokens", drop_short_tokens("tokens", min_token_len))
              .where(F.size("tokens") > 0))
    df = with_kept_tokens(df, stop_words, "tokens", "kept", key)
    if min_kept:
        df = df.where(F.size("kept") >= min_kept)
    return df
