"""The streaming jobs.  Each takes the folder that delivered files arrive
in, an output folder and a checkpoint folder, processes what is available,
``files_per_trigger`` files at a time, and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import normalize_tokens, remove_stopwords
from agora.operators.cleaning import stop_word_values
from agora.operators.ingest import ingest_batch
from agora.operators.keywords import GROUP_KEYS, threshold_terms
from agora.operators.features import document_counts, tfidf, vocabulary
from agora.sources.tables import SPEECHES_SCHEMA
from agora.streaming.common import (
    VersionedTable,
    null_safe_anti,
    run_available,
    speech_stream,
    without_redeliveries,
)

LATE_AFTER_DAYS = 30


def _cleaned_stream(stream: DataFrame, stop_words: DataFrame, columns=()) -> DataFrame:
    words = stop_word_values(stop_words)
    if words is None:
        raise ValueError("stop list too large to inline in a stream")
    return (stream.select("speech_id", *columns,
                          normalize_tokens("cleaned_speech").alias("tokens"))
            .withColumn("kept", remove_stopwords("tokens", words))
            .where(F.size("kept") >= 2))


# ---------------------------------------------------------------- ingest

def ingest_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                  files_per_trigger: int = 1) -> DataFrame:
    """Validate, de-duplicate, quarantine and merge arriving records into
    ``out/clean`` (partitioned by shard) and ``out/quarantine``."""
    stream = without_redeliveries(speech_stream(spark, source, files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch.sparkSession, batch, out)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return spark.read.schema(SPEECHES_SCHEMA).parquet(f"{out}/clean")


# ---------------------------------------------------------------- term totals

def term_totals_stream(spark: SparkSession, source: str, stop_words: DataFrame,
                       out: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Running ``(term, total_tf, df)`` over kept tokens of documents.

    Each document contributes one occurrence row per kept token and one
    document row per distinct kept token; a single streaming aggregation
    keyed by term sums both.  The table is replaced after every batch."""
    docs = _cleaned_stream(without_redeliveries(speech_stream(spark, source, files_per_trigger)),
                           stop_words)
    occurrences = docs.select(F.explode("kept").alias("term"),
                              F.lit(1).alias("occ"), F.lit(0).alias("doc"))
    presence = docs.select(F.explode(F.array_distinct("kept")).alias("term"),
                           F.lit(0).alias("occ"), F.lit(1).alias("doc"))
    totals = (occurrences.unionByName(presence).groupBy("term")
              .agg(F.sum("occ").cast("bigint").alias("total_tf"),
                   F.sum("doc").cast("bigint").alias("df")))
    table = VersionedTable(out)
    run_available(totals.writeStream.outputMode("complete")
                  .foreachBatch(lambda b, i: table.write(b, i)), checkpoint)
    return table.read(spark)


# ---------------------------------------------------------------- sitting activity

def _activity_state(key, batches, state):
    import json

    import pandas as pd

    if state.exists:
        count, members = state.get
        members = set(json.loads(members))
    else:
        count, members = 0, set()
    for pdf in batches:
        count += len(pdf)
        members.update(m for m in pdf["member_name"].tolist() if m is not None)
    state.update((count, json.dumps(sorted(members), ensure_ascii=False)))
    yield pd.DataFrame({"sitting_date": [key[0]], "political_party": [key[1]],
                        "speeches": [count], "speakers": [len(members)]})


def late_condition(late_after_days: int = LATE_AFTER_DAYS):
    """True when a record arrived more than ``late_after_days`` after its
    sitting day's midnight (UTC)."""
    limit_days = F.unix_date(F.col("sitting_date")) + F.lit(late_after_days)
    return F.unix_micros(F.col("ingested_at")) > limit_days.cast("bigint") * F.lit(86_400_000_000)


def sitting_activity_stream(spark: SparkSession, source: str, out: str,
                            checkpoint: str, late_after_days: int = LATE_AFTER_DAYS,
                            files_per_trigger: int = 1) -> DataFrame:
    """Speeches and distinct speakers per (sitting day, party) from on-time
    records; late records go to ``out/late``.  The counts per key live in
    streaming state (the set of speakers of one day and party), and the
    table ``out/counts`` is merged with the changed keys after each batch."""
    stream = without_redeliveries(speech_stream(spark, source, files_per_trigger))
    tagged = stream.withColumn("is_late", late_condition(late_after_days))
    counts = (tagged.where(~F.col("is_late"))
              .select("sitting_date", "political_party", "member_name")
              .groupBy("sitting_date", "political_party")
              .applyInPandasWithState(
                  _activity_state,
                  "sitting_date date, political_party string, speeches long, speakers long",
                  "speeches long, members string", "update", "NoTimeout"))
    late_path = f"{out}/late"
    table = VersionedTable(f"{out}/counts")
    keys = ["sitting_date", "political_party"]

    def late_batch(batch: DataFrame, batch_id: int) -> None:
        from agora.operators.ingest import merge_new
        merge_new(batch.sparkSession, batch.where(F.col("is_late")).drop("is_late"),
                  late_path, keys=("shard", "speech_id"))

    def counts_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        previous = table.read(s, before=batch_id)
        merged = batch if previous is None else \
            null_safe_anti(previous, batch, keys).unionByName(batch)
        table.write(merged, batch_id)

    run_available(tagged.writeStream.foreachBatch(late_batch), f"{checkpoint}/late")
    run_available(counts.writeStream.outputMode("update").foreachBatch(counts_batch),
                  f"{checkpoint}/counts")
    return table.read(spark)


# ---------------------------------------------------------------- keyword refresh

def keyword_refresh_stream(spark: SparkSession, source: str, stop_words: DataFrame,
                           out: str, checkpoint: str, max_df: float = 0.3,
                           size: int = 100, threshold: float = 4.0,
                           files_per_trigger: int = 1) -> DataFrame:
    """Keep per (speaker, party) keywords current as speeches arrive.

    Streaming state holds the term counts of every group document; after
    each batch the changed counts are merged into ``out/group_terms`` and
    the vocabulary, weights and keywords are recomputed from that table
    (groups times terms, far smaller than the corpus) into ``out/keywords``.
    """
    docs = _cleaned_stream(without_redeliveries(speech_stream(spark, source, files_per_trigger)),
                           stop_words, GROUP_KEYS)
    counts = (docs.select(*GROUP_KEYS, F.explode("tokens").alias("term"))
              .groupBy(*GROUP_KEYS, "term").agg(F.count(F.lit(1)).alias("tf")))
    terms_table = VersionedTable(f"{out}/group_terms")
    keywords_table = VersionedTable(f"{out}/keywords")
    keys = [*GROUP_KEYS, "term"]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        previous = terms_table.read(s, before=batch_id)
        merged = batch if previous is None else \
            null_safe_anti(previous, batch, keys).unionByName(batch)
        terms_table.write(merged, batch_id)
        tf = terms_table.read(s)
        n = document_counts(tf, list(GROUP_KEYS))
        vocab = vocabulary(tf, n, (), max_df, size)
        keywords = threshold_terms(tfidf(tf, vocab, ()), GROUP_KEYS, threshold)
        keywords_table.write(keywords, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(refresh), checkpoint)
    return keywords_table.read(spark)
