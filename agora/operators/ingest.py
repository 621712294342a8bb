"""Ingest of delivered speech records into a clean table.

A record is *usable* when ``cleaned_speech`` is non-null and holds a
non-null element.  Usable records are merged into the clean table by
``speech_id`` (new ids inserted, known ids kept), partitioned by shard;
unusable ones go, once per id, to a quarantine table with a reason.
Nothing is trimmed, re-cased or re-normalised.

The merge is an anti-join on ``(shard, speech_id)`` against the existing
table followed by an append: a speech's shard never changes, so only the
partitions of the shards being written are read, and a replayed batch
inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.sinks import path_exists

NO_TOKENS = "no_tokens"


def usable(col: str = "cleaned_speech"):
    return F.col(col).isNotNull() & F.exists(F.col(col), lambda x: x.isNotNull())


def merge_new(spark: SparkSession, rows: DataFrame, path: str, keys=("shard", "speech_id"),
              partition_cols=("shard",)) -> None:
    """Append the rows of ``rows`` whose keys are not yet in ``path``."""
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path).select(*keys)
        for column in partition_cols:
            # One value a partition folder; few, however large the table.
            values = [r[0] for r in rows.select(column).distinct().collect()]
            known = known.where(F.col(column).isin([v for v in values if v is not None]))
        rows = rows.join(known, list(keys), "left_anti")
    w = rows.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def split_usable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of one delivery, each one row per id."""
    ok = usable()
    clean = records.where(ok).dropDuplicates(["speech_id"])
    bad = (records.where(~ok).dropDuplicates(["speech_id"])
           .withColumn("reason", F.lit(NO_TOKENS)))
    return clean, bad


def ingest_batch(spark: SparkSession, records: DataFrame, out: str) -> tuple[str, str]:
    """Merge one delivery into ``out/clean`` and ``out/quarantine``."""
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    clean, bad = split_usable(records)
    cols = list(records.columns)
    merge_new(spark, clean.select(*cols), clean_path)
    merge_new(spark, bad.select(*cols, "reason"), quarantine_path)
    return clean_path, quarantine_path
