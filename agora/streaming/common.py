"""Stream sources, de-duplication and versioned result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.sinks import path_exists
from agora.sources.tables import SPEECHES_SCHEMA



def speech_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Delivered speech files as a stream (declared schema, oldest first)."""
    return (spark.readStream.schema(SPEECHES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def without_redeliveries(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop later copies of a ``speech_id`` with state keyed on the id.

    By default the state keeps every id seen (one small entry per speech;
    use the RocksDB state store at scale), so no record is ever dropped for
    arriving late.  With ``delay`` the state is bounded instead: ids are
    forgotten once the event-time watermark on ``ingested_at`` passes them
    by ``delay``, and records older than the watermark are dropped -- only
    for sources known to deliver in ``ingested_at`` order."""
    if delay is None:
        return stream.dropDuplicates(["speech_id"])
    return (stream.withWatermark("ingested_at", delay)
            .dropDuplicatesWithinWatermark(["speech_id"]))


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


class VersionedTable:
    """A result table replaced as results change: batch ``b`` is written to
    ``<path>/batch=<b>`` (overwriting a replayed batch), and readers take the
    newest version.  A restart after a failure rewrites the same version."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def latest_id(self, spark: SparkSession, before: int | None = None) -> int | None:
        if not path_exists(spark, self.path):
            return None
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        ids = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                b = int(name.split("=", 1)[1])
                if before is None or b < before:
                    ids.append(b)
        return max(ids) if ids else None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        b = self.latest_id(spark, before)
        if b is None:
            return None
        return spark.read.parquet(f"{self.path}/batch={b}")


def null_safe_anti(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose keys (nulls equal) are not in ``right``."""
    cond = None
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")
