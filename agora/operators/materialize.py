"""Materialising an intermediate result that several branches read.

Spark recomputes a DataFrame for every branch of a plan that uses it, and
column pruning makes the branches differ, so their shuffles are not
reused.  A job that reads its cleaned corpus from several branches writes
it once to the session's checkpoint folder (``spark.checkpoint.dir``, a
shared, reliable location) and reads it back: the lineage is cut, a lost
executor costs a re-read rather than a re-run, and the hash partitioning of
the written data is kept for later aggregations.
"""

from __future__ import annotations

import gc

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from agora.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that have been materialised.

    It deletes them once the driver's JVM has collected the plans that read them, which
    may be long after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


# Rows per partition for the input of an iterative MLlib fit.  Each
# iteration is one Spark job over every partition, so tiny inputs run as one
# task per iteration and large ones as one task per this many rows.
FIT_ROWS_PER_PARTITION = 100_000


def materialize_for_fit(df: DataFrame, n_rows: int,
                        rows_per_partition: int = FIT_ROWS_PER_PARTITION) -> DataFrame:
    """Checkpoint ``df`` (about ``n_rows`` rows) with a partition count sized
    to its rows, as the input of an iterative fit (clustering, linear SVM)."""
    parts = max(1, -(-n_rows // rows_per_partition))
    return materialize(df.repartition(parts))


def materialize_bucketed(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed on ``key`` under the checkpoint
    folder and read it back.

    Unlike a checkpoint, a bucketed table keeps its hash partitioning
    across the write: aggregations keyed by ``key`` (or by ``key`` and
    more columns, such as per-speech term counts) then run without a
    shuffle.  The bucket count defaults to the session's shuffle partitions.
    """
    import uuid

    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"agora_stage_{uuid.uuid4().hex[:16]}"
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}"
    try:
        df.write.option("path", path).bucketBy(n, key).saveAsTable(name)
    except AnalysisException:
        # A catalog that cannot take the table (read-only database, no
        # write permission): fall back to a checkpoint, which loses only
        # the partitioning.
        return materialize(df)
    return spark.table(name)
