"""Writers for results partitioned by scope (shard, period, cluster).

``write_by_scope`` replaces only the scope folders present in the written
data (dynamic partition overwrite), so a rerun replaces a scope's output
instead of appending a second copy, and other scopes stay untouched.  Each
scope folder appears only when its write job commits, so the scopes found
in the output are complete; a restarted job can skip them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Stands for null in CSV, so that an empty string stays one.
NULL_MARK = "\\N"


def _writer(df: DataFrame, scope_cols: Sequence[str], mode: str = "overwrite"):
    w = df.write.mode(mode)
    if scope_cols:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*scope_cols)
    return w


def write_by_scope(df: DataFrame, path: str, scope_cols: Sequence[str] = (),
                   fmt: str = "json", header: bool = True) -> None:
    """Write ``df`` as JSON lines or CSV, one folder per scope value."""
    w = _writer(df, scope_cols)
    if fmt == "json":
        w.json(path)
    elif fmt == "csv":
        # Values are written exactly: no trimming of leading/trailing blanks.
        (w.option("header", str(header).lower())
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false")
         .option("nullValue", NULL_MARK).csv(path))
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_by_scope(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "json", header: bool = True) -> DataFrame:
    """Read back a scoped output with its declared schema (scope columns
    come from the folder names)."""
    r = spark.read.schema(schema)
    if fmt == "json":
        return r.json(path)
    if fmt == "csv":
        return (r.option("header", str(header).lower()).option("multiLine", "true")
                .option("nullValue", NULL_MARK).csv(path))
    return r.parquet(path)


def completed_scopes(spark: SparkSession, path: str, schema: T.StructType,
                     scope_cols: Sequence[str], fmt: str = "json") -> set[tuple]:
    """Scope values whose output folder already exists under ``path``."""
    if not scope_cols or not path_exists(spark, path):
        return set()
    done = read_by_scope(spark, path, schema, fmt).select(*scope_cols).distinct().collect()
    return {tuple(r) for r in done}
