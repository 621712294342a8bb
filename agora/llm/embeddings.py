"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a code, the signs of its projections on random
directions, and sorts all vectors by it, so that similar ones tend to stand close
together.  The sorted rows are taken in runs of bounded length; each run is put into a few
orders, each led by other bits of the code, and in each order every vector is compared with
those in a window behind it.  Pairs that reach the threshold are united, and the groups of
all passes together are the components.

Inside a component all links are then counted exactly, without listing pairs.
Two vectors whose angles to the component's mean direction add up to no more than the
threshold's angle are linked for certain, which settles groups of close copies of any size.  Only
vectors too far from the mean for that are compared with one another, in blocks.

Vectors that are null, zero, hold null or non-finite components or differ in
length from most others link with nothing.  Rows that share an id are compared
like any others but give one row.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.components import connected_components
from agora.llm.sizes import broadcast_if_small
from agora.operators.materialize import materialize

THRESHOLD = 0.9
PASSES = 6
BITS = 48
# Orders in which each run of sorted rows is compared, and the sizes of runs and windows.
ORDERS = 4
RUN = 1 << 16
WINDOW = 256
# Most vectors on either side of a comparison while links are counted.
BLOCK = 2048
SLACK = 1e-7


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows that can have a direction."""
    kind = vectors.schema[vector_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast(kind if kind == "array<float>" else "array<double>").alias("vector"))
    lengths = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").limit(1).collect()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size("vector") == (usual[0]["n"] if usual else 0)) & finite & F.exists("vector", lambda x: x != 0))


def _units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, scaled to length 1."""
    found = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _roots(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    at = parent[rows]
    while (at != (above := parent[at])).any():
        at = above
    parent[rows] = at
    return at


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)


def compare_run(units: np.ndarray, codes: np.ndarray, threshold: float) -> np.ndarray:
    """Unite similar neighbours in each order; returns every row's group, named by one of its rows."""
    parent = np.arange(len(units))
    short = units.astype(np.float32)
    for turn in range(0, BITS, BITS // ORDERS):
        order = np.argsort(codes << np.uint64(turn) & np.uint64((1 << BITS) - 1) | codes >> np.uint64(BITS - turn), kind="stable")
        sorted_units = short[order]
        for at in range(0, len(order), WINDOW):
            found = sorted_units[at:at + WINDOW] @ sorted_units[at:at + 2 * WINDOW].T >= threshold - 1e-4
            a, b = np.nonzero(np.triu(found, 1))
            a, b = order[at + a], order[at + b]
            apart = _roots(parent, a) != _roots(parent, b)
            a, b = a[apart], b[apart]
            exact = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
            _unite(parent, a[exact], b[exact])
    return _roots(parent, np.arange(len(units)))


def similar_pairs(usable: DataFrame, threshold: float = THRESHOLD, passes: int = PASSES) -> DataFrame:
    """``(a, b)``: links that connect each group found, at most one a vector and pass."""

    kind = usable.schema["vector"].dataType

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 2 ** np.arange(BITS, dtype=np.int64)
        for batch in batches:
            units = _units(batch.column(1)) if batch.num_rows else np.zeros((0, 1))
            for number in range(passes):
                directions = np.random.default_rng(number).standard_normal((units.shape[1], BITS))
                code = (units @ directions > 0) @ weights
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), number), pa.int32()), pa.array(code), *batch.columns],
                                                 names=["pass", "code", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in chain(batches, [None]):
            while batch is None and rows or rows >= RUN:
                table = pa.Table.from_batches(waiting)
                run = table.slice(0, RUN).combine_chunks()
                waiting, rows = table.slice(RUN).to_batches(), max(0, rows - RUN)
                ids = run["id"].to_numpy()
                group = compare_run(_units(run["vector"].combine_chunks()), run["code"].to_numpy().astype(np.uint64), threshold)
                member = np.flatnonzero(group != np.arange(len(group)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[member]), pa.array(ids[group[member]])], names=["a", "b"])
            if batch is not None and batch.num_rows:
                waiting.append(batch)
                rows += batch.num_rows

    coded = usable.mapInArrow(codes, f"pass int, code long, id long, vector {kind.simpleString()}")
    ordered = coded.repartitionByRange("pass", "code", "id").sortWithinPartitions("pass", "code", "id")
    return ordered.mapInArrow(compare, "a long, b long")


def count_links(members: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(id, component, n_links)`` for ``(id, vector, component)``: how many other
    members of its component each vector reaches the threshold with."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    members = members.withColumn("unit", F.transform("vector", lambda x: x / length))
    centres = members.groupBy("component").agg(Summarizer.mean(array_to_vector("unit")).alias("mean"), F.count("*").alias("n"))
    centres = broadcast_if_small(materialize(centres.select("component", "n", vector_to_array("mean").alias("mean"))))
    product = F.aggregate(F.zip_with("unit", "mean", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    size = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x))
    placed = members.join(centres, "component").select(
        "id", "component", "vector", "n", F.coalesce(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), product / size))), F.lit(math.pi)).alias("angle"))
    placed = materialize(placed)
    widest = placed.groupBy("component").agg(F.max("angle").alias("widest"))
    is_loose = F.col("angle") + F.col("widest") > math.acos(threshold) - SLACK
    placed = placed.join(broadcast_if_small(materialize(widest)), "component").withColumn("loose", is_loose)
    close = placed.where("not loose").select("id", "component", (F.col("n") - 1).alias("n_links"))

    loose = materialize(placed.where("loose").select("id", "component", "vector", "n", F.monotonically_increasing_id().alias("row")))
    parts = loose.groupBy("component").agg(F.count("*").alias("n_loose"))
    loose = loose.join(broadcast_if_small(materialize(parts)), "component")
    blocks = F.ceil(F.col("n_loose") / BLOCK)
    loose = loose.withColumn("block", F.pmod(F.xxhash64("row"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pairs = loose.select("id", "row", "component", "vector", (F.col("n") - F.col("n_loose")).alias("certain"), "block",
                         F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units = _units(pa.array(rows["vector"]))
        found = np.zeros(len(rows), np.int64)
        first = rows["block"].to_numpy() == rows["low"].iloc[0]
        second = rows["block"].to_numpy() == rows["high"].iloc[0]
        linked = units[first] @ units[second].T >= threshold
        found[first] += linked.sum(axis=1)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            found[second] += linked.sum(axis=0)
        else:
            found[first] -= linked.diagonal()
        return rows[["id", "row", "component", "certain"]].assign(found=found)

    compared = pairs.groupBy("component", "low", "high").applyInPandas(
        compare, "id long, row long, component long, certain long, found long")
    far = compared.groupBy("row").agg(F.first("id").alias("id"), F.first("component").alias("component"),
                                      (F.first("certain") + F.sum("found")).alias("n_links"))
    return close.union(far.select("id", "component", "n_links"))


def link_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    threshold: float = THRESHOLD, passes: int = PASSES) -> DataFrame:
    """``(id_column, n_links, component_id, kept)``: links of every vector, the smallest
    id reachable by them, and whether that is its own."""
    usable = usable_vectors(vectors, id_column, vector_column)
    components = materialize(connected_components(similar_pairs(usable, threshold, passes)).withColumnRenamed("node", "id"))
    members = materialize(usable.join(broadcast_if_small(components), "id"))
    counted = count_links(members, threshold).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    ids = vectors.select(F.col(id_column).cast("long").alias("id")).distinct()
    component = F.coalesce("component", "id")
    return ids.join(counted, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors of ``embeddings``."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
