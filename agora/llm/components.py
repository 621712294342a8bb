"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.sizes import broadcast_if_small
from agora.operators.materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the ends of ``edges`` (``a``, ``b``): the
    smallest node that each can reach.

    Every round merges each node into its smallest neighbour and keeps the edges
    between what is left.  Stars whose centre is their smallest node take one round;
    other graphs shrink by a part of their size each time, provided that the order of
    the nodes is random, as that of hashes is.  Labels are aggregated before
    they are shuffled, so a node may have any number of edges.
    """
    edges = materialize(edges.select("a", "b").where("a != b"))
    found = None
    while True:
        both = edges.union(edges.select("b", "a"))
        merged = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("into")))
        side = broadcast_if_small(merged)
        if found is None:
            found = merged.withColumnRenamed("into", "component")
        else:
            found = (found.join(side.withColumnRenamed("node", "component"), "component", "left")
                     .select("node", F.coalesce("into", "component").alias("component")))
        edges = materialize(edges.join(side.toDF("a", "first"), "a").join(side.toDF("b", "second"), "b")
                            .where("first != second").select(F.col("first").alias("a"), F.col("second").alias("b")).distinct())
        if edges.isEmpty():
            return found
