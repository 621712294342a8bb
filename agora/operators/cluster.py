"""Cluster profiles, centroids and silhouette over a speech-to-cluster
assignment, plus the bisecting k-means fit.

Every profile is one aggregation keyed by ``(cluster, ...)`` instead of a
filtered scan per cluster, so all clusters are reported, whatever their ids.
Centroids and the silhouette work on the long TF-IDF table
``(doc, term, weight)``; a document without vocabulary terms is the zero
vector and still counts in its cluster's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def member_counts(assigned: DataFrame, cluster_col: str = "cluster",
                  member_col: str = "member_name") -> DataFrame:
    """``(cluster, member, n)``: speeches with a non-null speaker; a null
    speaker still gets its row, with 0."""
    return (assigned.groupBy(cluster_col, member_col)
            .agg(F.count(member_col).alias("n")))


def party_counts(assigned: DataFrame, cluster_col: str = "cluster",
                 party_col: str = "political_party",
                 member_col: str = "member_name") -> DataFrame:
    """``(cluster, party, n)``: per party, speeches with a known speaker."""
    return (assigned.groupBy(cluster_col, party_col)
            .agg(F.count(member_col).alias("n")))


def cluster_summary(assigned: DataFrame, cluster_col: str = "cluster",
                    party_col: str = "political_party",
                    member_col: str = "member_name") -> DataFrame:
    """Per cluster: size, speeches with a party, distinct speakers and
    distinct parties (nulls not counted)."""
    return assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("speeches"),
        F.count(party_col).alias("party_speeches"),
        F.countDistinct(member_col).alias("members"),
        F.countDistinct(party_col).alias("parties"))


def cluster_party_window(assigned: DataFrame, key: str = "speech_id",
                         cluster_col: str = "cluster",
                         party_col: str = "political_party") -> DataFrame:
    """Each row with its cluster's count of non-null parties, sorted by
    party (nulls first).  The per-cluster count is an aggregation joined
    back (one row per cluster), not a window holding a whole cluster in
    one task; the sort breaks ties by ``key`` so the range partitioning can
    split a party that holds a large share of the rows."""
    counts = assigned.groupBy(cluster_col).agg(
        F.count(party_col).alias("cluster_party_count"))
    return (assigned.select(key, cluster_col, party_col)
            .join(counts, cluster_col)
            .select(key, cluster_col, party_col, "cluster_party_count")
            .orderBy(F.asc_nulls_first(party_col), F.asc(key)))


def cluster_sizes(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    return assigned.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("size"))


def centroids(weights: DataFrame, assigned: DataFrame, key: str = "speech_id",
              cluster_col: str = "cluster", term_col: str = "term") -> DataFrame:
    """``(cluster, term, value)``: mean weight over the cluster's documents
    (zero vectors included), non-zero entries only."""
    sizes = cluster_sizes(assigned.select(key, cluster_col), cluster_col)
    sums = (weights.join(assigned.select(key, cluster_col), key)
            .groupBy(cluster_col, term_col).agg(F.sum("weight").alias("_sum")))
    return (sums.join(sizes, cluster_col)
            .select(cluster_col, term_col,
                    (F.col("_sum") / F.col("size")).alias("value"))
            .where(F.col("value") != 0))


def silhouette_scores(weights: DataFrame, assigned: DataFrame, key: str = "speech_id",
                      cluster_col: str = "cluster", term_col: str = "term") -> DataFrame:
    """Per document ``(key, cluster, s)``: silhouette under squared
    Euclidean distance.

    With ``n_C`` documents, ``Y_C = sum ||y||^2`` and ``S_C = sum y`` per
    cluster, the mean squared distance of ``x`` to cluster ``C`` is
    ``||x||^2 + Y_C / n_C - 2 x.S_C / n_C``; ``a`` (own cluster, other
    members only) rescales it by ``n_A / (n_A - 1)``.  Only per-cluster
    sums are joined to the documents -- never pairs of documents -- and
    those sums are bounded by clusters times vocabulary.
    """
    a = assigned.select(key, cluster_col)
    norms = weights.groupBy(key).agg(F.sum(F.col("weight") * F.col("weight")).alias("x2"))
    docs = (a.join(norms, key, "left")
            .withColumn("x2", F.coalesce(F.col("x2"), F.lit(0.0))))
    stats = docs.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n_c"),
                                          F.sum("x2").alias("y2_c"))
    sums = (weights.join(a, key)
            .groupBy(cluster_col, term_col).agg(F.sum("weight").alias("s_ct")))
    dots = (weights.select(key, term_col, "weight")
            .join(sums.withColumnRenamed(cluster_col, "_other"), term_col)
            .groupBy(key, "_other").agg(F.sum(F.col("weight") * F.col("s_ct")).alias("dot")))
    ids = [r[0] for r in stats.select(cluster_col).collect()]
    pairs = (docs.select(key, cluster_col, "x2",
                         F.explode(F.array(*[F.lit(i) for i in ids])).alias("_other"))
             .join(stats.withColumnRenamed(cluster_col, "_other"), "_other")
             .join(dots, [key, "_other"], "left")
             .withColumn("d", F.col("x2") + F.col("y2_c") / F.col("n_c")
                         - 2 * F.coalesce(F.col("dot"), F.lit(0.0)) / F.col("n_c")))
    own = F.col("_other") == F.col(cluster_col)
    per = pairs.groupBy(key, cluster_col).agg(
        F.max(F.when(own & (F.col("n_c") > 1),
                     F.col("d") * F.col("n_c") / (F.col("n_c") - 1))).alias("a"),
        F.max(F.when(own, F.col("n_c"))).alias("n_own"),
        F.min(F.when(~own, F.col("d"))).alias("b"))
    s = (F.when((F.col("n_own") <= 1) | F.col("b").isNull(), F.lit(0.0))
         .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))))
    return per.select(key, cluster_col, s.alias("s"))


def silhouette(weights: DataFrame, assigned: DataFrame, key: str = "speech_id",
               cluster_col: str = "cluster", term_col: str = "term") -> DataFrame:
    """One row: ``speeches``, ``clusters`` used and mean ``silhouette``."""
    scores = silhouette_scores(weights, assigned, key, cluster_col, term_col)
    return scores.agg(F.count(F.lit(1)).alias("speeches"),
                      F.countDistinct(cluster_col).alias("clusters"),
                      F.avg("s").alias("silhouette"))


def dense_cluster_ids(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Renumber the clusters in use as 0..c-1, keeping their order."""
    used = assigned.select(cluster_col).distinct()
    w = Window.orderBy(cluster_col)
    mapping = used.withColumn("_dense", (F.row_number().over(w) - 1).cast("int"))
    return (assigned.join(F.broadcast(mapping), cluster_col)
            .drop(cluster_col).withColumnRenamed("_dense", cluster_col))
