"""Properties: scoped fits equal separate fits, results do not depend on
partitioning."""

from pyspark.sql import functions as F

from agora.operators.features import fit_tfidf
from agora.plans import jobs
from tests.oracle import rows


def test_scoped_tfidf_equals_runs_per_shard(spark, sf001):
    scoped = {(r.shard, r.speech_id, r.term): round(r.weight, 9)
              for r in jobs.shard_tfidf(spark, sf001).collect()}
    docs = jobs._cleaned(spark, sf001, columns=("shard",))
    for shard in (0, 5):
        part = docs.where(F.col("shard") == shard)
        _, w = fit_tfidf(part, "kept", ["speech_id"], (), 0.2, 8000, unique_docs=True)
        alone = {(shard, r.speech_id, r.term): round(r.weight, 9) for r in w.collect()}
        assert alone == {k: v for k, v in scoped.items() if k[0] == shard}


def test_keywords_independent_of_shuffle_partitions(spark, sf001):
    base = rows(jobs.shard_keywords(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows(jobs.shard_keywords(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_cluster_party_window_order(spark, sf001):
    got = [r.political_party for r in jobs.cluster_party_window(spark, sf001).collect()]
    nulls = [p for p in got if p is None]
    assert got[:len(nulls)] == nulls
    rest = got[len(nulls):]
    assert rest == sorted(rest, key=lambda p: p.encode("utf-8"))
