"""Reproducible draws: independence of partitioning, split completeness."""

import math

from pyspark.sql import functions as F

from agora.functions.sampling import uniform
from agora.plans import jobs


def test_draw_matches_reference_values(spark):
    df = spark.range(3).withColumnRenamed("id", "speech_id")
    got = [round(r.u * 2 ** 32) for r in df.select(uniform("split", "speech_id").alias("u"))
           .orderBy("speech_id").collect()]
    assert got == [135324484, 3401100279, 660210996]


def test_sample_independent_of_partitioning(spark, sf001):
    a = {r.speech_id for r in jobs.speech_sample(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.speech_id for r in jobs.speech_sample(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    n = jobs.normalized_tokens(spark, sf001).count()
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_sampled_corpus_keeps_shard_zero(spark, sf001):
    got = jobs.sampled_corpus(spark, sf001)
    sp = jobs.distinct_speeches(jobs.read_speeches(spark, sf001))
    assert got.where("shard = 0").count() == sp.where("shard = 0").count()
    for shard, n in sp.where("shard <> 0").groupBy("shard").count().collect():
        k = got.where(F.col("shard") == shard).count()
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_split_disjoint_and_complete(spark, sf001):
    split = jobs.train_test_split(spark, sf001)
    n = jobs.normalized_tokens(spark, sf001).count()
    assert split.count() == n
    assert split.select("speech_id").distinct().count() == n
    test = split.where("split = 'test'").count()
    assert abs(test - 0.25 * n) <= 4 * math.sqrt(0.1875 * n) + 1
