"""Feature operators against Spark ML's own estimators and small cases."""

import math

from pyspark.ml.feature import CountVectorizer, HashingTF, IDF
from pyspark.sql import functions as F

from agora.functions.hashing import murmur3_32, term_bucket
from agora.operators import cleaning
from agora.operators.features import fit_tfidf, term_frequencies, tfidf
from agora.plans import jobs

FIVE_DOCS = [
    (0, ["all", "x", "x", "x", "x", "two"]),
    (1, ["all", "two", "z"]),
    (2, ["all", "y", "three"]),
    (3, ["all", "three", "b"]),
    (4, ["all", "three", "a"]),
]


def test_small_vocabulary_and_weights(spark):
    docs = spark.createDataFrame(FIVE_DOCS, "doc_id long, tokens array<string>")
    vocab, w = fit_tfidf(docs, "tokens", ["doc_id"], (), 0.4, 100, unique_docs=True)
    assert [r.term for r in vocab.orderBy("term_id").collect()] == ["x", "two", "a", "b", "y", "z"]
    got = {(r.doc_id, r.term): round(r.weight, 6) for r in w.collect()}
    assert got[(0, "x")] == round(4 * math.log(6 / 2), 6)
    assert got[(0, "two")] == round(math.log(6 / 3), 6)
    assert got[(1, "z")] == round(math.log(6 / 2), 6)
    assert len(got) == 7


def test_tfidf_matches_spark_ml(spark, sf001):
    """Given our (tie-broken) vocabulary, Spark ML's CountVectorizer and IDF
    produce the same weights as the long-form computation."""
    docs = jobs._cleaned(spark, sf001, columns=())
    vocab, w = fit_tfidf(docs, "kept", ["speech_id"], (), 0.2, 8000, unique_docs=True)
    terms = [r.term for r in vocab.orderBy("term_id").collect()]
    from pyspark.ml.feature import CountVectorizerModel
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="kept", outputCol="raw")
    counted = cv.transform(docs)
    model = IDF(inputCol="raw", outputCol="features").fit(counted)
    ml = {}
    for r in model.transform(counted).select("speech_id", "features").collect():
        for i, v in zip(r.features.indices, r.features.values):
            ml[(r.speech_id, terms[i])] = round(float(v), 6)
    ours = {(r.speech_id, r.term): round(r.weight, 6) for r in w.collect()}
    assert ours == ml


def test_vocabulary_contains_spark_ml_choice(spark, sf001):
    """Spark ML's own vocabulary differs from ours only among terms tied at
    the cut-off count."""
    docs = jobs._cleaned(spark, sf001, columns=())
    vocab, _ = fit_tfidf(docs, "kept", ["speech_id"], (), 0.2, 8000, unique_docs=True)
    ours = {r.term: r.total_tf for r in vocab.collect()}
    ml = CountVectorizer(inputCol="kept", outputCol="v", maxDF=0.2, vocabSize=8000).fit(docs)
    cut = min(ours.values())
    differ = set(ml.vocabulary) ^ set(ours)
    stats = dict(docs.select(F.explode("kept").alias("t")).groupBy("t").count().collect())
    assert all(stats[t] == cut for t in differ)


def test_murmur3_matches_hashing_tf(spark):
    words = ["", "a", "ab", "abc", "abcd", "abcde", "οδος", "νέα", "τελος\r", "x" * 13]
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(words)], "i int, t array<string>")
    out = HashingTF(numFeatures=5000, inputCol="t", outputCol="v").transform(df).collect()
    for r in out:
        assert int(r.v.indices[0]) == term_bucket(words[r.i], 5000)
    assert murmur3_32(b"") == 142593372


def test_hashed_counts_sum_to_kept_tokens(spark, sf001):
    counts = jobs.hashed_term_counts(spark, sf001)
    per = dict(counts.groupBy("speech_id").agg(F.sum("tf")).collect())
    kept = dict(jobs.clean_tokens(spark, sf001).select("speech_id", F.size("kept")).collect())
    assert per == kept
    assert counts.where((F.col("bucket") < 0) | (F.col("bucket") >= 5000)).count() == 0


def test_scaled_features_range(spark, sf0001):
    rows = jobs.scaled_features(spark, sf0001).collect()
    width = {len(r.features) for r in rows}
    assert len(width) == 1
    for r in rows:
        assert all(-1.0 - 1e-9 <= v <= 1.0 + 1e-9 for v in r.features)


def test_larger_tables_are_cleaned_in_more_parts(spark, monkeypatch):
    speeches = spark.range(2000).withColumnRenamed("id", "speech_id")
    monkeypatch.setattr(cleaning, "SPEECHES_PER_PARTITION", 50, raising=False)
    parts = cleaning.distinct_speeches(speeches).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 2000 and max(r["count"] for r in parts) < 100


def test_weighing_terms_by_scope_sorts_no_counts(spark, capsys):
    docs = spark.createDataFrame([(1, 0, ["a", "b", "a"]), (2, None, ["a", "c"])], "speech_id long, shard int, kept array<string>")
    vocab = spark.createDataFrame([(0, "a", 0, 2.0), (None, "c", 0, 3.0)], "shard int, term string, term_id int, idf double")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        weights = tfidf(term_frequencies(docs, "kept", ["speech_id"], ("shard",)), vocab, ("shard",))
        assert {(r["speech_id"], r["term"], r["weight"]) for r in weights.collect()} == {(1, "a", 4.0), (2, "c", 3.0)}
        weights.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" not in capsys.readouterr().out
