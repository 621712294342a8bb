"""Iterative fits and sketches: numerical checks against NumPy, Spark ML
and exact counts."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from agora.operators import classify, cluster
from agora.operators import topics as tp
from agora.operators.features import fit_tfidf
from agora.plans import jobs

FIVE_DOCS = [
    (0, ["all", "x", "x", "x", "x", "two"]),
    (1, ["all", "two", "z"]),
    (2, ["all", "y", "three"]),
    (3, ["all", "three", "b"]),
    (4, ["all", "three", "a"]),
]


def _dense(weights, key, n_rows_keys, n_terms):
    index = {k: i for i, k in enumerate(sorted(n_rows_keys))}
    a = np.zeros((len(index), n_terms))
    for r in weights.collect():
        a[index[r[key]], r.term_id] = r.weight
    return a, index


def test_small_svd_matches_numpy(spark):
    docs = spark.createDataFrame(FIVE_DOCS, "doc_id long, kept array<string>")
    vocab, w = fit_tfidf(docs, "kept", ["doc_id"], (), 0.4, 100, unique_docs=True)
    res = tp.factorise_scopes(spark, docs, vocab, (), "kept", 2)
    terms, sigma, v = res[()]
    assert [round(s, 6) for s in sigma] == [4.450211, 1.294087]
    ranked = tp.top_terms(v, 2)[0]
    assert [terms[t] for _, t, _ in ranked] == ["x", "two"]


def test_corpus_svd_matches_numpy(spark, sf0001):
    docs, tf, vocab = jobs._topic_inputs(spark, sf0001, ())
    res = tp.factorise_scopes(spark, docs, vocab, (), "kept", 10)
    terms, sigma, v = res[()]
    from agora.operators.features import tfidf
    w = tfidf(tf, vocab, ())
    ids = [r.speech_id for r in docs.select("speech_id").collect()]
    a, _ = _dense(w, "speech_id", ids, len(terms))
    s_np = np.linalg.svd(a, compute_uv=False)[:10]
    assert np.allclose(sigma, s_np, rtol=1e-7)
    # Each right singular vector spans the same line as NumPy's.
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    for j in range(len(sigma)):
        gap = min([abs(sigma[j] - sigma[i]) / sigma[j] for i in range(len(sigma)) if i != j] + [1])
        if gap > 1e-3:
            assert abs(abs(np.dot(v[:, j], vt[j])) - 1) < 1e-6
        assert v[np.argmax(np.abs(v[:, j])), j] > 0


def test_document_topics_match_numpy(spark, sf0001):
    got = jobs.speech_topic_weights(spark, sf0001).where("shard = 0").collect()
    docs, tf, vocab = jobs._topic_inputs(spark, sf0001, ("shard",))
    res = tp.factorise_scopes(spark, docs, vocab, ("shard",), "kept", 10, scopes=[(0,)])
    terms, sigma, v = res[(0,)]
    from agora.operators.features import tfidf
    w = tfidf(tf, vocab, ("shard",)).where("shard = 0")
    ids = [r.speech_id for r in docs.where("shard = 0").collect()]
    a, index = _dense(w, "speech_id", ids, len(terms))
    u = a @ v / sigma
    assert len(got) == len(ids) * len(sigma)
    for r in got:
        assert math.isclose(r.weight, u[index[r.speech_id], r.topic], abs_tol=1e-9)


def test_topics_restart_skips_written_scopes(spark, sf0001, tmp_path):
    out = str(tmp_path / "topics")
    first = jobs.topics(spark, sf0001, ("shard",), out=out, resume=True).collect()
    files = sorted(p.stat().st_mtime_ns for p in (tmp_path / "topics").rglob("*.json"))
    again = jobs.topics(spark, sf0001, ("shard",), out=out, resume=True).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert files == sorted(p.stat().st_mtime_ns for p in (tmp_path / "topics").rglob("*.json"))
    rerun = jobs.topics(spark, sf0001, ("shard",), out=out, resume=False).collect()
    assert len(rerun) == len(first)


def test_naive_bayes_matches_spark_ml(spark, sf001):
    docs, vocab, _ = jobs._party_model_inputs(spark, sf001)
    vectors = jobs._party_vectors(docs, vocab)
    train, test = jobs._fixed_split(vectors)
    model = NaiveBayes(smoothing=1.0, featuresCol="features", labelCol="label").fit(train)
    ml = {r.speech_id: r.prediction for r in model.transform(test).collect()}
    ours = {r.speech_id: r.prediction for r in jobs.naive_bayes_scores(spark, sf001).collect()}
    assert ours == ml


def test_metrics_golden(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = classify.classification_metrics(df).first()
    assert m.test_rows == 6 and m.accuracy == 0.5
    assert round(m.weighted_f1, 6) == 0.452381


def test_silhouette_golden_and_spark_ml(spark):
    pts = [(0, 0, 0, 0.0), (1, 0, 0, 1.0), (2, 1, 4, 0.0), (3, 1, 4, 2.0), (4, 1, 5, 1.0),
           (5, 2, 9, 9.0)]
    weights = spark.createDataFrame(
        [(i, "a", float(x)) for i, _, x, _ in pts] + [(i, "b", float(y)) for i, _, _, y in pts],
        "speech_id long, term string, weight double").where("weight <> 0")
    assigned = spark.createDataFrame([(i, c) for i, c, _, _ in pts], "speech_id long, cluster int")
    got = cluster.silhouette(weights, assigned).first()
    assert (got.speeches, got.clusters) == (6, 3)
    assert round(got.silhouette, 6) == 0.746392
    vec = spark.createDataFrame([(Vectors.dense([x, y]), c) for _, c, x, y in pts],
                                ["features", "prediction"])
    ml = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(vec)
    assert math.isclose(got.silhouette, ml, rel_tol=1e-9)


def test_standin_silhouette_matches_spark_ml(spark, sf0001):
    from agora.operators.vectors import tfidf_vectors, vocabulary_lists
    docs, vocab, _ = jobs._cluster_inputs(spark, sf0001)
    terms, idf = vocabulary_lists(vocab)
    vec = tfidf_vectors(docs, "kept", terms, idf).withColumn(
        "prediction", F.pmod("shard", F.lit(4)))
    ml = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(vec)
    ours = jobs.cluster_silhouette(spark, sf0001).first().silhouette
    assert math.isclose(ours, ml, rel_tol=1e-7, abs_tol=1e-9)


def test_svm_beats_majority_class(spark, sf001):
    pred = jobs.svm_scores(spark, sf001)
    m = classify.classification_metrics(pred).first()
    top = pred.groupBy("label").count().agg(F.max("count")).first()[0]
    assert m.accuracy > top / m.test_rows


def test_party_classification_report(spark, sf001):
    rows = {r.model: r for r in jobs.party_classification(spark, sf001).collect()}
    assert set(rows) == {"naive_bayes", "linear_svm"}
    for r in rows.values():
        assert r.train_rows > r.test_rows > 0
        assert 0 <= r.weighted_f1 <= 1


def test_clustering_ids_dense_and_repeatable(spark, sf0001, tmp_path):
    a = jobs.speech_clustering(spark, sf0001, out=str(tmp_path / "c1"))
    ids = sorted(r.cluster for r in a.select("cluster").distinct().collect())
    assert ids == list(range(len(ids)))
    b = jobs.speech_clustering(spark, sf0001, out=str(tmp_path / "c2"))
    pa = {r.speech_id: r.cluster for r in a.collect()}
    pb = {r.speech_id: r.cluster for r in b.collect()}
    assert pa == pb
    assert (tmp_path / "c1" / "members" / "cluster=0").is_dir()
    assert (tmp_path / "c1" / "summary").is_dir()


def test_centers_are_means(spark, sf0001):
    assigned, w = jobs.cluster_speeches(spark, sf0001)
    got = {(r.cluster, r.term): r.value for r in cluster.centroids(w, assigned).collect()}
    sizes = dict(assigned.groupBy("cluster").count().collect())
    sums = {}
    cl = dict(assigned.select("speech_id", "cluster").collect())
    for r in w.collect():
        k = (cl[r.speech_id], r.term)
        sums[k] = sums.get(k, 0.0) + r.weight
    assert got.keys() == {k for k, v in sums.items() if v != 0}
    for k, v in sums.items():
        assert math.isclose(got[k], v / sizes[k[0]], rel_tol=1e-9)


def test_heavy_hitters_error_bounds(spark, sf001):
    got = {r.term: r.estimate for r in jobs.approx_frequent_terms(spark, sf001).collect()}
    docs = jobs._cleaned(spark, sf001, columns=())
    exact = dict(docs.select(F.explode("kept").alias("t")).groupBy("t").count().collect())
    total = sum(exact.values())
    for t, c in exact.items():
        if c >= 0.001 * total:
            assert t in got
        if c < 0.0005 * total:
            assert t not in got
    for t, e in got.items():
        assert abs(e - exact[t]) <= 0.0005 * total


def test_heavy_hitters_with_tiny_capacity(spark):
    from agora.operators.sketches import heavy_hitters
    rows = [("a", 50), ("b", 30)] + [(f"r{i}", 1) for i in range(200)]
    df = spark.createDataFrame(rows, "term string, tf long").repartition(4)
    got = {r.term: r.estimate for r in heavy_hitters(df, support=0.1, error=0.05).collect()}
    total = 280
    assert set(got) == {"a", "b"}
    assert all(abs(got[t] - c) <= 0.05 * total for t, c in (("a", 50), ("b", 30)))


def test_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_length_quantiles(spark, sf001).collect()
    speeches, stops = jobs._tables(spark, sf001)
    sp = jobs.clean_corpus(speeches, stops, min_kept=0, columns=("political_party",))
    lengths = {}
    for r in sp.select("political_party", F.size("kept").alias("n")).collect():
        lengths.setdefault(r.political_party, []).append(r.n)
    for r in got:
        vals = sorted(lengths[r.political_party])
        n = len(vals)
        assert r.speeches == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_party_speakers_within_error(spark, sf001):
    got = jobs.approx_party_speakers(spark, sf001).collect()
    sp = jobs.distinct_speeches(jobs.read_speeches(spark, sf001))
    exact = {r[0]: (r[1], r[2]) for r in sp.groupBy("political_party").agg(
        F.count(F.lit(1)), F.countDistinct("member_name")).collect()}
    for r in got:
        n, d = exact[r.political_party]
        assert r.exact_speeches == n
        assert abs(r.speakers - d) <= 0.15 * d + 1


def test_ingest_merge_is_idempotent(spark, sf0001, tmp_path):
    from agora.operators.ingest import ingest_batch
    records = jobs.read_speeches(spark, sf0001)
    clean, quarantine = ingest_batch(spark, records, str(tmp_path))
    n1 = spark.read.parquet(clean).count()
    ingest_batch(spark, records, str(tmp_path))
    assert spark.read.parquet(clean).count() == n1
    q = spark.read.parquet(quarantine)
    assert q.count() == q.select("speech_id").distinct().count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"no_tokens"}


def test_declared_schema_mismatch_fails(spark, tmp_path):
    from agora.sources.tables import SchemaMismatch, read_speeches
    spark.createDataFrame([(1, "x")], "speech_id int, member_name string") \
        .write.parquet(str(tmp_path / "speeches.parquet"))
    with pytest.raises(SchemaMismatch):
        read_speeches(spark, str(tmp_path))


def test_distributed_svd_matches_local(spark, sf0001):
    """The distributed solver (used above the local size bound) agrees with
    the exact local factorisation."""
    from agora.operators.vectors import tfidf_vectors
    docs, _, vocab = jobs._topic_inputs(spark, sf0001, ())
    rows = vocab.orderBy("term_id").collect()
    terms, idf = [r.term for r in rows], [r.idf for r in rows]
    vec = tfidf_vectors(docs.select("kept"), "kept", terms, idf)
    n = docs.count()
    s_dist, v_dist = tp.truncated_svd(vec, len(terms), 10, n_rows=n)
    s_loc, v_loc = tp.local_svd(tp._entries(vec), n, len(terms), 10)
    assert np.allclose(s_dist, s_loc, rtol=1e-8)
    for j in range(len(s_loc)):
        gap = min(abs(s_loc[j] - s_loc[i]) / s_loc[j] for i in range(len(s_loc)) if i != j)
        if gap > 1e-3:
            assert np.allclose(v_dist[:, j], v_loc[:, j], atol=1e-6)


def test_party_topic_profile_matches_numpy(spark, sf0001):
    got = {(r.political_party, r.topic): (r.documents, r.mean_weight)
           for r in jobs.party_topic_profile(spark, sf0001).collect()}
    docs, tf, vocab = jobs._topic_inputs(spark, sf0001, ())
    terms, sigma, v = tp.factorise_scopes(spark, docs, vocab, (), "kept", 10)[()]
    from agora.operators.features import tfidf
    rows = docs.select("speech_id", "political_party").collect()
    a, index = _dense(tfidf(tf, vocab, ()), "speech_id", [r.speech_id for r in rows], len(terms))
    u = a @ v / sigma
    for party in {r.political_party for r in rows}:
        members = [index[r.speech_id] for r in rows if r.political_party == party]
        for t in range(len(sigma)):
            n, mean = got[(party, t)]
            assert n == len(members)
            assert math.isclose(mean, u[members, t].mean(), abs_tol=1e-9)


def test_naive_bayes_with_little_smoothing_equals_spark_ml(spark):
    """Terms that a class never held weigh ``log(smoothing)`` each."""
    rng = np.random.default_rng(5)
    rows = [(i, float(i % 3), [float(x) for x in rng.poisson(0.6, 6)]) for i in range(90)]
    weights = spark.createDataFrame(
        [(i, y, j, x) for i, y, xs in rows for j, x in enumerate(xs) if x],
        "speech_id long, label double, term_id int, weight double")
    docs = spark.createDataFrame([(i, y) for i, y, _ in rows], "speech_id long, label double")
    train, held = F.col("speech_id") < 60, F.col("speech_id") >= 60
    got = classify.naive_bayes_scores(
        weights.where(train), weights.where(held), docs.where(train), docs.where(held),
        docs.select("label").distinct(), spark.range(6), lam=0.1)
    vectors = spark.createDataFrame([(i, y, Vectors.dense(xs)) for i, y, xs in rows],
                                    ["speech_id", "label", "features"])
    want = NaiveBayes(smoothing=0.1).fit(vectors.where(train)).transform(vectors.where(held))
    assert ({r["speech_id"]: r["prediction"] for r in got.collect()}
            == {r["speech_id"]: r["prediction"] for r in want.collect()})


def test_distributed_svd_drops_directions_beyond_the_rank(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(40, 4)) @ rng.normal(size=(4, 12))
    vectors = spark.createDataFrame([(Vectors.dense(row),) for row in a], ["features"])
    sigma, v = tp.truncated_svd(vectors, 12, k=10)
    assert v.shape == (12, 4)
    assert np.allclose(sigma, np.linalg.svd(a)[1][:4])
