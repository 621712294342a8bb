"""Jobs on parties and speakers, against their SQL and hand-computed cases.

All rows built here are made up for the tests.
"""

import datetime
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.functions.text import words_in
from agora.operators import neighbours
from agora.operators.drift import term_drift
from agora.operators.neighbours import most_similar
from agora.operators.party_model import PartyModel, fit_party_model
from agora.plans import jobs, parties
from tests.oracle import assert_same, duck

SQL_JOBS = ["conformed_speeches", "missing_party_predictions", "similar_speakers", "party_term_drift"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(parties, name)(spark, sf001).collect(), duck(sf001, getattr(parties, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(parties, name)(spark, odd_dir).collect(), duck(odd_dir, getattr(parties, name.upper() + "_SQL")))


def test_words_of_raw_text():
    assert words_in("Ο ΟΔΟΣ, τῆς Ἀθήνας: 12,5% (κ.λπ.)—co-op_x") == ["ο", "οδος", "της", "αθηνας", "12", "5", "κ", "λπ", "co", "op", "x"]
    assert words_in(None) == words_in("") == words_in(" ,.́ ") == []
    for text in ("Καλημέρα ΣΑΣ Σ. Øre İstanbul 한국 ½x²", "ΐ́a"):
        words = words_in(text)
        assert words == words_in(unicodedata.normalize("NFD", text)) == words_in(unicodedata.normalize("NFC", text)) == words_in(" ".join(words))


def test_every_speech_is_tokenised(spark, sf0001):
    rows = parties.tokenize_speeches(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/speeches.parquet").select("speech_id").distinct().count()
    assert all(w and w == w.lower() and "," not in w for r in rows for w in r["cleaned_speech"]) and any(r["cleaned_speech"] for r in rows)


def test_unlisted_labels_are_set_aside(spark, sf0001, tmp_path):
    rows = parties.conformed_speeches(spark, sf0001, str(tmp_path)).collect()
    review = spark.read.parquet(str(tmp_path / "run-000001/data/review"))
    assert review.count() == sum(r["party"] is None and r["political_party"] is not None for r in rows)
    assert {r["party"] for r in rows} <= {None} | {r[0] for r in spark.read.parquet(f"{sf0001}/parties.parquet").select("party_name").collect()}


def test_predictions_need_only_the_saved_model(spark, sf001, tmp_path, monkeypatch):
    parties.train_party_model(spark, sf001, str(tmp_path / "model"))
    monkeypatch.setattr(parties, "fit_party_model", None)
    found = parties.missing_party_predictions(spark, sf001, str(tmp_path / "model")).collect()
    known = {r["name"] for r in PartyModel.load(spark, str(tmp_path / "model")).classes.collect()}
    assert found and {r["predicted_party"] for r in found} <= known


def test_ties_between_parties_go_to_the_larger_then_by_name(spark):
    schema = "speech_id long, political_party string, kept array<string>"
    train = spark.createDataFrame([(1, "b", ["x", "x"]), (2, "a", ["y", "y"]), (3, "c", ["z", "q"]), (4, "c", ["q", "q"])], schema)
    asked = spark.createDataFrame([(7, None, ["unknown"]), (8, None, ["x"]), (9, None, [])], schema)
    assert dict(map(tuple, fit_party_model(train, 0.5, 100).predict(asked).collect())) == {7: "c", 8: "b", 9: "c"}
    even = fit_party_model(train.where("speech_id < 3"), 0.5, 100)
    assert {r[1] for r in even.predict(asked.where("speech_id <> 8")).collect()} == {"a"}
    nothing = fit_party_model(train.where("false"), 0.5, 100)
    assert {r[1] for r in nothing.predict(asked).collect()} == {None}


@pytest.mark.parametrize("share", [0.2, 0.9, 1.1])
def test_nearest_items_equal_comparing_all_pairs(spark, share):
    weights = (spark.range(60 * 12).select((F.col("id") % 60).alias("item"), F.pmod(F.xxhash64("id"), F.lit(40)).alias("term"),
                                           (1 + F.pmod(F.hash("id"), F.lit(30))).cast("double").alias("weight"))
               .groupBy("item", "term").agg(F.sum("weight").alias("weight")))
    alone = spark.createDataFrame([(100, 900, 1.0), (101, 901, 2.0), (102, 901, 5.0)], "item long, term long, weight double")
    weights = weights.union(alone)
    vectors = {}
    for r in weights.collect():
        vectors.setdefault(r["item"], {})[r["term"]] = r["weight"]
    size = {i: sum(x * x for x in v.values()) ** 0.5 for i, v in vectors.items()}
    want = set()
    for a, v in vectors.items():
        near = sorted((-round(sum(x * w.get(t, 0) for t, x in v.items()) / size[a] / size[b], 9), b) for b, w in vectors.items() if a != b)
        want |= {(a, rank, b, -s) for rank, (s, b) in enumerate(near[:4], 1) if s < 0}
    assert {tuple(r) for r in most_similar(weights, 4, heavy_share=share).collect()} == want


def test_items_that_share_every_term_are_not_joined_by_term(spark, monkeypatch, capsys):
    monkeypatch.setattr(neighbours, "ITEMS_PER_BLOCK", 7)
    monkeypatch.setattr(neighbours, "TERMS_PER_STEP", 11)
    weights = spark.range(50 * 30).select((F.col("id") % 50).alias("item"), F.floor(F.col("id") / 50).alias("term"),
                                          (1 + F.pmod(F.hash("id"), F.lit(9))).cast("double").alias("weight"))
    dense = np.zeros((50, 30))
    for r in weights.collect():
        dense[r["item"], r["term"]] = r["weight"]
    unit = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    cosines = np.round(unit @ unit.T, 9)
    want = {(a, rank, b) for a in range(50) for rank, b in enumerate(sorted(set(range(50)) - {a}, key=lambda b: (-cosines[a, b], b))[:3], 1)}
    found = neighbours.most_similar(weights, 3)
    assert {tuple(r)[:3] for r in found.collect()} == want
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_drift_skips_periods_without_the_party(spark):
    day = datetime.date(2000, 1, 1)
    rows = [("p", "first", 0, ["a", "a", "b", "x"]), ("p", "third", 9, ["a", "c"]), (None, "first", 1, ["b"]), (None, "second", 5, ["b", "c"])]
    docs = spark.createDataFrame([(p, q, day + datetime.timedelta(n), t) for p, q, n, t in rows],
                                 "party string, period string, day date, kept array<string>")
    vocab = spark.createDataFrame([("a",), ("b",), ("c",)], "term string")
    found = {tuple(r) for r in term_drift(docs, vocab, "party", "period", "day").collect()}
    assert found == {("p", "third", "a", "first", 0.5, 0.5, 0.0), ("p", "third", "b", "first", 0.25, 0.0, -0.25), ("p", "third", "c", "first", 0.0, 0.5, 0.5),
                     (None, "second", "b", "first", 1.0, 0.5, -0.5), (None, "second", "c", "first", 0.0, 0.5, 0.5)}


def test_a_single_shard_agrees_with_the_corpus(spark, sf001, tmp_path):
    for name in ("speeches", "stop_words"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.where("shard = 0") if name == "speeches" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    shared = {(r["topic"], r["corpus_topic"]): r["shared"] for r in parties.shard_topic_agreement(spark, str(tmp_path)).collect()}
    assert len(shared) == 100 and all(0 <= n <= 8 for n in shared.values()) and all(shared[t, t] == 8 for t in range(10))
