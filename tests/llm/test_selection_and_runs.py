"""Embedding duplicates, periodic runs and importance resampling against plain versions.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from agora.llm import embeddings, ngram_crc, runs, selection

DOCUMENTS = "doc_id long, text string, weight double, n_words string"


def plain_links(vectors, threshold=0.9):
    """Links and components by comparing all pairs; only vectors of the usual length take part."""
    usual = max((len(v) for v in vectors if v), default=0)
    whole = [k for k, v in enumerate(vectors) if v and len(v) == usual and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    units = np.array([vectors[k] for k in whole], float).reshape(len(whole), -1)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = np.zeros((len(vectors),) * 2, bool)
    linked[np.ix_(whole, whole)] = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    while (component != (lower := np.minimum(component, np.where(linked, component, len(vectors)).min(axis=1)))).any():
        component = lower
    return {k: (int(n), int(c), k == c) for k, (n, c) in enumerate(zip(linked.sum(axis=1), component, strict=True))}


@pytest.mark.parametrize("block", [embeddings.BLOCK, 20])
def test_embedding_links_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 16))
    # Close copies, a loose cloud in which only some pairs link, exact copies, and a vector and its multiple.
    vectors = [*(centres[0] + 0.05 * draw.standard_normal((150, 16))), *(centres[1] + 0.3 * draw.standard_normal((150, 16))),
               *[centres[2]] * 40, centres[3], 1e6 * centres[3], *draw.standard_normal((60, 16))]
    vectors = [v.tolist() for v in vectors]
    vectors += [None, [], [0.0] * 16, [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]], vectors[0][:5]]
    frame = spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, id string, component int").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in embeddings.link_embeddings(frame).collect()} == plain_links(vectors)


def test_no_embeddings_and_no_links(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.link_embeddings(none).count() == 0
    alone = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None)], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, embeddings.link_embeddings(alone).collect())) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


def plain_runs(words):
    """Every run, by trying each period at each place."""
    stretches, found = [], []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= 2 * period:
                inside = any(a <= start and start + length <= b for a, b in stretches)
                if length >= 12 and not inside:
                    found.append((start, length, period))
                stretches.append((start, start + length))
            at += 1
    return sorted(found)


def test_runs_equal_trying_every_period():
    draw = random.Random(8)
    for case in range(1500):
        words = []
        while len(words) < draw.randint(0, 90):
            phrase = [draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.randint(1, 12))]
            words += (phrase * draw.randint(1, 6))[:draw.randint(1, 50)]
            if draw.random() < 0.3:
                words += words[draw.randrange(len(words)):][:30]
        assert runs.find_runs(np.array(words, np.int64)) == plain_runs(words), case


def test_runs_of_odd_texts(spark):
    tail = "x y z " * 20_000  # and a no-break space, which separates no words
    texts = [None, "", " \n\t", "a " * 11, "a " * 12, "q b c d e f g " * 2, "one two\u00a0three " * 7 + "end", tail]
    frame = spark.createDataFrame([(k, t, 0.5, "x") for k, t in enumerate(texts)], DOCUMENTS)
    got = {r["doc_id"]: r for r in runs.collapse_runs(frame).collect()}
    assert [got[k]["n_words"] for k in range(8)] == [0, 0, 0, 11, 12, 14, 15, 60_000]
    assert [[tuple(r) for r in got[k]["runs"]] for k in range(8)] == [
        [], [], [], [], [(0, 12, 1)], [(0, 14, 7)], [(0, 14, 2)], [(0, 60_000, 3)]]
    assert [got[k]["collapsed"] for k in (0, 3, 4, 5, 6, 7)] == ["", " ".join("a" * 11), "a", "q b c d e f g", "one two\u00a0three end", "x y z"]
    digests = {r["doc_id"]: r for r in runs.run_digests(frame).collect()}
    assert tuple(digests[5])[1:6] == (1, 0, 14, 7, 2000) and tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert digests[5]["runs_sha256"] == hashlib.sha256(b"0,14,7\n").hexdigest()
    assert digests[0]["runs_sha256"] == digests[0]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def plain_features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[k:k + n]).encode()) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def made_texts(n):
    draw = random.Random(6)
    words = ["the", "of", "É", "naïve", "a1", "z" * 63, "y" * 64, "x" * 200, "日本", *("".join(draw.choices("abcdef", k=5)) for _ in range(60))]
    return [None, "", " .,", "One", *(draw.choice(", -\n").join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(n))]


@pytest.mark.parametrize("head", [ngram_crc.Head(), ngram_crc.Head([b"the", b"of", b"y" * 64], [(b"the", b"of"), (b"of", b"no")])])
def test_hashes_equal_those_of_the_joined_words(head):
    texts = made_texts(80)
    counts, found = ngram_crc.NgramHasher(head).hash(texts)
    for k, text in enumerate(texts):
        words, features = plain_features(text)
        assert counts[k] == len(words)
        assert [int(c) for of, states in found for c in states[of == k]] == features


def test_resampling_equals_a_plain_version(spark):
    texts, target = made_texts(300), ["the of the of a1", None, "naïve É the"]
    texts += texts[10:20]
    frame = spark.createDataFrame([(k, t, 0.5, "x") for k, t in enumerate(texts)], DOCUMENTS).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    buckets = 50
    source, aim = ([sum(c % buckets == b for t in side for c in plain_features(t)[1]) for b in range(buckets)] for side in (texts, target))
    gain = [math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(aim) + buckets))))
            for s, t in zip(source, aim, strict=True)]
    rows = []
    for k, text in enumerate(texts):
        words, features = plain_features(text)
        noise = (int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[c % buckets] for c in features)
        rows.append([k, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None, len(words)])
    ranked = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(ranked[:30 * len(ranked) // 100], 1):
        row[4] = rank
    got = sorted(map(tuple, selection.resample(frame, wanted, percent=30, buckets=buckets).collect()))
    assert got == [tuple(r[:5]) for r in rows]


def test_resampling_from_nothing(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert selection.resample(none, none).count() == 0
    some = spark.createDataFrame([(1, "word " * 30, 0.5, "x")], DOCUMENTS)
    assert [r["rank"] for r in selection.resample(some, none, percent=100).collect()] == [1]
