"""Result folders: a stopped run resumes, a finished one is replaced, changed data counts."""

import pytest

from agora.operators import topics as tp
from agora.plans import jobs
from agora.sources.runs import all_runs, input_fingerprint, newest_finished, open_run


def _copy(spark, folder, to, keep="true"):
    for name in ("speeches", "stop_words"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        (rows.where(keep) if name == "speeches" else rows).write.mode("overwrite").parquet(f"{to}/{name}.parquet")
    return str(to)


def test_stopped_topics_resume_and_finished_ones_are_replaced(spark, sf001, tmp_path, monkeypatch):
    folder, out = _copy(spark, sf001, tmp_path / "in", "shard < 4"), str(tmp_path / "topics")
    searched = []

    def stops_halfway(spark, docs, vocab, scope, terms, k, scopes, on_done):
        searched.append(sorted(scopes))
        for number, value in enumerate(sorted(scopes)):
            if number == 2:
                raise RuntimeError("stopped")
            factorise(spark, docs, vocab, scope, terms, k, scopes=[value], on_done=on_done)

    factorise = tp.factorise_scopes
    monkeypatch.setattr(tp, "factorise_scopes", stops_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.shard_topics(spark, folder, out)
    assert newest_finished(spark, out) is None
    resumed = sorted(map(tuple, jobs.shard_topics(spark, folder, out).collect()))
    assert {r[0] for r in resumed} == {0, 1, 2, 3}
    assert searched == [[(0,), (1,), (2,), (3,)], [(2,), (3,)]] and len(all_runs(spark, out)) == 1
    monkeypatch.setattr(tp, "factorise_scopes", factorise)
    again = sorted(map(tuple, jobs.shard_topics(spark, folder, out).collect()))
    assert again == resumed and len(all_runs(spark, out)) == 2

    _copy(spark, sf001, tmp_path / "in", "shard in (1, 2) and speech_id % 2 = 0")
    changed = jobs.topics(spark, folder, ("shard",), out=out, resume=True).collect()
    assert {r["shard"] for r in changed} == {1, 2} and len(all_runs(spark, out)) == 3
    plain = jobs.topics(spark, folder, ("shard",)).collect()
    assert sorted((r["shard"], r["topic"], r["rank"], r["term"]) for r in changed) == \
        sorted((r["shard"], r["topic"], r["rank"], r["term"]) for r in plain)


def test_export_is_replaced_as_a_whole(spark, sf0001, tmp_path):
    folder, out = _copy(spark, sf0001, tmp_path / "in"), str(tmp_path / "export")
    assert len({r["shard"] for r in jobs.keyword_export(spark, folder, out).collect()}) > 3
    _copy(spark, sf0001, tmp_path / "in", "shard = 0")
    assert {r["shard"] for r in jobs.keyword_export(spark, folder, out).collect()} == {0}


def test_runs_depend_on_input_and_settings(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    first = input_fingerprint([spark.read.parquet(path)], "a")
    assert first == input_fingerprint([spark.read.parquet(path)], "a") != input_fingerprint([spark.read.parquet(path)], "b")
    run = open_run(spark, str(tmp_path / "out"), first)
    assert open_run(spark, str(tmp_path / "out"), first).path == run.path
    run.finish()
    assert open_run(spark, str(tmp_path / "out"), first, keep_finished=True).path == run.path
    assert open_run(spark, str(tmp_path / "out"), first).path != run.path
    spark.range(1).write.mode("append").parquet(path)
    assert input_fingerprint([spark.read.parquet(path)], "a") != first
    assert newest_finished(spark, str(tmp_path / "out")).path == run.path


def test_ingest_merges_into_the_same_table(spark, sf0001, tmp_path):
    folder = _copy(spark, sf0001, tmp_path / "in", "speech_id % 2 = 0")
    half = jobs.ingest_speeches(spark, folder).count()
    _copy(spark, sf0001, tmp_path / "in")
    rows = jobs.ingest_speeches(spark, folder)
    assert half < rows.count() == rows.select("speech_id").distinct().count()
