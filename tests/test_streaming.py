"""Stream jobs on small hand-built deliveries: re-deliveries, quarantine,
restarts and late records."""

import datetime as dt

import pytest

from agora.sources.tables import SPEECHES_SCHEMA
from agora.streaming import jobs as streams


def _row(i, tokens, shard=1, member="m", party="p", day=dt.date(2020, 1, 1),
         at=dt.datetime(2020, 1, 2, 12, 0)):
    # Invented records for the test.
    return (i, member, day, "period 1", "session 1", "sitting 1", party, None, None, None,
            "text", tokens, shard, at)


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, SPEECHES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_restart_without_loss_or_repeats(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(spark, src, [_row(1, ["a", "b"]), _row(2, None), _row(3, [None])])
    first = streams.ingest_stream(spark, src, out, ckpt)
    assert sorted(r.speech_id for r in first.collect()) == [1]
    _deliver(spark, src, [_row(1, ["a", "b"]), _row(4, ["c", "d"], shard=2), _row(2, None)])
    again = streams.ingest_stream(spark, src, out, ckpt)
    assert sorted(r.speech_id for r in again.collect()) == [1, 4]
    q = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.speech_id for r in q.collect()) == [2, 3]
    assert {r.reason for r in q.collect()} == {"no_tokens"}


def test_term_totals_equal_batch_counts(spark, tmp_path):
    src = str(tmp_path / "in")
    stops = spark.createDataFrame([(1, "x")], "line_no int, line string")
    _deliver(spark, src, [_row(1, ["a", "b", "a", "x"]), _row(2, ["b", "c"])])
    _deliver(spark, src, [_row(3, ["A", "c", "x"]), _row(1, ["a", "b", "a", "x"]),
                          _row(4, ["x", "a"])])
    got = streams.term_totals_stream(spark, src, stops, str(tmp_path / "out"),
                                     str(tmp_path / "ckpt"))
    totals = {r.term: (r.total_tf, r.df) for r in got.collect()}
    assert totals == {"a": (3, 2), "b": (2, 2), "c": (2, 2)}


def test_sitting_activity_diverts_late_rows(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    day = dt.date(2020, 1, 1)
    _deliver(spark, src, [
        _row(1, ["a", "b"], member="m1", day=day, at=dt.datetime(2020, 1, 2)),
        _row(2, ["a", "b"], member="m2", day=day, at=dt.datetime(2020, 1, 31)),
        _row(3, ["a", "b"], member="m1", day=day, at=dt.datetime(2020, 1, 31, 0, 0, 1)),
        _row(4, ["a", "b"], member=None, day=day, at=dt.datetime(2020, 1, 3)),
    ])
    got = streams.sitting_activity_stream(spark, src, out, str(tmp_path / "ckpt")).collect()
    assert [(r.speeches, r.speakers) for r in got] == [(3, 2)]
    late = spark.read.parquet(f"{out}/late")
    assert [r.speech_id for r in late.collect()] == [3]


@pytest.mark.parametrize("job", ["ingest", "term_totals", "sitting_activity", "keyword_refresh"])
def test_delivery_of_several_files_is_one_batch(spark, tmp_path, job):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), tmp_path / "ckpt"
    for i in range(4):
        _deliver(spark, src, [_row(i, ["a", "b"])])
    stops = [spark.createDataFrame([(1, "x")], "line_no int, line string")] if job in ("term_totals", "keyword_refresh") else []
    getattr(streams, f"{job}_stream")(spark, src, *stops, out, str(ckpt), files_per_trigger=2)
    progress = ckpt / "counts" if job == "sitting_activity" else ckpt
    assert sorted(f.name for f in (progress / "commits").glob("[0-9]*")) == ["0", "1"]
