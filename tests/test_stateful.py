"""Streams with state of their own: restarts, replays and hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from eddy.plans import devices as qd
from eddy.plans import interactions as qi
from eddy.plans import tweets as qt
from eddy.streaming import devices, totals
from tests.conftest import assert_same, duck, rows_of_spark
from tests.test_streaming import _run_twice, _split

START = dt.datetime(2025, 3, 3)


@pytest.fixture
def places(tmp_path):
    """Folders for landed files, results, totals and progress."""
    os.makedirs(tmp_path / "land")
    return [str(tmp_path / d) for d in ("land", "out", "totals", "progress")]


# ---- files of interactions, with hand-made counts ----

FILES = {"f1": [5, 5, 7, None], "f2": [8], "f3": [None], "f4": [7, 7, 7, 8, 5]}
COUNTS = [("f1", 5, 2, 0), ("f1", 7, 1, 0), ("f2", 8, 1, 0), ("f4", 5, 3, 2), ("f4", 7, 4, 1), ("f4", 8, 2, 1)]
TOP_TWO = [("f1", 1, 5, 2), ("f1", 2, 7, 1), ("f2", 1, 5, 2), ("f2", 2, 7, 1), ("f3", 1, 5, 2), ("f3", 2, 7, 1), ("f4", 1, 7, 4), ("f4", 2, 5, 3)]


def batches(spark):
    kinds = "source_file string, user_b long"
    return [spark.createDataFrame([(f, u) for u in FILES[f]], kinds) for f in FILES]


def test_leaderboard_examples(spark, folder_of_files):
    got = qi.account_leaderboard(spark, folder_of_files, n=2)
    assert sorted(map(tuple, got.collect())) == TOP_TWO


@pytest.fixture
def folder_of_files(spark, tmp_path):
    every = batches(spark)
    table = every[0].union(every[1]).union(every[2]).union(every[3])
    table.write.parquet(str(tmp_path / "interactions.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_leaderboard_against_sql(spark, scale, small, odd):
    folder = small if scale == "sf0.001" else odd
    assert_same(qi.account_leaderboard(spark, folder), duck(folder), qi.ACCOUNT_LEADERBOARD_SQL)


def test_replayed_batches_change_nothing(spark, places, monkeypatch):
    monkeypatch.setattr(totals, "FULL_EVERY", 2)
    _, out, kept, _ = places
    for version, batch in enumerate(batches(spark)):
        for _ in range(2):  # each micro-batch fails after its writes and runs again
            changes = [tuple(r) for r in totals.count_files(batch, version, f"{kept}-plain").collect()]
            assert sorted(changes) == [(f, u, n, before) for f, u, n, before in COUNTS if f == [*FILES][version]]
            totals.rank_batch(batch, version, out, kept, n=2)
    assert sorted(map(tuple, spark.read.parquet(out).drop("batch_id").collect())) == TOP_TWO
    assert dict(map(tuple, totals.read_totals(spark, kept).collect())) == {5: 3, 7: 4, 8: 2}


def _land_by_name(src: str, land: str):
    """Interactions as two files that split the order of ``source_file``."""
    table = pq.read_table(f"{src}/interactions.parquet").sort_by("source_file")
    names = table["source_file"].to_pylist()
    cut = names.index(names[len(names) // 2])
    pq.write_table(table.slice(0, cut), f"{land}/interactions_0.parquet")
    return lambda: pq.write_table(table.slice(cut), f"{land}/interactions_1.parquet")


def test_count_changes_and_leaderboard_resume(spark, small, places):
    land, out, kept, progress = places

    def start():
        totals.start_count_changes(spark, land, out, kept, progress, available_now=True).awaitTermination(300)
        return totals.start_account_leaderboard(spark, land, out + "2", kept + "2", progress + "2", available_now=True)

    _run_twice(start, _land_by_name(small, land))
    assert_same(spark.read.parquet(out).drop("batch_id"), duck(small), qi.WORD_COUNT_CHANGES_SQL)
    assert_same(spark.read.parquet(out + "2").drop("batch_id"), duck(small), qi.ACCOUNT_LEADERBOARD_SQL)


# ---- blocked words ----


def test_blocklist_is_read_anew(spark, small, places, tmp_path):
    land, _, kept, progress = places
    rest = _split(small, "tweets", "received_at", land)
    listed = tmp_path / "blocked.txt"

    def start():
        return totals.start_blocklist_word_counts(spark, land, str(listed), kept, progress, available_now=True)

    start().awaitTermination(300)
    first = dict(map(tuple, totals.read_totals(spark, kept).collect()))
    common = max(first, key=first.get)
    listed.write_text(f"{common}\n")
    rest()
    start().awaitTermination(300)
    got = dict(map(tuple, totals.read_totals(spark, kept).collect()))
    every = dict(rows_of_spark(qt.word_count_stream(spark, small), ["word", "count"]))
    assert got == every | {common: first[common]} and first[common] < every[common]


def test_blocked_words_in_a_batch(spark, small, tmp_path):
    (tmp_path / "list").write_text("the\nRT\n")
    got = dict(rows_of_spark(qt.blocklist_word_counts(spark, small, str(tmp_path / "list")), ["word", "count"]))
    every = dict(rows_of_spark(qt.word_count_stream(spark, small), ["word", "count"]))
    assert "RT" in every and got == {w: n for w, n in every.items() if w not in ("the", "RT")}


# ---- devices ----


def test_window_sums_resume(spark, small, odd, places):
    for n, folder in enumerate((small, odd)):
        land, out, _, progress = (f"{p}{n}" for p in places)
        os.makedirs(land)
        rest = _split(folder, "device_readings", "arrived_at", land)
        _run_twice(lambda: devices.start_device_window_sums(spark, land, out, progress, available_now=True), rest)
        assert_same(spark.read.parquet(out), duck(folder), qd.CUMULATIVE_WINDOW_SUMS_SQL)


def _deliveries(rows):
    """Readings of made-up messages: pairs of message and seconds."""
    micros = pa.timestamp("us", "UTC")
    at = pa.array([START + dt.timedelta(seconds=s) for _, s in rows], pa.timestamp("us")).cast(micros)
    ids, zero = pa.array([m for m, _ in rows], pa.int64()), pa.array([0] * len(rows), pa.int64())
    return pa.table({"msg_id": ids, "device_id": zero, "seq": zero, "value": zero.cast(pa.int32()), "emitted_at": at, "arrived_at": at})


def _seconds(rows):
    return sorted((r.msg_id, round((r.arrived_at - START).total_seconds()), r.is_repeat) for r in rows)


def plain_replay_drop(rows, lag):
    kept = []
    for message in {m for m, _ in rows}:
        last = first = None
        for at in sorted(s for m, s in rows if m == message):
            if last is None or at - last > lag:
                first, last = at if first is None else first, at
                kept.append((message, at, at > first))
    return sorted(kept)


REPLAYS = [(1, 0), (1, 40), (1, 70), (1, 120), (2, 5), (2, 5), (3, 10), (3, 70), (3, 71), *((4, s) for s in range(0, 400, 7)), (5, 1000)]


def test_replays_dropped_within_the_lag(spark, tmp_path, monkeypatch):
    pq.write_table(_deliveries(REPLAYS), tmp_path / "device_readings.parquet")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # messages go on in the next batch
    try:
        got = _seconds(qd.watermarked_replay_drop(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain_replay_drop(REPLAYS, 60)
    assert [r for r in got if r[0] == 1] == [(1, 0, False), (1, 70, True)]


def test_replay_drop_laws(spark, odd):
    few, many = qd.watermarked_replay_drop(spark, odd), qd.watermarked_replay_drop(spark, odd, 10**9)
    distinct = spark.read.parquet(f"{odd}/device_readings.parquet").select("msg_id").distinct().count()
    assert few.filter("NOT is_repeat").count() == distinct == many.count() <= few.count()


def test_expiring_replay_drop_resumes(spark, places):
    land, out, _, progress = places
    ordered = sorted(REPLAYS, key=lambda r: r[1])
    for n, k in enumerate(range(0, len(ordered), 20)):
        pq.write_table(_deliveries(ordered[k : k + 20]), f"{land}/device_readings_{n}.parquet")
        devices.start_expiring_replay_drop(spark, land, out, progress, available_now=True).awaitTermination(300)
    assert _seconds(qd.mark_repeats(spark.read.parquet(out)).collect()) == plain_replay_drop(REPLAYS, 60)
