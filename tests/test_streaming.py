"""Streaming jobs run in two parts with a restart, against the batch jobs.

Each landed table is split into two files in arrival order.  The stream runs
over the first file, stops, the second file lands, and the stream resumes
from the same checkpoint; the final sink content must equal the batch job
over both files, every row once.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from eddy.plans import devices as qd
from eddy.plans import interactions as qi
from eddy.plans import tweets as qt
from eddy.streaming import jobs
from tests.conftest import assert_same, duck, rows_of_spark


def _split(src: str, table: str, order: str, land: str):
    """Write the table's rows before and after the median ``order`` value as two files."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, [(order, "ascending")]))
    half = t.num_rows // 2
    first = os.path.join(land, f"{table}_0.parquet")
    second = os.path.join(land, f"{table}_1.parquet")
    pq.write_table(t.slice(0, half), first)
    return lambda: pq.write_table(t.slice(half), second)


def _run_twice(start, land_rest):
    q = start()
    q.awaitTermination(300)
    land_rest()
    q = start()
    q.awaitTermination(300)
    assert q.exception() is None


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, small, odd):
    return small if request.param == "sf0.001" else odd


def test_mention_sink_resumes(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    os.makedirs(land)
    rest = _split(folder, "interactions", "arrived_at", land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_twice(lambda: jobs.start_mention_sink(spark, land, out, ck, available_now=True), rest)
    got = spark.read.parquet(out)
    assert_same(got, duck(folder), qi.MENTION_TARGET_SINK_SQL, ["user_b"])


def test_exactly_once_total_resumes(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    os.makedirs(land)
    rest = _split(folder, "interactions", "arrived_at", land)
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    _run_twice(lambda: jobs.start_exactly_once_total(spark, land, log, ck, available_now=True, max_files_per_trigger=1), rest)
    assert_same(jobs.read_total(spark, log), duck(folder), qi.EXACTLY_ONCE_TOTAL_SQL)
    # A retried batch writes over its own entry: repeat the last batch's write.
    batches = sorted(int(d.split("=")[1]) for d in os.listdir(log) if d.startswith("batch_id="))
    retry = str(tmp_path / "retry")
    spark.read.parquet(f"{log}/batch_id={batches[-1]}").write.parquet(retry)
    jobs.write_batch_entry(spark.read.parquet(retry), batches[-1], log)
    assert sorted(int(d.split("=")[1]) for d in os.listdir(log) if d.startswith("batch_id=")) == batches
    assert_same(jobs.read_total(spark, log), duck(folder), qi.EXACTLY_ONCE_TOTAL_SQL)


def test_word_count_upserts_resume(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    os.makedirs(land)
    rest = _split(folder, "tweets", "received_at", land)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _run_twice(lambda: jobs.start_word_count_upserts(spark, land, table, ck, available_now=True), rest)
    got = jobs.read_upserted(spark, table, ["word"], ["count"])
    assert_same(got, duck(folder), qt.WORD_COUNT_SQL)


def test_device_running_sums_resume(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    os.makedirs(land)
    rest = _split(folder, "device_readings", "arrived_at", land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_twice(lambda: jobs.start_device_running_sums(spark, land, out, ck, available_now=True), rest)
    got = spark.read.parquet(out)
    assert_same(got, duck(folder), qd.STATEFUL_RUNNING_SUMS_SQL)


def test_topic_records_match_word_counts(spark, small):
    got = qt.topic_word_count(spark, small)
    assert_same(got, duck(small), qt.TOPIC_WORD_COUNT_SQL)
    counts = {r["word"]: str(r["count"]) for r in qt.word_count_stream(spark, small).collect()}
    assert dict(rows_of_spark(got, ["key", "value"])) == counts
    assert got.filter(F.col("key").isNull()).count() == 0


def test_drop_replays_resume(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    os.makedirs(land)
    rest = _split(folder, "device_readings", "arrived_at", land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_twice(lambda: jobs.start_drop_replays(spark, land, out, ck, available_now=True), rest)
    assert_same(jobs.read_first_arrivals(spark, out), duck(folder), qd.DROP_REPLAYED_READINGS_SQL)


def test_watermarked_sums_bounded_by_all_rows(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    os.makedirs(land)
    rest = _split(folder, "device_readings", "arrived_at", land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_twice(lambda: jobs.start_watermarked_sliding_sums(spark, land, out, ck, available_now=True), rest)
    got = {r["window_start"]: r["n_rows"] for r in spark.read.parquet(out).collect()}
    every = {r["window_start"]: r["n_rows"] for r in qd.watermarked_sliding_sums(spark, folder, lag_seconds=10**9).collect()}
    assert got and all(n <= every[w] for w, n in got.items())


def test_message_sent_again_days_later_stays_dropped(spark, tmp_path):
    land, out, ck = (str(tmp_path / d) for d in ("land", "out", "ck"))
    os.makedirs(land)
    day = lambda n: datetime(2025, 3, n, tzinfo=timezone.utc)
    for n, message in enumerate([1, 2, 3, 1], start=1):
        row = {"msg_id": message, "device_id": 7, "seq": message, "value": 5, "emitted_at": day(1), "arrived_at": day(n)}
        types = pa.schema([("msg_id", pa.int64()), ("device_id", pa.int64()), ("seq", pa.int64()), ("value", pa.int32()),
                           ("emitted_at", pa.timestamp("us", "UTC")), ("arrived_at", pa.timestamp("us", "UTC"))])
        pq.write_table(pa.Table.from_pylist([row], types), f"{land}/device_readings_{n}.parquet")
        jobs.start_drop_replays(spark, land, out, ck, available_now=True).awaitTermination(300)
    got = jobs.read_first_arrivals(spark, out).select("msg_id", F.dayofmonth("arrived_at")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 2), (3, 3)]


def test_complete_counts_resume(spark, folder, tmp_path):
    land = str(tmp_path / "land")
    os.makedirs(land)
    rest = _split(folder, "interactions", "arrived_at", land)
    lines = spark.read.parquet(f"{folder}/watchlist_lines.parquet")

    def start():
        jobs.start_watchlist_counts(spark, land, lines, str(tmp_path / "w"), str(tmp_path / "wck"), available_now=True).awaitTermination(300)
        return jobs.start_window_counts(spark, land, str(tmp_path / "c"), str(tmp_path / "cck"), available_now=True)

    _run_twice(start, rest)
    assert_same(jobs.read_snapshot(spark, str(tmp_path / "c")), duck(folder), qi.INTERACTION_WINDOW_COUNTS_SQL)
    assert_same(jobs.read_snapshot(spark, str(tmp_path / "w")), duck(folder), qi.WATCHLIST_COUNTS_SQL)


def test_interaction_ingest_resumes(spark, folder, tmp_path):
    land, table, bad, ck = (str(tmp_path / d) for d in ("land", "table", "bad", "ck"))
    os.makedirs(land)
    rest = _split(folder, "interactions", "arrived_at", land)
    _run_twice(lambda: jobs.start_interaction_ingest(spark, land, table, bad, ck, available_now=True), rest)
    valid, refused = spark.read.parquet(table).drop("batch_id"), spark.read.parquet(bad)
    assert_same(valid, duck(folder), qi.INGEST_INTERACTIONS_SQL)
    lines = spark.read.parquet(f"{folder}/interactions.parquet").select("source_file", "line_no").distinct().count()
    assert valid.count() + refused.count() == lines
    assert refused.filter("reason IS NULL").isEmpty()


def test_tweet_landing_resumes(spark, folder, tmp_path):
    land, out, ck = (str(tmp_path / d) for d in ("land", "out", "ck"))
    os.makedirs(land)
    rest = _split(folder, "tweets", "received_at", land)
    _run_twice(lambda: jobs.start_tweet_landing(spark, land, out, ck, available_now=True), rest)
    assert_same(spark.read.parquet(out), duck(folder), qt.INGEST_TWEETS_SQL)
