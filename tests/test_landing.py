"""Capture, archiving, CSV files, partial counts and trending output."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from pyspark.sql import functions as F

from eddy.functions.times import event_time
from eddy.plans import interactions as qi
from eddy.plans import tweets as qt
from eddy.sources.tables import read_table
from eddy.streaming import capture, jobs
from tests.conftest import assert_same, duck, rows_of_spark
from tests.test_streaming import _run_twice, _split


@pytest.fixture
def land(tmp_path):
    os.makedirs(tmp_path / "land")
    return str(tmp_path / "land")


def test_capture_stops_at_the_quota(spark, small, land, tmp_path):
    _split(small, "tweets", "received_at", land)()  # two files, the earlier tweets first
    order = duck(small).sql(qt.ENGLISH_TWEET_CAPTURE_SQL).fetchall()
    want = [" ".join((text or "").replace("\r", "\n").split("\n")) for _, _, text in order]
    squeezed = lambda lines: [" ".join(line.split()) for line in lines]

    def captured(quota):
        path = capture.capture_english(spark, land, str(tmp_path / "out"), quota, trigger_seconds=1, max_files_per_trigger=1)
        files = sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".txt"))
        return [line for f in files for line in open(f, encoding="utf-8", newline="\n").read().split("\n")[:-1]]

    for quota in (7, len(order) // 2 + 20):
        assert squeezed(captured(quota)) == squeezed(want[:quota])
    everything = capture.capture_english(spark, land, str(tmp_path / "out"), 10**6, available_now=True)
    assert spark.read.text(everything).count() == len(order)


def test_capture_takes_the_first_rows(spark, odd):
    got = qt.english_tweet_capture(spark, odd, quota=50)
    assert_same(got, duck(odd), qt.ENGLISH_TWEET_CAPTURE_SQL.replace("210001", "50"))


def test_finished_files_are_archived(spark, small, land, tmp_path):
    rest = _split(small, "interactions", "arrived_at", land)
    table, bad, progress, archive = (str(tmp_path / d) for d in ("table", "bad", "progress", "archive"))
    start = lambda: jobs.start_interaction_ingest(spark, land, table, bad, progress, available_now=True, archive=archive)
    _run_twice(start, rest)
    start().awaitTermination(300)
    moved = [f for _, _, names in os.walk(archive) for f in names if f.endswith(".parquet")]
    assert "interactions_0.parquet" in moved and "interactions_0.parquet" not in os.listdir(land)
    assert_same(spark.read.parquet(table).drop("batch_id"), duck(small), qi.INGEST_INTERACTIONS_SQL)


@pytest.mark.parametrize("time", ["event_time", "epoch_ms(event_time)"])
def test_counts_of_csv_files(spark, small, land, tmp_path, time):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = f"SELECT user_a, user_b, {time}, interaction FROM '{small}/interactions.parquet' WHERE interaction IN ('RT', 'MT', 'RE')"
    con.execute(f"COPY ({rows}) TO '{land}/feed.csv' (HEADER false)")
    out = str(tmp_path / "out")
    jobs.start_window_counts(spark, land, out, str(tmp_path / "progress"), available_now=True, csv=True).awaitTermination(300)
    want = qi.interaction_window_counts(spark, small).filter(F.col("interaction").isin("RT", "MT", "RE"))
    assert rows_of_spark(jobs.read_snapshot(spark, out), want.columns) == rows_of_spark(want)


def test_event_times(spark):
    noon = dt.datetime(2025, 3, 3, 12)
    seconds = int(noon.replace(tzinfo=dt.timezone.utc).timestamp())
    cases = {
        "2025-03-03 12:00:00": noon, "2025-03-03T12:00:00Z": noon, " 2025-03-03 13:00:00+01:00": noon, "2025-03-03 12:00:00+00": noon,
        str(seconds): noon, f"{seconds}000": noon, f"{seconds}000000": noon, "0": dt.datetime(1970, 1, 1),
        "": None, "soon": None, "2025-13-03 12:00:00": None, "12:00:00": None, None: None, "9" * 30: None,
    }
    table = spark.createDataFrame([(c,) for c in cases], "value string")
    assert [r[0] for r in table.select(event_time("value")).collect()] == list(cases.values())


def test_latest_partial_counts_are_added(spark, small, land, tmp_path):
    rest = _split(small, "tweets", "received_at", land)
    table = str(tmp_path / "table")
    _run_twice(lambda: jobs.start_partial_word_counts(spark, land, table, str(tmp_path / "p"), available_now=True), rest)
    assert_same(jobs.read_rolling_top_words(spark, table), duck(small), qt.ROLLING_TOP_WORDS_SQL)
    kinds = "slot long, word string, source int, count long"
    reports = [[(1, "hot", 0, 5), (1, "hot", 1, 2)], [(1, "hot", 0, 9)]]  # source 0 reports again
    for n, rows in enumerate(reports):
        jobs.write_batch_entry(spark.createDataFrame(rows, kinds), n, str(tmp_path / "made"))
    counts = {r["count"] for r in jobs.read_rolling_top_words(spark, str(tmp_path / "made")).collect()}
    assert counts == {11}


def test_replayed_interval_is_replaced(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    passing = qt.apply_latest_rules(read_table(spark, sf, "tweets"), read_table(spark, sf, "filter_rules"))
    qt.write_trending(passing, out)
    tweets = rows_of_spark(spark.read.parquet(f"{out}/tweets"))
    lines = rows_of_spark(spark.read.parquet(f"{out}/lines"))
    assert len(tweets) == passing.count()
    words = {}
    for r in sorted(qt.trending_words(spark, sf).collect(), key=lambda r: -r["rank"]):
        words.setdefault(r["window_start"], []).append(r["word"])
    assert {r["window_start"]: r["line"] for r in spark.read.parquet(f"{out}/lines").collect()} == {w: " ".join(x) for w, x in words.items()}
    one = min(words)
    again = passing.filter((F.col("created_at") >= F.lit(one)) & (F.col("created_at") < F.lit(one + dt.timedelta(seconds=30))))
    qt.write_trending(again, out)
    assert rows_of_spark(spark.read.parquet(f"{out}/tweets")) == tweets
    assert rows_of_spark(spark.read.parquet(f"{out}/lines")) == lines
