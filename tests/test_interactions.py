"""Interaction jobs against their DuckDB statements and small exact cases."""

from __future__ import annotations

import datetime as dt

import pytest

from eddy.plans import interactions as q
from tests.conftest import assert_same, duck

CASES = [
    (q.interaction_window_counts, q.INTERACTION_WINDOW_COUNTS_SQL),
    (q.tumbling_interaction_counts, q.TUMBLING_INTERACTION_COUNTS_SQL),
    (q.mention_target_sink, q.MENTION_TARGET_SINK_SQL),
    (q.watchlist_counts, q.WATCHLIST_COUNTS_SQL),
    (q.watchlist_mention_windows, q.WATCHLIST_MENTION_WINDOWS_SQL),
    (q.ingest_interactions, q.INGEST_INTERACTIONS_SQL),
    (q.lateness_overlap, q.LATENESS_OVERLAP_SQL),
    (q.top_mentioned_users_daily, q.TOP_MENTIONED_USERS_DAILY_SQL),
    (q.account_daily_activity, q.ACCOUNT_DAILY_ACTIVITY_SQL),
    (q.interaction_triangles, q.INTERACTION_TRIANGLES_SQL),
    (q.running_key_counts, q.RUNNING_KEY_COUNTS_SQL),
    (q.exactly_once_total, q.EXACTLY_ONCE_TOTAL_SQL),
    (q.word_count_changes, q.WORD_COUNT_CHANGES_SQL),
    (q.count_histogram, q.COUNT_HISTOGRAM_SQL),
    (q.histogram_changes, q.HISTOGRAM_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale, sf, odd):
    folder = sf if scale == "sf0.01" else odd
    assert_same(job(spark, folder), duck(folder), sql)


def test_lateness_laws(spark, sf):
    rows = sorted(q.lateness_overlap(spark, sf).collect())
    commons = [r["common"] for r in rows]
    assert all(r["common"] <= r["total"] for r in rows)
    assert commons == sorted(commons)


def test_quarantine_partitions_lines(spark, odd):
    raw = q.interactions(spark, odd)
    valid, bad = q.split_interactions(raw)
    distinct_lines = raw.select("source_file", "line_no").distinct().count()
    assert valid.count() + bad.count() == distinct_lines
    assert valid.join(bad, ["source_file", "line_no"]).count() == 0
    assert bad.filter("reason IS NULL").count() == 0


def test_components_match_union_find(spark, odd):
    got = {r["account"]: r["component"] for r in q.interaction_components(spark, odd).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in q.interactions(spark, odd).select("user_a", "user_b").collect():
        for v in (r["user_a"], r["user_b"]):
            if v is not None:
                parent.setdefault(v, v)
        if r["user_a"] is not None and r["user_b"] is not None:
            a, b = find(r["user_a"]), find(r["user_b"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(vs) for vs in groups.values() for v in vs}
    assert got == want


def test_window_example(spark):
    rows = [(1, 2, dt.datetime(2025, 3, 3, 0, 40), "MT", dt.datetime(2025, 3, 3, 0, 41), "f", 1)]
    from eddy.sources.tables import INTERACTIONS
    from eddy.operators.windows import sliding_counts

    df = spark.createDataFrame(rows, INTERACTIONS)
    out = sorted(r["window_start"] for r in sliding_counts(df, "event_time", "interaction").collect())
    assert [o.replace(tzinfo=None) for o in out] == [dt.datetime(2025, 3, 3, 0, 0), dt.datetime(2025, 3, 3, 0, 30)]


def test_tasks_that_look_for_copies_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(q, "ROWS_COMPARED", 10)
    rows = spark.range(600).selectExpr("id % 300 AS line", "id AS value")
    once = q._once(rows, "line")
    assert once.count() == 300
    assert once.rdd.getNumPartitions() == 60
