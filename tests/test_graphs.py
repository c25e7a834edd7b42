"""Link analysis and word-graph jobs against DuckDB and small worked examples."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from eddy.operators import graph
from eddy.plans import interactions as qi
from eddy.plans import links as ql
from eddy.plans import trends as qt
from eddy.sources import sinks
from eddy.sources.tables import read_vertices
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (ql.pagerank_web_links, ql.PAGERANK_WEB_LINKS_SQL),
    (ql.pagerank_web_multigraph, ql.PAGERANK_WEB_MULTIGRAPH_SQL),
    (ql.pagerank_web_from_base, ql.PAGERANK_WEB_FROM_BASE_SQL),
    (ql.link_transition_weights, ql.LINK_TRANSITION_WEIGHTS_SQL),
    (ql.follower_pagerank, ql.FOLLOWER_PAGERANK_SQL),
    (qi.mention_pagerank, qi.MENTION_PAGERANK_SQL),
    (qt.clean_trend_vertices, qt.CLEAN_TREND_VERTICES_SQL),
    (qt.shared_word_edges, qt.SHARED_WORD_EDGES_SQL),
    (qt.larger_source_edge_count, qt.LARGER_SOURCE_EDGE_COUNT_SQL),
    (qt.most_popular_vertex, qt.MOST_POPULAR_VERTEX_SQL),
    (qt.avg_neighbor_words, qt.AVG_NEIGHBOR_WORDS_SQL),
    (qt.most_popular_word, qt.MOST_POPULAR_WORD_SQL),
    (qt.vertices_with_top_word, qt.VERTICES_WITH_TOP_WORD_SQL),
    (qt.trending_word_runs, qt.TRENDING_WORD_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_against_sql(spark, job, sql, scale, small, odd):
    folder = small if scale == "sf0.001" else odd
    assert_same(job(spark, folder), duck(folder), sql)


EXAMPLE_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 5), (4, 3)]


@pytest.mark.parametrize(
    "distinct,initial,want",
    [
        (True, 1.0, [0.575, 0.575, 2.275, 0.15, 0.575]),
        (False, 1.0, [0.575, 0.716667, 2.133333, 0.15, 0.575]),
        (False, 0.15, [0.21375, 0.235, 0.4475, 0.15, 0.21375]),
    ],
)
def test_pagerank_one_iteration(spark, distinct, initial, want):
    edges = spark.createDataFrame(EXAMPLE_EDGES, "src long, dst long")
    got = graph.pagerank(edges, iterations=1, initial=initial, distinct=distinct)
    ranks = [round(r["rank"], 6) for r in got.orderBy("id").collect()]
    assert ranks == want


def _example_vertices(spark):
    return spark.createDataFrame(
        [(1, ["a", "b", "b"]), (2, ["b", "c"]), (3, ["c"]), (4, ["z"])], "id long, words array<string>"
    )


def test_word_graph_example(spark):
    v = _example_vertices(spark)
    edges = {
        (r["src"], r["dst"]): r["common"]
        for r in qt.shared_word_pairs(v).select("src", "dst", F.filter("src_words", lambda x: F.array_contains("dst_words", x)).alias("common")).collect()
    }
    assert edges == {(1, 2): ["b", "b"], (2, 1): ["b"], (2, 3): ["c"], (3, 2): ["c"]}
    comps = {r["id"]: r["component"] for r in qt.word_components(v).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 4}
    stats = {r["id"]: (r["degree"], r["avg"]) for r in qt.neighbour_stats(v).collect()}
    assert stats == {1: (1, 2.0), 2: (2, 2.0), 3: (1, 2.0)}
    top = qt.top_word(v).first()
    assert (top["word"], top["count"]) == ("b", 3)


@pytest.mark.parametrize("block", [7, 8192])
def test_neighbour_stats_match_pairs(spark, block):
    """Words held by most vertices, and vertices with the same list or none, in one and in many blocks."""
    rng = random.Random(5)
    lists = {i: [f"w{min(rng.randrange(30), rng.randrange(30))}" for _ in range(i % 6)] for i in range(60)}
    v = spark.createDataFrame(list(lists.items()), "id long, words array<string>")
    want = {}
    for i, words in lists.items():
        near = [len(o) for j, o in lists.items() if j != i and set(o) & set(words)]
        if near:
            want[i] = (len(near), sum(near) / len(near), sum(n < len(words) for n in near))
    got = {r["id"]: (r["degree"], r["avg"], r["shorter"]) for r in qt.neighbour_stats(v, block=block).collect()}
    assert got == want


def test_word_components_match_pairwise(spark, small):
    v = qt.trend_vertices(spark, small)
    pairs = qt.shared_word_pairs(v).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    direct = {r["id"]: r["component"] for r in graph.connected_components(v.select("id"), pairs).collect()}
    via_words = {r["id"]: r["component"] for r in qt.word_components(v).collect()}
    assert direct == via_words


def test_graph_chain_from_tweets(spark, sf):
    rows = {r["question"]: r["answer"] for r in qt.trending_word_graph_from_tweets(spark, sf).collect()}
    assert set(rows) == {
        "larger_source_edges", "most_popular_vertex", "mean_neighbour_words",
        "most_popular_word", "largest_component", "vertices_with_top_word",
    }


@pytest.mark.parametrize("hot_rows", [1, 3, 1000])
def test_key_pairs_match_brute_force(spark, hot_rows):
    from eddy.operators import joins

    # One key held by most ids, repeated rows, a null key and a null id.
    rows = [(i, "hot") for i in range(12)] + [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, None), (None, "a")]
    items = spark.createDataFrame(rows, "id long, key string")
    got = sorted(tuple(r) for r in joins.key_pairs(items, "id", "key", hot_rows=hot_rows).collect())
    want = sorted({
        (a, b) for a, ka in rows for b, kb in rows
        if a is not None and b is not None and ka is not None and ka == kb and a != b
    })
    assert got == want


@pytest.mark.parametrize("hot_rows", [1, 2, 1000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, hot_rows, how):
    from eddy.operators import joins

    # One key holding most rows, repeated rows, a null key and an unmatched key.
    big = spark.createDataFrame(
        [(1, "a")] * 3 + [(1, f"x{i}") for i in range(9)] + [(2, "b"), (None, "c"), (3, "d")], "k int, bv string"
    )
    small = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 30), (4, 40)], "k int, sv int")
    got = sorted(map(tuple, joins.salted_join(big, small, ["k"], hot_rows=hot_rows, how=how).select("k", "bv", "sv").collect()), key=repr)
    want = sorted(map(tuple, big.join(small, ["k"], how).select("k", "bv", "sv").collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("hot_rows", [1, 2, 1000])
def test_salted_join_takes_known_row_counts(spark, hot_rows):
    from eddy.operators import joins

    big = spark.createDataFrame([(1, f"x{i}") for i in range(9)] + [(2, "b"), (2, "b"), (None, "c")], "k int, bv string")
    small = spark.createDataFrame([(1, 9), (2, 2), (4, 7), (None, 1)], "k int, n int")
    joined = joins.salted_join(big, small, ["k"], hot_rows=hot_rows, rows="n")
    assert sorted(map(tuple, joined.collect())) == sorted([(1, f"x{i}", 9) for i in range(9)] + [(2, "b", 2)] * 2)
    assert ("xxhash64" in joined._jdf.queryExecution().toString()) == (hot_rows < 9)


def test_triangles_shuffle_directed_edges_once(spark):
    """Around a hub with leaves, repeats, a loop and null ends."""
    pairs = [(0, i) for i in range(1, 30)] + [(i, i + 1) for i in range(1, 10)] + [(2, 1), (5, 5), (None, 3), (3, None)]
    found = graph.triangles(spark.createDataFrame(pairs, "a long, b long"))
    linked = {frozenset(p) for p in pairs if None not in p and p[0] != p[1]}
    near = {v: {u for e in linked if v in e for u in e if u != v} for v in range(30)}
    want = [(v, len(near[v]), sum(frozenset((a, b)) in linked for a in near[v] for b in near[v] if a < b)) for v in near]
    assert sorted(map(tuple, found.collect())) == want
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_triangles_example(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 4), (None, 1)], "a long, b long")
    got = sorted(tuple(r) for r in graph.triangles(edges).collect())
    assert got == [(1, 2, 1), (2, 2, 1), (3, 3, 1), (4, 1, 0)]


def test_vertices_survive_text(spark, tmp_path):
    rows = [(1, ["a", "b", "b"]), (2, []), (30, ["Rt"])]
    sinks.write_vertices(spark.createDataFrame(rows, "id long, words array<string>"), str(tmp_path / "v"))
    assert sorted((r.id, r.words) for r in read_vertices(spark, str(tmp_path / "v")).collect()) == rows
    (tmp_path / "lines").write_text("2: \n7:  x:y \tz\n")
    assert sorted((r.id, r.words) for r in read_vertices(spark, str(tmp_path / "lines")).collect()) == [(2, []), (7, ["x:y", "z"])]


def test_pagerank_splits_a_source_with_most_links(spark):
    links = [(0, i) for i in range(1, 60)] + [(i, i % 7) for i in range(1, 60)]
    edges = spark.createDataFrame(links, "src long, dst long")
    rank = dict.fromkeys(range(60), 1.0)
    out = {v: sum(a == v for a, _ in links) for v in rank}
    for _ in range(3):
        rank = {v: 0.15 + 0.85 * sum(rank[a] / out[a] for a, b in links if b == v) for v in rank}
    got = {r.id: r.rank for r in graph.pagerank(edges, iterations=3, group_rows=8).collect()}
    assert got == pytest.approx(rank)


def test_follow_suggestions_example(spark):
    pairs = [(1, 2), (1, 3), (2, 4), (2, 1), (3, 4), (3, 5), (3, 2)]
    got = ql.suggest_follows(spark.createDataFrame(pairs, "account long, followed long")).filter("account = 1")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4, 2), (1, 2, 5, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_follow_suggestions_against_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(ql.follow_suggestions(spark, folder), duck(folder), ql.FOLLOW_SUGGESTIONS_SQL)
