"""Tweet jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from eddy.operators import joins
from eddy.operators.windows import rolling_counts
from eddy.plans import tweets as q
from tests.conftest import assert_same, duck

CASES = [
    (q.word_count_stream, q.WORD_COUNT_SQL),
    (q.blocklist_word_counts, q.WORD_COUNT_SQL),
    (q.union_word_counts, q.UNION_WORD_COUNTS_SQL),
    (q.normalize_and_match, q.NORMALIZE_AND_MATCH_SQL),
    (q.exclaim_words, q.EXCLAIM_WORDS_SQL),
    (q.anagram_groups, q.ANAGRAM_GROUPS_SQL),
    (q.token_time_window_counts, q.TOKEN_TIME_WINDOW_COUNTS_SQL),
    (q.row_window_token_counts, q.ROW_WINDOW_TOKEN_COUNTS_SQL),
    (q.rolling_word_counts, q.ROLLING_WORD_COUNTS_SQL),
    (q.rolling_top_words, q.ROLLING_TOP_WORDS_SQL),
    (q.skewed_rolling_top_words, q.ROLLING_TOP_WORDS_SQL),
    (q.english_tweet_capture, q.ENGLISH_TWEET_CAPTURE_SQL),
    (q.keyword_tweets, q.KEYWORD_TWEETS_SQL),
    (q.ingest_tweets, q.INGEST_TWEETS_SQL),
    (q.extreme_friend_counts, q.EXTREME_FRIEND_COUNTS_SQL),
    (q.rule_matching_tweets, q.RULE_MATCHING_TWEETS_SQL),
    (q.lookup_word_counts, q.LOOKUP_WORD_COUNTS_SQL),
    (q.lookup_total, q.LOOKUP_TOTAL_SQL),
    (q.url_audience, q.URL_AUDIENCE_SQL),
    (q.url_reach, q.URL_REACH_SQL),
    (q.top_reach_urls, q.TOP_REACH_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale, sf, odd):
    folder = sf if scale == "sf0.01" else odd
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trending_words_with_a_stop_list(spark, scale, sf, odd):
    folder, stop = (sf if scale == "sf0.01" else odd), ("the", "a", "rt")
    assert_same(q.trending_words(spark, folder, stop), duck(folder), q.trending_words_sql(stop))


def test_requests_match_any_piece(spark, tmp_path):
    tweets = [(1, "see HTTPS://x.io/a now", 5), (2, "http://y.io", None)]
    spark.createDataFrame(tweets, "tweet_id long, text string, u long").selectExpr(
        "tweet_id", "text", "if(u is null, null, named_struct('id', u)) as user"
    ).write.parquet(f"{tmp_path}/tweets.parquet")
    spark.createDataFrame([(1, "reach", "HTTPS://x.io/a"), (2, "reach", "http://none")], "request_id long, func string, args string").write.parquet(f"{tmp_path}/requests.parquet")
    spark.createDataFrame([(5, 9)], "user_id long, follower_id long").write.parquet(f"{tmp_path}/follows.parquet")
    assert {(r.request_id, r.reach) for r in q.url_reach(spark, str(tmp_path)).collect()} == {(1, 1), (2, 0)}
    assert [(r.url, r.reach) for r in q.top_reach_urls(spark, str(tmp_path)).collect()] == [("http://y.io", 0)]


def test_lookups_count_up_to_the_request(spark):
    at = lambda minute: f"2024-01-01 00:{minute:02d}:00"
    feed = spark.createDataFrame([(at(1), "a b a"), (at(3), "a c"), (at(5), None)], "at string, text string").selectExpr("cast(at as timestamp) received_at", "text")
    asked = [(1, at(1), "a b"), (2, at(4), "a none a"), (3, at(0), "a"), (4, at(9), None)]
    requests = spark.createDataFrame(asked, "request_id long, at string, args string").selectExpr("request_id", "cast(at as timestamp) requested_at", "args")
    got = {(r.request_id, r.pos): (r.word, r["count"]) for r in q.lookup_counts(feed, requests).collect()}
    assert got == {(1, 1): ("a", 2), (1, 2): ("b", 1), (2, 1): ("a", 3), (2, 2): ("none", 0), (2, 3): ("a", 3), (3, 1): ("a", 0)}


@pytest.mark.parametrize("max_keys", [1, 10])
def test_keep_keys_on_either_side_of_the_bound(spark, max_keys):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    assert sorted(tuple(r) for r in joins.keep_keys(rows, keys, "k", max_keys).collect()) == [("a", 1), ("a", 1), ("c", 4)]


def test_rolling_counts_add_up_within_a_task(spark):
    """Across ends of stretches, before slot 0, and after gaps."""
    rows = [(k, "often", 1 + k % 3) for k in range(-12, 412)] + [(k, "a", 2) for k in (-1, 0, 196, 199, 200, 203, 399)] + [(411, "last", 1), (5, None, 4)]
    counts = {(k, w): n for k, w, n in rows}
    want = []
    for word in {w for _, w, _ in rows}:
        total = lambda k: sum(counts.get((k - d, word), 0) for d in (0, 1))
        want += [(k, word, total(k), min(k + 13, 2)) for k in range(-12, 412) if total(k) or total(k - 1)]
    found = rolling_counts(spark.createDataFrame(rows, "slot long, word string, count long"), "word", slots=2)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    # A count becomes a row for each emit only after the shuffle.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(transform") < plan.index("hashpartitioning")
