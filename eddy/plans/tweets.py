"""Jobs over the landed tweet feed: word counts, windows, rankings, filters, lookups.

Words, unless a job says otherwise, are the non-empty pieces of the text
between runs of spaces, tabs, newlines, carriage returns and form feeds, with
case and punctuation kept.  Every landed row counts, so a tweet delivered
twice adds its words twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.times import utc_hour
from eddy.functions.text import (
    DEFAULT_KEYWORDS,
    english_stop_words,
    anagram_signature,
    append_suffix,
    letter_digit_words,
    space_pieces,
    words,
)
from eddy.operators.joins import MAX_BROADCAST_KEYS, asof_join, keep_keys, salted_join, validity_ranges
from eddy.operators.ordered import running, take_first
from eddy.operators.unions import union_members, union_sizes
from eddy.operators.windows import (
    rolling_counts,
    row_window_counts,
    time_window_aggregate,
    top_half,
    window_top_n,
)
from eddy.session import cut_lineage
from eddy.sources.tables import read_table

CAPTURE_QUOTA = 210_001


def tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def tweet_words(df: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence, with ``pos`` (1-based) and the kept columns."""
    return df.select(*keep, F.posexplode(words("text")).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_counts(df: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct word."""
    return df.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- word counts

def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word over the whole feed (the final upserted table)."""
    return word_counts(tweet_words(tweets(spark, folder)))


WORD_COUNT_SQL = r"""
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS w FROM tweets)
GROUP BY w
"""


def topic_word_records(tweets: DataFrame) -> DataFrame:
    """Word counts shaped as message records: ``key`` = word, ``value`` = count as text."""
    counts = tweets.select(F.explode(words("text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))


def topic_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The word-count records published for the whole feed: ``key`` word, ``value`` count.

    :func:`eddy.streaming.jobs.start_topic_word_count` runs the same counting
    between two message-broker topics.
    """
    return topic_word_records(tweets(spark, folder))


TOPIC_WORD_COUNT_SQL = r"""
SELECT w AS key, count(*)::VARCHAR AS value
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS w FROM tweets)
GROUP BY w
"""


def remove_blocked(words_df: DataFrame, blocklist: DataFrame | None, word: str = "word") -> DataFrame:
    """Drop words equal (case included) to a blocklist entry; no list blocks nothing."""
    if blocklist is None:
        return words_df
    blocked = blocklist.select(F.col(blocklist.columns[0]).alias("_blocked"))
    return words_df.join(blocked, words_df[word] == blocked["_blocked"], "left_anti")


def read_blocklist(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Blocklist words, one per line; a missing file gives no list."""
    if not path:
        return None
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.text(path).select(F.col("value").alias("word"))


def blocklist_word_counts(spark: SparkSession, folder: str, blocklist_path: str | None = None) -> DataFrame:
    """Word counts over the feed, skipping words on an optional blocklist."""
    occ = tweet_words(tweets(spark, folder))
    return word_counts(remove_blocked(occ, read_blocklist(spark, blocklist_path)))


def union_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over tweet texts and landed trending lines merged together."""
    a = tweets(spark, folder).select(F.explode(words("text")).alias("word"))
    b = read_table(spark, folder, "trend_lines").select(F.explode(words("line")).alias("word"))
    return word_counts(a.unionByName(b))


UNION_WORD_COUNTS_SQL = r"""
SELECT w AS word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS w FROM tweets
  UNION ALL
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM trend_lines
) GROUP BY w
"""


def normalize_and_match(spark: SparkSession, folder: str, word: str = "THE") -> DataFrame:
    """Upper-case every single-space piece and count those equal to ``word``.

    The streaming form can show each kept piece on a tap (see
    :func:`eddy.streaming.jobs.run_normalize_and_match`).
    """
    pieces = tweets(spark, folder).select(F.explode(space_pieces("text")).alias("p"))
    kept = pieces.filter(F.upper("p") == word)
    return kept.agg(F.count(F.lit(1)).alias("count")).select(F.lit(word).alias("word"), "count")


NORMALIZE_AND_MATCH_SQL = """
SELECT 'THE' AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(text, ' ')) AS p FROM tweets) WHERE upper(p) = 'THE'
"""


def exclaim_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with '!!!' appended by two chained stages."""
    occ = tweet_words(tweets(spark, folder), "tweet_id")
    return occ.select("tweet_id", "pos", append_suffix(F.col("word"), "!!!", times=2).alias("exclaimed"))


EXCLAIM_WORDS_SQL = r"""
SELECT tweet_id, (generate_subscripts(ws, 1))::INTEGER AS pos, unnest(ws) || '!!!!!!' AS exclaimed
FROM (SELECT tweet_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS ws FROM tweets)
"""


def anagram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence grouped by its sorted characters, duplicates kept.

    Occurrences are first counted per (signature, word), so the shuffle moves
    one row per distinct word; the group's list is expanded from the counts
    at the end.  :func:`eddy.sources.sinks.write_groups` writes the text form.
    """
    occ = tweets(spark, folder).select(F.explode(words("text")).alias("word"))
    per_word = occ.groupBy(anagram_signature("word").alias("signature"), "word").agg(
        F.count(F.lit(1)).alias("_n")
    )
    grouped = per_word.groupBy("signature").agg(
        F.sort_array(F.collect_list(F.struct("word", "_n"))).alias("_ws"),
        F.sum("_n").alias("n_words"),
    )
    return grouped.select(
        "signature",
        F.flatten(F.transform("_ws", lambda e: F.array_repeat(e["word"], e["_n"].cast("int")))).alias("words"),
        F.col("n_words").cast("long"),
    )


ANAGRAM_GROUPS_SQL = r"""
WITH w AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM tweets)
SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature,
       list_sort(list(word)) AS words, count(*)::BIGINT AS n_words
FROM w GROUP BY 1
"""


# ---------------------------------------------------------------- windows

def token_time_window_counts(
    spark: SparkSession, folder: str, size: str = "6 seconds", slide: str = "3 seconds"
) -> DataFrame:
    """Words per sliding event-time window; each tweet counts its words once per window."""
    per_tweet = tweets(spark, folder).select(
        "created_at", F.size(words("text")).alias("_n")
    ).filter(F.col("_n") > 0)
    return time_window_aggregate(
        per_tweet, "created_at", [], [F.sum("_n").cast("long").alias("n_words")], size, slide
    )


TOKEN_TIME_WINDOW_COUNTS_SQL = r"""
WITH t AS (
  SELECT floor(epoch(created_at) / 3)::BIGINT AS k, len(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS n
  FROM tweets WHERE created_at IS NOT NULL AND text IS NOT NULL
), w AS (SELECT k AS s, n FROM t UNION ALL SELECT k - 1, n FROM t)
SELECT to_timestamp(s * 3) AS window_start, to_timestamp(s * 3 + 6) AS window_end, sum(n)::BIGINT AS n_words
FROM w WHERE n > 0 GROUP BY s
"""


def row_window_token_counts(
    spark: SparkSession, folder: str, size: int = 1000, slide: int = 100
) -> DataFrame:
    """Words in each window of the last ``size`` words, every ``slide`` words.

    Each word weighs one, so only the feed's total word count is needed.
    """
    total = tweets(spark, folder).filter(F.col("text").isNotNull()).agg(F.sum(F.size(words("text"))).alias("n")).first()["n"] or 0
    return row_window_counts(spark, total, size, slide)


ROW_WINDOW_TOKEN_COUNTS_SQL = r"""
WITH n AS (SELECT coalesce(sum(len(regexp_extract_all(text, '[^ \t\n\r\f]+'))), 0)::BIGINT AS n FROM tweets)
SELECT (k * 100)::BIGINT AS end_word, least(k * 100, 1000)::BIGINT AS n_words
FROM n, range(1, n.n // 100 + 1) AS r(k)
"""


def timed_words(df: DataFrame) -> DataFrame:
    return df.filter(F.col("created_at").isNotNull()).select(
        "created_at", F.explode(words("text")).alias("word")
    )


def rolling_word_counts(spark: SparkSession, folder: str, slot_seconds: int = 60, slots: int = 5) -> DataFrame:
    """Per-word counts over the last five one-minute slots, emitted every minute.

    A word whose count falls to zero is reported once with count 0.
    """
    slot = F.floor(F.unix_micros("created_at") / F.lit(slot_seconds * 1_000_000)).cast("long")
    per_slot = timed_words(tweets(spark, folder)).groupBy(slot.alias("slot"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    out = rolling_counts(per_slot, "word", slots=slots)
    return out.select(
        F.timestamp_seconds((F.col("slot") + 1) * slot_seconds).alias("slot_end"),
        "word",
        "count",
        (F.col("n_slots") * slot_seconds).cast("int").alias("window_seconds"),
    )


ROLLING_WORD_COUNTS_SQL = r"""
WITH w AS (
  SELECT floor(epoch(created_at) / 60)::BIGINT AS slot,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
  FROM tweets WHERE created_at IS NOT NULL
), c AS (SELECT slot, word, count(*) AS n FROM w GROUP BY 1, 2),
b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM c),
s AS (
  SELECT slot + d AS k, word, CASE WHEN d < 5 THEN n ELSE 0 END AS n
  FROM c, range(0, 6) AS r(d)
), g AS (SELECT k, word, sum(n) AS cnt FROM s GROUP BY 1, 2)
SELECT to_timestamp((k + 1) * 60) AS slot_end, word, cnt::BIGINT AS count,
       (60 * least(k - lo + 1, 5))::INTEGER AS window_seconds
FROM g, b WHERE k <= hi
"""


def _slot(seconds: int) -> F.Column:
    return F.floor(F.unix_micros("created_at") / F.lit(seconds * 1_000_000)).cast("long").alias("slot")


def partial_word_counts(df: DataFrame, seconds: int, sources: int) -> DataFrame:
    """Word counts per slot of ``seconds``, as the ``count`` that each ``source`` of a word reports.

    Tweets are dealt over the sources by their ids, so that a word that
    dominates the feed never lands in a single task.
    """
    source = F.pmod(F.xxhash64("tweet_id", "received_at"), F.lit(sources)).alias("source")
    found = df.filter(F.col("created_at").isNotNull()).select(_slot(seconds), source, F.explode(words("text")).alias("word"))
    return found.groupBy("slot", "word", "source").agg(F.count(F.lit(1)).alias("count"))


def merge_partial_counts(latest: DataFrame) -> DataFrame:
    """Add up the latest count of each source."""
    return latest.groupBy("slot", "word").agg(F.sum("count").alias("count"))


def window_counts(per_slot: DataFrame, slide_seconds: int, span: int) -> DataFrame:
    """Word counts per window ``[E - span*slide, E)`` for every multiple E of the slide.

    Each slot's count feeds the ``span`` windows that cover it.
    """
    spread = per_slot.withColumn("_end", F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + span)))
    return spread.groupBy("_end", "word").agg(F.sum("count").cast("long").alias("count")).select(
        F.timestamp_seconds(F.col("_end") * slide_seconds).alias("window_end"), "word", "count"
    )


def top_words(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent words of each window."""
    return window_top_n(counts, ["window_end"], n).select("window_end", "rank", "word", "count")


def rolling_top_words(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top five words of each nine-second window sliding every three seconds."""
    found = timed_words(tweets(spark, folder)).withColumn("slot", _slot(3))
    return top_words(window_counts(found.groupBy("slot", "word").agg(F.count(F.lit(1)).alias("count")), 3, 3), n)


def skewed_rolling_top_words(spark: SparkSession, folder: str, n: int = 5, sources: int = 8) -> DataFrame:
    """The rolling top five, with each word counted by several sources whose counts are added.

    In :func:`eddy.streaming.jobs.start_partial_word_counts` the sources report
    again and again, and the latest count of each is added.
    """
    partial = partial_word_counts(tweets(spark, folder), 3, sources)
    return top_words(window_counts(merge_partial_counts(partial), 3, 3), n)


ROLLING_TOP_WORDS_SQL = r"""
WITH w AS (
  SELECT floor(epoch(created_at) / 3)::BIGINT AS slot,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
  FROM tweets WHERE created_at IS NOT NULL
), c AS (SELECT slot + d AS e, word FROM w, range(1, 4) AS r(d)),
g AS (SELECT e, word, count(*) AS cnt FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, word) AS rank FROM g)
SELECT to_timestamp(e * 3) AS window_end, rank::INTEGER AS rank, word, cnt::BIGINT AS count
FROM r WHERE rank <= 5
"""


# ---------------------------------------------------------------- filters

def english_author(df: DataFrame) -> DataFrame:
    return df.filter(F.lower(F.col("user.lang")) == "en")


def english_tweet_capture(spark: SparkSession, folder: str, quota: int = CAPTURE_QUOTA) -> DataFrame:
    """The first ``quota`` tweets of English-speaking authors in arrival order.

    A tweet delivered twice takes two places.
    :func:`eddy.streaming.capture.capture_english` writes them from a stream.
    """
    kept = english_author(tweets(spark, folder)).select("tweet_id", "received_at", "text")
    return take_first(kept, ["received_at", "tweet_id"], quota)


ENGLISH_TWEET_CAPTURE_SQL = """
SELECT tweet_id, received_at, text FROM tweets
WHERE "user" IS NOT NULL AND lower("user".lang) = 'en'
ORDER BY received_at, tweet_id LIMIT 210001
"""


def keyword_tweets(
    spark: SparkSession,
    folder: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    lang: str = "en",
) -> DataFrame:
    """Tweets in ``lang`` with a word (letters and digits, lower-cased) among ``keywords``."""
    wanted = F.array(*[F.lit(k.strip().lower()) for k in keywords])
    df = tweets(spark, folder)
    return df.filter(
        (F.lower("lang") == lang.lower()) & F.arrays_overlap(letter_digit_words("text"), wanted)
    ).select("tweet_id", "created_at", "text")


def keyword_tweets_sql(keywords: Sequence[str] = DEFAULT_KEYWORDS, lang: str = "en") -> str:
    """DuckDB statement for :func:`keyword_tweets` with the given parameters."""
    kws = ", ".join("'" + k.strip().lower().replace("'", "''") + "'" for k in keywords)
    return f"""
SELECT tweet_id, created_at, text FROM tweets
WHERE lower(lang) = '{lang.lower()}'
  AND len(list_intersect(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}]+'), [{kws}])) > 0
"""


KEYWORD_TWEETS_SQL = keyword_tweets_sql()


def landed_tweets(df: DataFrame) -> DataFrame:
    """One row per tweet id with the author's fields flattened; ``df`` may be a stream."""
    return df.dropDuplicates(["tweet_id"]).select(
        "tweet_id", "created_at", "text", "lang",
        F.col("user.id").alias("user_id"),
        F.col("user.lang").alias("user_lang"),
        F.col("user.friends_count").alias("friends_count"),
        "hashtags", "received_at",
    )


def ingest_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tweet id with the author's fields flattened; values unchanged."""
    return landed_tweets(tweets(spark, folder))


INGEST_TWEETS_SQL = """
SELECT DISTINCT ON (tweet_id) tweet_id, created_at, text, lang, "user".id AS user_id,
       "user".lang AS user_lang, "user".friends_count AS friends_count, hashtags, received_at
FROM tweets
"""


def extreme_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the tweets whose authors have the fewest and most friends and followers.

    ``min_by``/``max_by`` are ordinary aggregates with map-side combining, so
    an hour with many tweets never gathers in one task.  Ties go to the
    smaller tweet id.
    """
    df = tweets(spark, folder).filter(F.col("created_at").isNotNull() & F.col("user").isNotNull())
    pick = F.struct("tweet_id", F.col("user").alias("author"))
    aggs = []
    for field, low, high in (
        ("friends_count", "fewest_friends", "most_friends"),
        ("followers_count", "fewest_followers", "most_followers"),
    ):
        v = F.col(f"user.{field}")
        aggs.append(F.min_by(pick, F.when(v.isNotNull(), F.struct(v, F.col("tweet_id")))).alias(low))
        aggs.append(F.max_by(pick, F.when(v.isNotNull(), F.struct(v, -F.col("tweet_id")))).alias(high))
    hourly = df.groupBy(utc_hour("created_at").alias("window_start")).agg(*aggs)
    names = ["fewest_friends", "most_friends", "fewest_followers", "most_followers"]
    stacked = hourly.select(
        "window_start",
        F.explode(F.array(*[F.struct(F.lit(n).alias("which"), F.col(n).alias("pick")) for n in names])).alias("e"),
    ).filter(F.col("e.pick").isNotNull())
    return stacked.select(
        "window_start", F.col("e.which").alias("which"),
        F.col("e.pick.tweet_id").alias("tweet_id"), F.col("e.pick.author").alias("author"),
    )


EXTREME_FRIEND_COUNTS_SQL = """
WITH t AS (
  SELECT date_trunc('hour', created_at) AS window_start, tweet_id, "user" AS author,
         "user".friends_count AS fr, "user".followers_count AS fo
  FROM tweets WHERE created_at IS NOT NULL AND "user" IS NOT NULL
)
SELECT window_start, 'fewest_friends' AS which, arg_min(tweet_id, (fr, tweet_id)) AS tweet_id, arg_min(author, (fr, tweet_id)) AS author FROM t WHERE fr IS NOT NULL GROUP BY 1
UNION ALL
SELECT window_start, 'most_friends', arg_max(tweet_id, (fr, -tweet_id)), arg_max(author, (fr, -tweet_id)) FROM t WHERE fr IS NOT NULL GROUP BY 1
UNION ALL
SELECT window_start, 'fewest_followers', arg_min(tweet_id, (fo, tweet_id)), arg_min(author, (fo, tweet_id)) FROM t WHERE fo IS NOT NULL GROUP BY 1
UNION ALL
SELECT window_start, 'most_followers', arg_max(tweet_id, (fo, -tweet_id)), arg_max(author, (fo, -tweet_id)) FROM t WHERE fo IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- changing rules

def rule_ranges(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validity ranges of the friend-count bound and of the wanted-tag list."""
    distinct = rules.dropDuplicates(["rule", "valid_from"])
    bound = validity_ranges(
        distinct.filter(F.col("rule") == "max_friends").select("valid_from", "max_friends"), "valid_from"
    )
    tags = validity_ranges(
        distinct.filter(F.col("rule") == "tags").select("valid_from", "tags"), "valid_from"
    )
    return bound, tags


def apply_latest_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Tweets that pass the friend-count bound and tag list in force at creation.

    Each rule holds from its ``valid_from`` until the next rule of its kind;
    a tweet needs both rules in force, a non-empty tag list, an English
    author (any case) with fewer friends than the bound, and a lower-cased
    hashtag containing a wanted tag.  Adds ``max_friends`` and ``tags``.
    """
    bound, tags = rule_ranges(rules)
    base = df.filter(F.col("created_at").isNotNull())
    with_bound = asof_join(
        base, "created_at",
        bound.select(F.col("valid_from").alias("_bf"), F.col("valid_to").alias("_bt"), "max_friends"),
        valid_from="_bf", valid_to="_bt", how="inner",
    ).drop("_bf", "_bt")
    with_tags = asof_join(
        with_bound, "created_at",
        tags.select(F.col("valid_from").alias("_tf"), F.col("valid_to").alias("_tt"), "tags"),
        valid_from="_tf", valid_to="_tt", how="inner",
    ).drop("_tf", "_tt")
    tag_hit = F.exists(
        F.coalesce(F.col("hashtags"), F.array().cast("array<string>")),
        lambda h: F.exists(F.col("tags"), lambda t: F.lower(h).contains(t)),
    )
    return with_tags.filter(
        (F.size("tags") > 0)
        & (F.lower(F.col("user.lang")) == "en")
        & F.col("user.friends_count").isNotNull()
        & (F.col("user.friends_count") < F.col("max_friends"))
        & tag_hit
    )


def interval_start(col: str, seconds: int) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)) * seconds)


def rule_matching_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets passing the rules in force at their creation time, with the bound applied."""
    passing = apply_latest_rules(tweets(spark, folder), read_table(spark, folder, "filter_rules"))
    return passing.select(
        "tweet_id", "created_at", interval_start("created_at", 30).alias("window_start"), "max_friends"
    )


PASSING_TWEETS_SQL = """
WITH r AS (SELECT DISTINCT * FROM filter_rules),
b AS (SELECT valid_from, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to, max_friends FROM r WHERE rule = 'max_friends'),
g AS (SELECT valid_from, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to, tags FROM r WHERE rule = 'tags')
SELECT t.*, b.max_friends, g.tags
FROM tweets t
JOIN b ON b.valid_from <= t.created_at AND (b.valid_to IS NULL OR t.created_at < b.valid_to)
JOIN g ON g.valid_from <= t.created_at AND (g.valid_to IS NULL OR t.created_at < g.valid_to)
WHERE len(g.tags) > 0 AND t."user" IS NOT NULL AND lower(t."user".lang) = 'en'
  AND t."user".friends_count IS NOT NULL AND t."user".friends_count < b.max_friends
  AND len(list_filter(coalesce(t.hashtags, []), lambda h: len(list_filter(g.tags, lambda x: contains(lower(h), x))) > 0)) > 0
"""

RULE_MATCHING_TWEETS_SQL = f"""
WITH p AS ({PASSING_TWEETS_SQL})
SELECT tweet_id, created_at, to_timestamp(floor(epoch(created_at) / 30) * 30) AS window_start, max_friends FROM p
"""


def trending_words(
    spark: SparkSession, folder: str, stop_words: Sequence[str] | None = None, seconds: int = 30
) -> DataFrame:
    """The more frequent half of words per interval among tweets passing the rules.

    Words are lower-cased, split on whitespace runs, with stop words dropped
    and punctuation kept.  Rank 1 is the most frequent word; ties go to the
    smaller word.  Without a list, Spark's English stop words are dropped.
    """
    passing = apply_latest_rules(tweets(spark, folder), read_table(spark, folder, "filter_rules"))
    return trending_words_of(passing, stop_words, seconds)


def trending_words_of(passing: DataFrame, stop_words: Sequence[str] | None = None, seconds: int = 30) -> DataFrame:
    occ = passing.select(
        interval_start("created_at", seconds).alias("window_start"),
        F.explode(words(F.lower(F.col("text")))).alias("word"),
    )
    occ = occ.filter(~F.col("word").isin(*(english_stop_words() if stop_words is None else stop_words)))
    counts = occ.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
    return top_half(counts, ["window_start"]).select("window_start", "word", "count", "rank")


def trending_lines(trending: DataFrame) -> DataFrame:
    """One text line per interval: its kept words, least frequent first."""
    return trending.groupBy("window_start").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False), lambda e: e["word"]),
            " ",
        ).alias("line")
    )


def write_trending(passing: DataFrame, out_path: str, stop_words: Sequence[str] | None = None, seconds: int = 30) -> None:
    """Write the tweets that pass the rules, and a line of each interval's more frequent words.

    Both tables, ``tweets`` and ``lines`` under ``out_path``, have one partition an
    interval.  Writing an interval again replaces it and leaves the others alone.
    """
    # A folder name cannot hold the colons of a time on every file system.
    interval = F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()), "yyyyMMdd'T'HHmmss").alias("interval")
    tweets_of = passing.select(interval_start("created_at", seconds).alias("window_start"), "tweet_id", "created_at", "text")
    lines = trending_lines(trending_words_of(passing, stop_words, seconds))
    for name, rows in {"tweets": tweets_of, "lines": lines}.items():
        writer = rows.select("*", interval).repartition("interval").write.partitionBy("interval")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{out_path.rstrip('/')}/{name}")


def _stop_list_sql(stop_words: Sequence[str]) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words)


def trending_words_sql(stop_words: Sequence[str]) -> str:
    """DuckDB statement for :func:`trending_words` with the given stop words."""
    return rf"""
WITH p AS ({PASSING_TWEETS_SQL}),
w AS (
  SELECT to_timestamp(floor(epoch(created_at) / 30) * 30) AS window_start,
         unnest(regexp_extract_all(lower(text), '[^ \t\n\r\f]+')) AS word FROM p
), c AS (
  SELECT window_start, word, count(*) AS cnt FROM w
  WHERE word NOT IN ({_stop_list_sql(stop_words)}) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS rank,
         count(*) OVER (PARTITION BY window_start) AS n FROM c
)
SELECT window_start, word, cnt::BIGINT AS count, rank::INTEGER AS rank FROM r WHERE rank <= ceil(n / 2)
"""


# ---------------------------------------------------------------- lookups

def word_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("func") == "words")


def lookup_counts(tweets_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Each requested piece's running count in the feed at request time.

    Occurrences of requested words (counted per word and arrival time) and request pieces
    (weight 0) are merged into one time line per word; a request piece's
    running sum is the count of that word among tweets received at or before
    the request.  The running sum goes through
    :func:`eddy.operators.ordered.running`, which splits hot words by time,
    so no join pairs every request with every occurrence.
    Returns ``request_id``, ``pos``, ``word`` and ``count`` (0 for unseen).
    """
    asked = requests_df.select(F.explode(F.split("args", " ", -1)).alias("word")).distinct()
    occ = (
        keep_keys(tweets_df.select("received_at", F.explode(words("text")).alias("word")), asked, "word")
        .groupBy("word", F.col("received_at").alias("ts"))
        .agg(F.count(F.lit(1)).alias("w"))
        .select("word", "ts", F.lit(0).alias("kind"), "w",
                F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("int").alias("pos"))
    )
    pieces = requests_df.filter(F.col("args").isNotNull()).select(
        "request_id", "requested_at", F.posexplode(F.split("args", " ", -1)).alias("pos", "word")
    ).select(
        "word", F.col("requested_at").alias("ts"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("w"),
        "request_id", (F.col("pos") + 1).cast("int").alias("pos"),
    )
    timeline = occ.unionByName(pieces)
    run = running(timeline, ["ts", "kind"], ["word"], row_number=None, sums={"count": F.col("w")})
    return run.filter(F.col("kind") == 1).select("request_id", "pos", "word", F.col("count").cast("long"))


def lookup_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requested words with their running count at request time; unseen words dropped."""
    counts = lookup_counts(tweets(spark, folder), word_requests(read_table(spark, folder, "requests")))
    return counts.filter(F.col("count") > 0)


LOOKUP_PIECES_SQL = r"""
WITH pieces AS (
  SELECT request_id, requested_at, unnest(string_split(args, ' ')) AS word,
         generate_subscripts(string_split(args, ' '), 1) AS pos
  FROM requests WHERE func = 'words' AND args IS NOT NULL
), occ AS (
  SELECT received_at, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM tweets
)
SELECT p.request_id, p.pos::INTEGER AS pos, p.word,
       (SELECT count(*) FROM occ o WHERE o.word = p.word AND o.received_at <= p.requested_at)::BIGINT AS count
FROM pieces p
"""

LOOKUP_WORD_COUNTS_SQL = f"SELECT * FROM ({LOOKUP_PIECES_SQL}) WHERE count > 0"


def lookup_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the requested words' running counts per word request (0 when none)."""
    reqs = word_requests(read_table(spark, folder, "requests"))
    counts = lookup_counts(tweets(spark, folder), reqs)
    totals = counts.groupBy("request_id").agg(F.sum("count").alias("_t"))
    return reqs.select("request_id").join(totals, "request_id", "left").select(
        "request_id", F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("total")
    )


LOOKUP_TOTAL_SQL = f"""
WITH c AS ({LOOKUP_PIECES_SQL})
SELECT r.request_id, coalesce(sum(c.count), 0)::BIGINT AS total
FROM requests r LEFT JOIN c ON c.request_id = r.request_id
WHERE r.func = 'words' GROUP BY r.request_id
"""


# ---------------------------------------------------------------- reach

def tweeted_pieces(tweets_df: DataFrame) -> DataFrame:
    """(url, poster) for every whitespace piece of every text; posters may be null."""
    return tweets_df.select(F.col("user.id").alias("poster"), F.explode(words("text")).alias("url"))


def requested_posters(tweets_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Distinct (url, poster) for the pieces that a reach request names, whatever their form."""
    urls = requests_df.filter(F.col("func") == "reach").select(F.col("args").alias("url")).distinct()
    pieces = tweeted_pieces(tweets_df.filter(F.col("user.id").isNotNull()))
    return keep_keys(pieces, urls, "url").distinct()


def _fans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "follows").select(F.col("user_id").alias("poster"), "follower_id")


def audience(requests_df: DataFrame, posters: DataFrame, fans: DataFrame) -> DataFrame:
    """Distinct (request_id, follower_id): followers of anyone who tweeted the URL.

    ``fans`` has ``poster`` and ``follower_id`` and may repeat rows.  Followers
    are found once for each URL, however many requests name it.
    """
    req = requests_df.filter(F.col("func") == "reach").select("request_id", F.col("args").alias("set")).distinct()
    urls, followers = union_members(*_reach_sets(posters, fans))
    asked = cut_lineage(req.join(urls, "set").select("request_id", "slot"))
    if asked.count() <= MAX_BROADCAST_KEYS:
        rows = followers.join(F.broadcast(asked), "slot")
    else:
        rows = salted_join(followers, asked, ["slot"])
    return rows.select("request_id", F.col("member").alias("follower_id"))


def _reach_sets(posters: DataFrame, fans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """URLs as sets of posters, and followers as the posters' members."""
    return (
        posters.select(F.col("url").alias("set"), F.col("poster").alias("key")),
        fans.select(F.col("poster").alias("key"), F.col("follower_id").alias("member")),
    )


def url_audience(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct followers reached by each reach request's URL."""
    reqs = read_table(spark, folder, "requests")
    return audience(reqs, requested_posters(tweets(spark, folder), reqs), _fans(spark, folder))


TWEETED_PIECES_SQL = r"""
SELECT DISTINCT "user".id AS poster, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS url FROM tweets
"""

URL_AUDIENCE_SQL = f"""
WITH p AS ({TWEETED_PIECES_SQL})
SELECT DISTINCT r.request_id, f.follower_id
FROM requests r JOIN p ON p.url = r.args JOIN follows f ON f.user_id = p.poster
WHERE r.func = 'reach'
"""


def url_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct followers reached by each reach request (0 when none)."""
    reqs = read_table(spark, folder, "requests").filter(F.col("func") == "reach")
    sizes = union_sizes(*_reach_sets(requested_posters(tweets(spark, folder), reqs), _fans(spark, folder)))
    return reqs.select("request_id", F.col("args").alias("set")).join(sizes, "set", "left").select(
        "request_id", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("reach")
    )


URL_REACH_SQL = f"""
WITH a AS ({URL_AUDIENCE_SQL})
SELECT r.request_id, count(a.follower_id)::BIGINT AS reach
FROM requests r LEFT JOIN a ON a.request_id = r.request_id
WHERE r.func = 'reach' GROUP BY r.request_id
"""


def top_reach_urls(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` URLs of the feed with the largest follower reach; a URL may reach nobody."""
    links = F.col("url").startswith("http://") | F.col("url").startswith("https://")
    posters = cut_lineage(tweeted_pieces(tweets(spark, folder)).filter(links).distinct())
    reach = union_sizes(*_reach_sets(posters, _fans(spark, folder))).withColumnRenamed("set", "url")
    everyone = posters.select("url").distinct().join(reach, "url", "left").select(
        "url", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("reach")
    )
    top = everyone.orderBy(F.col("reach").desc(), F.col("url").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("reach").desc(), F.col("url").asc())).cast("int").alias("rank"),
        "url", "reach",
    )


TOP_REACH_URLS_SQL = f"""
WITH p AS (SELECT * FROM ({TWEETED_PIECES_SQL}) WHERE starts_with(url, 'http://') OR starts_with(url, 'https://')),
r AS (
  SELECT p.url, count(DISTINCT f.follower_id) AS reach
  FROM p LEFT JOIN follows f ON f.user_id = p.poster GROUP BY p.url
)
SELECT row_number() OVER (ORDER BY reach DESC, url)::INTEGER AS rank, url, reach::BIGINT AS reach
FROM r ORDER BY reach DESC, url LIMIT 10
"""
