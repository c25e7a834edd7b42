"""Jobs over the landed interaction stream (retweets, mentions, replies).

Each job takes the folder holding the landed tables and returns a DataFrame.
Where DuckDB can state the result, the checking SQL sits beside the job as a
constant; the test suite compares the two.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.times import utc_day
from eddy.operators import graph
from eddy.plans.links import unrolled_pagerank_sql
from eddy.operators.ordered import running
from eddy.operators.windows import sliding_counts, time_window_aggregate, window_top_n
from eddy.session import cut_lineage, shuffle_partitions
from eddy.sources.tables import read_table, watched_ids

VALID_TYPES = ("RT", "MT", "RE")


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interactions")


# ---------------------------------------------------------------- windows

def interaction_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per one-hour event-time window sliding every 30 minutes and raw type.

    The streaming form (:func:`eddy.streaming.jobs.start_window_counts`) writes
    this same table in full after each trigger; with no lateness
    bound, its final state equals this batch result.
    """
    return sliding_counts(interactions(spark, folder), "event_time", "interaction")


INTERACTION_WINDOW_COUNTS_SQL = """
WITH b AS (
  SELECT interaction, floor(epoch(event_time) / 1800)::BIGINT AS k
  FROM interactions WHERE event_time IS NOT NULL
), w AS (
  SELECT interaction, k AS s FROM b UNION ALL SELECT interaction, k - 1 AS s FROM b
)
SELECT to_timestamp(s * 1800) AS window_start, to_timestamp(s * 1800 + 3600) AS window_end,
       interaction, count(*)::BIGINT AS count
FROM w GROUP BY s, interaction
"""


def tumbling_interaction_counts(
    spark: SparkSession, folder: str, size: str = "60 minutes"
) -> DataFrame:
    """Rows per tumbling event-time window and raw interaction type."""
    return time_window_aggregate(
        interactions(spark, folder), "event_time", ["interaction"],
        [F.count(F.lit(1)).alias("count")], size,
    )


TUMBLING_INTERACTION_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       interaction, count(*)::BIGINT AS count
FROM interactions WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def mention_targets(df: DataFrame, kind: str = "MT") -> DataFrame:
    """Target account of every interaction of one exact type; repeats kept."""
    return df.filter(F.col("interaction") == kind).select("user_b")


def mention_target_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every mention's target account (the content of the mention sink)."""
    return mention_targets(interactions(spark, folder))


MENTION_TARGET_SINK_SQL = "SELECT user_b FROM interactions WHERE interaction = 'MT'"


def count_watched(rows: DataFrame, watchlist_lines: DataFrame) -> DataFrame:
    """Rows per watched acting account; ``rows`` may be a stream."""
    ids = watched_ids(watchlist_lines)
    return (
        rows.join(ids, rows["user_a"] == ids["id"], "left_semi")
        .groupBy("user_a")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def watchlist_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per watched acting account; ids come from the comma-separated list."""
    return count_watched(interactions(spark, folder), read_table(spark, folder, "watchlist_lines"))


WATCHED_IDS_SQL = """
WITH items AS (
  SELECT trim(unnest(string_split(line, ','))) AS item FROM watchlist_lines
)
SELECT DISTINCT TRY_CAST(item AS BIGINT) AS id FROM items
WHERE regexp_full_match(item, '-?[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
"""

WATCHLIST_COUNTS_SQL = f"""
WITH ids AS ({WATCHED_IDS_SQL})
SELECT user_a, count(*)::BIGINT AS count FROM interactions
WHERE user_a IN (SELECT id FROM ids) GROUP BY user_a
"""


def watchlist_mention_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding one-hour counts per raw type for each watched acting account."""
    ids = watched_ids(read_table(spark, folder, "watchlist_lines"))
    rows = interactions(spark, folder)
    kept = rows.join(ids, rows["user_a"] == ids["id"], "left_semi")
    out = time_window_aggregate(
        kept, "event_time", ["user_a", "interaction"],
        [F.count(F.lit(1)).alias("count")], "60 minutes", "30 minutes",
    )
    return out.select("window_start", "user_a", "interaction", "count")


WATCHLIST_MENTION_WINDOWS_SQL = f"""
WITH ids AS ({WATCHED_IDS_SQL}),
b AS (
  SELECT user_a, interaction, floor(epoch(event_time) / 1800)::BIGINT AS k
  FROM interactions WHERE event_time IS NOT NULL AND user_a IN (SELECT id FROM ids)
), w AS (
  SELECT user_a, interaction, k AS s FROM b UNION ALL SELECT user_a, interaction, k - 1 FROM b
)
SELECT to_timestamp(s * 1800) AS window_start, user_a, interaction, count(*)::BIGINT AS count
FROM w GROUP BY s, user_a, interaction
"""


# ---------------------------------------------------------------- ingest

def split_interactions(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (valid, quarantined), one row per distinct line.

    A line is identified by ``(source_file, line_no)``; a line landed twice is
    taken once.  Valid lines have both accounts and an event time, and a type
    that trimmed and upper-cased is RT, MT or RE; the type is stored
    normalised.  Every other line is quarantined with its raw values and a
    reason.
    """
    lines = df.dropDuplicates(["source_file", "line_no"])
    norm = F.upper(F.trim(F.col("interaction")))
    reason = (
        F.when(F.col("user_a").isNull(), F.lit("null user_a"))
        .when(F.col("user_b").isNull(), F.lit("null user_b"))
        .when(F.col("event_time").isNull(), F.lit("null event_time"))
        .when(F.col("interaction").isNull(), F.lit("null interaction"))
        .when(~norm.isin(*VALID_TYPES), F.lit("unknown interaction"))
    )
    tagged = lines.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).select(
        "user_a", "user_b", "event_time", norm.alias("interaction"),
        "arrived_at", "source_file", "line_no",
    )
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def ingest_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, normalised interaction lines, each landed line once."""
    valid, _ = split_interactions(interactions(spark, folder))
    return valid


INGEST_INTERACTIONS_SQL = """
SELECT DISTINCT ON (source_file, line_no)
  user_a, user_b, event_time, upper(trim(interaction)) AS interaction, arrived_at, source_file, line_no
FROM interactions
WHERE user_a IS NOT NULL AND user_b IS NOT NULL AND event_time IS NOT NULL
  AND upper(trim(interaction)) IN ('RT', 'MT', 'RE')
"""


# ---------------------------------------------------------------- lateness

def lateness_overlap(
    spark: SparkSession, folder: str, lateness_minutes=(30, 60, 100, 500)
) -> DataFrame:
    """Compare one-hour window counts under several allowed lateness bounds.

    In arrival order (``arrived_at``, ``source_file``, ``line_no``) a row is
    kept for lateness L when its window end plus L is later than the greatest
    event time of the rows strictly before it.  Each row's slack (how much
    lateness it needs) is computed once; every run's per-window counts are
    then conditional counts of one aggregation, compared with the baseline
    that keeps every row.
    """
    rows = interactions(spark, folder).filter(F.col("event_time").isNotNull())
    seen = running(
        rows.select("arrived_at", "source_file", "line_no", "event_time", "interaction"),
        ["arrived_at", "source_file", "line_no"],
        row_number=None,
        max_before={"_prev_max": F.col("event_time")},
    )
    win_start = F.window("event_time", "60 minutes").start
    per_row = seen.select(
        win_start.alias("window_start"),
        "interaction",
        (F.unix_micros("_prev_max") - F.unix_micros(win_start) - F.lit(3600 * 1_000_000)).alias("_need"),
    )
    kept = {
        f"_c{L}": F.count(
            F.when(F.col("_need").isNull() | (F.col("_need") < F.lit(L * 60 * 1_000_000)), 1)
        )
        for L in lateness_minutes
    }
    groups = per_row.groupBy("window_start", "interaction").agg(
        F.count(F.lit(1)).alias("_base"), *[v.alias(k) for k, v in kept.items()]
    )
    stats = groups.agg(
        *[
            F.count(F.when(F.col(f"_c{L}") > 0, 1)).alias(f"t{L}")
            for L in lateness_minutes
        ],
        *[
            F.count(F.when((F.col(f"_c{L}") > 0) & (F.col(f"_c{L}") == F.col("_base")), 1)).alias(f"c{L}")
            for L in lateness_minutes
        ],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(L).alias("lateness_minutes"), F.col(f"c{L}").alias("common"), F.col(f"t{L}").alias("total"))
            for L in lateness_minutes
        ]
    )
    return stats.select(F.inline(pairs))


LATENESS_OVERLAP_SQL = """
WITH r AS (
  SELECT event_time, interaction,
         max(event_time) OVER (ORDER BY arrived_at, source_file, line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM interactions WHERE event_time IS NOT NULL
), g AS (
  SELECT floor(epoch(event_time) / 3600) AS w, interaction, count(*) AS base,
         count(*) FILTER (WHERE prev_max IS NULL OR epoch(prev_max) < (floor(epoch(event_time) / 3600) + 1) * 3600 + 30 * 60) AS c30,
         count(*) FILTER (WHERE prev_max IS NULL OR epoch(prev_max) < (floor(epoch(event_time) / 3600) + 1) * 3600 + 60 * 60) AS c60,
         count(*) FILTER (WHERE prev_max IS NULL OR epoch(prev_max) < (floor(epoch(event_time) / 3600) + 1) * 3600 + 100 * 60) AS c100,
         count(*) FILTER (WHERE prev_max IS NULL OR epoch(prev_max) < (floor(epoch(event_time) / 3600) + 1) * 3600 + 500 * 60) AS c500
  FROM r GROUP BY 1, 2
)
SELECT 30 AS lateness_minutes, count(*) FILTER (WHERE c30 > 0 AND c30 = base)::BIGINT AS common, count(*) FILTER (WHERE c30 > 0)::BIGINT AS total FROM g
UNION ALL SELECT 60, count(*) FILTER (WHERE c60 > 0 AND c60 = base), count(*) FILTER (WHERE c60 > 0) FROM g
UNION ALL SELECT 100, count(*) FILTER (WHERE c100 > 0 AND c100 = base), count(*) FILTER (WHERE c100 > 0) FROM g
UNION ALL SELECT 500, count(*) FILTER (WHERE c500 > 0 AND c500 = base), count(*) FILTER (WHERE c500 > 0) FROM g
"""


# ---------------------------------------------------------------- graphs

def mention_edges(df: DataFrame) -> DataFrame:
    return df.filter(
        (F.col("interaction") == "MT") & F.col("user_a").isNotNull() & F.col("user_b").isNotNull()
    ).select(F.col("user_a").alias("src"), F.col("user_b").alias("dst"))


def mention_pagerank(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """PageRank over distinct who-mentions-whom edges, ten iterations."""
    ranks = graph.pagerank(
        mention_edges(interactions(spark, folder)), iterations=iterations, distinct=True
    )
    return ranks.select(F.col("id").alias("account"), "rank")


MENTION_PAGERANK_SQL = unrolled_pagerank_sql(
    "SELECT user_a AS src, user_b AS dst FROM interactions "
    "WHERE interaction = 'MT' AND user_a IS NOT NULL AND user_b IS NOT NULL",
    10, 1.0, True, "account",
)


def interaction_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected component (least account id) of every account, edges undirected."""
    rows = interactions(spark, folder)
    vertices = rows.select(F.col("user_a").alias("id")).union(rows.select(F.col("user_b").alias("id")))
    edges = rows.select(F.col("user_a").alias("a"), F.col("user_b").alias("b"))
    comps = graph.connected_components(vertices, edges)
    return comps.select(F.col("id").alias("account"), "component")


def interaction_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the accounts around each account are linked among themselves.

    ``clustering`` is the share of pairs of its neighbours that are neighbours
    of each other, null with a single neighbour.
    """
    found = graph.triangles(interactions(spark, folder).select(F.col("user_a").alias("a"), F.col("user_b").alias("b")))
    n = F.col("neighbours").cast("double")
    return found.select(
        F.col("id").alias("account"), "neighbours", "triangles",
        F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).alias("clustering"),
    )


INTERACTION_TRIANGLES_SQL = """
WITH e AS (
  SELECT DISTINCT user_a AS a, user_b AS b FROM (
    SELECT user_a, user_b FROM interactions UNION ALL SELECT user_b, user_a FROM interactions
  ) WHERE user_a <> user_b
), n AS (
  SELECT a, count(*) AS neighbours FROM e GROUP BY a
), t AS (
  SELECT x.a, count(*) AS triangles FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT a AS account, neighbours, coalesce(triangles, 0)::BIGINT AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM n LEFT JOIN t USING (a)
"""


# ---------------------------------------------------------------- rankings and counts

def top_mentioned_users_daily(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned accounts of each UTC day; ties to the smaller id."""
    rows = interactions(spark, folder).filter(
        (F.col("interaction") == "MT") & F.col("user_b").isNotNull() & F.col("event_time").isNotNull()
    )
    counts = rows.groupBy(utc_day("event_time").alias("day"), "user_b").agg(
        F.count(F.lit(1)).alias("count")
    )
    return window_top_n(counts, ["day"], n, key="user_b").select("day", "rank", "user_b", "count")


TOP_MENTIONED_USERS_DAILY_SQL = """
WITH c AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, user_b, count(*)::BIGINT AS count
  FROM interactions
  WHERE interaction = 'MT' AND user_b IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, user_b) AS rank FROM c
)
SELECT day, rank::INTEGER AS rank, user_b, count FROM r WHERE rank <= 10
"""


# Rows that one task compares for copies; they take about a hundred megabytes.
ROWS_COMPARED = 500_000


def _once(rows: DataFrame, *key: str) -> DataFrame:
    """One row for each ``key``, by tasks whose number grows with the rows.

    Copies are few, so looking for them before the shuffle would only hold
    whole input splits in memory.
    """
    tasks = max(shuffle_partitions(rows.sparkSession), math.ceil(rows.count() / ROWS_COMPARED))
    return rows.repartition(tasks, *key).dropDuplicates([*key])


def account_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions made and received, and tweets posted, by every account on each UTC day.

    A line or tweet that was delivered several times counts once; one without
    a time counts nowhere.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def entry(account: str, made=zero, received=zero, tweets=zero):
        return F.struct(
            F.col(account).alias("account"), made.alias("made"), received.alias("received"), tweets.alias("tweets")
        )

    lines = interactions(spark, folder).select("source_file", "line_no", "event_time", "user_a", "user_b")
    acted = _once(lines, "source_file", "line_no").select(
        utc_day("event_time").alias("day"),
        F.explode(F.array(entry("user_a", made=one), entry("user_b", received=one))).alias("e"),
    )
    feed = read_table(spark, folder, "tweets").select("tweet_id", "created_at", F.col("user.id").alias("author"))
    posted = _once(feed, "tweet_id").select(
        utc_day("created_at").alias("day"), entry("author", tweets=one).alias("e")
    )
    rows = acted.unionByName(posted).select("day", "e.*").filter("account IS NOT NULL AND day IS NOT NULL")
    return rows.groupBy("account", "day").agg(*(F.sum(c).alias(c) for c in ("made", "received", "tweets")))


ACCOUNT_DAILY_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT source_file, line_no, event_time AS t, user_a, user_b FROM interactions),
p AS (SELECT DISTINCT tweet_id, created_at AS t, "user".id AS author FROM tweets),
e AS (
  SELECT user_a AS account, t, 'made' AS kind FROM l
  UNION ALL SELECT user_b, t, 'received' FROM l
  UNION ALL SELECT author, t, 'posted' FROM p
)
SELECT account, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'made')::BIGINT AS made,
       count(*) FILTER (WHERE kind = 'received')::BIGINT AS received,
       count(*) FILTER (WHERE kind = 'posted')::BIGINT AS tweets
FROM e WHERE account IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""


def running_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For every row, how many rows its target account has received so far.

    Arrival order is ``arrived_at``, ``source_file``, ``line_no``.  The most
    mentioned account holds a large share of all rows, so the count runs
    through :func:`eddy.operators.ordered.running`, which splits hot keys.
    """
    rows = interactions(spark, folder).filter(F.col("user_b").isNotNull())
    out = running(
        rows.select("arrived_at", "source_file", "line_no", "user_b"),
        ["arrived_at", "source_file", "line_no"],
        ["user_b"],
        row_number="running_count",
    )
    return out.select("source_file", "line_no", "user_b", F.col("running_count").cast("long"))


RUNNING_KEY_COUNTS_SQL = """
SELECT source_file, line_no, user_b,
       row_number() OVER (PARTITION BY user_b ORDER BY arrived_at, source_file, line_no)::BIGINT AS running_count
FROM interactions WHERE user_b IS NOT NULL
"""


def exactly_once_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of landed rows, copies and rows with nulls included."""
    return interactions(spark, folder).agg(F.count(F.lit(1)).alias("total"))


EXACTLY_ONCE_TOTAL_SQL = "SELECT count(*)::BIGINT AS total FROM interactions"


def file_counts(df: DataFrame) -> DataFrame:
    """Per landed file and target account: rows, running count and previous count.

    Rows are first counted per (file, account), so an account's running count
    runs over at most one row per landed file.
    """
    per_file = (
        df.filter(F.col("user_b").isNotNull())
        .groupBy("source_file", "user_b")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("user_b").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    return per_file.withColumn("count", F.sum("_n").over(w)).withColumn(
        "prev_count", F.col("count") - F.col("_n")
    )


def word_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each target account's new and previous running count after each landed file."""
    return file_counts(interactions(spark, folder)).select("source_file", "user_b", "count", "prev_count")


WORD_COUNT_CHANGES_SQL = """
WITH f AS (
  SELECT source_file, user_b, count(*) AS n FROM interactions WHERE user_b IS NOT NULL GROUP BY 1, 2
)
SELECT source_file, user_b,
       sum(n) OVER (PARTITION BY user_b ORDER BY source_file)::BIGINT AS count,
       (sum(n) OVER (PARTITION BY user_b ORDER BY source_file) - n)::BIGINT AS prev_count
FROM f
"""


def rank_files(changes: DataFrame, files: DataFrame, n: int = 10, carried: DataFrame | None = None) -> DataFrame:
    """The ``n`` accounts with the highest counts after each file.

    ``changes`` holds the accounts that changed in a file (``source_file``,
    ``user_b``, ``count``), ``files`` every file, and ``carried`` the ranking before the
    first one.  Counts only grow, so an account is among the first ``n`` after a
    file only if it was so after the last file that changed it.  Each file
    thus needs just its own first ``n``, merged with those of the earlier files:
    first of one, then of two, four and so on, each time keeping ``n``.
    """
    best = Window.partitionBy("file").orderBy(F.desc("count"), "user_b")
    first = lambda df: df.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    numbered = cut_lineage(running(files, ["source_file"], row_number="file"))
    ranked = first(changes.join(numbered, "source_file").select("file", "user_b", "count"))
    if carried is not None:
        ranked = ranked.drop("rank").unionByName(carried.select(F.lit(0).cast("long").alias("file"), "user_b", "count"))
    total, step = numbered.count(), 1
    while step <= total:
        both = ranked.select("user_b", "count", F.explode(F.array("file", F.col("file") + step)).alias("file"))
        # Dealt by file, the rows serve the aggregate and the ranking alike.
        near = both.filter(F.col("file") <= total).repartition("file").groupBy("file", "user_b").agg(F.max("count").alias("count"))
        ranked, step = first(near), step * 2
    return ranked.join(numbered, "file").select("source_file", "rank", "user_b", "count")


def account_leaderboard(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """After each landed file, the ``n`` accounts that have received the most interactions so far."""
    rows = interactions(spark, folder).select("source_file", "user_b")
    return rank_files(file_counts(rows), rows.select("source_file").distinct(), n)


ACCOUNT_LEADERBOARD_SQL = """
WITH f AS (SELECT DISTINCT source_file FROM interactions),
c AS (
  SELECT f.source_file, i.user_b, count(*) AS n FROM f
  JOIN interactions i ON i.source_file <= f.source_file AND i.user_b IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, user_b) AS rank FROM c)
SELECT source_file, rank::INTEGER AS rank, user_b, n::BIGINT AS count FROM r WHERE rank <= 10
"""


def count_histogram(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Number of target accounts per bucket of ``width`` rows received."""
    per_key = (
        interactions(spark, folder)
        .filter(F.col("user_b").isNotNull())
        .groupBy("user_b")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_key.groupBy(F.floor(F.col("_n") / width).cast("long").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_keys")
    )


COUNT_HISTOGRAM_SQL = """
WITH k AS (SELECT user_b, count(*) AS n FROM interactions WHERE user_b IS NOT NULL GROUP BY 1)
SELECT (n // 10)::BIGINT AS bucket, count(*)::BIGINT AS n_keys FROM k GROUP BY 1
"""


def histogram_changes(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Keep the count histogram current file by file; report touched buckets.

    An account moving from bucket a to b in a file adds -1 to a and +1 to b.
    A touched bucket's size after a file is the running sum of its deltas.
    """
    changes = file_counts(interactions(spark, folder))
    new_b = F.floor(F.col("count") / width).cast("long")
    old_b = F.when(F.col("prev_count") > 0, F.floor(F.col("prev_count") / width).cast("long"))
    moves = changes.filter(old_b.isNull() | (old_b != new_b)).select(
        "source_file",
        F.explode(
            F.array(
                F.struct(new_b.alias("bucket"), F.lit(1).alias("d")),
                F.struct(old_b.alias("bucket"), F.lit(-1).alias("d")),
            )
        ).alias("m"),
    ).filter(F.col("m.bucket").isNotNull())
    per_file = moves.groupBy("source_file", F.col("m.bucket").alias("bucket")).agg(
        F.sum("m.d").alias("_d")
    )
    w = Window.partitionBy("bucket").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    return per_file.select("source_file", "bucket", F.sum("_d").over(w).cast("long").alias("n_keys"))


HISTOGRAM_CHANGES_SQL = """
WITH f AS (
  SELECT source_file, user_b, count(*) AS n FROM interactions WHERE user_b IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT source_file, user_b, sum(n) OVER (PARTITION BY user_b ORDER BY source_file) AS cnt, n FROM f
), m AS (
  SELECT source_file, cnt // 10 AS nb, CASE WHEN cnt - n > 0 THEN (cnt - n) // 10 END AS ob FROM c
), d AS (
  SELECT source_file, nb AS bucket, 1 AS d FROM m WHERE ob IS NULL OR ob <> nb
  UNION ALL SELECT source_file, ob, -1 FROM m WHERE ob IS NOT NULL AND ob <> nb
), p AS (SELECT source_file, bucket, sum(d) AS d FROM d GROUP BY 1, 2)
SELECT source_file, bucket::BIGINT AS bucket,
       sum(d) OVER (PARTITION BY bucket ORDER BY source_file)::BIGINT AS n_keys
FROM p
"""
