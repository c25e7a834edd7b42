"""Link analysis over the raw web link list and the follow graph.

The raw list is read as text lines; two parsers cover the two conventions
for comments and fields.  PageRank runs as a loop of joins in
:func:`eddy.operators.graph.pagerank`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import whole_long, words
from eddy.operators import graph
from eddy.operators.joins import salted_join
from eddy.operators.windows import window_top_n
from eddy.sources.tables import read_table


def _strip(col):
    """Remove white space, carriage returns included, at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def text_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """Edges of a tab-separated list, pages kept as text.

    A line holding ``#`` anywhere is dropped; the first two tab fields, with
    surrounding white space (carriage returns included) removed, must be
    non-empty; further fields are ignored.
    """
    fields = F.split(F.col(line), "\t", -1)
    parsed = lines.filter(~F.col(line).contains("#")).select(
        _strip(F.get(fields, 0)).alias("src"), _strip(F.get(fields, 1)).alias("dst")
    )
    return parsed.filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.length("src") > 0) & (F.length("dst") > 0)
    )


def numeric_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """Edges of a white-space separated list with 64-bit page numbers.

    Empty lines and lines starting with ``#`` are dropped; a line is an edge
    when its first two fields are decimal 64-bit integers; further fields are
    ignored.  Every edge line is kept, so duplicates are parallel edges.
    """
    f = words(F.col(line))
    parsed = lines.filter((F.length(line) > 0) & ~F.col(line).startswith("#")).select(
        whole_long(F.get(f, 0)).alias("src"), whole_long(F.get(f, 1)).alias("dst")
    )
    return parsed.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def pagerank_web_links(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """PageRank over the distinct text edges of the raw list, ten iterations."""
    edges = text_edges(read_table(spark, folder, "web_links"))
    return graph.pagerank(edges, iterations=iterations, distinct=True).select(
        F.col("id").alias("page"), "rank"
    )


def pagerank_web_multigraph(spark: SparkSession, folder: str, iterations: int = 20) -> DataFrame:
    """PageRank over every numeric edge line, parallel links counting, twenty iterations."""
    edges = numeric_edges(read_table(spark, folder, "web_links"))
    return graph.pagerank(edges, iterations=iterations).select(F.col("id").alias("page"), "rank")


def pagerank_web_from_base(spark: SparkSession, folder: str, iterations: int = 20) -> DataFrame:
    """The multigraph PageRank with every page starting at 0.15 instead of 1.0."""
    edges = numeric_edges(read_table(spark, folder, "web_links"))
    return graph.pagerank(edges, iterations=iterations, initial=0.15).select(
        F.col("id").alias("page"), "rank"
    )


def link_transition_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric edge line with its source's out-degree and weight 1/out-degree."""
    return graph.transition_weights(numeric_edges(read_table(spark, folder, "web_links")))


def follower_pagerank(spark: SparkSession, folder: str, iterations: int = 20) -> DataFrame:
    """PageRank over follower -> followed edges; repeated follows are parallel edges."""
    f = read_table(spark, folder, "follows")
    edges = f.select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
    return graph.pagerank(edges, iterations=iterations).select(F.col("id").alias("account"), "rank")


def unrolled_pagerank_sql(edges_sql: str, iterations: int, initial: float, distinct: bool, key: str) -> str:
    """PageRank as a chain of CTEs, one per iteration, for DuckDB."""
    e = f"SELECT DISTINCT src, dst FROM ({edges_sql})" if distinct else edges_sql
    parts = [
        f"e AS ({e})",
        "pairs AS (SELECT src, dst, count(*) AS m FROM e GROUP BY src, dst)",
        "outd AS (SELECT src, sum(m) AS o FROM pairs GROUP BY src)",
        "w AS (SELECT p.src, p.dst, p.m / o.o AS w FROM pairs p JOIN outd o ON o.src = p.src)",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        f"r0 AS (SELECT id, {initial}::DOUBLE AS rank FROM v)",
    ]
    for t in range(1, iterations + 1):
        parts.append(
            f"r{t} AS (SELECT v.id, 0.15 + 0.85 * coalesce(sum(r.rank * w.w), 0) AS rank "
            f"FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r{t - 1} r ON r.id = w.src GROUP BY v.id)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id AS {key}, rank FROM r{iterations}"


TEXT_EDGES_SQL = r"""
SELECT regexp_replace(string_split(line, chr(9))[1], '^\s+|\s+$', '', 'g') AS src,
       regexp_replace(string_split(line, chr(9))[2], '^\s+|\s+$', '', 'g') AS dst
FROM web_links
WHERE NOT contains(line, '#') AND len(string_split(line, chr(9))) >= 2
  AND length(regexp_replace(string_split(line, chr(9))[1], '^\s+|\s+$', '', 'g')) > 0
  AND length(regexp_replace(string_split(line, chr(9))[2], '^\s+|\s+$', '', 'g')) > 0
"""

NUMERIC_EDGES_SQL = r"""
SELECT TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst FROM (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM web_links
  WHERE length(line) > 0 AND NOT starts_with(line, '#')
) WHERE regexp_full_match(coalesce(f[1], ''), '-?[0-9]+') AND regexp_full_match(coalesce(f[2], ''), '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

FOLLOW_EDGES_SQL = "SELECT follower_id AS src, user_id AS dst FROM follows"

PAGERANK_WEB_LINKS_SQL = unrolled_pagerank_sql(TEXT_EDGES_SQL, 10, 1.0, True, "page")
PAGERANK_WEB_MULTIGRAPH_SQL = unrolled_pagerank_sql(NUMERIC_EDGES_SQL, 20, 1.0, False, "page")
PAGERANK_WEB_FROM_BASE_SQL = unrolled_pagerank_sql(NUMERIC_EDGES_SQL, 20, 0.15, False, "page")
FOLLOWER_PAGERANK_SQL = unrolled_pagerank_sql(FOLLOW_EDGES_SQL, 20, 1.0, False, "account")

LINK_TRANSITION_WEIGHTS_SQL = f"""
WITH e AS ({NUMERIC_EDGES_SQL}), o AS (SELECT src, count(*) AS out_degree FROM e GROUP BY src)
SELECT e.src, e.dst, o.out_degree::BIGINT AS out_degree, 1.0 / o.out_degree AS weight
FROM e JOIN o ON o.src = e.src
"""


def suggest_follows(follows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts that most of an account's followed accounts follow and it does not.

    ``follows`` has distinct pairs ``account``, ``followed``.  Every path of two follows is
    a vote.  The followers of a celebrity are split over several tasks, each
    with a copy of the few accounts that the celebrity follows.
    """
    onward = follows.select(F.col("account").alias("followed"), F.col("followed").alias("suggested"))
    paths = salted_join(follows, onward, ["followed"]).filter("account <> suggested")
    votes = paths.groupBy("account", "suggested").agg(F.count(F.lit(1)).alias("score"))
    new = votes.join(follows.withColumnRenamed("followed", "suggested"), ["account", "suggested"], "left_anti")
    return window_top_n(new, ["account"], n, count="score", key="suggested").select("account", "rank", "suggested", "score")


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten accounts that each account could follow next, judged by whom its followed accounts follow."""
    pairs = read_table(spark, folder, "follows").select(F.col("follower_id").alias("account"), F.col("user_id").alias("followed"))
    return suggest_follows(pairs.filter("account <> followed").distinct())


FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT follower_id AS a, user_id AS b FROM follows WHERE follower_id <> user_id),
p AS (SELECT x.a, y.b AS c, count(*) AS score FROM f x JOIN f y ON y.a = x.b AND y.b <> x.a GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, c) AS rank
  FROM p WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.a = p.a AND f.b = p.c)
)
SELECT a AS account, rank::INTEGER AS rank, c AS suggested, score::BIGINT AS score FROM r WHERE rank <= 10
"""
