"""The shared-word graph of trending intervals.

Each landed trending line becomes a vertex numbered in time order, holding
its cleaned words.  Two vertices are neighbours when their lists share a word.

Counts of neighbours come from bit rows of blocks of vertices.  Where the pairs
themselves are asked for, they are found with an equi-join of ``(id, word)`` rows on the word, with a
word held by very many vertices split over several tasks; pairs sharing
several words are reduced to one before any word list is attached.  Components never need the pairs at all: every
vertex is linked to the least vertex holding each of its words, which gives
the same components with one edge per (vertex, word).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import clean_word_list
from eddy.operators import graph, joins
from eddy.operators.ordered import running
from eddy.session import cut_lineage, shuffle_partitions
from eddy.sources.tables import read_table


def vertices_from_lines(lines: DataFrame, ts: str = "window_start", line: str = "line") -> DataFrame:
    """Number lines 1, 2, ... in time order and clean their words (``id``, ``words``)."""
    numbered = running(lines.select(ts, line), [ts], row_number="id")
    return numbered.select(F.col("id").cast("long"), clean_word_list(F.col(line)).alias("words"))


def trend_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return vertices_from_lines(read_table(spark, folder, "trend_lines"))


def clean_trend_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered vertices with cleaned word lists (see :func:`eddy.sources.sinks.write_vertices`)."""
    return trend_vertices(spark, folder)


def vertex_words(vertices: DataFrame) -> DataFrame:
    """One row per (vertex, distinct word)."""
    return vertices.select("id", F.explode(F.array_distinct("words")).alias("word"))


def shared_word_links(vertices: DataFrame, hot_rows: int = 20_000) -> DataFrame:
    """Ordered pairs ``(src, dst)`` of different vertices sharing a word, each once.

    The join is on ``(id, word)`` rows only; the word lists are attached to
    the distinct pairs afterwards, and only by the jobs that need them.
    """
    return joins.key_pairs(vertex_words(vertices), "id", "word", hot_rows=hot_rows)


def with_lists(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Attach ``src_words`` and ``dst_words`` to ``(src, dst)`` pairs."""
    s = vertices.select(F.col("id").alias("src"), F.col("words").alias("src_words"))
    d = vertices.select(F.col("id").alias("dst"), F.col("words").alias("dst_words"))
    return links.join(s, "src").join(d, "dst").select("src", "dst", "src_words", "dst_words")


def shared_word_pairs(vertices: DataFrame, hot_rows: int = 20_000) -> DataFrame:
    """Ordered pairs of different vertices sharing a word, with both word lists."""
    return with_lists(shared_word_links(vertices, hot_rows), vertices)


def shared_word_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges between vertices sharing a word, with src's shared words."""
    return edges_with_common_words(trend_vertices(spark, folder))


def edges_with_common_words(vertices: DataFrame, hot_rows: int = 20_000) -> DataFrame:
    """``(src, dst, common)``: src's words found in dst, in src's order with repeats.

    Built from the join rows themselves: each shared word of a pair meets the
    positions where src holds it, and the pair's rows are collected in
    position order.  No per-pair array search runs.
    """
    shared = joins.key_pair_rows(vertex_words(vertices), "id", "word", hot_rows=hot_rows)
    positions = vertices.select(F.col("id").alias("src"), F.posexplode("words").alias("pos", "word"))
    hits = shared.join(positions, ["src", "word"])
    return hits.groupBy("src", "dst").agg(
        F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_hits")
    ).select("src", "dst", F.col("_hits.word").alias("common"))


def larger_source_edge_count(spark: SparkSession, folder: str) -> DataFrame:
    """Edges whose source list is strictly longer than its destination list."""
    stats = neighbour_stats(trend_vertices(spark, folder))
    return stats.agg(F.coalesce(F.sum("shorter"), F.lit(0)).cast("long").alias("n_edges"))


def _tile_neighbours(rows: pa.Table) -> pa.Table:
    """Neighbours that one block's vertices have in another block, as sums for each vertex."""
    word = rows["word"].combine_chunks().dictionary_encode().indices.to_numpy()
    side, ids, sizes = (rows[c].to_numpy() for c in ("side", "id", "n"))

    def block(which: int) -> tuple[np.ndarray, ...]:
        """Ids, list lengths, and by word the places of the vertices that hold it."""
        mine = np.flatnonzero(side == which)
        mine = mine[np.argsort(word[mine], kind="stable")]
        names, first, place = np.unique(ids[mine], return_index=True, return_inverse=True)
        held, starts = np.unique(word[mine], return_index=True)
        return names, sizes[mine][first], dict(zip(held.tolist(), np.split(place, starts[1:]), strict=True)) if len(mine) else {}

    (src, src_n, holders), (dst, dst_n, others) = block(0), block(1)
    near = np.zeros((len(src), (len(dst) + 7) // 8), np.uint8)
    for w in holders.keys() & others.keys():
        row = np.zeros(len(dst), bool)
        row[others[w]] = True
        near[holders[w]] |= np.packbits(row)
    sums = []
    for at in range(0, len(src), 512):
        some, some_n = src[at : at + 512], src_n[at : at + 512]
        linked = np.unpackbits(near[at : at + 512], axis=1, count=len(dst)).astype(bool) & (some[:, None] != dst)
        sums.append((linked.sum(1), linked @ dst_n.astype(float), (linked & (dst_n < some_n[:, None])).sum(1)))
    degree, total, shorter = (np.concatenate(c).astype(np.int64) if sums else np.zeros(0, np.int64) for c in (zip(*sums) if sums else [[]] * 3))
    return pa.table({"id": src, "degree": degree, "total": total, "shorter": shorter})


def neighbour_stats(vertices: DataFrame, block: int = 8192) -> DataFrame:
    """Per vertex with neighbours: their number, their mean list length, and how many have shorter lists.

    Frequent words link nearly all vertices, many times over, so no pairs are
    listed.  Vertices are dealt into blocks, every two blocks meet in a group
    of their own, and there a vertex's neighbours are the bits of a row.
    """
    rows = cut_lineage(vertices.select("id", F.size("words").cast("long").alias("n"), F.explode(F.array_distinct("words")).alias("word")))
    blocks = max(1, math.ceil(rows.select("id").distinct().count() / block))
    own, each = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = rows.select("*", own.alias("own"), each)
    tiles = dealt.select("id", "n", "word", F.lit(0).alias("side"), (F.col("own") * blocks + F.col("other")).alias("tile")).unionByName(
        dealt.select("id", "n", "word", F.lit(1).alias("side"), (F.col("other") * blocks + F.col("own")).alias("tile"))
    )
    sums = tiles.repartition(max(blocks * blocks, shuffle_partitions(rows.sparkSession)), "tile").groupBy("tile").applyInArrow(
        _tile_neighbours, "id long, degree long, total long, shorter long"
    )
    whole = sums.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("degree", "total", "shorter"))).filter("degree > 0")
    return whole.select("id", "degree", (F.col("total") / F.col("degree")).alias("avg"), "shorter")


def most_popular_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex with the most neighbours, then the most words, then the least id."""
    v = trend_vertices(spark, folder)
    # Without any edge, the vertices tie at no neighbours.
    stats = v.join(neighbour_stats(v), "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"), F.size("words").cast("int").alias("n_words")
    )
    return stats.orderBy(F.col("degree").desc(), F.col("n_words").desc(), F.col("id").asc()).limit(1)


def avg_neighbor_words(spark: SparkSession, folder: str) -> DataFrame:
    """Mean list length of each vertex's neighbours; vertices without neighbours omitted."""
    return neighbour_stats(trend_vertices(spark, folder)).select("id", F.col("avg").cast("double"))


def word_occurrences(vertices: DataFrame) -> DataFrame:
    return vertices.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_word(vertices: DataFrame) -> DataFrame:
    """The word with the most occurrences; ties go to the smaller word."""
    return word_occurrences(vertices).orderBy(F.col("count").desc(), F.col("word").asc()).limit(1)


def most_popular_word(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent word over all cleaned lists, duplicates counting."""
    return top_word(trend_vertices(spark, folder)).select("word", F.col("count").cast("long"))


def vertices_with_top_word(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices whose list holds the most frequent word, with their number."""
    v = trend_vertices(spark, folder)
    word = top_word(v).select(F.col("word").alias("top"), F.lit(1).alias("_k"))
    holders = v.join(F.broadcast(word), F.array_contains(F.col("words"), F.col("top"))).select(
        "id", F.col("top").alias("word"), "_k"
    )
    total = holders.groupBy("_k").agg(F.count(F.lit(1)).cast("long").alias("total"))
    return holders.join(F.broadcast(total), "_k").select("id", "word", "total")


def word_components(vertices: DataFrame) -> DataFrame:
    """Component (least id) of each vertex in the shared-word graph.

    Every vertex is linked to the least vertex holding each of its words;
    those links connect exactly the vertices the pairwise graph connects.
    """
    vw = vertex_words(vertices)
    least = vw.groupBy("word").agg(F.min("id").alias("root"))
    links = vw.join(least, "word").select(F.col("id").alias("a"), F.col("root").alias("b"))
    return graph.connected_components(vertices.select("id"), links)


def word_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected component of every vertex, vertices with empty lists included."""
    return word_components(trend_vertices(spark, folder))


def largest_component_size(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices in the largest connected component of the shared-word graph."""
    comps = word_components(trend_vertices(spark, folder))
    return comps.groupBy("component").agg(F.count(F.lit(1)).alias("n")).agg(
        F.max("n").cast("long").alias("size")
    )


def graph_answers(vertices: DataFrame) -> DataFrame:
    """The six shared-word graph answers as ``question``/``answer`` text rows."""
    stats = cut_lineage(neighbour_stats(vertices).join(vertices, "id"))
    larger = stats.agg(F.coalesce(F.sum("shorter"), F.lit(0)).alias("n"))
    popular = stats.orderBy(F.col("degree").desc(), F.size("words").desc(), F.col("id")).limit(1)
    top = top_word(vertices)
    comps = word_components(vertices)
    biggest = comps.groupBy("component").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("n"))
    holders = vertices.join(F.broadcast(top.select(F.col("word").alias("top"))), F.array_contains("words", F.col("top")))
    answers = [
        larger.select(F.lit("larger_source_edges").alias("question"), F.col("n").cast("string").alias("answer")),
        popular.select(F.lit("most_popular_vertex").alias("question"), F.col("id").cast("string").alias("answer")),
        stats.agg(F.avg("avg").alias("a")).select(
            F.lit("mean_neighbour_words").alias("question"), F.format_number("a", 6).alias("answer")
        ),
        top.select(F.lit("most_popular_word").alias("question"), F.col("word").alias("answer")),
        biggest.select(F.lit("largest_component").alias("question"), F.col("n").cast("string").alias("answer")),
        holders.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("vertices_with_top_word").alias("question"), F.col("n").cast("string").alias("answer")
        ),
    ]
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out


def trending_word_graph_from_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets to trending lines to cleaned vertices to the six graph answers, in one job.

    The vertices are materialised once in the checkpoint folder, since all
    six answers read them.
    """
    from eddy.plans import tweets as tw

    trending = tw.trending_words(spark, folder)
    lines = tw.trending_lines(trending)
    return graph_answers(cut_lineage(vertices_from_lines(lines)))


_VERTICES_SQL = r"""
v AS (
  SELECT row_number() OVER (ORDER BY window_start) AS id,
         list_transform(list_filter(string_split(line, ' '),
             lambda p: NOT contains(p, 'http') AND NOT contains(p, '#') AND regexp_full_match(p, '[A-Za-z0-9]+')),
             lambda p: lower(p)) AS words
  FROM trend_lines
)"""

_PAIRS_SQL = _VERTICES_SQL + r""",
vw AS (SELECT DISTINCT id, unnest(words) AS word FROM v),
pr AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM vw a JOIN vw b ON a.word = b.word AND a.id <> b.id),
e AS (SELECT pr.src, pr.dst, s.words AS sw, d.words AS dw FROM pr JOIN v s ON s.id = pr.src JOIN v d ON d.id = pr.dst)"""

CLEAN_TREND_VERTICES_SQL = "WITH " + _VERTICES_SQL + " SELECT id::BIGINT AS id, words FROM v"

SHARED_WORD_EDGES_SQL = "WITH " + _PAIRS_SQL + """
SELECT src::BIGINT AS src, dst::BIGINT AS dst, list_filter(sw, lambda x: list_contains(dw, x)) AS common FROM e
"""

LARGER_SOURCE_EDGE_COUNT_SQL = "WITH " + _PAIRS_SQL + """
SELECT count(*) FILTER (WHERE len(sw) > len(dw))::BIGINT AS n_edges FROM e
"""

MOST_POPULAR_VERTEX_SQL = "WITH " + _PAIRS_SQL + """
SELECT src::BIGINT AS id, count(*)::BIGINT AS degree, len(any_value(sw))::INTEGER AS n_words
FROM e GROUP BY src ORDER BY degree DESC, n_words DESC, id LIMIT 1
"""

AVG_NEIGHBOR_WORDS_SQL = "WITH " + _PAIRS_SQL + """
SELECT src::BIGINT AS id, avg(len(dw))::DOUBLE AS avg FROM e GROUP BY src
"""

MOST_POPULAR_WORD_SQL = "WITH " + _VERTICES_SQL + """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS word FROM v)
GROUP BY word ORDER BY count DESC, word LIMIT 1
"""

VERTICES_WITH_TOP_WORD_SQL = "WITH " + _VERTICES_SQL + """,
t AS (SELECT word FROM (SELECT unnest(words) AS word FROM v) GROUP BY word ORDER BY count(*) DESC, word LIMIT 1),
h AS (SELECT v.id, t.word FROM v, t WHERE list_contains(v.words, t.word))
SELECT id::BIGINT AS id, word, (SELECT count(*) FROM h)::BIGINT AS total FROM h
"""


# ---------------------------------------------------------------- runs

def _joined_runs(runs: DataFrame, by: list[str]) -> DataFrame:
    """Merge runs of one ``by`` group that begin where the one before ends."""
    order = Window.partitionBy(*by).orderBy("start")
    begins = runs.withColumn("begins", F.coalesce(F.col("start") != F.lag("end").over(order), F.lit(True)).cast("int"))
    return (
        begins.withColumn("run", F.sum("begins").over(order)).groupBy(*by, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("intervals").alias("intervals")).drop("run")
    )


def trending_word_runs(spark: SparkSession, folder: str, seconds: int = 30) -> DataFrame:
    """How long each word stayed trending without a break.

    Runs are built within each day and then joined across days, so a word that
    is always trending is never one task's work.
    """
    lines = read_table(spark, folder, "trend_lines").select(
        F.unix_micros("window_start").alias("start"), F.explode(F.array_distinct(clean_word_list("line"))).alias("word")
    )
    single = lines.distinct().select(
        "word", "start", (F.col("start") + seconds * 1_000_000).alias("end"), F.lit(1).cast("long").alias("intervals"),
        F.floor(F.col("start") / 86_400_000_000).alias("day"),
    )
    runs = _joined_runs(_joined_runs(single, ["word", "day"]).drop("day"), ["word"])
    return runs.select("word", F.timestamp_micros("start").alias("run_start"), F.timestamp_micros("end").alias("run_end"), "intervals")


TRENDING_WORD_RUNS_SQL = """
WITH p AS (
  SELECT window_start AS t, unnest(string_split(line, ' ')) AS p FROM trend_lines
), w AS (
  SELECT DISTINCT t, lower(p) AS word FROM p
  WHERE NOT contains(p, 'http') AND NOT contains(p, '#') AND regexp_full_match(p, '[A-Za-z0-9]+')
), g AS (
  SELECT word, t, t - to_seconds(30 * row_number() OVER (PARTITION BY word ORDER BY t)) AS run FROM w
)
SELECT word, min(t) AS run_start, max(t) + INTERVAL 30 SECOND AS run_end, count(*)::BIGINT AS intervals FROM g GROUP BY word, run
"""
