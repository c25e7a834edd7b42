"""Graph operators on flat vertex and edge DataFrames.

PageRank is a loop of one join and one aggregation per iteration; connected
components alternate the large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014), which needs a
number of rounds logarithmic in the graph size rather than its diameter.
Loop state is checkpointed so plans do not grow with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.joins import MAX_BROADCAST_HOT_KEYS, salted_join
from eddy.session import cut_lineage


def transition_weights(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Out-degree of each edge's source and the weight ``1 / out_degree``.

    One row per input edge row; parallel edges are kept and each counts
    toward the out-degree.
    """
    out = edges.groupBy(src).agg(F.count(F.lit(1)).alias("out_degree"))
    return salted_join(edges, out, [src]).select(
        src, dst, "out_degree", (F.lit(1.0) / F.col("out_degree")).alias("weight")
    )


def pagerank(
    edges: DataFrame,
    iterations: int = 10,
    initial: float = 1.0,
    reset: float = 0.15,
    damping: float = 0.85,
    distinct: bool = False,
    src: str = "src",
    dst: str = "dst",
    checkpoint_every: int = 5,
    group_rows: int = 1_000_000,
) -> DataFrame:
    """Unnormalised PageRank: ``rank = reset + damping * sum(rank[u] / out(u))``.

    Every vertex of an edge starts at ``initial``; a vertex without in-edges
    gets ``reset``; rank sent to a vertex without out-edges is not
    redistributed.  With ``distinct`` repeated edges collapse to one,
    otherwise they are parallel edges.  Parallel edges are merged into one
    weighted edge before the loop, so each iteration joins at most one row per
    distinct edge.  A source with more than ``group_rows`` edges has them dealt
    over several groups, and its rank is copied to each, so that no task gets
    them all.  Returns ``id`` and ``rank``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    if distinct:
        e = e.distinct()
    pairs = cut_lineage(e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m")))
    out = cut_lineage(pairs.groupBy("src").agg(F.sum("_m").alias("_out"), F.count(F.lit(1)).alias("_n")))
    hot = out.filter(F.col("_n") > group_rows).select("src", F.ceil(F.col("_n") / F.lit(group_rows)).cast("int").alias("groups"))
    n_hot = hot.count()  # at most one for every group_rows links
    if n_hot <= MAX_BROADCAST_HOT_KEYS:
        hot = F.broadcast(hot)

    def copied(sources: DataFrame) -> DataFrame:
        """``sources`` with a row for each group of their links: ``group`` 0 for most."""
        if not n_hot:
            return sources.withColumn("group", F.lit(0))
        more = sources.join(hot, "src").withColumn("group", F.explode(F.sequence(F.lit(1), F.col("groups") - 1))).drop("groups")
        return sources.withColumn("group", F.lit(0)).unionByName(more)

    dealt = pairs.withColumn("group", F.lit(0))
    if n_hot:
        dealt = pairs.join(hot, "src", "left").withColumn(
            "group", F.pmod(F.xxhash64("dst"), F.coalesce("groups", F.lit(1))).cast("int")
        )
    links = cut_lineage(
        dealt.join(copied(out.select("src", "_out")), ["src", "group"]).select("src", "group", "dst", (F.col("_m") / F.col("_out")).alias("w"))
    )
    vertices = cut_lineage(out.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct())
    zero = vertices.select("id", F.lit(0.0).alias("c"))
    ranks = vertices.select("id", F.lit(float(initial)).alias("rank"))
    for it in range(1, iterations + 1):
        contrib = links.join(copied(ranks.select(F.col("id").alias("src"), "rank")), ["src", "group"]).select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("c")
        )
        ranks = contrib.unionByName(zero).groupBy("id").agg((F.lit(reset) + F.lit(damping) * F.sum("c")).alias("rank"))
        if it % checkpoint_every == 0 or it == iterations:
            ranks = cut_lineage(ranks)
    return ranks


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as (u, v) with u < v; self-loops dropped."""
    return (
        edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        .distinct()
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Neighbours and triangles of every vertex of the undirected graph of ``a``-``b`` rows.

    Each edge points from its end with fewer neighbours to the other one, so no
    vertex has more than ``sqrt(2 * edges)`` outgoing edges, however many
    neighbours it has.  A triangle is then two edges out of one vertex whose
    far ends are linked, and is found exactly once.  Edges to a vertex without
    other neighbours are in no triangle and are left out before.
    """
    links = cut_lineage(_undirected(edges))
    ends = links.select("u").unionAll(links.select("v")).groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    ends = cut_lineage(ends)
    for end in ("u", "v"):
        links = salted_join(links, ends.select(F.col("id").alias(end), F.col("neighbours").alias(f"n_{end}")), [end], rows=f"n_{end}")
    upward = F.struct("n_u", "u") < F.struct("n_v", "v")
    links = links.filter("n_u > 1 AND n_v > 1")
    out = cut_lineage(links.select(F.when(upward, F.col("u")).otherwise(F.col("v")).alias("low"), F.when(upward, F.col("v")).otherwise(F.col("u")).alias("high")))
    # Repartitioned here so that both sides of the join read one shuffle.
    dealt = out.repartition("low")
    corners = dealt.join(dealt.select("low", F.col("high").alias("other")), "low").filter(F.col("high") < F.col("other"))
    closing = out.select(F.least("low", "high").alias("high"), F.greatest("low", "high").alias("other"))
    found = corners.join(closing, ["high", "other"])
    counts = found.select(F.explode(F.array("low", "high", "other")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return ends.join(counts, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"))


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    id_col: str = "id",
    a: str = "a",
    b: str = "b",
    max_rounds: int = 200,
) -> DataFrame:
    """Label each vertex with the least vertex id of its connected component.

    ``edges`` are taken as undirected; self-loops and repeats change nothing.
    Vertices without edges are their own component.  Returns ``id`` and
    ``component``.  Raises if the star steps do not settle in ``max_rounds``.
    """
    e = _undirected(edges.select(F.col(a).alias("a"), F.col(b).alias("b")))
    e = cut_lineage(e)
    for _ in range(max_rounds):
        # Large star: every neighbour above x links to the least of x's
        # closed neighbourhood.
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            e.select(F.col("v").alias("x"), F.col("u").alias("y"))
        )
        low = both.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("m"))
        large = (
            both.filter(F.col("y") > F.col("x"))
            .join(low, "x")
            .select(F.col("y").alias("a"), F.col("m").alias("b"))
        )
        large = _undirected(large)
        # Small star: x and its neighbours below it link to the least of them.
        down = large.select(F.col("v").alias("x"), F.col("u").alias("y"))
        low2 = down.groupBy("x").agg(F.min("y").alias("m"))
        small = down.join(low2, "x").select(F.col("y").alias("a"), F.col("m").alias("b")).unionByName(
            low2.select(F.col("x").alias("a"), F.col("m").alias("b"))
        )
        nxt = cut_lineage(_undirected(small))
        changed = nxt.join(e, ["u", "v"], "left_anti").limit(1).count() + e.join(
            nxt, ["u", "v"], "left_anti"
        ).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # Settled: every component is a star around its least vertex.
    label = e.select(F.col("v").alias("id"), F.col("u").alias("m")).unionByName(
        e.select(F.col("u").alias("id"), F.col("u").alias("m"))
    ).groupBy("id").agg(F.min("m").alias("component"))
    ids = vertices.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    return ids.join(label, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
