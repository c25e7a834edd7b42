"""Approximate nearest neighbours by inner product, with one HNSW graph a shard.

Vectors are dealt into shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph: layers that hold ever fewer vectors, each vector
linked to near ones in differing directions.  A layer is a flat array of
neighbour places.  A search enters at the top layer, walks to the nearest
vector, and goes down; on the lowest layer it keeps the best few dozen.  The
results of all shards are merged.  Equal vectors are one node, so a vector that
very many rows share costs no more than any other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.common import spread_join
from eddy.session import cut_lineage

SHARD = 16_384  # vectors in a graph
LINKS = 16  # chosen links of a vector; twice as many with those that point back
NEAREST = 48  # vectors that links are chosen from
BEAM = 96  # best vectors that a search keeps on the lowest layer
BLOCK = 2_048  # queries searched together

GRAPH = "shard long, nodes binary, vectors binary, size int, layers array<binary>, neighbours array<binary>"


def usable(vector: Column) -> Column:
    """Whether a vector has values, all finite, and not only zeros."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lift(x: np.ndarray, longest: float) -> np.ndarray:
    """Give all vectors one length by one more value, so that near means a large inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (x.astype(np.float64) ** 2).sum(axis=1), 0))
    return np.hstack([x, rest[:, None]]).astype(np.float32)


def _link(x: np.ndarray) -> np.ndarray:
    """Flat neighbour array of one layer: ``2 * LINKS`` places a vector, -1 where there are fewer."""
    n, keep = len(x), min(NEAREST, len(x) - 1)
    if keep < 1:
        return np.full((n, 1), -1, np.int32)
    pairs = []
    for k in range(0, n, 512):
        block = x[k : k + 512]
        near = block @ x.T
        near[np.arange(len(block)), np.arange(k, k + len(block))] = -np.inf
        places = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
        places = np.take_along_axis(places, np.argsort(-np.take_along_axis(near, places, 1), axis=1, kind="stable"), 1)
        found = np.take_along_axis(near, places, 1)
        among = np.einsum("bcd,bed->bce", x[places], x[places], optimize=True)
        # A vector is linked unless a closer linked one is nearer to it than the vector itself.
        chosen = np.zeros(places.shape, bool)
        for c in range(keep):
            hidden = (chosen[:, :c] & (among[:, c, :c] > found[:, c, None])).any(axis=1)
            chosen[:, c] = ~hidden & (chosen.sum(axis=1) < LINKS)
        chosen[:, :4] = True  # and always to the nearest ones
        row, column = np.nonzero(chosen)
        pairs.append(np.stack([row + k, places[row, column]], 1))
    there = np.concatenate(pairs)
    both = np.unique(np.concatenate([there, there[:, ::-1]]), axis=0)
    both = both[np.lexsort([-np.einsum("nd,nd->n", x[both[:, 0]], x[both[:, 1]]), both[:, 0]])]
    rank = np.arange(len(both)) - np.searchsorted(both[:, 0], both[:, 0])
    out = np.full((n, 2 * LINKS), -1, np.int32)
    fits = rank < 2 * LINKS
    out[both[fits, 0], rank[fits]] = both[fits, 1]
    return out


def _search_layer(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """Best ``beam`` places for each query, walking from ``start`` (queries x any); -1 fills up."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), bool)  # the last column takes the -1
    seen[:, -1] = True
    best = np.full((len(queries), beam), -1, np.int64)
    best[:, : start.shape[1]] = start[:, :beam]
    seen[rows, start] = True
    near = np.where(best >= 0, np.einsum("qbd,qd->qb", x[best], queries), -np.inf)
    done = best < 0
    while not done.all():
        step = np.argsort(np.where(done, np.inf, -near), axis=1)[:, :4]  # a few open ones at a time
        fresh = ~np.take_along_axis(done, step, 1)
        np.put_along_axis(done, step, True, 1)
        more = np.where(fresh[:, :, None], links[np.take_along_axis(best, step, 1)], -1).reshape(len(queries), -1)
        more = np.sort(more, axis=1)
        more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
        more = np.where(seen[rows, more], -1, more)
        seen[rows, more] = True
        score = np.where(more >= 0, np.einsum("qbd,qd->qb", x[more], queries), -np.inf)
        best, near = np.hstack([best, more]), np.hstack([near, score])
        done = np.hstack([done, more < 0])
        top = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        best, near, done = (np.take_along_axis(v, top, 1) for v in (best, near, done))
    return np.take_along_axis(best, np.argsort(-near, axis=1, kind="stable"), 1)


def build_graph(frame: pd.DataFrame, longest: float) -> pd.DataFrame:
    """The graph of one shard's ``node`` and ``vector`` rows, as one row of flat arrays."""
    frame = frame.sort_values("node")
    vectors = np.stack(frame["vector"].to_numpy()).astype(np.float32)
    x = _lift(vectors, longest)
    order = np.random.default_rng(len(x)).permutation(len(x)).astype(np.int32)
    layers, size = [], len(x)
    while size > LINKS or not layers:
        layers.append(order[:size] if layers else np.arange(len(x), dtype=np.int32))
        size //= LINKS
    return pd.DataFrame([{
        "shard": frame["shard"].iloc[0], "nodes": frame["node"].to_numpy(np.int64).tobytes(), "vectors": vectors.tobytes(),
        "size": vectors.shape[1], "layers": [v.tobytes() for v in layers], "neighbours": [_link(x[v]).tobytes() for v in layers],
    }])


def search_graph(graph: pd.Series, queries: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and exact inner products of the ``k`` best found for each query; node places of -1 are none."""
    nodes = np.frombuffer(graph["nodes"], np.int64)
    vectors = np.frombuffer(graph["vectors"], np.float32).reshape(len(nodes), -1)
    x = _lift(vectors, longest)
    lifted = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
    at = None
    for depth in range(len(graph["layers"]) - 1, -1, -1):
        members = np.frombuffer(graph["layers"][depth], np.int32)
        links = np.frombuffer(graph["neighbours"][depth], np.int32).reshape(len(members), -1)
        if at is None:
            start = np.zeros((len(queries), 1), np.int64)
        else:
            where = np.full(len(nodes), -1, np.int64)
            where[members] = np.arange(len(members))
            start = where[at]
        found = _search_layer(x[members], links, lifted, start, 8 if depth else max(BEAM, 2 * k))
        at = members[found[:, :1]]
    places = found[:, :k]
    exact = np.einsum("qbd,qd->qb", vectors[places].astype(np.float64), queries.astype(np.float64))
    return np.where(places >= 0, places, -1), np.where(places >= 0, exact, -np.inf)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row, by largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id.  Rows with a null key and vectors that are null, zero or
    not finite take no part.  Rows that repeat a key and its vector are one.
    """
    rows = vectors.filter(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("asks")
    ).withColumn("node", F.xxhash64("vector"))
    # Of equal vectors, the k + 1 least ids are all that any result can name.
    first = rows.dropDuplicates(["node", "id"]).withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("id")))
    nodes = cut_lineage(first.filter(F.col("n") <= k + 1).groupBy("node").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.any_value("vector").alias("vector")
    ))
    queries = rows.filter("asks").select("node", "id", "vector").dropDuplicates(["node", "id"])
    asked = cut_lineage(queries.groupBy("node").agg(F.any_value("vector").alias("vector")))
    size = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    count, longest = nodes.agg(F.count(F.lit(1)), F.sqrt(F.max(size))).first()
    shards, blocks = max(1, math.ceil(count / SHARD)), max(1, math.ceil(asked.count() / BLOCK))
    longest = longest or 0.0

    dealt = nodes.select("node", "vector", F.pmod(F.hash("node"), F.lit(shards)).cast("long").alias("shard"))
    graphs = cut_lineage(dealt.groupBy("shard").applyInPandas(lambda f: build_graph(f, longest), GRAPH))

    def search(_, graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or block.empty:
            return pd.DataFrame({"query": [], "node": [], "score": []}).astype({"query": "int64", "node": "int64"})
        found, names = [], np.frombuffer(graph["nodes"].iloc[0], np.int64)
        for at in range(0, len(block), 256):
            part = block.iloc[at : at + 256]
            places, scores = search_graph(graph.iloc[0], np.stack(part["vector"].to_numpy()).astype(np.float32), longest, k + 1)
            row, column = np.nonzero(places >= 0)
            found.append(pd.DataFrame({"query": part["node"].to_numpy()[row], "node": names[places[row, column]], "score": scores[row, column]}))
        return pd.concat(found)

    # Every block of queries meets every graph, one pair in a task's memory at a time.
    each = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    left = graphs.select("*", each(blocks, "block"))
    right = asked.select("node", "vector", F.pmod(F.hash("node"), F.lit(blocks)).cast("long").alias("block"), each(shards, "shard"))
    hits = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, "query long, node long, score double")

    named = hits.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
    best = named.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).filter(F.col("n") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found"))
    answers = spread_join(queries.select(F.col("node").alias("query"), F.col("id").alias("query_id")), lists, "query", "inner")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score")
    )
