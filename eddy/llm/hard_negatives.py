"""Hard negatives: rows of other labels that score almost as high as a positive.

Scores are integer inner products with an anchor.  Anchors form spanning trees
of short edges.  For a candidate ``c`` and an edge from anchor ``a`` to ``b``,
``|<b, c> - <a, c>| <= |b - a| * |c|``, so what is known of a candidate's score
at the parent bounds its score at the child.  Only candidates whose bounds
overlap the child's window of wanted scores are scored again.

Anchors are dealt into groups and candidates into blocks, both of bounded size,
whatever their labels; every group meets every block in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import cut_lineage

GROUP = 8_192  # anchors in a tree
BLOCK = 16_384  # candidates that a task bounds at a time
ROW = "id long, label long, vector array<long>"
Overlap = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of integers; short ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy()
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nd,nd->n", x.astype(float), x.astype(float)))


def spanning_tree(x: np.ndarray) -> list[tuple[int, int]]:
    """Each row with its parent (-1 for the root), parents first: the shortest tree.

    The largest branch of a row comes last, so that a walk in this order can
    forget most parents early and never holds more than log2(n) of them.
    """
    x = x.astype(float)
    near, parent = np.full(len(x), np.inf), np.full(len(x), -1)
    inside, joined, at = np.zeros(len(x), bool), [], 0
    for _ in range(len(x)):
        inside[at] = True
        joined.append(at)
        apart = np.einsum("nd,nd->n", x - x[at], x - x[at])
        closer = ~inside & (apart < near)
        near[closer], parent[closer] = apart[closer], at
        at = int(np.argmin(np.where(inside, np.inf, near)))
    size = np.ones(len(x), int)
    branches: list[list[int]] = [[] for _ in joined]
    for k in reversed(joined[1:]):
        size[parent[k]] += size[k]
        branches[parent[k]].append(k)
    order, todo = [], [0]
    while todo:
        k = todo.pop()
        order.append((k, int(parent[k])))
        todo += sorted(branches[k], key=lambda b: -size[b])
    return order


def bounded_scores(
    anchors: np.ndarray, parents: np.ndarray, candidates: np.ndarray, wanted: Overlap
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Places and exact scores of the candidates that ``wanted`` may hold, anchor by anchor.

    ``wanted(anchor, low, high)`` marks the candidates whose bounds overlap the
    anchor's window.
    """
    length, own = norms(candidates), norms(anchors)
    last = {p: k for k, p in enumerate(parents.tolist())}
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for k, p in enumerate(parents.tolist()):
        if p < 0:
            scores = candidates @ anchors[k]
            low = high = scores.astype(float)
            some = np.flatnonzero(wanted(k, low, high))
            yield k, some, scores[some]
        else:
            low, high = known[p] if last[p] > k else known.pop(p)
            edge = norms(anchors[k : k + 1] - anchors[p])[0]
            reach = (edge * (1 + 1e-9) + 1e-12 * (own[p] + own[k])) * length  # above all rounding
            low, high = low - reach, high + reach
            some = np.flatnonzero(wanted(k, low, high))
            scores = candidates[some] @ anchors[k]
            low[some] = high[some] = scores
            yield k, some, scores
        if k in last:
            known[k] = low, high


def _grow(rows: pa.Table) -> pa.Table:
    """One group of anchors in the order of its tree, with the places of parents."""
    rows = rows.take(pa.array(np.argsort(rows["id"].to_numpy())))
    width = max(map(len, rows["vector"].to_pylist()))
    order = spanning_tree(matrix(rows["vector"], width))
    place = {k: n for n, (k, _) in enumerate(order)} | {-1: -1}
    rows = rows.take(pa.array([k for k, _ in order], pa.int64()))
    return rows.append_column("at", pa.array(range(len(order)), pa.int64())).append_column(
        "parent", pa.array([place[p] for _, p in order], pa.int64())
    )


def _sides(anchors: pa.Table, rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    anchors = anchors.sort_by("at")
    width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (anchors, rows))
    return anchors, matrix(anchors["vector"], int(width)), matrix(rows["vector"], int(width))


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores and of all that tie with the last."""
    return np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))


def _closest(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Candidates for each anchor's first ``k`` other rows of its label, in one block."""
    out = [(np.zeros(0, np.int64),) * 3]
    if anchors.num_rows and rows.num_rows:
        anchors, a, c = _sides(anchors, rows)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        own, kinds = anchors["id"].to_numpy(), anchors["label"].to_numpy()

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            mine = (labels == kinds[at]) & (ids != own[at])
            if mine.sum() > k:  # k rows reach the k-th highest lower bound, so the first k do
                mine &= high >= np.partition(low[mine], -k)[-k]
            return mine

        for at, some, scores in bounded_scores(a, anchors["parent"].to_numpy(), c, wanted):
            best = _first(scores, k)
            out.append((np.full(len(best), own[at]), ids[some[best]], scores[best]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["anchor_id", "positive_id", "positive_score"])


def _between(anchors: pa.Table, rows: pa.Table, k: int, least: int, most: int) -> pa.Table:
    """Candidates for the first ``k`` negatives of each anchor and positive, in one block."""
    out = [(np.zeros(0, np.int64),) * 5]
    if anchors.num_rows and rows.num_rows:
        anchors, a, c = _sides(anchors, rows)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        own, kinds, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        lowest = [min((least * p["score"] for p in some or ()), default=1) / 100 for some in positives]
        highest = [max((most * p["score"] for p in some or ()), default=0) / 100 for some in positives]

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            if lowest[at] > highest[at]:
                return np.zeros(len(low), bool)
            return (labels != kinds[at]) & (high >= lowest[at] - 1) & (low <= highest[at] + 1)

        for at, some, scores in bounded_scores(a, anchors["parent"].to_numpy(), c, wanted):
            for p in positives[at] or ():
                fit = np.flatnonzero((100 * scores >= least * p["score"]) & (100 * scores <= most * p["score"]))
                best = fit[_first(scores[fit], k)]
                fill = lambda value: np.full(len(best), value, np.int64)
                out.append((fill(own[at]), fill(p["id"]), ids[some[best]], fill(p["score"]), scores[best]))
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=names)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
    key: str = "vec_id", label: str = "label", vector: str = "vector",
) -> DataFrame:
    """Hard negatives of each anchor and each of its first ``positives`` other rows of its label.

    A negative has another label and scores between ``least`` and ``most`` per
    cent of the positive.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``, the ``negatives``
    highest first; ties go to the smaller key, and all are given if fewer.

    ``vector`` holds integers, of which no inner product may exceed 64 bits by
    far (times 100); shorter vectors end in zeros.  Rows with a null key, label,
    vector or component take no part.  Of rows that repeat a key, the one with
    the least label and vector counts.
    """
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    plain = rows.filter(usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("vector"), is_anchor.alias("asks"),
    )
    one = plain.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    one = cut_lineage(one)
    count, asked = one.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = max(1, math.ceil(count / BLOCK)), max(1, math.ceil(asked / GROUP))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    trees = cut_lineage(
        one.filter("asks").select("id", "label", "vector", dealt(groups).alias("group"))
        .groupBy("group").applyInArrow(_grow, ROW + ", group long, at long, parent long")
    )
    candidates = one.select("id", "label", "vector", dealt(blocks).alias("block"), each(groups).alias("group"))

    def meet(anchors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], kinds: str) -> DataFrame:
        left = anchors.withColumn("block", each(blocks)).groupBy("group", "block")
        return left.cogroup(candidates.groupBy("group", "block")).applyInArrow(work, kinds)

    found = meet(trees, lambda a, c: _closest(a, c, positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives)
    lists = first.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    windows = cut_lineage(trees.join(lists, "id", "left"))
    found = meet(
        windows, lambda a, c: _between(a, c, negatives, least, most),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
