"""Connected components of large link tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import spread_join
from eddy.session import cut_lineage

LINKS_A_TASK = 1_000_000


def _merge(frames: Iterator[pd.DataFrame], level: int) -> Iterator[pd.DataFrame]:
    """Join what is linked within one partition: each node with its part's number.

    The number holds level, partition and count, so no two parts share one.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist(), strict=True):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = root(a), root(b)
            if a != b:
                parent[b] = a
    first, numbers = (level << 57) + (TaskContext.get().partitionId() << 36), {}
    parts = [first + numbers.setdefault(root(x), len(numbers)) for x in parent]
    yield pd.DataFrame({"node": list(parent), "part": parts}, dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """Number the components of ``links`` (``a``, ``b``, both long and not null).

    Returns ``node`` and ``part``; nodes have the same ``part`` if and only if
    links connect them.  Each partition first merges its own links.  A node
    that lies in several partitions links their parts, and those links, far
    fewer, are merged in the same way until none is left.  No task sees more
    than a partition of links, however large a component is.
    """
    levels = []
    while True:
        # Links of one node go to one task, and few links to a single one.
        tasks = math.ceil(links.count() / LINKS_A_TASK)
        links = links.repartition(tasks, "a") if tasks > 1 else links.coalesce(1)
        parts = cut_lineage(links.mapInPandas(partial(_merge, level=len(levels)), "node long, part long"))
        # A node has one part in each partition at most.
        chosen = parts.groupBy("node").agg(F.min("part").alias("part"), F.collect_set("part").alias("all"))
        levels.append(chosen.select("node", "part"))
        shared = chosen.filter(F.size("all") > 1)
        links = cut_lineage(
            shared.select(F.col("part").alias("a"), F.explode("all").alias("b")).filter("a <> b").distinct()
        )
        if links.isEmpty():
            break
    found = levels.pop()
    while levels:
        above = found.select(F.col("node").alias("part"), F.col("part").alias("__top"))
        found = spread_join(levels.pop(), above, "part").select("node", F.coalesce("__top", "part").alias("part"))
    return found
