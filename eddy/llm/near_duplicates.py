"""Near-duplicate documents, by an LSH forest over MinHash signatures.

A document is the set of its runs of a few words.  Equal sets are one node from
the start.  Each node gets a MinHash signature, and each tree of the forest
sorts all nodes by the signature's values in an order of its own.  Neighbours
in a sorted order share the longest prefixes, so they are the candidates: the
depth that a pair has to share is whatever its region of the order needs, deep
where many documents are alike and shallow elsewhere.  Every candidate pair is
then confirmed on the full sets, and confirmed links are joined into groups.

Where thousands of documents share a long template, a node's neighbours may all
be others of that template, and its real partners lie further away.  Such
crowded nodes are joined exactly: sets that are alike enough must share one of
their rarest runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import ascii_lower, let, spread_join, words
from eddy.llm.groups import components
from eddy.session import cut_lineage

VALUES = 128  # MinHash values in a signature
TREES = 24
KEY = 32  # values of the signature that a tree sorts by
LEAST = 4  # values that neighbours must share in any case
WINDOW = 8  # neighbours looked at on each side
CLOSE = 2  # of those, the ones that are confirmed first
#: Of the values in a tree's key, a pair as alike as is asked for shares 26 on
#: average; fewer than this many rule it out in that tree.
AGREE = 17
#: A node is crowded if in any tree its last neighbour still shares so many values.
#: Below that, 24 trees miss a pair as alike as is asked for once in 1,000 times.
CROWDED = 6

_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)
_ORDERS = np.array([_RANDOM.permutation(VALUES)[:KEY] for _ in range(TREES)])


def shingles(text: Column, size: int) -> Column:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z lower-cased.

    A text with fewer words is one run; one without words has none.
    """

    def runs(h: Column) -> Column:
        at = lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size)))
        whole = F.when(F.size(h) > 0, F.array(F.xxhash64(F.size(h), h))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(h) >= size, F.transform(F.sequence(F.lit(0), F.size(h) - size), at)).otherwise(whole)

    hashes = F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))
    return F.sort_array(F.array_distinct(let(hashes, runs)))


def signature(hashes: np.ndarray) -> bytes:
    """One byte of each MinHash value of a set of 64-bit hashes."""
    x = (hashes ^ (hashes >> np.int64(32))).astype(np.uint32)
    low = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(x), 2048):
        np.minimum(low, (x[k : k + 2048, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    return low.astype(np.uint8).tobytes()


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({
            "doc": frame["doc"], "node": frame["node"], "n": [len(s) for s in frame["runs"]],
            "signature": [signature(s) if len(s) else None for s in frame["runs"]],
        })


def _branches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node once for every tree, with its sort key there."""
    for frame in frames:
        for k in range(0, len(frame), 2000):
            part = frame.iloc[k : k + 2000]
            values = np.frombuffer(b"".join(part["signature"]), np.uint8).reshape(-1, VALUES)
            for tree, order in enumerate(_ORDERS):
                raw = np.ascontiguousarray(values[:, order])
                region = np.ascontiguousarray(raw[:, :LEAST]).view("<i4")[:, 0]
                yield pd.DataFrame({
                    "tree": np.int32(tree), "region": region, "key": [r.tobytes() for r in raw], "node": part["node"], "n": part["n"],
                })


def _neighbours(least: float):
    """Candidate pairs from nodes sorted by tree, region and key.

    A crowded node is also given as a pair with itself: it may have partners
    beyond the window.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            frame = frame if last is None else pd.concat([last, frame], ignore_index=True)
            known = 0 if last is None else len(last)
            last = frame.iloc[-WINDOW:]
            keys = np.frombuffer(b"".join(frame["key"]), np.uint8).reshape(-1, KEY)
            place = frame["tree"].to_numpy().astype(np.int64) << 32 | frame["region"].to_numpy().astype(np.int64) & 0xFFFFFFFF
            node, n = frame["node"].to_numpy(), frame["n"].to_numpy()
            for step in range(1, min(WINDOW, len(frame) - 1) + 1):
                new = np.arange(max(step, known), len(frame))
                new = new[place[new] == place[new - step]]
                old = new - step
                same = keys[new] == keys[old]
                fit = (np.minimum(n[new], n[old]) >= least * np.maximum(n[new], n[old])) & (same.sum(axis=1) >= AGREE)
                a, b = node[new[fit]], node[old[fit]]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "close": step <= CLOSE})
                if step == WINDOW:
                    deep = same[:, :CROWDED].all(axis=1)
                    full = np.unique(np.concatenate([node[new[deep]], node[old[deep]]]))
                    yield pd.DataFrame({"a": full, "b": full, "close": False})

    return scan


def _full_sets(wanted: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """The full set of each wanted ``node``, from the text of one of its documents.

    ``wanted`` says which nodes are ``crowded``, and so does the result.  Where
    keys repeat, a set may come more than once.
    """
    chosen = nodes.join(wanted, "node").groupBy(F.col("first").alias("doc")).agg(F.max("crowded").alias("crowded"))
    sets = texts.join(chosen, "doc").select("crowded", shingles(F.col("text"), shingle).alias("runs"))
    return sets.withColumn("node", F.xxhash64("runs"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets are alike enough."""
    sets = sets.select("node", "runs").dropDuplicates(["node"])
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("runs").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("runs").alias("of_b")), "b")
    )
    shared = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("i"), (F.size("of_a") + F.size("of_b")).alias("s"))
    return shared.filter(100 * F.col("i") >= percent * (F.col("s") - F.col("i"))).select("a", "b")


def _sharing_rare_runs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``sets`` (``node``, ``part``, ``runs``) in different parts that can be alike enough.

    A new link needs two parts, so one of its sides lies outside the largest
    part.  Only those sets list their runs, in one common order, rare ones
    first; the largest part's sets are looked up by the runs so listed.  What two
    sets share lies at or after their first shared run in a list, so each place
    there bounds the size of a partner whose first shared run is there.  A
    template too short to link two documents by itself never gets that far,
    however many documents have it.
    """
    largest = sets.groupBy("part").count().orderBy(F.desc("count"), "part").first()["part"]
    outside = F.col("part") != largest
    rows = lambda some: some.select("node", "part", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    # Runs of one part only link nothing new.
    counts = rows(sets).groupBy("run").agg(F.count(F.lit(1)).alias("c"), F.min("part").alias("low"), F.max("part").alias("high"))
    shared = spread_join(rows(sets.filter(outside)), counts.filter("low < high").select("run", "c"), "run", "inner")
    lists = shared.groupBy("node", "part", "n").agg(F.sort_array(F.collect_list(F.struct("c", "run"))).alias("runs"))
    places = lists.select("node", "part", "n", F.size("runs").alias("m"), F.posexplode("runs").alias("at", "item"))
    most = F.floor((100 + percent) * (F.col("m") - F.col("at")) / F.lit(percent) + 1e-9) - F.col("n")
    places = cut_lineage(places.select("node", "part", "n", F.col("item.run").alias("run"), most.alias("most")).filter(100 * F.col("most") >= percent * F.col("n")))

    side = lambda rows, s: rows.select("run", *(F.col(c).alias(f"{c}_{s}") for c in rows.columns if c != "run"))
    # Among the others, the smaller set of a pair is only looked up by places that allow a partner of its size.
    met = spread_join(side(places, "b"), side(places.filter("most >= n"), "a"), "run", "inner")
    fit = met.filter("part_a <> part_b and n_a <= n_b and n_b <= most_a and n_a <= most_b").select("node_a", "node_b")
    inside = rows(sets.filter(~outside)).join(places.select("run").distinct(), "run", "left_semi")
    met = spread_join(side(inside, "b"), side(places, "a"), "run", "inner")
    fit = fit.unionByName(met.filter(f"n_b <= most_a and 100 * n_b >= {percent} * n_a").select("node_a", "node_b"))
    return fit.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def find_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents that links of at least ``percent`` % similarity connect.

    Returns for each row ``key``, ``n_shingles``, ``component_id`` (the least
    key of the group) and ``kept`` (whether the row is that document).  Texts
    that are null or have no words are alone.  Rows with a null key link
    others but have a null ``component_id`` if no group member has a key.
    """
    runs = docs.select(F.col(key).alias("doc"), shingles(F.col(text), shingle).alias("runs"))
    hashed = runs.withColumn("node", F.xxhash64("runs"))
    kinds = f"doc {docs.schema[key].dataType.simpleString()}, node long, n long, signature binary"
    sketches = cut_lineage(hashed.mapInPandas(_sketch, kinds))
    nodes = sketches.filter("n > 0").groupBy("node").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("signature").alias("signature"), F.any_value("n").alias("n")
    )
    nodes = cut_lineage(nodes)

    forest = nodes.select("node", "n", "signature").mapInPandas(_branches, "tree int, region int, key binary, node long, n long")
    ordered = forest.repartition("tree", "region").sortWithinPartitions("tree", "region", "key", "node")
    found = ordered.mapInPandas(_neighbours(percent / 100), "a long, b long, close boolean")
    found = cut_lineage(found.groupBy("a", "b").agg(F.max("close").alias("close")))
    pairs = found.filter("a <> b")

    # The sets of all candidates are kept, so that the texts are shuffled only once.
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    wanted = found.select(F.explode(F.array("a", "b")).alias("node"), F.expr("a = b").alias("crowded"))
    sets = cut_lineage(_full_sets(wanted.groupBy("node").agg(F.max("crowded").alias("crowded")), nodes, texts, shingle))

    # The closest neighbours already join most of a large group.  A further
    # pair can only matter if its two sides are not in one group yet.
    first = cut_lineage(_confirm(pairs.filter("close"), sets, percent))
    joined = cut_lineage(components(first))
    side = lambda c: joined.select(F.col("node").alias(c), F.col("part").alias(f"part_{c}"))
    open_pairs = pairs.filter("not close").join(side("a"), "a", "left").join(side("b"), "b", "left")
    open_pairs = open_pairs.filter(F.coalesce(F.col("part_a") != F.col("part_b"), F.lit(True))).select("a", "b")
    more = _confirm(cut_lineage(open_pairs), sets, percent)
    links = cut_lineage(first.unionByName(more))

    parts = cut_lineage(components(links))
    sets = sets.filter("crowded").dropDuplicates(["node"]).join(parts, "node", "left")
    sets = cut_lineage(sets.select("node", "runs", F.coalesce("part", "node").alias("part")))
    if not sets.isEmpty():
        rest = cut_lineage(_confirm(cut_lineage(_sharing_rare_runs(sets, percent)), sets, percent))
        if not rest.isEmpty():
            parts = cut_lineage(components(links.unionByName(rest)))
    linked = nodes.select("node", "first").join(parts, "node")
    least = linked.groupBy("part").agg(F.min("first").alias("component_id"))
    grouped = spread_join(linked, least, "part").select("node", "component_id")
    # Copies without other links form groups too.
    copied = nodes.filter("copies > 1").join(grouped, "node", "left_anti").select("node", F.col("first").alias("component_id"))
    groups = cut_lineage(grouped.unionByName(copied))
    out = spread_join(sketches.select("doc", "node", "n"), groups, "node")
    component = F.when(F.col("n") > 0, F.coalesce("component_id", "doc")).otherwise(F.col("doc"))
    return out.select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(False)).alias("kept"),
    )
