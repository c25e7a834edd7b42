"""How far the words of each source stray from the other sources of its language.

Each partition folds its whole documents into one stripe a term: the number of
documents that hold it, and how often each source uses it.  A partition's
stripes are written out when they reach a bound and start anew, so memory is
bounded, and a very common term leaves a partition as one row, not one a
document.  Merged by term, the stripes hold all that the divergences need.

The share of a term among ``total`` uses of ``terms`` kept terms is
``1 + floor(10^9 * (uses + 1) / (total + terms))``, and share ``p`` diverges
from share ``q`` by ``floor((p - q)^2 / q)``.  All arithmetic is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import cut_lineage

#: Terms are runs of ASCII letters and of all characters beyond ASCII; in UTF-8
#: the latter are bytes from 0x80 on.  Everything else becomes a space.
_LETTERS = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
STRIPE_BYTES = 256 << 20  # what a task's stripes may take before it writes them out
SLICE_TERMS = 20_000  # terms whose shares one task compares at a time
CELLS = 2_000_000  # shares held at once while comparing
STRIPE = pa.schema([
    ("lang", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("uses", pa.map_(pa.string(), pa.int64())),
])
KINDS = "lang string, source string, part string, item string, value long"


def _write(stripes: dict[tuple[str, bytes], list]) -> Iterator[pa.RecordBatch]:
    keys = list(stripes)
    for at in range(0, len(keys), 50_000):
        some = keys[at : at + 50_000]
        uses = [stripes[k][1] for k in some]
        yield pa.record_batch([
            pa.array([lang for lang, _ in some], pa.string()),
            pa.array([term for _, term in some], pa.binary()).cast(pa.string()),
            pa.array([stripes[k][0] for k in some], pa.int64()),
            pa.MapArray.from_arrays(
                np.cumsum([0, *map(len, uses)], dtype=np.int32),
                pa.array([s for u in uses for s in u], pa.string()),
                pa.array([n for u in uses for n in u.values()], pa.int64()),
            ),
        ], schema=STRIPE)


def fold_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's documents (``lang``, ``source``, ``text`` as bytes) as stripes."""
    stripes: dict[tuple[str, bytes], list] = {}
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for term, n in Counter(text.translate(_LETTERS).split()).items():
                stripe = stripes.get((lang, term))
                if stripe is None:
                    stripe = stripes[lang, term] = [0, {}]
                    size += 400 + len(term)
                stripe[0] += 1
                uses = stripe[1]
                if source in uses:
                    uses[source] += n
                else:
                    uses[source] = n
                    size += 100
            if size > STRIPE_BYTES:
                yield from _write(stripes)
                stripes, size = {}, 0
    yield from _write(stripes)


def shares(uses: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """Shares in 10^9 of ``uses``, three digits at a time so that no product overflows."""
    rest, whole = uses + 1, np.zeros_like(uses)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + digits
    return 1 + whole


def compare(stripes: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Divergences over one slice of a language's terms.

    ``groups`` lists the language's sources with their total uses.  Gives each
    pair of sources its sum over these terms, and each source the terms that
    can be among its first ``top``.
    """
    lang, terms = groups["lang"][0].as_py(), groups["terms"][0].as_py()
    names, totals = groups["source"].to_pylist(), groups["total"].to_numpy()
    place = {s: k for k, s in enumerate(names)}
    pairs, found = np.zeros((len(names), len(names)), np.int64), []
    step = max(1, CELLS // len(names))
    for at in range(0, stripes.num_rows, step):
        part = stripes.slice(at, step).combine_chunks()
        uses = np.zeros((part.num_rows, len(names)), np.int64)
        cells = [(row, place[s], n) for row, stripe in enumerate(part["uses"].to_pylist()) for s, n in stripe]
        if cells:
            row, source, n = zip(*cells, strict=True)
            uses[row, source] = n
        p = shares(uses, totals, terms)
        for k in range(len(names)):
            pairs[k] += ((p[:, k : k + 1] - p) ** 2 // p).sum(axis=0)
        q = shares(uses.sum(axis=1), totals.sum(), terms)[:, None]
        value = np.where((uses > 0) & (p > q), (p - q) ** 2 // q, -1)
        words = part["term"]
        for k, name in enumerate(names):
            mine = value[:, k]
            least = np.partition(mine, -top)[-top] if len(mine) > top else 0
            rows = np.flatnonzero(mine >= max(least, 0))
            found.append((name, words.take(pa.array(rows)), mine[rows]))
    count = len(names) ** 2 - len(names)
    others = ~np.eye(len(names), dtype=bool)
    left, right = np.nonzero(others)
    column = lambda values: pa.array(values, pa.string())
    tables = [pa.table([
        column([lang] * count), column([names[k] for k in left]), column(["pair"] * count), column([names[k] for k in right]),
        pa.array(pairs[others]),
    ], names=["lang", "source", "part", "item", "value"])]
    for name, items, values in found:
        n = len(values)
        tables.append(pa.table([
            column([lang] * n), column([name] * n), column(["term"] * n), items, pa.array(values),
        ], names=["lang", "source", "part", "item", "value"]))
    return pa.concat_tables(tables)


def divergences(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Rank each source's nearest terms and the distance of every two sources.

    Reads ``lang``, ``source`` and ``text``; null counts as empty.  A language
    keeps the terms that at least ``min_docs`` of its documents hold (repeated
    rows are documents of their own).  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``, by falling value, then by item:

    - ``pair``: each other source of the language, with the divergence of
      ``source`` from it, summed over all kept terms (0 if there are none);
    - ``term``: the ``top`` terms that ``source`` favours most against its language.

    An empty table gives no rows, a language with one source no pairs.
    """
    empty = F.lit("")
    rows = docs.select(*(F.coalesce(c, empty).alias(c) for c in ("lang", "source", "text")))
    stripes = rows.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        fold_stripes, "lang string, term string, docs long, uses map<string,long>"
    )
    # Dealt by term once; both aggregates then run where the rows are.
    uses = stripes.repartition("lang", "term").select("lang", "term", "docs", F.posexplode("uses").alias("at", "source", "n"))
    summed = uses.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("at") == 0, F.col("docs")).otherwise(0)).alias("docs")
    )
    merged = summed.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("uses")
    )
    kept = cut_lineage(merged.filter(F.col("docs") >= min_docs).drop("docs"))

    totals = kept.select("lang", F.explode("uses").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = (
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
    )
    # Slices of a language's terms meet its list of sources.
    slices = max(1, math.ceil(kept.count() / SLICE_TERMS))
    left = kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)))
    right = groups.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    parts = left.groupBy("lang", "slice").cogroup(right.groupBy("lang", "slice")).applyInArrow(
        lambda some, sources: compare(some, sources, top), KINDS
    )
    parts = cut_lineage(parts)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = parts.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = lambda some: some.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(parts.filter("part = 'term'")).filter(F.col("rank") <= top))
