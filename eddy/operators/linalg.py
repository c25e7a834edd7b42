"""Sparse matrices as ``(i, j, v)`` entry tables.

Repeated coordinates are summed first.  The trace of ``A x A`` needs no
product: it is the sum of ``A[i, j] * A[j, i]``, one aggregate over
unordered coordinate pairs.  The full product is cut into tiles by row and by
column.  The entries are copied to their tiles, and every tile sums its own
cells, so the terms of the sums, far more than the entries, are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import cut_lineage, shuffle_partitions

TERMS = 2_000_000


def entries(df: DataFrame) -> DataFrame:
    """One row per listed coordinate, values of repeated rows summed."""
    return df.groupBy("i", "j").agg(F.sum("v").alias("v"))


def trace_of_square(a: DataFrame) -> DataFrame:
    """``trace(A x A)`` as a one-row ``trace`` column.

    ``trace(A x A) = sum of A[i, j] * A[j, i]``.  Entries are grouped by the
    unordered pair ``{i, j}``, summing ``A[lo, hi]`` and ``A[hi, lo]``
    apart; a pair contributes ``2 * A[lo, hi] * A[hi, lo]`` and a diagonal
    cell ``A[i, i] ** 2``.  One aggregate, combined on the map side, replaces
    the join of the matrix with its transpose.
    """
    lo, hi = F.least("i", "j"), F.greatest("i", "j")
    pairs = a.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.sum(F.when(F.col("i") <= F.col("j"), F.col("v"))).alias("upper"),
        F.sum(F.when(F.col("i") >= F.col("j"), F.col("v"))).alias("lower"),
    )
    term = F.when(F.col("lo") == F.col("hi"), F.col("upper") * F.col("upper")).otherwise(
        F.lit(2.0) * F.col("upper") * F.col("lower")
    )
    return pairs.agg(F.coalesce(F.sum(term), F.lit(0.0)).cast("double").alias("trace"))


def _multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of one tile, from its rows of the left matrix and its columns of the right one.

    About ``TERMS`` products are held at a time; a row that is not finished
    then is carried on as one sum for each cell.
    """
    rows = pa.Table.from_batches(batches).sort_by([("outer", "ascending")])
    is_left = rows["side"].to_numpy() == 0
    outer = rows["outer"].combine_chunks().dictionary_encode(null_encoding="encode")
    names, code, inner = outer.dictionary, outer.indices.to_numpy().astype(np.int64), rows["k"].to_numpy()
    known, value = rows["v"].is_valid().to_numpy(), rows["v"].fill_null(0.0).to_numpy()
    left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    right = right[np.argsort(inner[right], kind="stable")]
    first, last = (np.searchsorted(inner[right], inner[left], side=s) for s in ("left", "right"))
    left, first, terms = (x[last > first] for x in (left, first, last - first))
    ends = np.cumsum(terms)
    held = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    at = 0
    while at < len(left):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + TERMS, side="right")))
        n = terms[at:to]
        x = np.repeat(left[at:to], n)
        y = right[np.arange(n.sum()) + np.repeat(first[at:to] - (ends[at:to] - n - done), n)]
        both = known[x] & known[y]
        cell = np.concatenate([held[0], code[x] * len(names) + code[y]])
        v = np.concatenate([held[1], np.where(both, value[x] * value[y], 0.0)])
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        sums = cell[starts], np.add.reduceat(v[order], starts), np.add.reduceat(np.concatenate([held[2], both])[order], starts)
        whole = len(starts) if to == len(left) else int(np.searchsorted(sums[0], code[left[to]] * len(names)))
        held, (cell, v, some) = tuple(s[whole:] for s in sums), (s[:whole] for s in sums)
        yield pa.record_batch({"i": names.take(pa.array(cell // len(names))), "j": names.take(pa.array(cell % len(names))), "v": pa.array(v + 0.0, mask=some == 0)})  # no negative zeros
        at = to


def multiply(a: DataFrame, b: DataFrame, blocks: int = 8, block_rows: int = 4_000_000) -> DataFrame:
    """``A x B`` over cells where some inner index is listed on both sides.

    Each matrix is cut into ``blocks`` blocks, or more if they would hold over
    ``block_rows`` entries, and copied once for every block of the other.
    """
    left = cut_lineage(entries(a))
    right = left if a is b else cut_lineage(entries(b))
    blocks = max(blocks, math.ceil(max(left.count(), right.count()) / block_rows))
    own, each = F.pmod(F.xxhash64("outer"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    rows = left.select(F.lit(0).alias("side"), F.col("i").alias("outer"), F.col("j").alias("k"), "v").select("*", own.alias("own"), each)
    columns = right.select(F.lit(1).alias("side"), F.col("j").alias("outer"), F.col("i").alias("k"), "v").select("*", own.alias("own"), each)
    tiles = rows.withColumn("tile", F.col("own") * blocks + F.col("other")).unionByName(
        columns.withColumn("tile", F.col("other") * blocks + F.col("own"))
    ).filter("k IS NOT NULL").select("tile", "side", "outer", "k", F.col("v").cast("double").alias("v"))
    dealt = tiles.repartition(max(blocks * blocks, shuffle_partitions(a.sparkSession)), "tile")
    return dealt.groupBy("tile").applyInArrow(_multiply_tile, "i long, j long, v double")
