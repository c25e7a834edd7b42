"""Text sinks: one line per row, in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column, path: str, order_by: Sequence[Column] = (), mode: str = "overwrite") -> None:
    """Write ``line`` as text, one line per row.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the global order without a single writer.
    """
    out = df.select(*[c.alias(f"_o{i}") for i, c in enumerate(order_by)], line.alias("value"))
    if order_by:
        out = out.orderBy(*[F.col(f"_o{i}") for i in range(len(order_by))])
    out.select("value").write.mode(mode).text(path)


def write_groups(groups: DataFrame, path: str) -> None:
    """Anagram groups as ``signature<TAB>w1 w2 ... `` lines, ordered by key length then key.

    Each line ends in a space after the last word, as the original output did.
    """
    line = F.concat(F.col("signature"), F.lit("\t"), F.array_join("words", " "), F.lit(" "))
    write_lines(groups, line, path, [F.length("signature"), F.col("signature")])


def write_ranks(ranks: DataFrame, key: str, path: str) -> None:
    """PageRank results as ``page<TAB>rank`` lines, ordered by page."""
    write_lines(ranks, F.concat_ws("\t", F.col(key).cast("string"), F.col("rank").cast("string")), path, [F.col(key)])


def write_vertices(vertices: DataFrame, path: str) -> None:
    """Word vertices as ``id: w1 w2 ...`` lines, ordered by id."""
    line = F.rtrim(F.concat(F.col("id").cast("string"), F.lit(": "), F.array_join("words", " ")))
    write_lines(vertices, line, path, [F.col("id")])
