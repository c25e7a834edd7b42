"""Jobs over the sparse square matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators import linalg
from eddy.sources.tables import read_table


def matrix_trace_of_square(spark: SparkSession, folder: str) -> DataFrame:
    """Trace of the matrix squared, from one join of the matrix with its transpose."""
    return linalg.trace_of_square(read_table(spark, folder, "matrix_entries"))


MATRIX_TRACE_OF_SQUARE_SQL = """
WITH a AS (SELECT i, j, sum(v) AS v FROM matrix_entries GROUP BY i, j)
SELECT coalesce(sum(a.v * b.v), 0)::DOUBLE AS trace FROM a JOIN a b ON a.i = b.j AND a.j = b.i
"""


def block_matrix_multiply(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix multiplied by itself, as entries."""
    m = read_table(spark, folder, "matrix_entries")
    return linalg.multiply(m, m)


BLOCK_MATRIX_MULTIPLY_SQL = """
WITH a AS (SELECT i, j, sum(v) AS v FROM matrix_entries GROUP BY i, j)
SELECT x.i, y.j, sum(x.v * y.v)::DOUBLE AS v FROM a x JOIN a y ON x.j = y.i GROUP BY x.i, y.j
"""
