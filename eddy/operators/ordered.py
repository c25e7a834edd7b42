"""Running aggregates along a total order, whatever the shape of the data.

Many jobs need "the k-th row of a key in arrival order": running counts and
sums, the greatest value seen strictly before a row, or the value a fixed
number of rows earlier.  A plain ``Window.partitionBy(key)`` sends each key to
one task, so a key holding a third of the data would run in one task.

:func:`running` cuts the rows, ordered by key and then by the given order, into
ranges of about equal row counts.  Windows run inside each range; then the keys
that continue from one range to the next, at most one a border, get what the
earlier ranges hold.  A hot key, a burst of rows and a stray timestamp
all give the same even ranges.

:func:`take_first` finds the first rows of an order without sorting them all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import cut_lineage, shuffle_partitions


def _same(left: DataFrame, right: DataFrame, pairs: Mapping[str, str]) -> Column:
    return reduce(Column.__and__, (left[a].eqNullSafe(right[b]) for a, b in pairs.items()))


def running(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    row_number: str | None = "rn",
    sums: Mapping[str, Column] | None = None,
    max_before: Mapping[str, Column] | None = None,
    lags: Mapping[str, tuple[Column, int]] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add running aggregates computed in ``order_by`` order within each key.

    Adds:

    * ``row_number``: 1-based position of the row within its key;
    * ``sums[name]``: running sum of the expression up to and including the
      row (nulls add 0);
    * ``max_before[name]``: greatest value of the expression over rows
      strictly earlier in the key, null for none;
    * ``lags[name] = (expr, n)``: the expression on the row ``n`` places
      earlier in the key, null when there is none.

    Rows that tie on every ``order_by`` column are ordered arbitrarily.
    ``ranges`` defaults to the session's number of shuffle partitions.
    """
    sums, max_before, lags = dict(sums or {}), dict(max_before or {}), dict(lags or {})
    keys = list(partition_by)
    values = {f"__v_{n}": e for n, e in max_before.items()} | {f"__l_{n}": e for n, (e, _) in lags.items()}
    values |= {f"__s_{n}": F.coalesce(e, F.lit(0)) for n, e in sums.items()}
    ranged = (
        df.withColumns(values).repartitionByRange(ranges or shuffle_partitions(df.sparkSession), *keys, *order_by)
        .withColumn("__range", F.spark_partition_id())
    )
    inside = Window.partitionBy("__range", *keys).orderBy(*order_by)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = {"__place": F.row_number().over(inside)}
    local |= {f"__sum_{n}": F.sum(f"__s_{n}").over(upto) for n in sums}
    local |= {f"__max_{n}": F.max(f"__v_{n}").over(before) for n in max_before}
    local |= {f"__lag_{n}": F.lag(f"__l_{n}", k).over(inside) for n, (_, k) in lags.items()}
    # Stored once: the ranges must not be drawn anew between the passes below.
    x = cut_lineage(ranged.withColumns(local).drop(*(f"__s_{n}" for n in sums)))

    # What each key holds in each range, and in the ranges before it.
    pieces = x.groupBy(*keys, "__range").agg(
        F.count(F.lit(1)).alias("__n"),
        *(F.max_by(f"__sum_{n}", "__place").alias(f"__sum_{n}") for n in sums),
        *(F.max(f"__v_{n}").alias(f"__max_{n}") for n in max_before),
    )
    ahead = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    named = {k: f"__of_{k}" for k in keys} | {"__range": "__of_range"}
    carried = pieces.withColumn("__pieces", F.count(F.lit(1)).over(Window.partitionBy(*keys))).select(
        *(F.col(a).alias(b) for a, b in named.items()), "__n", "__pieces",
        F.coalesce(F.sum("__n").over(ahead), F.lit(0)).alias("__earlier"),
        *(F.sum(f"__sum_{n}").over(ahead).alias(f"__sum_before_{n}") for n in sums),
        *(F.max(f"__max_{n}").over(ahead).alias(f"__max_before_{n}") for n in max_before),
    ).filter(F.col("__pieces") > 1)
    # Only a range's first and last key can lie in other ranges too, so this has two rows a range at most.
    out = x.join(F.broadcast(carried), _same(x, carried, named), "left")
    out = out.withColumn("__at", F.col("__place") + F.coalesce("__earlier", F.lit(0)))

    for n, (_, k) in lags.items():
        # The last k rows of a key in a range are what its first k rows in the next ones look back to.
        ends = x.join(F.broadcast(carried), _same(x, carried, named)).filter(F.col("__place") > F.col("__n") - k).select(
            *(F.col(c).alias(f"__end_{c}") for c in keys), (F.col("__earlier") + F.col("__place") + k).alias("__for"),
            F.col(f"__l_{n}").alias("__found"),
        )
        continued = F.when((F.col("__earlier") > 0) & (F.col("__place") <= k), F.col("__at"))
        reached = [continued == F.col("__for"), *(F.col(c).eqNullSafe(F.col(f"__end_{c}")) for c in keys)]
        out = out.join(F.broadcast(ends), reduce(Column.__and__, reached), "left")
        out = out.withColumn(f"__lag_{n}", F.when(continued.isNotNull(), F.col("__found")).otherwise(F.col(f"__lag_{n}")))
        out = out.drop("__for", "__found", *(f"__end_{c}" for c in keys))

    found = {row_number: F.col("__at")} if row_number else {}
    found |= {n: F.col(f"__sum_{n}") + F.coalesce(f"__sum_before_{n}", F.lit(0)) for n in sums}
    found |= {n: F.greatest(f"__max_{n}", f"__max_before_{n}") for n in max_before}
    found |= {n: F.col(f"__lag_{n}") for n in lags}
    return out.select(*(F.col(c) for c in df.columns if c not in found), *(e.alias(n) for n, e in found.items()))


def take_first(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order_by``, or all rows if fewer.

    Nulls come first.  Of rows that tie for the last places, any are taken.
    Only the order columns are dealt into ranges and counted, and only the
    range that holds the ``n``-th row is sorted.  That row is then a filter on
    ``df``, which reaches the scan.
    """
    if n < 1:
        return df.limit(0)
    ranged = df.select(*order_by).repartitionByRange(shuffle_partitions(df.sparkSession), *order_by)
    keys = cut_lineage(ranged.withColumn("__range", F.spark_partition_id()))
    left, last = n, None
    for part, count in sorted(keys.groupBy("__range").count().collect()):  # one row a range
        if count >= left:
            last = part
            break
        left -= count
    if last is None:
        return df
    order = Window.partitionBy("__range").orderBy(*order_by)
    cut = keys.filter(F.col("__range") == last).select("*", F.row_number().over(order).alias("__place"), F.rank().over(order).alias("__first"))
    (row,) = cut.filter(F.col("__place") == left).collect()
    value = {c: F.lit(row[c]) for c in order_by}
    earlier, equal = F.lit(False), F.lit(True)
    for c in order_by:
        less = F.lit(False) if row[c] is None else F.col(c).isNull() | (F.col(c) < value[c])
        earlier, equal = earlier | (equal & less), equal & F.col(c).eqNullSafe(value[c])
    return df.filter(earlier).unionByName(df.filter(equal).limit(left + 1 - row["__first"]))
