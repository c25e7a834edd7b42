"""Time windows and row-count windows.

Time windows use Spark's ``window`` (``[start, end)`` with starts aligned to
the epoch).  Row windows number the rows once with the hot-key-safe
:func:`eddy.operators.ordered.running` and then assign each small block of
rows to the windows it belongs to, so no window needs an unpartitioned sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.ordered import running


def flatten_window(df: DataFrame, name: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != name]
    return df.select(
        F.col(f"{name}.start").alias("window_start"),
        F.col(f"{name}.end").alias("window_end"),
        *rest,
    )


def time_window_aggregate(
    df: DataFrame,
    ts: str,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    size: str,
    slide: str | None = None,
) -> DataFrame:
    """Aggregate per tumbling (``slide=None``) or sliding event-time window.

    Rows with a null timestamp fall in no window.  Works unchanged on a
    streaming DataFrame.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.filter(F.col(ts).isNotNull()).groupBy(win.alias("window"), *keys).agg(*aggs)
    return flatten_window(out)


def sliding_counts(
    df: DataFrame,
    ts: str,
    key: str,
    size: str = "60 minutes",
    slide: str = "30 minutes",
) -> DataFrame:
    """Rows per sliding event-time window and key value (null is a group)."""
    return time_window_aggregate(df, ts, [key], [F.count(F.lit(1)).alias("count")], size, slide)


def sliding_row_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    size: int = 30,
    slide: int = 10,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Every ``slide`` rows, the sum of the last ``size`` rows' values.

    Rows are numbered in ``order_by`` order (within ``partition_by`` keys);
    window ``k`` (a multiple of ``slide``, at most the row count) covers rows
    ``max(1, k - size + 1)`` to ``k``.  Rows after the last multiple form no
    window.  Values are summed per block of ``slide`` rows first, then each
    block is sent to the windows that contain it.

    Returns ``partition_by`` columns, ``end_row``, ``sum`` and ``n_rows``.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    keys = list(partition_by)
    numbered = running(
        df.select(*keys, *order_by, value.alias("_v")), order_by, keys,
        row_number="_rn",
    )
    blocks = numbered.groupBy(*keys, F.ceil(F.col("_rn") / slide).alias("_blk")).agg(
        F.sum(F.coalesce(F.col("_v"), F.lit(0))).cast("long").alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    )
    span = size // slide
    out = (
        blocks.withColumn("_to", F.explode(F.sequence(F.col("_blk"), F.col("_blk") + span - 1)))
        .groupBy(*keys, "_to")
        .agg(
            F.sum("_s").alias("sum"),
            F.sum("_n").cast("int").alias("n_rows"),
            F.sum(F.when(F.col("_blk") == F.col("_to"), F.col("_n"))).alias("_last"),
        )
        # A window exists only where its own last block is complete.
        .filter(F.col("_last") == slide)
        .select(*keys, (F.col("_to") * slide).alias("end_row"), "sum", "n_rows")
    )
    return out


def row_windows(
    numbered: DataFrame,
    rn: str,
    value: str,
    size: int,
    slide: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Sums over windows of ``size`` rows ending at every multiple of ``slide``.

    ``numbered`` carries a dense 1-based row number ``rn`` (per key).  Each row
    is sent to the ``ceil(size / slide)`` or fewer windows that contain it;
    a window ending at ``k`` exists when row ``k`` exists.  Returns the keys,
    ``end_row``, ``window_sum`` (nulls add 0) and ``n_rows``.
    """
    keys = list(partition_by)
    first = F.ceil(F.col(rn) / slide) * slide
    last = F.floor((F.col(rn) + size - 1) / slide) * slide
    spread = numbered.select(
        *keys, rn, F.coalesce(F.col(value), F.lit(0)).alias("_v"),
        F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(slide).cast("long"))).alias("end_row"),
    )
    return (
        spread.groupBy(*keys, "end_row")
        .agg(F.sum("_v").cast("long").alias("window_sum"), F.count(F.lit(1)).alias("n_rows"), F.max(rn).alias("_last"))
        .filter(F.col("_last") == F.col("end_row"))
        .drop("_last")
    )


def tumbling_groups(
    df: DataFrame,
    order_col: str,
    value: str,
    size: int = 3,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Cut values ordered by a dense 1-based ``order_col`` into groups of ``size``.

    Returns ``group_no``, ``avg`` (floor of the group mean), and only complete
    groups; a trailing partial group is dropped.
    """
    keys = list(partition_by)
    return (
        df.groupBy(*keys, F.ceil(F.col(order_col) / size).alias("group_no"))
        .agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == size)
        .select(*keys, F.col("group_no").cast("long"), F.floor(F.col("_s") / size).cast("long").alias("avg"))
    )


def row_window_counts(spark, total_rows: int, size: int = 1000, slide: int = 100) -> DataFrame:
    """Rows in each window of the last ``size`` rows, every ``slide`` rows.

    Every row weighs one, so window ``k`` (a multiple of ``slide`` up to the
    row count) holds ``min(k, size)`` rows: only the total is needed, not a
    numbering.  The windows are generated by a distributed range.
    """
    n_windows = int(total_rows) // slide
    return spark.range(1, n_windows + 1).select(
        (F.col("id") * slide).alias("end_word"),
        F.least(F.col("id") * slide, F.lit(size).cast("long")).alias("n_words"),
    )


def rolling_counts(
    slot_counts: DataFrame,
    key: str,
    slot: str = "slot",
    count: str = "count",
    slots: int = 5,
) -> DataFrame:
    """Per-key counts over the last ``slots`` slots, emitted at every slot.

    ``slot_counts`` has one row per (slot number, key) with a positive count.
    An emit happens at the end of every slot from the first to the last slot
    holding a count.  The emit ending slot ``k`` reports each key's total in
    slots ``k - slots + 1`` to ``k`` when positive, and a single 0 for a key
    whose total was positive at the previous emit and is 0 now.

    Each slot's count is added to the ``slots`` emits that cover it, plus a
    zero-weight row to the first emit after them, so the zero row appears
    exactly when nothing newer covers the key.  The counts are first brought
    together by key and stretch of ``100 * slots`` slots, so that these rows
    are made and added within a task; only counts near the end of a stretch
    are also sent to the next one.
    Returns ``slot``, ``key``, ``count`` and ``n_slots`` (slots from the
    first slot to ``k``, at most ``slots``).
    """
    if slots < 2:
        raise ValueError("at least two slots are required")
    bounds = slot_counts.agg(F.min(slot).alias("_first"), F.max(slot).alias("_last"))
    stretch = lambda at: F.floor(at / F.lit(100 * slots))
    near = slot_counts.select(
        key, slot, count, F.explode(F.sequence(stretch(F.col(slot)), stretch(F.col(slot) + slots))).alias("_stretch")
    ).repartition(key, "_stretch")
    spread = near.select(
        key,
        "_stretch",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(slots)),
                lambda d: F.struct(
                    (F.col(slot) + d).alias("_at"),
                    F.when(d < slots, F.col(count)).otherwise(F.lit(0)).alias("_c"),
                ),
            )
        ).alias("_e"),
    ).select(key, "_stretch", F.col("_e._at").alias("_at"), F.col("_e._c").alias("_c"))
    spread = spread.filter(stretch(F.col("_at")) == F.col("_stretch"))
    summed = spread.groupBy(key, "_stretch", "_at").agg(F.sum("_c").cast("long").alias(count))
    return (
        summed.join(F.broadcast(bounds), F.col("_at") <= F.col("_last"))
        .select(
            F.col("_at").alias(slot),
            key,
            count,
            F.least(F.col("_at") - F.col("_first") + 1, F.lit(slots)).cast("int").alias("n_slots"),
        )
    )


def window_top_n(
    counts: DataFrame,
    group: Sequence[str],
    n: int,
    count: str = "count",
    key: str = "word",
    rank: str = "rank",
) -> DataFrame:
    """Top ``n`` keys per group by count descending, then key ascending.

    Zero counts never rank.  Spark plans ``rank <= n`` over a window as a
    group limit applied before the shuffle, so each task keeps only its own
    top ``n`` per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(key).asc())
    return (
        counts.filter(F.col(count) > 0)
        .withColumn(rank, F.row_number().over(w))
        .filter(F.col(rank) <= n)
        .withColumn(rank, F.col(rank).cast("int"))
    )


def top_half(
    counts: DataFrame,
    group: Sequence[str],
    count: str = "count",
    key: str = "word",
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``ceil(n/2)`` of a group's ``n`` distinct keys.

    Order is count descending, then key ascending; ``rank`` 1 is the most
    frequent key.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(key).asc())
    size = Window.partitionBy(*group)
    return (
        counts.withColumn(rank, F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(size))
        .filter(F.col(rank) <= F.ceil(F.col("_n") / 2))
        .drop("_n")
        .withColumn(rank, F.col(rank).cast("int"))
    )
