"""Range and interval joins expressed as equi-joins on time buckets.

Spark has no native as-of join.  Instead of a broadcast whose size nobody has
checked, both inputs are cut into fixed time buckets: a validity range is
copied to every bucket it overlaps (bounded by its length over the bucket
width), an event goes to its own bucket, and the equi-join on the bucket is
followed by the exact range test.  Adaptive execution still turns the join
into a broadcast at run time when the range side proves small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_ranges(
    changes: DataFrame, ts: str, partition_by: Sequence[str] = (), until: str = "valid_to"
) -> DataFrame:
    """Each change holds from its ``ts`` until the next change of its kind.

    Adds ``until`` (null for the latest change).  A control stream has one
    row per rule change, so each kind's history is small and a window per
    kind is fine.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(ts))
    return changes.withColumn(until, F.lead(F.col(ts)).over(w))


def _bucket(col: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def asof_join(
    events: DataFrame,
    event_ts: str,
    ranges: DataFrame,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    bucket_seconds: int = 300,
    how: str = "left",
) -> DataFrame:
    """Attach to each event the range with ``valid_from <= ts < valid_to``.

    An open range (null ``valid_to``) is closed at the latest event time, a
    single scalar read from the events.  Ranges must not overlap, as
    :func:`validity_ranges` guarantees, so each event matches at most one.
    """
    last = events.agg(F.max(event_ts).alias("m")).first()["m"]
    if last is None:
        closed_to = F.col(valid_to)
    else:
        closed_to = F.coalesce(
            F.col(valid_to), F.lit(last).cast("timestamp") + F.expr("INTERVAL 1 SECOND")
        )
    spread = ranges.withColumn("_to", closed_to).filter(F.col("_to") > F.col(valid_from)).withColumn(
        "_bk",
        F.explode(F.sequence(_bucket(F.col(valid_from), bucket_seconds), _bucket(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND"), bucket_seconds))),
    )
    keyed = events.withColumn("_ebk", _bucket(F.col(event_ts), bucket_seconds))
    cond = (
        (keyed["_ebk"] == spread["_bk"])
        & (spread[valid_from] <= keyed[event_ts])
        & (keyed[event_ts] < spread["_to"])
    )
    return keyed.join(spread, cond, how).drop("_ebk", "_bk", "_to")


def interval_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    seconds: int,
    how: str = "inner",
) -> DataFrame:
    """Pairs with equal keys whose times differ by at most ``seconds``.

    The right side is copied to the bucket before and after its own, so the
    equi-join on (key, bucket) finds every partner while one key's rows are
    spread over many buckets instead of one task.  The two sides must not
    share column names.
    """
    b = seconds
    r = right.withColumn(
        "_rb", F.explode(F.sequence(_bucket(F.col(right_ts), b) - 1, _bucket(F.col(right_ts), b) + 1))
    )
    lk = left.withColumn("_lb", _bucket(F.col(left_ts), b))
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.abs(F.unix_micros(F.col(left_ts)) - F.unix_micros(F.col(right_ts))) <= F.lit(b * 1_000_000))
    )
    out = lk.join(r, cond, how)
    return out.drop("_lb", "_rb") if how not in ("left_anti", "left_semi") else out.drop("_lb")


# Largest number of hot keys whose salt counts are broadcast; beyond it the
# salt counts reach the rows through a shuffle join instead.
MAX_BROADCAST_HOT_KEYS = 100_000


def hot_keys(items: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows, with ``_salts`` = ceil(rows / hot_rows).

    The per-key counts combine on the map side before the shuffle, so a key
    holding a third of all rows costs one partial count per task.
    """
    counts = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > hot_rows).select(
        key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts")
    )


def key_pair_rows(
    items: DataFrame, id_col: str, key: str, hot_rows: int = 20_000, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """One row ``(src, dst, key)`` per ordered pair of different ids and key they share.

    ``items`` holds ``(id, key)`` rows; repeats are removed first.  The pairs
    are the result, so their number is set by the data, but no key's pairs are
    left to one task: a key with more than ``hot_rows`` ids is split ``s`` ways
    (``s = ceil(ids / hot_rows)``).  On the left each of its ids goes to one
    salt by hash; on the right each id is copied to every salt, so every pair
    is formed exactly once, in one of ``s`` tasks.
    """
    pairs_in = items.select(F.col(id_col).alias("_id"), F.col(key).alias("_key")).distinct()
    hot = hot_keys(pairs_in, "_key", hot_rows)
    n_hot = hot.count()
    if n_hot <= MAX_BROADCAST_HOT_KEYS:
        hot = F.broadcast(hot)
    salted = pairs_in.join(hot, "_key", "left").withColumn("_salts", F.coalesce(F.col("_salts"), F.lit(1)))
    left = salted.select(
        F.col("_id").alias(src), "_key", F.pmod(F.xxhash64(F.col("_id")), F.col("_salts")).cast("int").alias("_salt")
    )
    right = salted.select(
        F.col("_id").alias(dst), "_key", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    )
    joined = left.join(right, ["_key", "_salt"]).filter(F.col(src) != F.col(dst))
    return joined.select(src, dst, F.col("_key").alias(key))


def key_pairs(
    items: DataFrame, id_col: str, key: str, hot_rows: int = 20_000, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Distinct ordered pairs ``(src, dst)`` of different ids that share a key.

    See :func:`key_pair_rows`; pairs sharing several keys are reduced to one.
    """
    return key_pair_rows(items, id_col, key, hot_rows, src, dst).select(src, dst).distinct()


# Keys are numbers or words, so this many take some tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def keep_keys(rows: DataFrame, keys: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, which has that one column and no repeats.

    Up to ``max_keys`` keys are sent to the rows, which then need no shuffle;
    more of them meet the rows in a shuffle join.
    """
    few = keys.limit(max_keys + 1).count() <= max_keys
    return rows.join(F.broadcast(keys) if few else keys, key, "left_semi")


def salted_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], hot_rows: int = 1_000_000, how: str = "inner", rows: str | None = None
) -> DataFrame:
    """Equi-join on ``keys`` with the hot keys of ``big`` spread over several tasks.

    A key holding more than ``hot_rows`` rows of ``big`` gets
    ``s = ceil(rows / hot_rows)`` salts: each of its ``big`` rows goes to one
    salt by hash of the row, and each matching ``small`` row is copied to all
    ``s`` salts, so every pair still meets exactly once.  Other keys keep one
    salt and join as usual.  ``how`` is ``inner`` or ``left`` (kept rows of
    ``big``).

    The rows of each key are counted first, unless ``small`` has one row a key
    and its column ``rows`` says how many ``big`` has at most.
    """
    keys = list(keys)
    sizes = small.select(*keys, F.col(rows).alias("_n")) if rows else big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > hot_rows).select(*keys, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    n_hot = hot.count()
    if not n_hot:
        return big.join(small, keys, how)
    if n_hot <= MAX_BROADCAST_HOT_KEYS:
        hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    b = big.join(hot, keys, "left").withColumn(
        "_salt", F.pmod(row_hash, F.coalesce(F.col("_salts"), F.lit(1))).cast("int")
    ).drop("_salts")
    s = small.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return b.join(s, keys + ["_salt"], how).drop("_salt")
