"""Consecutive-row logic per key that stays parallel when one key is very hot.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in one task.
Here rows are split into time buckets; ``lag`` runs per (key, bucket), and only the first
row of each bucket is sorted again by key, to take the last row of the key's previous
non-empty bucket. A hot key is therefore spread over its buckets.

Bounded look-back windows use bucket duplication instead: with buckets as long as the
look-back, a row's look-back range lies in its own bucket and the one before, so every
row is also copied once into the next bucket as context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.network import micros

BUCKET = "_bucket"


def time_bucket(time_col: str, bucket_s: int) -> Column:
    return F.floor(micros(time_col) / F.lit(bucket_s * 1_000_000))


def attach_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    out: str = "prev",
) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the previous row of the same key
    in ``order`` (null for a key's first row). ``bucket`` must be non-decreasing in
    ``order`` (a time bucket of the first order column). A null key is a key of its own."""
    keys, order = list(keys), list(order)
    vals = F.struct(*[F.col(v) for v in values])
    df = df.withColumn(BUCKET, bucket)
    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    last = F.last(vals).over(local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    df = df.withColumns({out: F.lag(vals).over(local), "_last": last})
    carried = F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET))
    heads = df.where(F.col(out).isNull()).withColumn(out, carried)
    return df.where(F.col(out).isNotNull()).unionByName(heads).drop("_last", BUCKET)


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on ``on`` where null equals null; the right key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in on])


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_s: int,
    bucket_s: int,
    out: str = "session_start",
    gap_us: int | None = None,
) -> DataFrame:
    """Add ``out`` = start time of the row's session: rows of one key sorted by time,
    where a gap of more than ``gap_s`` seconds (or ``gap_us`` microseconds) starts a new
    session (exactly the gap joins). Equivalent to ``session_window`` but without
    sorting a hot key in one task."""
    keys = list(keys)
    gap_limit = gap_us if gap_us is not None else gap_s * 1_000_000
    df = attach_previous(df, keys, [time_col], [time_col], time_bucket(time_col, bucket_s), out="_p")
    gap = micros(time_col) - micros(F.col("_p")[time_col])
    starts = F.when(F.col("_p").isNull() | (gap > F.lit(gap_limit)), F.col(time_col))
    df = df.withColumn("_start", starts).withColumn(BUCKET, time_bucket(time_col, bucket_s)).drop("_p")
    running = Window.partitionBy(*keys, BUCKET).orderBy(micros(time_col)).rangeBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_local_start", F.max("_start").over(running))
    marks = df.groupBy(*keys, BUCKET).agg(F.max("_start").alias("_bucket_start"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("_carry", F.max("_bucket_start").over(earlier))
    df = _join_null_safe(df, marks.select(*keys, BUCKET, "_carry"), [*keys, BUCKET])
    return df.withColumn(out, F.coalesce("_local_start", "_carry")).drop("_start", "_local_start", "_carry", BUCKET)


def with_context_copies(df: DataFrame, time_col: str, bucket_s: int, forward: bool = False) -> DataFrame:
    """Each row in its own bucket (``_home`` true) and a copy in the next bucket (or the
    previous one with ``forward``) with ``_home`` false, for look-back (look-ahead)
    ranges of at most ``bucket_s`` seconds."""
    b = time_bucket(time_col, bucket_s)
    step = -1 if forward else 1
    return df.withColumn(
        "_copy", F.explode(F.array(F.struct(b.alias(BUCKET), F.lit(True).alias("_home")),
                                   F.struct((b + step).alias(BUCKET), F.lit(False).alias("_home"))))
    ).select("*", "_copy.*").drop("_copy")
