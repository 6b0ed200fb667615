"""Event-time windows computed by pane pre-aggregation.

A hopping window of ``size`` and ``slide`` (``size`` a multiple of ``slide``) is the union
of ``size / slide`` consecutive panes of length ``slide``. Rows are first aggregated per
(keys, pane[, dim]) with map-side partial aggregation, and only these pane partials are
expanded into the windows that contain them. Raw rows are never copied once per
window, which is what ``F.window(size, slide)`` would do.

Hopping windows are built from one shuffle of the rows by key and time block, a few windows
long. A row near the start of a block is copied into the block before, whose last windows it
also belongs to, so panes and windows are merged where they are. A hot key is spread over its blocks.

Windows are UTC epoch-aligned ``[k*slide, k*slide + size)``, as Spark's ``window``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.network import from_micros, micros

US = 1_000_000
WS = "_ws_us"
BLOCK = "_block"
# Window lengths in a block of time: few rows are copied, and a busy key still spreads over many blocks.
BLOCK_WINDOWS = 12


def roll_up(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: int,
    slide_s: int,
    partials: Sequence[Column],
    finals: Sequence[Column],
    dim: str | None = None,
    merges: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate ``df`` per (keys, window).

    partials: aggregates over raw rows per (keys, dim, pane), each aliased.
    merges:   aggregates merging the partials of one (keys, dim) over the panes of a
              window (hopping windows with a ``dim`` only), each keeping the alias.
    finals:   aggregates per (keys, window) over the partial (or merged) columns and
              ``dim``; with a ``dim`` every input row is one distinct dim value, so
              ``F.count(dim)`` is an exact distinct count of non-null values.

    Returns keys, window_start, window_end and the final columns.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    slide_us, size_us, n = slide_s * US, size_s * US, size_s // slide_s
    keys = list(keys)
    dims = [dim] if dim else []
    t = micros(time_col)
    pane = t - F.pmod(t, F.lit(slide_us))
    if n == 1:
        out = _group(df.withColumn(WS, pane), [*keys, *dims, WS], partials).groupBy(*keys, WS).agg(*finals)
    else:
        block_us, first = BLOCK_WINDOWS * size_us, F.col(WS) - F.lit((n - 1) * slide_us)
        blocks = F.sequence(F.floor(first / block_us), F.floor(F.col(WS) / block_us))
        # A fixed number of partitions: Spark would merge them by their size now, before windows multiply the rows.
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = df.withColumn(WS, pane).withColumn(BLOCK, F.explode(blocks)).repartition(parts, *keys, BLOCK)
        panes = _group(rows, [*keys, *dims, BLOCK, WS], partials)
        start = F.col(BLOCK) * block_us
        panes = panes.withColumn(WS, F.explode(F.sequence(
            F.greatest(first, start), F.least(F.col(WS), start + (block_us - slide_us)), F.lit(slide_us))))
        if dim:
            panes = _group(panes, [*keys, *dims, BLOCK, WS], merges or ())
        out = panes.groupBy(*keys, BLOCK, WS).agg(*finals).drop(BLOCK)
    return (
        out.withColumn("window_start", from_micros(F.col(WS)))
        .withColumn("window_end", from_micros(F.col(WS) + F.lit(size_us)))
        .drop(WS)
    )


def busy_rows(df: DataFrame, keys: Sequence[str], time_col: str, at_least: int, within_s: int) -> DataFrame:
    """Rows that share some ``within_s`` seconds with others of the same ``keys``, ``at_least`` rows in all.

    A signal that asks for so many rows in a window loses nothing by it, and no windows are built for
    the many rows that stand alone."""
    within_us = within_s * US
    block_us = BLOCK_WINDOWS * within_us
    at, home = F.col("_at_us"), F.floor(F.col("_at_us") / block_us)
    rows = df.withColumn("_at_us", micros(time_col)).withColumn(
        BLOCK, F.explode(F.sequence(F.floor((at - within_us) / block_us), F.floor((at + within_us) / block_us))))
    order = Window.partitionBy(*keys, BLOCK).orderBy("_at_us")
    rows = rows.withColumn("_run_us", F.when(F.lead("_at_us", at_least - 1).over(order) <= at + within_us, at))
    run = F.max("_run_us").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_run_us", run).where((F.col("_run_us") >= at - within_us) & (F.col(BLOCK) == home))
            .drop("_at_us", "_run_us", BLOCK))


def _group(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    if aggs:
        return df.groupBy(*by).agg(*aggs)
    return df.select(*by).distinct()


def count_rows(name: str = "_n") -> Column:
    return F.count(F.lit(1)).alias(name)


def sum_of(name: str) -> Column:
    return F.sum(name).alias(name)


def union_of_sets(name: str) -> Column:
    """Merge per-pane ``collect_set`` arrays into one distinct array."""
    return F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
