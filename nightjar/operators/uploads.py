"""Uploads judged against what the same host usually sends: by hour of day, and by an isolation forest."""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.network import ladder, utc_date, utc_hour_of_day
from nightjar.operators.signals import timed, upload_windows

WINDOWS_AN_HOUR = 60
DAYS_BACK = 7
# Days of one host that are scored together; those before them are copied there.
BLOCK_DAYS = 28
FEATURES = ["bytes_uploaded", "upload_ratio", "unique_destinations", "hour_of_day"]
SCORED = "src_ip string, window_start timestamp, window_end timestamp, bytes_uploaded long, upload_ratio double, unique_destinations long, hour_of_day int"


def _windows(events: DataFrame) -> DataFrame:
    return upload_windows(events).withColumn("hour_of_day", utc_hour_of_day("window_start")).withColumn("date", utc_date("window_start"))


def upload_baseline(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(windows, baseline): the upload windows that start on a day with events, and per host and hour of day
    the mean and population deviation of their bytes. Windows without uploads count as 0 bytes."""
    # One row for each day that the table covers.
    days = [r[0] for r in timed(events).select(utc_date("t")).distinct().collect()]
    windows = _windows(events).where(F.col("date").isin(days))
    # Whole numbers as decimals, so that the order of summing changes nothing.
    sent, n = F.col("bytes_uploaded").cast("decimal(16)"), F.lit(len(days) * WINDOWS_AN_HOUR).cast("double")
    sums = windows.groupBy("src_ip", "hour_of_day").agg(F.sum("bytes_uploaded").cast("double").alias("s1"), F.sum(sent * sent).cast("double").alias("s2"))
    mean = F.col("s1") / n
    return windows, sums.select("src_ip", "hour_of_day", mean.alias("baseline_mean"),
                                F.sqrt(F.greatest(F.col("s2") / n - mean * mean, F.lit(0.0))).alias("baseline_stddev"))


def upload_baseline_spike(windows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Windows whose uploads lie more than three deviations above the host's mean for that hour of day."""
    score = (F.col("bytes_uploaded") - F.col("baseline_mean")) / F.col("baseline_stddev")
    severity = ladder(F.col("bytes_uploaded"), [(">", 2_000_000_000, "CRITICAL"), (">", 1_000_000_000, "HIGH"), (">", 500_000_000, "MEDIUM")], "LOW")
    return (windows.join(baseline, ["src_ip", "hour_of_day"]).where("baseline_stddev > 0").withColumn("deviation_score", score).where("deviation_score > 3")
            .select("src_ip", "window_start", "window_end", "bytes_uploaded", "baseline_mean", "baseline_stddev", "deviation_score", severity.alias("severity")))


def expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean number of random cuts that set one of ``n`` points apart from the others."""
    n = np.maximum(n, 1).astype(float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / n, n - 1)


def isolation_scores(learned: np.ndarray, rows: np.ndarray, seed: int, trees: int = 60, sample: int = 128) -> np.ndarray:
    """How few random cuts through ``learned`` set each of ``rows`` apart: between 0 and 1, higher is more unusual.

    All trees grow together, one level at a time. A cut takes a random feature that still varies in its node,
    at a random place between the node's extremes. Rows outside these count with the nearer side."""
    draw, size = np.random.default_rng(seed), min(sample, len(learned))
    picked = learned[draw.random((trees, len(learned))).argpartition(size - 1, 1)[:, :size]].reshape(trees * size, -1)
    levels, features = int(np.ceil(np.log2(max(size, 2)))) + 1, rows.shape[1]
    values, points = rows.ravel(), np.arange(len(picked)) * features
    # Nodes of a level are numbered through all trees. Only rows that have not reached a leaf go on.
    at, to = np.repeat(np.arange(trees), size), np.repeat(np.arange(trees), len(rows))
    row, open_rows = np.tile(np.arange(len(rows)) * features, trees), np.arange(len(to))
    depth, depths = np.zeros(len(to)), expected_depth(np.arange(size + 1))
    for level in range(levels + 1):
        nodes = trees * 2**level
        count, order = np.bincount(at, minlength=nodes), at.astype(np.min_scalar_type(nodes)).argsort(kind="stable")
        held = np.flatnonzero(count)
        first = np.concatenate([[0], np.cumsum(count[held])[:-1]])
        low, high = (f.reduceat(picked[order], first) for f in (np.minimum, np.maximum))
        varies, nth = high > low, np.arange(len(held))
        feature, leaf, cut = np.zeros(nodes, np.int64), np.ones(nodes, bool), np.full(nodes, np.inf)
        feature[held] = chosen = (draw.random((nodes, features))[held] * varies).argmax(1)
        leaf[held] = closed = ~varies.any(1) | (level == levels)
        lowest = low[nth, chosen]
        cut[held] = np.where(closed, np.inf, lowest + draw.random(nodes)[held] * (high[nth, chosen] - lowest))
        ends = leaf[to]
        depth[open_rows[ends]] = level + depths[count[to[ends]]]
        to, row, open_rows = to[~ends], row[~ends], open_rows[~ends]
        at = 2 * at + (picked.ravel()[points + feature[at]] > cut[at])
        to = 2 * to + (values[row + feature[to]] > cut[to])
    return 2.0 ** -(depth.reshape(trees, -1).mean(0) / max(float(depths[size]), 1.0))


def by_blocks(windows: DataFrame) -> DataFrame:
    """``windows`` with the number of their ``day``, in the ``block`` of days that holds it, and copied to the next one
    if a day there looks back on them."""
    day = F.unix_date("date")
    blocks = F.sequence(F.floor(day / BLOCK_DAYS), F.floor((day + DAYS_BACK) / BLOCK_DAYS))
    return windows.withColumn("day", day).withColumn("block", F.explode(blocks)).drop("date")


def upload_anomaly_score(events: DataFrame) -> DataFrame:
    """Every upload window with a score from the host's own windows of the seven dates before; null without any.

    A group holds some weeks of one host and the seven days before them, however long the table is."""
    windows = _windows(events).select("src_ip", "window_start", "window_end", *FEATURES, "date")

    def score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("window_start")
        days, values, scores = rows["day"].to_numpy(), rows[FEATURES].to_numpy(float), np.full(len(rows), np.nan)
        own = days // BLOCK_DAYS == key[1]
        for day in np.unique(days[own]):
            before, first, last = np.searchsorted(days, [day - DAYS_BACK, day, day + 1])
            if before < first:
                date = dt.date(1970, 1, 1) + dt.timedelta(days=int(day))
                scores[first:last] = isolation_scores(values[before:first], values[first:last], zlib.crc32(f"{key[0]} {date}".encode()))
        return rows.assign(anomaly_score=scores).loc[own, ["src_ip", "window_start", "window_end", *FEATURES, "anomaly_score"]]

    return (by_blocks(windows).groupBy("src_ip", "block").applyInPandas(score, f"{SCORED}, anomaly_score double")
            .withColumn("anomaly_score", F.when(~F.isnan("anomaly_score"), F.col("anomaly_score"))))
