"""Pane-based windows equal a direct count over every window that holds a row, for
random rows (nulls included), tumbling and hopping sizes; a hop whose slide equals its
size is the tumbling window."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.operators.windows import busy_rows, count_rows, roll_up

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.TimestampType()),
                       T.StructField("v", T.IntegerType())])
EPOCH = dt.datetime(1970, 1, 1)


def _rows(seed: int, n: int = 400):
    # Made-up rows for the test: a few keys, times over twenty minutes, some null values.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    return [(rnd.choice(["a", "b", "c"]), base + dt.timedelta(microseconds=rnd.randrange(1_200_000_000)),
             rnd.choice([None, *range(12)])) for _ in range(n)]


def naive(rows, size_s: int, slide_s: int) -> dict:
    out = defaultdict(lambda: [0, set()])
    for k, t, v in rows:
        us = (t - EPOCH) // dt.timedelta(microseconds=1)
        last = us - us % (slide_s * 1_000_000)
        start = last
        while start > us - size_s * 1_000_000:
            cell = out[(k, start)]
            cell[0] += 1
            if v is not None:
                cell[1].add(v)
            start -= slide_s * 1_000_000
    return {key: (n, len(vs)) for key, (n, vs) in out.items()}


def spark_windows(spark, rows, size_s: int, slide_s: int) -> dict:
    df = spark.createDataFrame(rows, SCHEMA)
    counts = roll_up(df, ["k"], "t", size_s, slide_s, partials=[count_rows()], finals=[F.sum("_n").alias("n")])
    distinct = roll_up(df, ["k"], "t", size_s, slide_s, partials=[count_rows()], merges=[F.sum("_n").alias("_n")],
                       dim="v", finals=[F.count("v").alias("d"), F.sum("_n").alias("n")])
    got = {}
    for r in counts.collect():
        got[(r.k, (r.window_start - EPOCH) // dt.timedelta(microseconds=1))] = [r.n, None]
    for r in distinct.collect():
        key = (r.k, (r.window_start - EPOCH) // dt.timedelta(microseconds=1))
        assert got[key][0] == r.n
        got[key][1] = r.d
    return {key: tuple(v) for key, v in got.items()}


@pytest.mark.parametrize("size_s,slide_s,seed", [(60, 10, 1), (300, 60, 2), (600, 120, 3), (300, 300, 4), (60, 60, 5)])
def test_roll_up_equals_direct_count(spark, size_s, slide_s, seed):
    rows = _rows(seed)
    assert spark_windows(spark, rows, size_s, slide_s) == naive(rows, size_s, slide_s)


def test_hop_with_equal_slide_is_tumbling(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    hop = roll_up(df, ["k"], "t", 300, 300, partials=[count_rows()], finals=[F.sum("_n").alias("n")])
    tumble = df.groupBy("k", F.window("t", "5 minutes")).count()
    a = sorted((r.k, r.window_start, r.n) for r in hop.collect())
    b = sorted((r.k, r.window.start, r["count"]) for r in tumble.collect())
    assert a == b


def test_hopping_windows_take_one_shuffle(spark, capsys):
    df = spark.createDataFrame(_rows(6), SCHEMA)
    roll_up(df, ["k"], "t", 60, 10, partials=[count_rows()], merges=[F.sum("_n").alias("_n")], dim="v",
            finals=[F.sum("_n").alias("n")]).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


@pytest.mark.parametrize("at_least,within_s", [(2, 1), (3, 20), (5, 60)])
def test_busy_rows_are_those_with_enough_others_nearby(spark, at_least, within_s):
    rows = _rows(7, 150)
    got = busy_rows(spark.createDataFrame(rows, SCHEMA), ["k"], "t", at_least, within_s).collect()
    span = dt.timedelta(seconds=within_s)

    def busy(k, t) -> bool:
        near = [u for j, u, _ in rows if j == k and abs(u - t) <= span]
        return any(sum(a <= u <= a + span for u in near) >= at_least for a in near if a <= t)

    assert sorted(map(repr, map(tuple, got))) == sorted(repr(r) for r in rows if busy(r[0], r[1]))
