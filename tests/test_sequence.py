"""The previous row of a key is found across time buckets, without joining the rows with themselves."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from nightjar.operators import signals as S
from nightjar.operators.sequence import attach_previous
from nightjar.sources.schemas import NET_EVENTS


def test_previous_row_across_buckets(spark, capsys):
    # Made-up keys (one of them null) at distinct times, most of them alone in their bucket of 10.
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), t) for t in rnd.sample(range(1000), 200)]
    df = attach_previous(spark.createDataFrame(rows, "k string, t int"), ["k"], ["t"], ["t"], F.floor(F.col("t") / 10))
    want = {(k, t): max((u for j, u in rows if j == k and u < t), default=None) for k, t in rows}
    assert {(r.k, r.t): r.prev and r.prev.t for r in df.collect()} == want
    df.explain()
    assert "Join" not in capsys.readouterr().out


def test_beacon_timing_inside_windows_needs_no_join(spark, capsys):
    S.periodic_beacon(spark.createDataFrame([], NET_EVENTS), "window").explain()
    assert "Join" not in capsys.readouterr().out


def test_beacon_timing_inside_windows_orders_repeated_contacts_only(spark, capsys):
    S.periodic_beacon(spark.createDataFrame([], NET_EVENTS), "window").explain()
    plan = capsys.readouterr().out
    # Steps further down the plan run first.
    assert plan.rindex("_run_us") > plan.rindex("lag(")
