"""Stage-ordered correlation equals a plain loop that builds every chain signal by signal."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from nightjar.operators import correlate as C
from nightjar.plans import correlation


def brute_force_chains(root) -> set:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    sig = con.execute(f"""SELECT DISTINCT ON (signal_id) signal_id, signal_type, src_ip, epoch_us(signal_time)
        FROM read_parquet('{root}/signal_feed.parquet')
        WHERE src_ip IS NOT NULL AND signal_time IS NOT NULL""").fetchall()
    rules = con.execute(f"""SELECT rule_id, required_signals, time_window_minutes::BIGINT * 60000000
        FROM read_parquet('{root}/detection_rules.parquet')""").fetchall()
    by_host = defaultdict(list)
    for sid, typ, src, t in sig:
        by_host[src].append((t, sid, typ))
    out = set()
    for rule_id, stages, w in rules:
        for src, rows in by_host.items():
            rows.sort()
            for t0, sid0, typ0 in rows:
                if typ0 != stages[0]:
                    continue
                used, cur, ok = {sid0}, t0, True
                for k in stages[1:]:
                    pick = next(((t, sid) for t, sid, typ in rows if typ == k and t >= cur and sid not in used), None)
                    if pick is None:
                        ok = False
                        break
                    used.add(pick[1])
                    cur = pick[0]
                if ok and cur - t0 <= w:
                    out.add((rule_id, src, sid0, t0, cur))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordered_chains_match_loop(spark, data_dir, folder):
    root = data_dir / folder
    got = correlation.correlate_ordered(spark, str(root)).selectExpr(
        "rule_id", "src_ip", "first_signal_id", "unix_micros(first_signal_time)", "unix_micros(completed_at)")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force_chains(root)


def test_few_signals_are_copied_for_looking_back(spark):
    # Made up: one signal a minute, and a rule span of ten minutes.
    minutes = spark.range(1600).selectExpr("id * 60000000L AS _t", "600000000L AS _w_us")
    copies = C._with_lookback(minutes)
    assert copies.where(C.HOME).count() == 1600
    assert copies.where(~F.col(C.HOME)).count() == 100
