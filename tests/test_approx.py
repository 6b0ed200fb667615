"""Approximate distinct counts: every reported estimate is within 10% of the exact count
of its window, every window clearly over the threshold is reported and none clearly
under it, and the severity follows the reported value."""

from __future__ import annotations

import pytest

from nightjar.plans import signals
from oracle import _norm, duck

INTERNAL = "(src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')"
EXACT_PORTS = f"""
WITH f AS (SELECT src_ip, dest_port, epoch_us(coalesce(event_time, ts)) AS t FROM net_events
           WHERE coalesce(event_time, ts) IS NOT NULL AND {INTERNAL} AND dest_port IS NOT NULL)
SELECT src_ip, (t // 10000000) * 10000000 - i * 10000000 AS ws, count(DISTINCT dest_port), 0
FROM f, range(6) r(i) GROUP BY 1, 2"""
EXACT_QUERIES = f"""
WITH f AS (SELECT src_ip, query, epoch_us(coalesce(event_time, ts)) AS t FROM net_events
           WHERE coalesce(event_time, ts) IS NOT NULL AND {INTERNAL} AND protocol = 'DNS' AND dest_port = 53
             AND query IS NOT NULL)
SELECT src_ip, (t // 300000000) * 300000000 AS ws, count(DISTINCT query), count(*) FROM f GROUP BY 1, 2"""


def _check(got: dict, exact: dict, must, must_not) -> None:
    for key, est in got.items():
        n = exact[key][0]
        assert abs(est - n) <= 0.1 * n, (key, est, n)
    for key, (n, q) in exact.items():
        if must(n, q):
            assert key in got, key
        if must_not(n, q):
            assert key not in got, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_port_scan_estimates(spark, data_dir, folder):
    root = data_dir / folder
    rows = signals.port_scan_approx(spark, str(root)).collect()
    for r in rows:
        v = r.unique_ports
        assert r.severity == ("CRITICAL" if v > 50 else "HIGH" if v > 30 else "MEDIUM")
    got = {(r.src_ip, _norm(r.window_start)): r.unique_ports for r in rows}
    assert len(got) == len(rows)
    exact = {(s, ws): (n, q) for s, ws, n, q in duck(root, EXACT_PORTS)[1]}
    _check(got, exact, lambda n, q: n > 23, lambda n, q: n <= 18)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dns_burst_estimates(spark, data_dir, folder):
    root = data_dir / folder
    rows = signals.dns_query_burst_approx(spark, str(root)).collect()
    exact = {(s, ws): (n, q) for s, ws, n, q in duck(root, EXACT_QUERIES)[1]}
    got = {}
    for r in rows:
        key = (r.src_ip, _norm(r.window_start))
        assert r.query_count == exact[key][1]
        assert r.severity == ("HIGH" if r.query_count >= 40 else "MEDIUM")
        got[key] = r.unique_queries
    assert len(got) == len(rows)
    _check(got, exact, lambda n, q: q >= 25 and n >= 23, lambda n, q: q < 25 or n < 18)
