"""Thresholds and gaps at their edges, on small made-up rows: session gaps of 119, 120
and 121 s, a regular against a jittered beacon, a destination shared by four against
five hosts, port counts either side of each severity step, and a rule span of exactly
W against W plus one microsecond."""

from __future__ import annotations

import datetime as dt

from nightjar.operators import correlate as C
from nightjar.operators import signals as S
from nightjar.sources.schemas import DETECTION_RULES, NET_EVENTS, SIGNAL_FEED

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)


def events(spark, rows):
    names = NET_EVENTS.fieldNames()
    full = [tuple(dict({"event_id": i, "ingest_time": BASE, "log_type": "conn"}, **r).get(n) for n in names)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(full, NET_EVENTS)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def test_session_gap_of_exactly_two_minutes_joins(spark):
    # Made up: one host exchanging small requests for larger replies with one peer.
    times = [0, 119, 239, 360, 400, 440]
    rows = [{"event_time": at(s), "src_ip": "10.0.0.1", "dest_ip": "198.51.100.7", "dest_port": 443,
             "bytes_sent": 100, "bytes_received": 1000} for s in times]
    got = sorted((r.window_start, r.exchange_count) for r in S.command_exchange(events(spark, rows)).collect())
    assert got == [(at(0), 3), (at(360), 3)]


def test_regular_beacon_found_and_jittered_one_not(spark):
    # Made up: one host calls out every 60 s to one address and every 20 or 100 s to another.
    regular = [{"event_time": at(60 * i), "src_ip": "10.0.0.2", "dest_ip": "203.0.113.10", "dest_port": 8443}
               for i in range(10)]
    jitter, t = [], 0
    for i in range(10):
        jitter.append({"event_time": at(t), "src_ip": "10.0.0.2", "dest_ip": "203.0.113.11", "dest_port": 8443})
        t += 20 if i % 2 == 0 else 100
    out = S.periodic_beacon(events(spark, regular + jitter)).collect()
    assert {r.dest_ip for r in out} == {"203.0.113.10"}
    assert all(r.avg_interval_seconds == 60.0 and r.interval_stddev == 0.0 for r in out)


def test_destination_shared_by_four_hosts_is_rare_but_not_by_five(spark):
    # Made up: host .3 calls two unusual destinations five times; other hosts call them once.
    rows = []
    for dest, others in (("203.0.113.20", 3), ("203.0.113.21", 4)):
        rows += [{"event_time": at(5 * i), "src_ip": "10.0.0.3", "dest_ip": dest, "dest_port": 8443}
                 for i in range(5)]
        rows += [{"event_time": at(30 + i), "src_ip": f"10.0.1.{i}", "dest_ip": dest, "dest_port": 8443}
                 for i in range(others)]
    out = S.persistent_destination(events(spark, rows)).collect()
    assert {(r.dest_ip, r.internal_hosts_contacting) for r in out} == {("203.0.113.20", 4)}
    assert {r.src_ip for r in out} == {"10.0.0.3"}


def test_port_scan_severity_steps(spark):
    # Made up: four hosts touching 20, 21, 31 and 51 ports within one second.
    rows = []
    for host, n in (("10.0.0.20", 20), ("10.0.0.21", 21), ("10.0.0.31", 31), ("10.0.0.51", 51)):
        rows += [{"event_time": at(0.01 * p), "src_ip": host, "dest_ip": "10.0.2.1", "dest_port": 1000 + p}
                 for p in range(n)]
    out = S.port_scan(events(spark, rows)).collect()
    got = {(r.src_ip, r.unique_ports, r.severity) for r in out}
    assert got == {("10.0.0.21", 21, "MEDIUM"), ("10.0.0.31", 31, "HIGH"), ("10.0.0.51", 51, "CRITICAL")}
    assert len(out) == 3 * 6


def test_rule_span_of_exactly_w(spark):
    # Made up: two hosts each raise a scan then a spike, exactly W apart and W + 1 us apart.
    w = dt.timedelta(minutes=15)
    names = SIGNAL_FEED.fieldNames()

    def signal(i, typ, host, t):
        r = {"signal_id": i, "ingest_time": t, "signal_type": typ, "src_ip": host, "severity": "HIGH",
             "window_start": t, "window_end": t, "signal_time": t, "attributes": "{}"}
        return tuple(r.get(n) for n in names)

    rows = [signal(1, "PORT_SCAN", "10.0.0.7", BASE), signal(2, "CONNECTION_SPIKE", "10.0.0.7", BASE + w),
            signal(3, "PORT_SCAN", "10.0.0.8", BASE),
            signal(4, "CONNECTION_SPIKE", "10.0.0.8", BASE + w + dt.timedelta(microseconds=1))]
    sig = spark.createDataFrame(rows, SIGNAL_FEED)
    rule = {"rule_id": "R1", "rule_name": "scan then spike", "description": "test rule",
            "required_signals": ["PORT_SCAN", "CONNECTION_SPIKE"], "time_window_minutes": 15,
            "detection_type": "LATERAL_MOVEMENT", "severity": "HIGH", "confidence": "MEDIUM"}
    rules = spark.createDataFrame([tuple(rule.get(n) for n in DETECTION_RULES.fieldNames())], DETECTION_RULES)
    rolling = [(r.src_ip, r.detected_at, r.signal_count) for r in C.correlate_rolling(sig, rules).collect()]
    assert rolling == [("10.0.0.7", BASE + w, 2)]
    span = [r.src_ip for r in C.correlate_span(sig, rules).collect()]
    assert span == ["10.0.0.7"]
