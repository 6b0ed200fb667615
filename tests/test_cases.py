"""Investigation jobs against plain SQL and plain loops over small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path
from tempfile import mkdtemp

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightjar.operators import cases as K
from nightjar.operators import correlate as C
from nightjar.operators import reference_sql, spread, triage, uploads
from nightjar.plans import cases
from nightjar.sources.schemas import ADDRESS_LEASES, ASSET_INVENTORY, DETECTION_RULES, NET_EVENTS
from oracle import assert_same

START = dt.datetime(2026, 3, 2)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["sensor_silence", "upload_baseline_spike"])
def test_job_matches_sql(spark, data_dir, name, folder):
    root = data_dir / folder
    assert_same(getattr(cases, name)(spark, str(root)), root, reference_sql(name), rel=1e-6)


def made_leases(rng, n=60):
    rows = []
    for i in range(n):
        start = START + dt.timedelta(minutes=rng.randint(-3000, 8000))
        end = rng.choice([None, start + dt.timedelta(minutes=rng.choice([0, 10, 300, 4000]))])
        rows.append({"lease_id": i, "ip_address": f"10.0.0.{rng.randint(1, 4)}", "user_name": rng.choice(["Ana", "bo", None]), "lease_start": start, "lease_end": end})
    return rows


def valid(lease, at):
    return lease["lease_start"] <= at and (lease["lease_end"] is None or at < lease["lease_end"])


def test_cases_have_evidence_advice_machine_and_user(spark):
    rng = random.Random(1)
    leases = made_leases(rng)
    rules = [{"rule_id": "R1", "required_signals": ["A", "B"], "time_window_minutes": 15, "detection_type": "T", "severity": "HIGH", "confidence": "LOW",
              "mitre_attack": ("TA1", "n", "T2", "n", [("T3", "n", None), ("T1", "n", None), ("T2", "n", None)]), "recommended_actions": ["isolate"]},
             {"rule_id": "R2", "required_signals": ["A"], "time_window_minutes": 0, "detection_type": "U", "severity": "LOW", "confidence": "LOW"}]
    signals = [(i, rng.choice("AB"), f"10.0.0.{rng.randint(1, 5)}", None, START + dt.timedelta(minutes=rng.randint(0, 7000)), rng.choice(["LOW", "HIGH"]), "{}") for i in range(300)]
    frames = (spark.createDataFrame(signals, "signal_id long, signal_type string, src_ip string, dest_ip string, signal_time timestamp, severity string, attributes string"),
              frame(spark, DETECTION_RULES, rules), frame(spark, ASSET_INVENTORY, [{"asset_ip": "10.0.0.1", "hostname": "db1", "role": "db", "criticality": "high"}]),
              frame(spark, ADDRESS_LEASES, leases))
    found = K.analyst_cases(*frames).collect()
    assert {r.rule_id for r in found} == {"R1", "R2"} and len({(r.rule_id, r.src_ip, r.detected_at) for r in found}) == len(found) > 100
    for r in found:
        types, minutes = ("AB", 15) if r.rule_id == "R1" else ("A", 0)
        seen = sorted((s[4], s[1], s[5]) for s in signals if s[2] == r.src_ip and s[1] in types and r.detected_at - dt.timedelta(minutes=minutes) <= s[4] <= r.detected_at)
        assert [tuple(e) for e in r.evidence] == seen and r.signal_count == len(seen)
        held = max((x for x in leases if x["ip_address"] == r.src_ip and valid(x, r.detected_at)), key=lambda x: (x["lease_start"], x["lease_id"]), default={"user_name": None})
        assert r.user_name == (held["user_name"] and held["user_name"].lower())
        assert r.hostname == ("db1" if r.src_ip == "10.0.0.1" else None)
        assert (r.attack_tactic, r.attack_techniques, r.recommended_actions) == (("TA1", ["T1", "T2", "T3"], ["isolate"]) if r.rule_id == "R1" else (None, [], None))


def test_case_run_has_each_detection_once(spark, data_dir):
    found = cases.analyst_case_run(spark, str(data_dir / "sf0.01"))
    assert found.columns == K.CASE_COLUMNS and found.count() == found.select("rule_id", "src_ip", "detected_at").distinct().count() > 5


def test_travel_then_network_equals_a_plain_loop(spark):
    rng = random.Random(2)
    leases = made_leases(rng, 80)
    logins = [(rng.choice(["ana", "bo", None]), START + dt.timedelta(minutes=37 * i), rng.choice(["10.0.0.1", "100.1.1.1"]), "HIGH") for i in range(90)]
    signals = [(i, rng.choice("AB"), rng.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", "100.1.1.1"]), START + dt.timedelta(minutes=rng.randint(0, 4000))) for i in range(500)]
    expected = {}
    for user, at, ip, _ in logins:
        hits = defaultdict(list)
        for s in signals:
            leased = any(x["ip_address"] == s[2] and user and (x["user_name"] or "").lower() == user and valid(x, s[3]) for x in leases)
            if at <= s[3] <= at + dt.timedelta(hours=1) and (s[2] == ip or leased):
                hits[s[2]].append(s)
        expected |= {(user, at, ip, "HIGH", host): (len(h), sorted({s[1] for s in h}), min(s[3] for s in h)) for host, h in hits.items()}
    found = K.travel_then_network(spark.createDataFrame(logins, "user_id string, current_time timestamp, current_ip string, severity string"), frame(spark, ADDRESS_LEASES, leases),
                                  spark.createDataFrame(signals, "signal_id long, signal_type string, src_ip string, signal_time timestamp")).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected and len(found) == len(expected) > 50


def test_triage_scores_and_ranks(spark):
    rng = random.Random(3)
    signals = [(i, rng.choice(["CRITICAL", "high", "Medium", "LOW", "odd"]), f"10.0.0.{rng.randint(1, 30)}", START + dt.timedelta(hours=rng.randint(0, 47))) for i in range(200)]
    signals.append((999, "LOW", "8.8.8.8", START))
    found = triage.host_triage_score(spark.createDataFrame(signals, "signal_id long, severity string, src_ip string, signal_time timestamp"),
                                     spark.createDataFrame([("10.0.0.1", START), ("10.9.9.9", START)], "src_ip string, detected_at timestamp")).collect()
    assert {(r.day, r.src_ip) for r in found} == {(s[3].date(), s[2]) for s in signals[:-1]} | {(START.date(), "10.0.0.1"), (START.date(), "10.9.9.9")}
    for r in found:
        own = [s[1].lower() for s in signals if (s[3].date(), s[2]) == (r.day, r.src_ip)]
        assert (r.signal_count, r.critical_signals, r.high_signals, r.medium_signals, r.low_signals) == (len(own), *map(own.count, triage.SEVERITIES))
        assert r.day_rank == 1 + sum(o.day == r.day and o.score > r.score for o in found)
    weights = list(triage.WEIGHTS.values())
    assert weights[:4] == sorted(weights[:4], reverse=True) and min(weights) > 0


def test_spread_equals_following_every_chain(spark):
    rng = random.Random(4)
    host, at = (lambda i: f"10.0.0.{i}"), (lambda m: START + dt.timedelta(minutes=m))
    edges = [(host(rng.randint(1, 25)), host(rng.randint(1, 25)), rng.randint(0, 60)) for _ in range(90)]
    edges += [(host(100 + i), host(101 + i), 30) for i in range(12)] + edges[:5]  # a chain at one instant, and repeats
    origins = [(host(1), 5), (host(2), 20), (host(1), 40), (host(100), 30)]
    time, hops, reached = {}, {}, {}
    for h, t in origins:
        reached[h] = min(t, reached.get(h, t))
    for n in range(60):
        for h, t in reached.items():
            time[h], hops[h] = min(t, time.get(h, t)), hops.get(h, n)
        reached = {}
        for a, b, t in edges:
            if a != b and a in time and t >= time[a]:
                reached[b] = min(t, reached.get(b, t))
    rows = [{"event_id": i, "src_ip": a, "dest_ip": b, "event_time": at(t), "dest_port": 22} for i, (a, b, t) in enumerate(edges)]
    rows += [{"src_ip": host(1), "dest_ip": host(77), "event_time": at(50), "dest_port": 80}, {"src_ip": host(1), "dest_ip": "8.8.8.8", "event_time": at(50), "dest_port": 22}]
    found = spread.intrusion_spread(spark.createDataFrame([(h, at(t)) for h, t in origins], "host_ip string, detected_at timestamp"),
                                    spread.admin_connections(frame(spark, NET_EVENTS, rows)), mkdtemp(prefix="spread-"))
    assert {r.host_ip: (r.held_since, r.hops) for r in found.collect()} == {h: (at(t), hops[h]) for h, t in time.items()}
    assert max(hops.values()) >= 12


def test_sweep_finds_other_hosts_by_address_domain_and_file(spark):
    at = lambda m: START + dt.timedelta(minutes=m)
    events = [{"event_id": 1, "src_ip": "10.0.0.1", "dest_ip": "9.9.9.9", "ts": at(0)}, {"event_id": 1, "src_ip": "10.0.0.1", "dest_ip": "9.9.9.9", "ts": at(0)},
              {"event_id": 2, "src_ip": "10.0.0.2", "dest_ip": "9.9.9.9", "event_time": at(900), "query": "x.a.Evil.example"},
              {"event_id": 3, "src_ip": "10.0.0.3", "event_time": at(1), "filename": "a.exe", "direction": "inbound"},
              {"event_id": 4, "src_ip": "10.0.0.4", "event_time": at(1), "filename": "a.exe", "direction": "outbound"},
              {"event_id": 5, "dest_ip": "9.9.9.9", "event_time": at(1)}, {"event_id": 6, "src_ip": "10.0.0.2", "dest_ip": "9.9.9.9"}]
    wanted = spark.createDataFrame([("address", "9.9.9.9", "10.0.0.1"), ("domain", "evil.example", "10.0.0.1"), ("file", "a.exe", "10.0.0.3")], "kind string, value string, src_ip string")
    found = {tuple(r) for r in spread.indicator_sweep(wanted, frame(spark, NET_EVENTS, events)).collect()}
    assert found == {("address", "9.9.9.9", "10.0.0.1", 1, at(0), at(0), True), ("address", "9.9.9.9", "10.0.0.2", 1, at(900), at(900), False),
                     ("domain", "evil.example", "10.0.0.2", 1, at(900), at(900), False), ("file", "a.exe", "10.0.0.3", 1, at(1), at(1), True)}


def test_only_signals_of_hosts_with_all_types_of_a_rule_are_correlated(spark):
    rng = random.Random(8)
    # Made-up hosts: all send the common type, a few send the rare ones too.
    lists = {"R1": ["COMMON", "RARE"], "R2": ["RARE", "ODD", "ODD"], "R3": ["COMMON", "NEVER"]}
    rules = frame(spark, DETECTION_RULES, [{"rule_id": k, "required_signals": v, "time_window_minutes": 30} for k, v in lists.items()])
    types = {h: ["COMMON"] + ["RARE"] * (h % 5 == 0) + ["ODD"] * (h % 3 == 0) for h in range(40)}
    rows = [(f"10.0.0.{h}", None, rng.choice(types[h]), START + dt.timedelta(minutes=rng.randint(0, 400)), "{}") for h in types for _ in range(30)]
    signals = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "signal_id long, src_ip string, dest_ip string, signal_type string, signal_time timestamp, attributes string")
    seen = defaultdict(set)
    for src, _, kind, *_ in rows:
        seen[src].add(kind)
    kept = C.signals_of_complete_hosts(signals, rules)
    assert kept.columns == signals.columns
    assert {r.signal_id for r in kept.collect()} == {
        i for i, (src, _, kind, *_) in enumerate(rows) if any(kind in v and set(v) <= seen[src] for v in lists.values())}
    assert 0 < kept.count() < len(rows) / 3
    found = lambda s: sorted(map(str, C.correlate_rolling(s, rules, extracts=[F.array_sort(F.collect_set("signal_id")).alias("ids")]).collect()))
    assert found(kept) == found(signals) != []


def test_every_indicator_of_a_detection_is_seen_at_its_own_host(spark, data_dir):
    found = cases.indicator_sweep(spark, str(data_dir / "sf0.01"))
    assert found.columns == ["kind", "value", "src_ip", "event_count", "first_seen", "last_seen", "detected"]
    assert {r.kind for r in found.where("detected").select("kind").distinct().collect()} == {"address", "domain", "file"}
    assert found.count() > found.where("detected").count() > 0


def test_unusual_uploads_score_high():
    rng = np.random.default_rng(5)
    for seed in range(20):
        learned = np.column_stack([rng.integers(1, 10**6, 100), rng.choice([1.0, 999.0], 100), rng.integers(1, 9, 100), rng.integers(0, 24, 100)]).astype(float)
        far = learned[seed] * [1, 1, 1, 1]
        far[0], far[2] = 11 * learned[:, 0].max(), 11 * learned[:, 2].max()
        scores = uploads.isolation_scores(learned, np.vstack([learned, far, learned[:1]]), seed)
        assert ((scores > 0) & (scores < 1)).all() and scores[0] == scores[-1]
        assert scores[100] >= np.median(scores[:100])
    assert uploads.isolation_scores(learned[:1], learned[:3], 1).shape == (3,)


def test_uploads_are_scored_by_earlier_days_only(spark):
    rng = random.Random(6)
    event = lambda day, n: {"src_ip": "10.0.0.1", "dest_ip": "9.9.9.9", "dest_port": 443, "is_outbound": True, "bytes_transferred": n,
                            "event_time": START + dt.timedelta(days=day, minutes=rng.randint(10, 1400))}
    rows = [event(d, rng.randint(1, 10**6)) for d in (0, 1, 2, 10) for _ in range(20)]
    score = lambda rows: {r.window_start: r.anomaly_score for r in uploads.upload_anomaly_score(frame(spark, NET_EVENTS, rows)).collect()}
    first, day = score(rows), lambda t: (t - START).days
    assert all((s is None) == (day(t) in (0, 10)) for t, s in first.items())
    changed = score([{**r, "bytes_transferred": 7} if r["event_time"] >= START + dt.timedelta(days=2) else r for r in rows])
    assert {t: s for t, s in changed.items() if day(t) < 2} == {t: s for t, s in first.items() if day(t) < 2}


def test_logins_of_a_busy_account_meet_one_row_for_each_address_and_hour(spark):
    # A made-up account whose address has a signal every minute for two hours.
    signals = spark.createDataFrame([("u", m * 60_000_000, "A") for m in range(120)], "user_id string, at_us long, signal_type string")
    got = {r.hour: len(r.signals) for r in K.hourly_signals(signals, ["user_id"]).collect()}
    assert got == {-1: 60, 0: 120, 1: 60}


def test_few_upload_windows_are_copied_for_the_days_after(spark):
    from nightjar.operators import uploads

    days = spark.range(56).select(F.date_add(F.lit("2026-01-01"), F.col("id").cast("int")).alias("date"))
    copied = uploads.by_blocks(days)
    assert copied.select("day").distinct().count() == 56
    assert copied.count() <= 56 + 3 * uploads.DAYS_BACK
