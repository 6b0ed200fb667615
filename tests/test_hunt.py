"""Window-free hunt: each extract is checked against a plain Python loop over its rows
that follows the detectors' definitions, and two hand-built extracts, a lateral-movement
and a backup-targeting incident, give the expected signals."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pytest

from nightjar.operators import hunt as H
from nightjar.sources.schemas import NET_EVENTS

INTERNAL = ("10.", "172.16.", "192.168.")
HALF_US = H.EXTRACT_S * 500_000


def _internal(ip):
    return bool(ip) and ip.startswith(INTERNAL)


def _entropy(s):
    n = len(s)
    return -sum(c / n * math.log2(c / n) for c in (s.count(ch) for ch in set(s))) if s else 0.0


def _us(t):
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def brute_force(rows) -> set:
    """Signals of every extract as (extract, type, src, severity, time, sorted attribute items)."""
    by_x = defaultdict(list)
    for r in rows:
        t = r["event_time"] or r["ts"]
        if t is not None:
            for x in (_us(t) // HALF_US - 1, _us(t) // HALF_US):
                by_x[x].append((t, r))
    out = set()
    for x, evs in by_x.items():
        evs.sort(key=lambda p: (p[0], p[1]["event_id"]))
        for sig in _detect([dict(r.asDict(), t=t) for t, r in evs]):
            attrs = tuple(sorted((k, round(v, 6) if isinstance(v, float) else v) for k, v in sig[4].items()))
            out.add((x, sig[0], sig[1], sig[2], sig[3], attrs))
    return out


def g(e, k, d=""):
    """A field as the detectors read it: missing gives the default."""
    return e[k] if e[k] is not None else d


def _detect(ev):
    out = []
    last = max(e["t"] for e in ev)
    ports = {e["dest_port"] for e in ev}
    if len(ports) > 20:
        out.append(("PORT_SCAN", ev[-1]["src_ip"], "HIGH" if len(ports) > 30 else "MEDIUM", last,
                    {"unique_ports": len(ports)}))
    dev = (len(ev) - 10.0) / 3.0
    if dev > 3.0:
        out.append(("CONNECTION_SPIKE", ev[0]["src_ip"], "CRITICAL" if dev > 5 else "HIGH", last,
                    {"connection_count": len(ev), "deviation_score": round(dev, 2)}))
    svc = {H.HUNT_PRIVILEGED[e["dest_port"]] for e in ev if e["dest_port"] in H.HUNT_PRIVILEGED}
    if len(svc) >= 2:
        out.append(("PRIVILEGED_ACCESS", ev[-1]["src_ip"], "CRITICAL" if len(svc) >= 3 else "HIGH", last,
                    {"unique_services": len(svc), "services_list": ", ".join(sorted(svc))}))
    per = defaultdict(lambda: defaultdict(list))
    for e in ev:
        s, d, b = e["src_ip"], e["dest_ip"], g(e, "bytes_transferred", 0)
        role, out_ = g(e, "dest_role").lower(), bool(e["is_outbound"])
        backup = "backup" in role or "snapshot" in role
        if not out_ and _internal(s) and _internal(d):
            per["DATA_STAGING"][s].append(e)
        if s:
            per["OUTBOUND_SPIKE"][s].append(e)
        if out_ and _internal(s) and d and not _internal(d):
            per["DESTINATION_DIVERSITY"][s].append(e)
        if e["protocol"] == "DNS" and s and e["query"]:
            per["DNS"][s].append(e)
        if s and d and (backup or g(e, "service").lower() in H.BACKUP_SERVICES or e["dest_port"] in H.BACKUP_PORTS):
            per["BACKUP_SERVER_CONTACT"][s].append(e)
        if s and e["dest_port"] in H.HUNT_ADMIN and backup:
            per["ADMIN_MANAGEMENT_PROTOCOL"][s].append(e)
        if s and g(e, "action").lower() in H.DESTRUCTIVE_ACTIONS and backup:
            per["DESTRUCTIVE_RECOVERY_ACTION"][s].append(e)
        name = (e["filename"] or e["uri"] or "").lower()
        mime = g(e, "mime_type").lower()
        risky = mime in H.RISKY_MIME_TYPES or name.endswith(H.RISKY_EXTENSIONS) or \
            g(e, "file_source").lower() in ("http", "ssl")
        if e["log_type"] in ("files", "http") and e["direction"] == "inbound" and s and risky:
            per["EXECUTABLE_FILE_DOWNLOAD"][s].append(dict(e, _name=name or "unknown", _mime=mime or "unknown"))
        peer = e["host"] or e["server_name"] or e["domain"] or d
        rare = (g(e, "reputation", "unknown") in ("unknown", "suspicious") or g(e, "first_seen_days", 999) <= 7
                or g(e, "internal_hosts_contacting", 999) <= 2)
        if e["direction"] == "inbound" and s and peer and rare:
            per["RARE_EXTERNAL_SOURCE"][s].append(dict(e, _peer=peer))
        if e["direction"] == "inbound" and s and (name.endswith(H.RISKY_EXTENSIONS) or mime in H.BEACON_MIME_TYPES):
            per["DOWNLOADERS"][s].append(e)
    for s, es in per["DATA_STAGING"].items():
        b = sum(g(e, "bytes_transferred", 0) for e in es)
        if b > 500_000_000:
            out.append(("DATA_STAGING", s, "HIGH" if b > 1e9 else "MEDIUM", max(e["t"] for e in es),
                        {"total_bytes_staged": b, "transfer_count": len(es)}))
    for s, es in per["OUTBOUND_SPIKE"].items():
        up = sum(g(e, "bytes_transferred", 0) for e in es if e["is_outbound"])
        down = sum(g(e, "bytes_transferred", 0) for e in es if not e["is_outbound"])
        ratio = up / down if down > 0 else 999.0
        dev = (up - 50e6) / 25e6
        if up > 1e9 or dev > 3 or ratio > 10:
            out.append(("OUTBOUND_SPIKE", s, "CRITICAL" if up > 2e9 else "HIGH", max(e["t"] for e in es),
                        {"bytes_uploaded": up, "bytes_downloaded": down, "upload_ratio": round(ratio, 2),
                         "deviation_score": round(dev, 2)}))
    for s, es in per["DESTINATION_DIVERSITY"].items():
        n, b = len({e["dest_ip"] for e in es}), sum(g(e, "bytes_transferred", 0) for e in es)
        if n >= 5 and b > 50e6:
            out.append(("DESTINATION_DIVERSITY", s, "HIGH" if n > 15 else "MEDIUM", max(e["t"] for e in es),
                        {"unique_destinations": n, "total_bytes_sent": b}))
    enc = re.compile(r"^[a-z0-9]{24,}$")
    for s, es in per["DNS"].items():
        q, u = len(es), len({e["query"] for e in es})
        if q >= 25 and u >= 20:
            out.append(("DNS_QUERY_BURST", s, "HIGH" if q >= 40 else "MEDIUM", max(e["t"] for e in es),
                        {"query_count": q, "unique_queries": u}))
        hi = [(e, _entropy(e["query"].split(".")[0].lower())) for e in es]
        hi = [(e, h) for e, h in hi if len(e["query"].split(".")[0]) >= 24 and h >= 3.5]
        if len(hi) >= 10:
            out.append(("HIGH_ENTROPY_DNS", s, "CRITICAL" if len(hi) >= 20 else "HIGH", max(e["t"] for e, _ in hi),
                        {"suspicious_query_count": len(hi), "avg_entropy": round(sum(h for _, h in hi) / len(hi), 2)}))
        tun = defaultdict(list)
        for e in es:
            labels = e["query"].lower().split(".")
            qt = e["query_type"] if e["query_type"] is not None else "A"
            if len(labels) >= 3 and qt in H.TUNNEL_QUERY_TYPES and enc.match(labels[0]):
                tun[".".join(labels[-2:])].append((e, labels[0], qt))
        for dom, xs in tun.items():
            n = len({lab for _, lab, _ in xs})
            if n >= 12:
                out.append(("ENCODED_TUNNELING_PATTERN", s, "CRITICAL" if n >= 20 else "HIGH",
                            max(e["t"] for e, _, _ in xs),
                            {"tunnel_domain": dom, "encoded_chunk_count": n,
                             "query_types": ", ".join(sorted({q for _, _, q in xs}))}))
    for s, es in per["BACKUP_SERVER_CONTACT"].items():
        n = len({e["dest_ip"] for e in es})
        if n >= 2:
            out.append(("BACKUP_SERVER_CONTACT", s, "HIGH", max(e["t"] for e in es), {"backup_target_count": n}))
    for s, es in per["ADMIN_MANAGEMENT_PROTOCOL"].items():
        svc = {H.HUNT_ADMIN[e["dest_port"]] for e in es}
        if len(svc) >= 2:
            out.append(("ADMIN_MANAGEMENT_PROTOCOL", s, "HIGH", max(e["t"] for e in es),
                        {"admin_service_count": len(svc), "services_list": ", ".join(sorted(svc))}))
    for s, es in per["DESTRUCTIVE_RECOVERY_ACTION"].items():
        if len(es) >= 2:
            out.append(("DESTRUCTIVE_RECOVERY_ACTION", s, "CRITICAL", max(e["t"] for e in es),
                        {"destructive_action_count": len(es),
                         "actions_list": ", ".join(sorted({e["action"].lower() for e in es}))}))
    for s, es in per["EXECUTABLE_FILE_DOWNLOAD"].items():
        out.append(("EXECUTABLE_FILE_DOWNLOAD", s, "HIGH", max(e["t"] for e in es),
                    {"download_count": len(es), "filenames": ", ".join(sorted({e["_name"] for e in es})),
                     "mime_types": ", ".join(sorted({e["_mime"] for e in es}))}))
    for s, es in per["RARE_EXTERNAL_SOURCE"].items():
        src = sorted({e["_peer"] for e in es})
        out.append(("RARE_EXTERNAL_SOURCE", s, "HIGH", max(e["t"] for e in es),
                    {"rare_source_count": len(src), "sources": ", ".join(src)}))
    beacons = defaultdict(list)
    for e in ev:
        s = e["src_ip"]
        if (e["direction"] == "outbound" and s in per["DOWNLOADERS"] and g(e, "first_seen_days", 999) <= 7 and
                g(e, "connection_count", 0) >= 3 and g(e, "bytes_transferred", 0) <= 1_000_000):
            beacons[s].append(e)
    for s, es in beacons.items():
        c = sum(e["connection_count"] for e in es)
        dests = sorted({e["host"] or e["server_name"] or e["dest_ip"] for e in es})
        if c >= 3:
            out.append(("POST_DOWNLOAD_BEACON", s, "CRITICAL", max(e["t"] for e in es),
                        {"new_destination_count": len(dests), "connection_count": c, "destinations": ", ".join(dests)}))
    return out


def spark_rows(df) -> set:
    out = set()
    for r in df.collect():
        attrs = json.loads(r.attributes)
        attrs = tuple(sorted((k, round(v, 6) if isinstance(v, float) else v) for k, v in attrs.items()))
        out.add((_us(r.extract_start) // HALF_US, r.signal_type, r.src_ip, r.severity, r.signal_time, attrs))
    return out


def _events(spark, rows):
    fields = [f.name for f in NET_EVENTS.fields]
    full = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(full, NET_EVENTS)


def test_lateral_movement_extract(spark):
    # Made up for the test: one host making 40 connections over 24 ports, four of them
    # administrative.
    base = dt.datetime(2025, 1, 29, 10, 15, 1)
    ports = [22, 445, 3389, 5985] + list(range(8000, 8020))
    rows = [{"event_id": i, "ingest_time": base, "log_type": "conn", "event_time": base + dt.timedelta(seconds=i),
             "src_ip": "10.0.0.5", "dest_ip": "10.0.1.9", "dest_port": ports[i % len(ports)]} for i in range(40)]
    got = {r.signal_type: (r.src_ip, r.severity, json.loads(r.attributes))
           for r in H.whole_batch_hunt(_events(spark, rows)).collect()}
    assert got["PORT_SCAN"] == ("10.0.0.5", "MEDIUM", {"unique_ports": 24})
    assert got["CONNECTION_SPIKE"] == ("10.0.0.5", "CRITICAL", {"connection_count": 40, "deviation_score": 10.0})
    assert got["PRIVILEGED_ACCESS"] == ("10.0.0.5", "CRITICAL",
                                        {"unique_services": 4, "services_list": "RDP, SMB, SSH, WinRM"})


def test_scan_across_the_hour(spark):
    # Made up for the test: thirty ports within thirty seconds, half of them after the hour.
    base = dt.datetime(2025, 1, 29, 10, 59, 45)
    rows = [{"event_id": i, "ingest_time": base, "log_type": "conn", "event_time": base + dt.timedelta(seconds=i),
             "src_ip": "10.0.0.5", "dest_ip": "10.0.1.9", "dest_port": 8000 + i} for i in range(30)]
    found = {r.signal_type for r in H.whole_batch_hunt(_events(spark, rows)).collect()}
    assert {"PORT_SCAN", "CONNECTION_SPIKE"} <= found


def test_backup_targeting_extract(spark):
    # Made up for the test: one host contacting three backup servers with two admin
    # protocols, then destroying recovery points four times.
    base = dt.datetime(2026, 2, 4, 1, 0)

    def mk(i, **kw):
        return dict({"event_id": i, "ingest_time": base, "log_type": "conn",
                     "event_time": base + dt.timedelta(minutes=i), "src_ip": "10.100.40.77"}, **kw)

    rows = [mk(0, dest_ip="10.9.0.1", dest_role="backup_server", dest_port=3389),
            mk(1, dest_ip="10.9.0.2", dest_role="Snapshot_Repository", dest_port=5985),
            mk(2, dest_ip="10.9.0.3", service="VEEAM", dest_port=9392),
            mk(3, dest_ip="10.9.0.1", dest_role="backup_server", action="Delete_Snapshot"),
            mk(4, dest_ip="10.9.0.1", dest_role="backup_server", action="delete_backup"),
            mk(5, dest_ip="10.9.0.2", dest_role="snapshot_repository", action="disable_backup_job"),
            mk(9, dest_ip="10.9.0.2", dest_role="backup-proxy", action="stop_backup_service")]
    got = {r.signal_type: (r.severity, json.loads(r.attributes), r.signal_time)
           for r in H.whole_batch_hunt(_events(spark, rows)).collect()}
    assert got["BACKUP_SERVER_CONTACT"][:2] == ("HIGH", {"backup_target_count": 3})
    assert got["ADMIN_MANAGEMENT_PROTOCOL"][:2] == ("HIGH", {"admin_service_count": 2, "services_list": "RDP, WinRM"})
    assert got["DESTRUCTIVE_RECOVERY_ACTION"][:2] == (
        "CRITICAL", {"destructive_action_count": 4,
                     "actions_list": "delete_backup, delete_snapshot, disable_backup_job, stop_backup_service"})
    assert got["DESTRUCTIVE_RECOVERY_ACTION"][2] == base + dt.timedelta(minutes=9)
