"""Layer-1 behavioural signals: each is a pure function from network events to signal rows.

Every signal is ``filter -> window -> aggregate -> threshold -> severity``. Filters run
before any window expansion and are pushed to the Parquet scan where possible; windows
are built from slide panes (see ``nightjar.operators.windows``).

Event time is ``event_time``, else ``ts``; rows with neither are dropped. A null fails
every test, repeated rows count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions import dns
from nightjar.functions.network import (
    backup_role,
    event_time,
    is_external,
    is_internal,
    ladder,
    micros,
    peer_name,
    risky_file,
    service_label,
    sorted_join,
    starts_with_any,
)
from nightjar.operators.sequence import attach_previous, sessionize, time_bucket, with_context_copies
from nightjar.operators.windows import US, WS, busy_rows, count_rows, roll_up, sum_of, union_of_sets

# Ports of administrative protocols used for lateral movement.
PRIVILEGED_PORTS = (22, 445, 3389, 5985, 5986)
# Ports that beacons to common services use and persistent-destination ignores.
COMMON_SERVICE_PORTS = (80, 443, 53, 123)
# Ports of internal file-transfer protocols used for staging.
STAGING_PORTS = (445, 22, 21, 2049)
# Ports of uploads counted by the outbound spike.
UPLOAD_PORTS = (80, 443, 22, 21, 53)
# Prefixes of content-delivery and cloud ranges left out of destination diversity.
CDN_PREFIXES = ("13.", "52.", "3.", "40.", "104.", "172.217.", "142.250.")
# Prefix of a content-delivery range left out of beacon detection.
BEACON_EXCLUDED_PREFIX = "151.101."
# DNS query types that can carry encoded payloads.
TUNNEL_QUERY_TYPES = ("A", "TXT", "NULL")
# Backup products by service name, and their console ports.
BACKUP_SERVICES = ("veeam", "commvault", "netbackup", "rubrik")
BACKUP_PORTS = (9392, 10001)
# Ports of administration protocols against backup infrastructure.
ADMIN_PORTS = (22, 135, 445, 3389, 5985, 5986)
# Actions that destroy recovery points.
DESTRUCTIVE_ACTIONS = ("delete_snapshot", "delete_backup", "disable_backup_job", "stop_backup_service",
                       "purge_restore_point")
# Reputation values of rare or new external sources.
RARE_REPUTATIONS = ("unknown", "suspicious")

BEACON_BUCKET_S = 30
CONTACT_BUCKET_S = 3600
SESSION_BUCKET_S = 600
# Command-exchange sessions: per (source, destination, port; null port as -1), a gap of
# more than this many seconds starts a new session.
EXCHANGE_KEYS = ("src_ip", "dest_ip", "_port_key")
EXCHANGE_GAP_S = 120


def timed(events: DataFrame) -> DataFrame:
    """Events with their event time ``t``; rows without any time are dropped. A stream brings
    ``t`` along, as its watermark is set on that column."""
    if events.isStreaming:
        return events.filter(F.col("t").isNotNull())
    return events.withColumn("t", event_time()).filter(F.col("t").isNotNull())


def _nz(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


# ---------------------------------------------------------------- lateral movement

def port_scan(events: DataFrame, approx: bool = False) -> DataFrame:
    """Internal hosts touching more than 20 distinct destination ports in a 60 s window
    sliding by 10 s. ``approx`` uses mergeable HLL sketches per pane instead of exact
    distinct values, for inputs where even per-pane port sets are too many."""
    rows = timed(events).filter(is_internal("src_ip") & F.col("dest_port").isNotNull())
    if approx:
        out = roll_up(rows, ["src_ip"], "t", 60, 10,
                      partials=[F.hll_sketch_agg("dest_port").alias("_sk")],
                      finals=[F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("unique_ports")])
    else:
        out = roll_up(busy_rows(rows, ["src_ip"], "t", 21, 60), ["src_ip"], "t", 60, 10, partials=[], merges=[], dim="dest_port",
                      finals=[F.count("dest_port").alias("unique_ports")])
    out = out.filter(F.col("unique_ports") > 20)
    sev = ladder(F.col("unique_ports"), [(">", 50, "CRITICAL"), (">", 30, "HIGH")], "MEDIUM")
    return out.select("src_ip", "window_start", "window_end", F.col("unique_ports").cast("long"),
                      sev.alias("severity"))


def connection_spike(events: DataFrame) -> DataFrame:
    """Internal hosts whose connections in a 60 s tumbling window exceed the fixed
    baseline (mean 10, standard deviation 3) by more than three deviations."""
    rows = timed(events).filter(is_internal("src_ip"))
    out = roll_up(rows, ["src_ip"], "t", 60, 60, partials=[count_rows()],
                  finals=[F.sum("_n").alias("connection_count")])
    dev = ((F.col("connection_count") - F.lit(10)) / F.lit(3.0)).cast("double")
    out = out.withColumn("deviation_score", dev).filter(F.col("deviation_score") > 3)
    sev = ladder(F.col("deviation_score"), [(">", 5, "CRITICAL"), (">", 4, "HIGH")], "MEDIUM")
    return out.select("src_ip", "window_start", "window_end", "connection_count", "deviation_score",
                      sev.alias("severity"))


def privileged_access(events: DataFrame) -> DataFrame:
    """Internal hosts reaching two or more administrative services, or three or more
    hosts on them, in a 60 s window sliding by 10 s."""
    rows = timed(events).filter(is_internal("src_ip") & F.col("dest_port").isin(*PRIVILEGED_PORTS))
    out = roll_up(
        busy_rows(rows, ["src_ip"], "t", 2, 60), ["src_ip"], "t", 60, 10, dim="dest_ip",
        partials=[F.collect_set("dest_port").alias("_ports")],
        merges=[union_of_sets("_ports")],
        finals=[F.count("dest_ip").alias("unique_targets"),
                F.array_distinct(F.flatten(F.collect_list("_ports"))).alias("_ports")],
    )
    out = out.withColumn("unique_services", F.size("_ports").cast("long"))
    out = out.filter((F.col("unique_services") >= 2) | (F.col("unique_targets") >= 3))
    services = sorted_join(F.array_distinct(F.transform("_ports", service_label)))
    sev = ladder(F.col("unique_services"), [(">=", 3, "CRITICAL"), ("==", 2, "HIGH")], "MEDIUM")
    return out.select("src_ip", "window_start", "window_end", "unique_services", "unique_targets",
                      services.alias("services_list"), sev.alias("severity"))


# ---------------------------------------------------------------- command and control

def _egress(events: DataFrame) -> DataFrame:
    return timed(events).filter(is_internal("src_ip") & is_external("dest_ip"))


def beacon_traffic(events: DataFrame) -> DataFrame:
    """Timed egress rows that periodic-beacon timing is measured on."""
    return _egress(events).filter(~F.col("dest_ip").startswith(BEACON_EXCLUDED_PREFIX))


def exchange_traffic(events: DataFrame) -> DataFrame:
    """Timed egress rows with bytes both ways: the rows command-exchange sessions are made of."""
    return _egress(events).filter((F.col("bytes_sent") > 0) & (F.col("bytes_received") > 0))


def periodic_beacon(events: DataFrame, interval_scope: str = "global") -> DataFrame:
    """Regular connection timing from an internal host to one external destination.

    Gaps: with ``interval_scope='global'`` a row's gap is the time since the previous row
    of the same (src_ip, dest_ip) over the whole input; with ``'window'`` only gaps
    between consecutive rows of the same (src_ip, dest_ip, dest_port) inside the window
    count (the form a stream can keep). Windows are 5 min sliding by 30 s; the gap mean
    and population deviation are computed exactly from integer microsecond sums.
    """
    if interval_scope not in ("global", "window"):
        raise ValueError("interval_scope must be 'global' or 'window'")
    rows = beacon_traffic(events).select("src_ip", "dest_ip", "dest_port", "t").withColumn(
        "_port_key", F.coalesce(F.col("dest_port"), F.lit(-1)))
    lag_keys = ["src_ip", "dest_ip"]
    if interval_scope == "window":
        # Contacts of one window are busy together, so the one before is found among fewer rows.
        rows, lag_keys = repeated_contacts(rows), [*lag_keys, "_port_key"]
    rows = attach_previous(rows, lag_keys, ["t", "_port_key"], ["t"], time_bucket("t", CONTACT_BUCKET_S))
    return regular_contacts(rows, interval_scope)


def repeated_contacts(rows: DataFrame) -> DataFrame:
    """Contacts that may share a window of ``periodic_beacon`` with two others."""
    return busy_rows(rows, ["src_ip", "dest_ip", "dest_port"], "t", 3, 300)


def regular_contacts(rows: DataFrame, interval_scope: str = "global") -> DataFrame:
    """The windows of ``periodic_beacon`` from contacts that carry the time of the one before in ``prev.t``.
    With ``interval_scope='window'`` these are ``repeated_contacts``."""
    pane_us = BEACON_BUCKET_S * US
    if interval_scope == "global":
        rows = repeated_contacts(rows)
    t_us, p_us = micros("t"), micros(F.col("prev")["t"])
    gap = (t_us - p_us).cast("decimal(38,0)")
    internal = F.col("prev").isNotNull() & (F.floor(p_us / pane_us) == F.floor(t_us / pane_us))
    boundary = F.col("prev").isNotNull() & ~internal
    rows = rows.withColumn("_gap", gap).withColumn("_int", internal).withColumn("_bnd", boundary)
    partials = [
        count_rows(),
        F.count(F.when(F.col("_int"), 1)).alias("_gi"),
        F.sum(F.when(F.col("_int"), F.col("_gap"))).alias("_si"),
        F.sum(F.when(F.col("_int"), F.col("_gap") * F.col("_gap"))).alias("_s2i"),
        F.max(F.when(F.col("_bnd"), F.struct(p_us.alias("p"), F.col("_gap").alias("g")))).alias("_b"),
    ]
    take = F.col("_b").isNotNull()
    if interval_scope == "window":
        take = take & (F.col("_b")["p"] >= F.col(WS))
    bg = F.when(take, F.col("_b")["g"])
    finals = [
        F.sum("_n").alias("connection_count"),
        (F.sum("_gi") + F.count(bg)).alias("_g"),
        (F.coalesce(F.sum("_si"), F.lit(0)) + F.coalesce(F.sum(bg), F.lit(0))).alias("_s"),
        (F.coalesce(F.sum("_s2i"), F.lit(0)) + F.coalesce(F.sum(bg * bg), F.lit(0))).alias("_s2"),
    ]
    out = roll_up(rows, ["src_ip", "dest_ip", "dest_port"], "t", 300, 30, partials=partials, finals=finals)
    g = F.col("_g")
    mean = (F.col("_s").cast("double") / g) / US
    var_num = (g.cast("decimal(38,0)") * F.col("_s2") - F.col("_s") * F.col("_s")).cast("double")
    std = F.sqrt(F.greatest(var_num, F.lit(0.0)) / (g.cast("double") * g.cast("double"))) / US
    out = out.filter((F.col("connection_count") >= 3) & (g >= 1))
    out = out.withColumn("avg_interval_seconds", mean).withColumn("interval_stddev", std)
    out = out.filter((F.col("avg_interval_seconds") > 0) &
                     (F.col("interval_stddev") / F.col("avg_interval_seconds") < 0.3))
    sev = ladder(F.col("connection_count"), [(">=", 10, "CRITICAL"), (">=", 5, "HIGH")], "MEDIUM")
    return out.select("src_ip", "window_start", "window_end", "dest_ip", "dest_port", "connection_count",
                      "avg_interval_seconds", "interval_stddev", sev.alias("severity"))


def persistent_destination(events: DataFrame) -> DataFrame:
    """Five or more contacts in a 10 min window (sliding by 1 min) to an external
    destination on an unusual port that fewer than five internal hosts contact."""
    rows = _egress(events).filter(F.col("dest_port").isNotNull() & ~F.col("dest_port").isin(*COMMON_SERVICE_PORTS))
    stats = roll_up(
        busy_rows(rows, ["src_ip", "dest_ip", "dest_port"], "t", 5, 600), ["src_ip", "dest_ip", "dest_port"], "t", 600, 60,
        partials=[count_rows(), F.sum("bytes_sent").alias("_bs"), F.sum("bytes_received").alias("_br")],
        finals=[F.sum("_n").alias("connection_count"), F.sum("_bs").alias("_bs"), F.sum("_br").alias("_br")],
    ).filter(F.col("connection_count") >= 5)
    hosts = roll_up(rows, ["dest_ip"], "t", 600, 60, partials=[], merges=[], dim="src_ip",
                    finals=[F.count("src_ip").alias("internal_hosts_contacting")])
    out = stats.join(hosts.select("dest_ip", "window_start", "internal_hosts_contacting"), ["dest_ip", "window_start"]).filter(
        F.col("internal_hosts_contacting") < 5)
    sev = ladder(F.col("connection_count"), [(">=", 20, "CRITICAL"), (">=", 10, "HIGH")], "MEDIUM")
    return out.select("src_ip", "window_start", "window_end", "dest_ip", "dest_port", "connection_count",
                      "internal_hosts_contacting", _nz("_bs").alias("total_bytes_sent"),
                      _nz("_br").alias("total_bytes_received"), sev.alias("severity"))


def command_exchange(events: DataFrame) -> DataFrame:
    """Sessions (gap over 2 min splits) of small requests and larger replies between an
    internal host and an external peer, per (src_ip, dest_ip, dest_port)."""
    rows = exchange_traffic(events).select("src_ip", "dest_ip", "dest_port", "t", "bytes_sent", "bytes_received")
    if events.isStreaming:
        session = F.session_window("t", f"{EXCHANGE_GAP_S} seconds")
    else:
        # Three exchanges of a session lie within two gaps of each other.
        rows = busy_rows(rows, ["src_ip", "dest_ip", "dest_port"], "t", 3, 2 * EXCHANGE_GAP_S)
        rows = rows.withColumn("_port_key", F.coalesce(F.col("dest_port"), F.lit(-1)))
        rows = sessionize(rows, list(EXCHANGE_KEYS), "t", EXCHANGE_GAP_S, SESSION_BUCKET_S)
        session = F.col("session_start")
    out = rows.groupBy("src_ip", "dest_ip", "dest_port", session).agg(
        F.count(F.lit(1)).alias("exchange_count"),
        F.avg("bytes_sent").alias("avg_request_size"),
        F.avg("bytes_received").alias("avg_response_size"),
        F.sum("bytes_sent").alias("total_sent"),
        F.sum("bytes_received").alias("total_received"),
        F.max("t").alias("_last"),
    )
    if events.isStreaming:
        out = out.withColumn("session_start", F.col("session_window.start"))
    out = out.withColumn("response_ratio", F.col("total_received") / F.col("total_sent"))
    out = out.filter((F.col("exchange_count") >= 3) & (F.col("avg_request_size") < 500) &
                     (F.col("avg_response_size") > 2 * F.col("avg_request_size")) & (F.col("response_ratio") > 3))
    sev = ladder(F.col("exchange_count"), [(">=", 10, "CRITICAL"), (">=", 5, "HIGH")], "MEDIUM")
    return out.select("src_ip", F.col("session_start").alias("window_start"),
                      (F.col("_last") + F.expr("INTERVAL 2 MINUTES")).alias("window_end"),
                      "dest_ip", "dest_port", "exchange_count", "avg_request_size", "avg_response_size",
                      "total_sent", "total_received", "response_ratio", sev.alias("severity"))


# ---------------------------------------------------------------- exfiltration

def data_staging(events: DataFrame) -> DataFrame:
    """More than 500 MB copied between internal hosts over file-transfer ports in a
    5 min tumbling window (transfers over 1 MB only)."""
    rows = timed(events).filter(is_internal("src_ip") & is_internal("dest_ip") &
                                F.col("dest_port").isin(*STAGING_PORTS) & (F.col("bytes_transferred") > 1_000_000))
    out = roll_up(rows, ["src_ip"], "t", 300, 300, dim="dest_ip",
                  partials=[F.sum("bytes_transferred").alias("_b"), count_rows()],
                  finals=[F.sum("_b").alias("total_bytes"), F.count("dest_ip").alias("unique_destinations"),
                          F.sum("_n").alias("transfer_count")])
    out = out.filter(F.col("total_bytes") > 500_000_000)
    score = ((F.col("total_bytes") - F.lit(100_000_000)) / F.lit(50_000_000.0)).cast("double")
    sev = F.when(F.col("total_bytes") > 1_000_000_000, "HIGH").otherwise("MEDIUM")
    return out.select("src_ip", "window_start", "window_end", "total_bytes", "unique_destinations",
                      "transfer_count", score.alias("staging_score"), sev.alias("severity"))


def upload_windows(events: DataFrame) -> DataFrame:
    """Traffic of each internal host with external ones in 5 min sliding by 1 min: bytes both
    ways, their ratio, uploads and destinations."""
    rows = _egress(events).filter(F.col("dest_port").isin(*UPLOAD_PORTS))
    up = F.when(F.col("is_outbound"), F.col("bytes_transferred"))
    down = F.when(F.col("is_outbound") == F.lit(False), F.col("bytes_transferred"))
    out = roll_up(
        rows, ["src_ip"], "t", 300, 60, dim="dest_ip",
        partials=[F.sum(up).alias("_up"), F.sum(down).alias("_down"), F.count(F.when(F.col("is_outbound"), 1)).alias("_u")],
        merges=[sum_of("_up"), sum_of("_down"), sum_of("_u")],
        finals=[F.sum("_up").alias("_up"), F.sum("_down").alias("_down"), F.sum("_u").alias("upload_count"),
                F.count("dest_ip").alias("unique_destinations")],
    )
    out = out.withColumn("bytes_uploaded", _nz("_up")).withColumn("bytes_downloaded", _nz("_down"))
    ratio = F.when(F.col("bytes_downloaded") > 0, F.col("bytes_uploaded") / F.col("bytes_downloaded")).otherwise(999.0)
    return out.withColumn("upload_ratio", ratio.cast("double"))


def outbound_spike(events: DataFrame) -> DataFrame:
    """Internal hosts uploading far more than the fixed baseline (mean 50 MB, deviation
    25 MB) to external hosts in a 5 min window sliding by 1 min."""
    dev = ((F.col("bytes_uploaded") - F.lit(50_000_000)) / F.lit(25_000_000.0)).cast("double")
    out = upload_windows(events).withColumn("deviation_score", dev)
    out = out.filter((F.col("bytes_uploaded") > 1_000_000_000) | (F.col("deviation_score") > 3) |
                     (F.col("upload_ratio") > 10))
    sev = ladder(F.col("bytes_uploaded"), [(">", 2_000_000_000, "CRITICAL"), (">", 1_000_000_000, "HIGH"),
                                           (">", 500_000_000, "MEDIUM")], "LOW")
    return out.select("src_ip", "window_start", "window_end", "bytes_uploaded", "bytes_downloaded",
                      F.coalesce("upload_count", F.lit(0)).cast("long").alias("upload_count"),
                      "unique_destinations", "upload_ratio", "deviation_score", sev.alias("severity"))


def destination_diversity(events: DataFrame) -> DataFrame:
    """Internal hosts sending over 50 MB to five or more distinct external destinations
    (delivery networks excluded, transfers over 100 KB) in 10 min sliding by 2 min."""
    rows = _egress(events).filter(~starts_with_any("dest_ip", CDN_PREFIXES) & (F.col("bytes_transferred") > 100_000))
    out = roll_up(
        busy_rows(rows, ["src_ip"], "t", 5, 600), ["src_ip"], "t", 600, 120, dim="dest_ip",
        partials=[F.max(F.col("dest_port") == 443).alias("_https"), F.max(F.col("dest_port") == 80).alias("_http"),
                  F.sum("bytes_transferred").alias("_b"), count_rows()],
        merges=[F.max("_https").alias("_https"), F.max("_http").alias("_http"), sum_of("_b"), sum_of("_n")],
        finals=[F.count("dest_ip").alias("unique_destinations"),
                F.count(F.when(F.col("_https"), 1)).alias("https_destinations"),
                F.count(F.when(F.col("_http"), 1)).alias("http_destinations"),
                F.sum("_b").alias("total_bytes_sent"), F.sum("_n").alias("connection_count")],
    )
    out = out.filter((F.col("unique_destinations") >= 5) & (F.col("total_bytes_sent") > 50_000_000))
    u = F.col("unique_destinations")
    level = ladder(u, [(">", 20, "VERY_HIGH"), (">", 10, "HIGH"), (">", 5, "MEDIUM")], "LOW")
    sev = ladder(u, [(">", 15, "HIGH"), (">", 10, "MEDIUM")], "LOW")
    return out.select("src_ip", "window_start", "window_end", "unique_destinations", "https_destinations",
                      "http_destinations", "total_bytes_sent", "connection_count",
                      level.alias("diversity_level"), sev.alias("severity"))


# ---------------------------------------------------------------- DNS exfiltration

def _dns_rows(events: DataFrame) -> DataFrame:
    return timed(events).filter((F.col("protocol") == "DNS") & is_internal("src_ip") & F.col("query").isNotNull())


def dns_query_burst(events: DataFrame, approx: bool = False) -> DataFrame:
    """Internal hosts sending 25 or more DNS queries, 20 or more of them distinct (text as
    stored), in a 5 min tumbling window. ``approx`` estimates the distinct count with an
    HLL sketch, for unbounded name sets."""
    rows = _dns_rows(events).filter(F.col("dest_port") == 53)
    if approx:
        out = roll_up(rows, ["src_ip"], "t", 300, 300,
                      partials=[count_rows(), F.hll_sketch_agg("query").alias("_sk")],
                      finals=[F.sum("_n").alias("query_count"),
                              F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("unique_queries")])
    else:
        out = roll_up(rows, ["src_ip"], "t", 300, 300, dim="query", partials=[count_rows()],
                      finals=[F.sum("_n").alias("query_count"), F.count("query").alias("unique_queries")])
    out = out.filter((F.col("query_count") >= 25) & (F.col("unique_queries") >= 20))
    sev = F.when(F.col("query_count") >= 40, "HIGH").otherwise("MEDIUM")
    return out.select("src_ip", "window_start", "window_end", "query_count",
                      F.col("unique_queries").cast("long"), sev.alias("severity"))


def high_entropy_dns(events: DataFrame) -> DataFrame:
    """Internal hosts sending ten or more DNS queries whose first label has 24 or more
    characters and entropy of at least 3.5 bits, in 5 min sliding by 1 min. Entropies are
    added as decimals, so that the mean is the same in any order of rows."""
    rows = _dns_rows(events).withColumn("_ll", dns.left_label(F.lower("query")))
    rows = rows.filter(F.length("_ll") >= 24).withColumn("_e", dns.shannon_entropy("_ll")).filter(F.col("_e") >= 3.5)
    out = roll_up(rows, ["src_ip"], "t", 300, 60, partials=[count_rows(), F.sum(F.col("_e").cast("decimal(18,14)")).alias("_se")],
                  finals=[F.sum("_n").alias("suspicious_query_count"), F.sum("_se").alias("_se")])
    out = out.filter(F.col("suspicious_query_count") >= 10)
    sev = F.when(F.col("suspicious_query_count") >= 20, "CRITICAL").otherwise("HIGH")
    return out.select("src_ip", "window_start", "window_end", "suspicious_query_count",
                      (F.col("_se").cast("double") / F.col("suspicious_query_count")).alias("avg_entropy"), sev.alias("severity"))


def encoded_tunneling(events: DataFrame) -> DataFrame:
    """Twelve or more distinct encoded first labels under one registered domain from one
    internal host in 10 min sliding by 2 min (query types A, TXT, NULL)."""
    rows = _dns_rows(events).filter(F.col("query_type").isin(*TUNNEL_QUERY_TYPES))
    ql = F.lower("query")
    rows = rows.withColumn("_ll", dns.left_label(ql)).withColumn("tunnel_domain", dns.registered_domain(ql))
    rows = rows.filter(F.col("tunnel_domain").isNotNull() & dns.is_encoded_label("_ll"))
    out = roll_up(rows, ["src_ip", "tunnel_domain"], "t", 600, 120, dim="_ll",
                  partials=[F.collect_set("query_type").alias("_qt")], merges=[union_of_sets("_qt")],
                  finals=[F.count("_ll").alias("encoded_chunk_count"),
                          F.array_distinct(F.flatten(F.collect_list("_qt"))).alias("_qt")])
    out = out.filter(F.col("encoded_chunk_count") >= 12)
    sev = F.when(F.col("encoded_chunk_count") >= 20, "CRITICAL").otherwise("HIGH")
    return out.select("src_ip", "window_start", "window_end", "tunnel_domain", "encoded_chunk_count",
                      sorted_join(F.col("_qt")).alias("query_types"), sev.alias("severity"))


# ---------------------------------------------------------------- backup targeting

def backup_server_contact(events: DataFrame) -> DataFrame:
    """A host contacting two or more backup or snapshot servers in a 5 min tumbling window."""
    rows = timed(events).filter(backup_role() | F.col("service").isin(*BACKUP_SERVICES) |
                                F.col("dest_port").isin(*BACKUP_PORTS))
    out = roll_up(rows, ["src_ip"], "t", 300, 300, dim="dest_ip", partials=[],
                  finals=[F.count("dest_ip").alias("backup_target_count"),
                          sorted_join(F.collect_list("dest_ip")).alias("targets_list")])
    out = out.filter(F.col("backup_target_count") >= 2)
    return out.select("src_ip", "window_start", "window_end", "backup_target_count", "targets_list",
                      F.lit("HIGH").alias("severity"))


def admin_management_protocol(events: DataFrame) -> DataFrame:
    """A host using two or more administration ports against backup infrastructure in
    5 min sliding by 1 min."""
    rows = timed(events).filter(backup_role() & F.col("dest_port").isin(*ADMIN_PORTS))
    out = roll_up(rows, ["src_ip"], "t", 300, 60, dim="dest_port",
                  partials=[F.collect_set("service").alias("_svc")], merges=[union_of_sets("_svc")],
                  finals=[F.count("dest_port").alias("admin_service_count"),
                          F.array_distinct(F.flatten(F.collect_list("_svc"))).alias("_svc")])
    out = out.filter(F.col("admin_service_count") >= 2)
    return out.select("src_ip", "window_start", "window_end", "admin_service_count",
                      sorted_join(F.col("_svc")).alias("services_list"), F.lit("HIGH").alias("severity"))


def destructive_recovery_action(events: DataFrame) -> DataFrame:
    """Two or more destructive actions on backup infrastructure by one host in a 5 min
    tumbling window."""
    rows = timed(events).filter(backup_role() & F.col("action").isin(*DESTRUCTIVE_ACTIONS))
    out = roll_up(rows, ["src_ip"], "t", 300, 300, dim="action", partials=[count_rows()],
                  finals=[F.sum("_n").alias("destructive_action_count"),
                          sorted_join(F.collect_list("action")).alias("actions_list")])
    out = out.filter(F.col("destructive_action_count") >= 2)
    return out.select("src_ip", "window_start", "window_end", "destructive_action_count", "actions_list",
                      F.lit("CRITICAL").alias("severity"))


# ---------------------------------------------------------------- malware delivery

def downloads(events: DataFrame) -> DataFrame:
    """Inbound downloads of executable or script files from file and web logs."""
    return timed(events).filter(F.col("log_type").isin("files", "http") & (F.col("direction") == "inbound") &
                                risky_file())


def executable_file_download(events: DataFrame) -> DataFrame:
    """Inbound executable or script downloads per host in a 5 min tumbling window."""
    out = roll_up(downloads(events), ["src_ip"], "t", 300, 300,
                  partials=[count_rows(), F.collect_set("filename").alias("_f"), F.collect_set("mime_type").alias("_m")],
                  finals=[F.sum("_n").alias("download_count"),
                          F.array_distinct(F.flatten(F.collect_list("_f"))).alias("_f"),
                          F.array_distinct(F.flatten(F.collect_list("_m"))).alias("_m")])
    out = out.filter(F.col("download_count") >= 1)
    return out.select("src_ip", "window_start", "window_end", "download_count",
                      sorted_join(F.col("_f")).alias("filenames"), sorted_join(F.col("_m")).alias("mime_types"),
                      F.lit("HIGH").alias("severity"))


def rare_external_source(events: DataFrame) -> DataFrame:
    """Inbound traffic from sources with unknown or suspicious reputation, first seen
    within 7 days, or contacted by at most two internal hosts; per host in 10 min
    sliding by 2 min."""
    rare = (F.col("reputation").isin(*RARE_REPUTATIONS) | (F.col("first_seen_days") <= 7) |
            (F.col("internal_hosts_contacting") <= 2))
    rows = timed(events).filter((F.col("direction") == "inbound") & rare).withColumn("_name", peer_name())
    out = roll_up(rows, ["src_ip"], "t", 600, 120, dim="_name", partials=[], merges=[],
                  finals=[F.count("_name").alias("rare_source_count"), sorted_join(F.collect_list("_name")).alias("sources")])
    out = out.filter(F.col("rare_source_count") >= 1)
    return out.select("src_ip", "window_start", "window_end", "rare_source_count", "sources",
                      F.lit("HIGH").alias("severity"))


def beacon_candidates(events: DataFrame) -> DataFrame:
    """Repeated small outbound connections to destinations first seen within 7 days."""
    return timed(events).filter((F.col("direction") == "outbound") & (F.col("first_seen_days") <= 7) &
                                (F.col("connection_count") >= 3) & (F.col("bytes_transferred") <= 1_000_000))


def _post_download_windows(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("_name", peer_name())
    out = roll_up(rows, ["src_ip"], "t", 600, 60, dim="_name",
                  partials=[F.sum("connection_count").alias("_c")], merges=[sum_of("_c")],
                  finals=[F.count("_name").alias("new_destination_count"), F.sum("_c").alias("connection_count"),
                          sorted_join(F.collect_list("_name")).alias("destinations")])
    out = out.filter(F.col("connection_count") >= 3)
    return out.select("src_ip", "window_start", "window_end", "new_destination_count", "connection_count",
                      "destinations", F.lit("CRITICAL").alias("severity"))


def post_download_beacon(events: DataFrame) -> DataFrame:
    """Beacon candidates per host in 10 min sliding by 1 min, with no download condition."""
    return _post_download_windows(beacon_candidates(events))


def post_download_beacon_after(events: DataFrame, within_s: int = 600) -> DataFrame:
    """As ``post_download_beacon``, counting only connections made within ``within_s``
    seconds after a risky download by the same host.

    A bucketed interval semi-join: downloads are copied into their own and the next
    bucket of ``within_s`` seconds, so the join key (src_ip, bucket) bounds the work of
    one hot host to one bucket.
    """
    dl = downloads(events).select("src_ip", F.col("t").alias("_d")).distinct()
    dl = with_context_copies(dl, "_d", within_s).drop("_home")
    beacons = beacon_candidates(events).withColumn("_bucket", time_bucket("t", within_s))
    cond = ((beacons["src_ip"] == dl["src_ip"]) & (beacons["_bucket"] == dl["_bucket"]) &
            (dl["_d"] <= beacons["t"]) & (beacons["t"] <= dl["_d"] + F.expr(f"INTERVAL {within_s} SECONDS")))
    kept = beacons.join(dl, cond, "left_semi").drop("_bucket")
    return _post_download_windows(kept)


SIGNALS = {
    "PORT_SCAN": port_scan,
    "CONNECTION_SPIKE": connection_spike,
    "PRIVILEGED_ACCESS": privileged_access,
    "PERIODIC_BEACON": periodic_beacon,
    "PERSISTENT_DESTINATION": persistent_destination,
    "COMMAND_EXCHANGE": command_exchange,
    "DATA_STAGING": data_staging,
    "OUTBOUND_SPIKE": outbound_spike,
    "DESTINATION_DIVERSITY": destination_diversity,
    "DNS_QUERY_BURST": dns_query_burst,
    "HIGH_ENTROPY_DNS": high_entropy_dns,
    "ENCODED_TUNNELING_PATTERN": encoded_tunneling,
    "BACKUP_SERVER_CONTACT": backup_server_contact,
    "ADMIN_MANAGEMENT_PROTOCOL": admin_management_protocol,
    "DESTRUCTIVE_RECOVERY_ACTION": destructive_recovery_action,
    "EXECUTABLE_FILE_DOWNLOAD": executable_file_download,
    "RARE_EXTERNAL_SOURCE": rare_external_source,
    "POST_DOWNLOAD_BEACON": post_download_beacon,
}
"""The eighteen signal types, in rule-catalogue spelling, and the function computing each."""
