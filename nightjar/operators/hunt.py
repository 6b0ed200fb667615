"""Window-free hunting over bounded extracts of the events.

The windowed signals (``nightjar.operators.signals``) are the production profile. The
hunt is the simpler, window-free profile an analyst runs over an extract of events (a
capture file, an hour of traffic): every detector looks at all events of the extract at
once. Here the event table is cut into extracts of ``extract_s`` seconds of event time
(one hour by default) that overlap by half, so that an incident of up to half an extract
lies in one as a whole. Each extract is hunted independently, so the work grows with the
table and no extract is held by one task; most incidents show in two extracts.

Differences from the windowed signals:

- port scan, connection spike and privileged access count every event of the extract
  together (a missing port counts as one more port) and name the last (first, for the
  spike) event's source host; their severities differ (no CRITICAL scan, HIGH or
  CRITICAL spike) and privileged access knows only SSH, SMB, RDP and WinRM;
- the other detectors group by source host (and tunnel domain) with looser filters:
  missing text is empty, a missing reputation is 'unknown', missing counts are 999 or
  0, roles, services and actions are lower-cased, a missing DNS type is 'A';
- post-download beaconing needs a risky download by the same host in the extract, at
  any time in it;
- ``signal_time`` is the latest event time of the events that matched.

Three detectors of the windowed set (periodic beacon, persistent destination and command
exchange) have no window-free form and produce nothing here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions import dns
from nightjar.functions.network import INTERNAL_PREFIXES, event_time, micros, sorted_join, starts_with_any

US = 1_000_000
EXTRACT_S = 3600

# Privileged ports the window-free detector knows, with their service names.
HUNT_PRIVILEGED = {22: "SSH", 445: "SMB", 3389: "RDP", 5985: "WinRM"}
# Administration ports toward backup infrastructure, with their service names.
HUNT_ADMIN = {22: "SSH", 135: "RPC", 445: "SMB", 3389: "RDP", 5985: "WinRM", 5986: "WinRM-HTTPS"}
BACKUP_SERVICES = ("veeam", "commvault", "netbackup", "rubrik")
BACKUP_PORTS = (10001, 9392)
DESTRUCTIVE_ACTIONS = ("delete_snapshot", "delete_backup", "disable_backup_job", "stop_backup_service",
                       "purge_restore_point")
RISKY_MIME_TYPES = ("application/x-dosexec", "application/x-msdownload", "application/x-executable",
                    "application/x-sh", "application/javascript", "text/x-powershell")
# The post-download check knows fewer MIME types than the download detector.
BEACON_MIME_TYPES = ("application/x-dosexec", "application/x-msdownload", "text/x-powershell")
RISKY_EXTENSIONS = (".exe", ".dll", ".scr", ".ps1", ".bat", ".cmd", ".vbs", ".js")
TUNNEL_QUERY_TYPES = ("TXT", "NULL", "A")

OUTPUT = ["extract_start", "extract_end", "signal_type", "src_ip", "severity", "signal_time", "attributes"]
HUNT_COLUMNS = ["event_id", "event_time", "ts", "log_type", "src_ip", "dest_ip", "dest_port", "protocol",
                "service", "dest_role", "action", "direction", "is_outbound", "bytes_transferred",
                "connection_count", "query", "query_type", "host", "server_name", "domain", "uri", "filename",
                "mime_type", "file_source", "reputation", "first_seen_days", "internal_hosts_contacting"]


def _text(c: str) -> Column:
    """Text as the window-free detectors read it: missing is the empty string."""
    return F.coalesce(F.col(c), F.lit(""))


def _given(c: str) -> Column:
    """Present and not empty."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def _first_given(*cols: str) -> Column:
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in cols])


def _internal(c: str) -> Column:
    return F.coalesce(starts_with_any(c, INTERNAL_PREFIXES), F.lit(False))


def _role_is_backup() -> Column:
    role = F.lower(_text("dest_role"))
    return role.contains("backup") | role.contains("snapshot")


def _ends_with_any(c: Column, endings) -> Column:
    return reduce(lambda a, b: a | b, [c.endswith(e) for e in endings])


def _name_of(port: Column, names: dict) -> Column:
    return F.element_at(F.create_map(*[x for p, n in names.items() for x in (F.lit(p), F.lit(n))]), port)


def extracts(events: DataFrame, extract_s: int = EXTRACT_S) -> DataFrame:
    """Events with their time ``t``, once for each of the two extracts ``_x`` that hold them;
    extract x begins x half extracts after the epoch. Rows without a time are dropped."""
    rows = events.select(*HUNT_COLUMNS).withColumn("t", event_time()).filter(F.col("t").isNotNull())
    half = F.floor(micros("t") / F.lit(extract_s * US // 2))
    return rows.withColumn("_x", F.explode(F.array(half - 1, half)))


def _signal(df: DataFrame, signal_type: str, severity: Column, attrs: list[Column], src: Column = None) -> DataFrame:
    src = F.col("src_ip") if src is None else src
    return df.select("_x", F.lit(signal_type).alias("signal_type"), src.alias("src_ip"), severity.alias("severity"),
                     F.col("_last").alias("signal_time"), F.to_json(F.struct(*attrs)).alias("attributes"))


def _distinct_count(rows: DataFrame, keys: list[str], value: Column, extra=()) -> DataFrame:
    """Per keys: number of distinct ``value`` (nulls excluded), latest time and ``extra``
    sums, pre-grouped on the value so that a hot key is spread over its values."""
    per = rows.groupBy(*keys, value.alias("_v")).agg(F.max("t").alias("_last"), *[F.sum(e).alias(n) for n, e in extra])
    return per.groupBy(*keys).agg(F.count("_v").alias("_n"), F.max("_last").alias("_last"),
                                  *[F.sum(n).alias(n) for n, _ in extra])


# ---------------------------------------------------------------- whole-extract detectors

def extract_wide(rows: DataFrame) -> DataFrame:
    """Port scan, connection spike and privileged access over all events of each extract."""
    order = F.struct("t", "event_id")
    port = F.coalesce(F.col("dest_port").cast("string"), F.lit("none"))
    ports = rows.groupBy("_x", port.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    per_port = ports.groupBy("_x").agg(F.count("_p").alias("unique_ports"), F.sum("_c").alias("connection_count"))
    known = F.col("dest_port").isin(*HUNT_PRIVILEGED)
    ends = rows.groupBy("_x").agg(
        F.max_by("src_ip", order).alias("_last_src"), F.min_by("src_ip", order).alias("_first_src"),
        F.max("t").alias("_last"),
        F.collect_set(F.when(known, _name_of(F.col("dest_port"), HUNT_PRIVILEGED))).alias("_svc"))
    wide = per_port.join(ends, "_x")
    scan = wide.filter(F.col("unique_ports") > 20)
    scan = _signal(scan, "PORT_SCAN", F.when(F.col("unique_ports") > 30, "HIGH").otherwise("MEDIUM"),
                   [F.col("unique_ports").cast("long").alias("unique_ports")], F.col("_last_src"))
    dev = (F.col("connection_count") - F.lit(10.0)) / F.lit(3.0)
    spike = wide.withColumn("_dev", dev).filter(F.col("_dev") > 3.0)
    spike = _signal(spike, "CONNECTION_SPIKE", F.when(F.col("_dev") > 5.0, "CRITICAL").otherwise("HIGH"),
                    [F.col("connection_count"), F.round("_dev", 2).alias("deviation_score")], F.col("_first_src"))
    n = F.size("_svc")
    priv = wide.filter(n >= 2)
    priv = _signal(priv, "PRIVILEGED_ACCESS", F.when(n >= 3, "CRITICAL").otherwise("HIGH"),
                   [n.cast("long").alias("unique_services"), sorted_join(F.col("_svc")).alias("services_list")],
                   F.col("_last_src"))
    return scan.unionByName(spike).unionByName(priv)


# ---------------------------------------------------------------- per-host detectors

def data_staging(rows: DataFrame) -> DataFrame:
    r = rows.filter(~F.coalesce(F.col("is_outbound"), F.lit(False)) & _internal("src_ip") & _internal("dest_ip"))
    g = r.groupBy("_x", "src_ip").agg(F.sum(F.coalesce("bytes_transferred", F.lit(0))).alias("b"),
                                      F.count(F.lit(1)).alias("c"), F.max("t").alias("_last"))
    g = g.filter(F.col("b") > 500_000_000)
    return _signal(g, "DATA_STAGING", F.when(F.col("b") > 1_000_000_000, "HIGH").otherwise("MEDIUM"),
                   [F.col("b").alias("total_bytes_staged"), F.col("c").alias("transfer_count")])


def outbound_spike(rows: DataFrame) -> DataFrame:
    b = F.coalesce(F.col("bytes_transferred"), F.lit(0))
    out = F.coalesce(F.col("is_outbound"), F.lit(False))
    g = rows.filter(_given("src_ip")).groupBy("_x", "src_ip").agg(
        F.sum(F.when(out, b).otherwise(0)).alias("up"), F.sum(F.when(~out, b).otherwise(0)).alias("down"),
        F.max("t").alias("_last"))
    ratio = F.when(F.col("down") > 0, F.col("up") / F.col("down")).otherwise(F.lit(999.0))
    dev = (F.col("up") - F.lit(50_000_000.0)) / F.lit(25_000_000.0)
    g = g.withColumn("_r", ratio).withColumn("_d", dev)
    g = g.filter((F.col("up") > 1_000_000_000) | (F.col("_d") > 3.0) | (F.col("_r") > 10.0))
    return _signal(g, "OUTBOUND_SPIKE", F.when(F.col("up") > 2_000_000_000, "CRITICAL").otherwise("HIGH"),
                   [F.col("up").alias("bytes_uploaded"), F.col("down").alias("bytes_downloaded"),
                    F.round("_r", 2).alias("upload_ratio"), F.round("_d", 2).alias("deviation_score")])


def destination_diversity(rows: DataFrame) -> DataFrame:
    r = rows.filter(F.coalesce(F.col("is_outbound"), F.lit(False)) & _internal("src_ip") & _given("dest_ip") &
                    ~_internal("dest_ip"))
    g = _distinct_count(r, ["_x", "src_ip"], F.col("dest_ip"),
                        extra=[("b", F.coalesce(F.col("bytes_transferred"), F.lit(0)))])
    g = g.filter((F.col("_n") >= 5) & (F.col("b") > 50_000_000))
    return _signal(g, "DESTINATION_DIVERSITY", F.when(F.col("_n") > 15, "HIGH").otherwise("MEDIUM"),
                   [F.col("_n").alias("unique_destinations"), F.col("b").alias("total_bytes_sent")])


def _dns(rows: DataFrame) -> DataFrame:
    return rows.filter((F.col("protocol") == "DNS") & _given("src_ip") & _given("query"))


def dns_query_burst(rows: DataFrame) -> DataFrame:
    g = _distinct_count(_dns(rows), ["_x", "src_ip"], F.col("query"), extra=[("q", F.lit(1))])
    g = g.filter((F.col("q") >= 25) & (F.col("_n") >= 20))
    return _signal(g, "DNS_QUERY_BURST", F.when(F.col("q") >= 40, "HIGH").otherwise("MEDIUM"),
                   [F.col("q").cast("long").alias("query_count"), F.col("_n").alias("unique_queries")])


def high_entropy_dns(rows: DataFrame) -> DataFrame:
    left = F.lower(F.substring_index("query", ".", 1))
    r = _dns(rows).withColumn("_l", left).filter(F.length("_l") >= 24) \
        .withColumn("_e", dns.shannon_entropy("_l")).filter(F.col("_e") >= 3.5)
    g = r.groupBy("_x", "src_ip").agg(F.count(F.lit(1)).alias("n"), F.avg("_e").alias("e"), F.max("t").alias("_last"))
    g = g.filter(F.col("n") >= 10)
    return _signal(g, "HIGH_ENTROPY_DNS", F.when(F.col("n") >= 20, "CRITICAL").otherwise("HIGH"),
                   [F.col("n").alias("suspicious_query_count"), F.round("e", 2).alias("avg_entropy")])


def encoded_tunneling(rows: DataFrame) -> DataFrame:
    parts = dns.labels(F.lower("query"))
    qtype = F.coalesce(F.col("query_type"), F.lit("A"))
    r = _dns(rows).withColumn("_parts", parts).filter(F.size("_parts") >= 3) \
        .withColumn("_l", F.col("_parts")[0]).withColumn("tunnel_domain", F.array_join(F.slice("_parts", -2, 2), ".")) \
        .withColumn("_qt", qtype).filter(F.col("_qt").isin(*TUNNEL_QUERY_TYPES) & dns.is_encoded_label("_l"))
    keys = ["_x", "src_ip", "tunnel_domain"]
    per = r.groupBy(*keys, "_l").agg(F.max("t").alias("_last"), F.collect_set("_qt").alias("_qt"))
    g = per.groupBy(*keys).agg(F.count("_l").alias("_n"), F.max("_last").alias("_last"),
                               F.array_distinct(F.flatten(F.collect_list("_qt"))).alias("_qt"))
    g = g.filter(F.col("_n") >= 12)
    return _signal(g, "ENCODED_TUNNELING_PATTERN", F.when(F.col("_n") >= 20, "CRITICAL").otherwise("HIGH"),
                   [F.col("tunnel_domain"), F.col("_n").alias("encoded_chunk_count"),
                    sorted_join(F.col("_qt")).alias("query_types")])


def backup_server_contact(rows: DataFrame) -> DataFrame:
    target = (_role_is_backup() | F.lower(_text("service")).isin(*BACKUP_SERVICES) |
              F.coalesce(F.col("dest_port").isin(*BACKUP_PORTS), F.lit(False)))
    r = rows.filter(_given("src_ip") & _given("dest_ip") & target)
    g = _distinct_count(r, ["_x", "src_ip"], F.col("dest_ip")).filter(F.col("_n") >= 2)
    return _signal(g, "BACKUP_SERVER_CONTACT", F.lit("HIGH"), [F.col("_n").alias("backup_target_count")])


def admin_management_protocol(rows: DataFrame) -> DataFrame:
    r = rows.filter(_given("src_ip") & F.col("dest_port").isin(*HUNT_ADMIN) & _role_is_backup())
    g = r.groupBy("_x", "src_ip").agg(
        F.collect_set(_name_of(F.col("dest_port"), HUNT_ADMIN)).alias("_s"), F.max("t").alias("_last"))
    g = g.filter(F.size("_s") >= 2)
    return _signal(g, "ADMIN_MANAGEMENT_PROTOCOL", F.lit("HIGH"),
                   [F.size("_s").cast("long").alias("admin_service_count"),
                    sorted_join(F.col("_s")).alias("services_list")])


def destructive_recovery_action(rows: DataFrame) -> DataFrame:
    action = F.lower(_text("action"))
    r = rows.filter(_given("src_ip") & action.isin(*DESTRUCTIVE_ACTIONS) & _role_is_backup())
    g = r.groupBy("_x", "src_ip").agg(F.count(F.lit(1)).alias("n"), F.collect_set(action).alias("_a"),
                                      F.max("t").alias("_last"))
    g = g.filter(F.col("n") >= 2)
    return _signal(g, "DESTRUCTIVE_RECOVERY_ACTION", F.lit("CRITICAL"),
                   [F.col("n").alias("destructive_action_count"), sorted_join(F.col("_a")).alias("actions_list")])


def _file_name() -> Column:
    return F.lower(F.coalesce(_first_given("filename", "uri"), F.lit("")))


def executable_file_download(rows: DataFrame) -> DataFrame:
    name, mime = _file_name(), F.lower(_text("mime_type"))
    risky = (mime.isin(*RISKY_MIME_TYPES) | _ends_with_any(name, RISKY_EXTENSIONS) |
             F.lower(_text("file_source")).isin("http", "ssl"))
    r = rows.filter(F.col("log_type").isin("files", "http") & (F.col("direction") == "inbound") &
                    _given("src_ip") & risky)
    g = r.groupBy("_x", "src_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(name != "", name).otherwise("unknown")).alias("_f"),
        F.collect_set(F.when(mime != "", mime).otherwise("unknown")).alias("_m"), F.max("t").alias("_last"))
    return _signal(g, "EXECUTABLE_FILE_DOWNLOAD", F.lit("HIGH"),
                   [F.col("n").alias("download_count"), sorted_join(F.col("_f")).alias("filenames"),
                    sorted_join(F.col("_m")).alias("mime_types")])


def rare_external_source(rows: DataFrame) -> DataFrame:
    name = _first_given("host", "server_name", "domain", "dest_ip")
    rare = (F.coalesce(F.col("reputation"), F.lit("unknown")).isin("unknown", "suspicious") |
            (F.coalesce(F.col("first_seen_days"), F.lit(999)) <= 7) |
            (F.coalesce(F.col("internal_hosts_contacting"), F.lit(999)) <= 2))
    r = rows.filter((F.col("direction") == "inbound") & _given("src_ip") & name.isNotNull() & rare)
    g = r.groupBy("_x", "src_ip").agg(F.collect_set(name).alias("_s"), F.max("t").alias("_last"))
    return _signal(g, "RARE_EXTERNAL_SOURCE", F.lit("HIGH"),
                   [F.size("_s").cast("long").alias("rare_source_count"), sorted_join(F.col("_s")).alias("sources")])


def post_download_beacon(rows: DataFrame) -> DataFrame:
    name, mime = _file_name(), F.lower(_text("mime_type"))
    dl = rows.filter((F.col("direction") == "inbound") & _given("src_ip") &
                     (_ends_with_any(name, RISKY_EXTENSIONS) | mime.isin(*BEACON_MIME_TYPES)))
    hosts = dl.select("_x", "src_ip").distinct()
    b = rows.filter((F.col("direction") == "outbound") & _given("src_ip") &
                    (F.coalesce(F.col("first_seen_days"), F.lit(999)) <= 7) &
                    (F.coalesce(F.col("connection_count"), F.lit(0)) >= 3) &
                    (F.coalesce(F.col("bytes_transferred"), F.lit(0)) <= 1_000_000))
    b = b.join(hosts, ["_x", "src_ip"], "left_semi")
    dest = _first_given("host", "server_name", "dest_ip")
    g = b.groupBy("_x", "src_ip").agg(F.collect_set(dest).alias("_d"), F.sum("connection_count").alias("c"),
                                      F.max("t").alias("_last"))
    g = g.filter(F.col("c") >= 3)
    return _signal(g, "POST_DOWNLOAD_BEACON", F.lit("CRITICAL"),
                   [F.size("_d").cast("long").alias("new_destination_count"), F.col("c").alias("connection_count"),
                    sorted_join(F.col("_d")).alias("destinations")])


PER_HOST = [data_staging, outbound_spike, destination_diversity, dns_query_burst, high_entropy_dns,
            encoded_tunneling, backup_server_contact, admin_management_protocol, destructive_recovery_action,
            executable_file_download, rare_external_source, post_download_beacon]


def whole_batch_hunt(events: DataFrame, extract_s: int = EXTRACT_S) -> DataFrame:
    """All window-free detectors over every extract of ``extract_s`` seconds."""
    rows = extracts(events, extract_s)
    parts = [extract_wide(rows)] + [fn(rows) for fn in PER_HOST]
    out = reduce(DataFrame.unionByName, parts)
    start = F.col("_x") * F.lit(extract_s * US // 2)
    return out.select(F.timestamp_micros(start).alias("extract_start"),
                      F.timestamp_micros(start + F.lit(extract_s * US)).alias("extract_end"),
                      "signal_type", "src_ip", "severity", "signal_time", "attributes")
