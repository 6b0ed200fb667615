"""How far an intrusion reaches: hosts reachable from detected ones, and hosts that share their indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions import dns
from nightjar.functions.network import is_internal, micros
from nightjar.operators import correlate as C
from nightjar.operators.signals import PRIVILEGED_PORTS, downloads, timed
from nightjar.sources.sinks import write_and_read

DOWNLOAD_WINDOW_US = 300_000_000
# Indicator lists up to this number are sent to every executor.
MAX_BROADCAST_INDICATORS = 1_000_000


def admin_connections(events: DataFrame) -> DataFrame:
    """Distinct (src_ip, dest_ip, at_us) of administrative connections between different internal hosts."""
    return (timed(events).where(F.col("dest_port").isin(*PRIVILEGED_PORTS) & is_internal("src_ip") & is_internal("dest_ip") & (F.col("src_ip") != F.col("dest_ip")))
            .select("src_ip", "dest_ip", micros("t").alias("at_us")).distinct())


def intrusion_spread(origins: DataFrame, connections: DataFrame, folder: str) -> DataFrame:
    """Hosts that chains of ``connections`` in time order reach from ``origins`` (host_ip, detected_at).

    Each round follows one more connection from the hosts that were reached earlier than known before, until
    none is. A host's first round is the least number of connections to it. Rounds are written below
    ``folder``, so the plan does not grow and a lost executor repeats one round at most."""
    held = write_and_read(origins.groupBy("host_ip").agg(F.min(micros("detected_at")).alias("held_us"))
                          .select("host_ip", "held_us", F.lit(0).alias("hops"), F.lit(True).alias("news")), f"{folder}/round-0")
    connections = write_and_read(connections, f"{folder}/connections")
    rounds = 0
    while not held.where("news").isEmpty():
        rounds += 1
        reached = (connections.join(held.where("news").select(F.col("host_ip").alias("src_ip"), "held_us"), "src_ip").where("at_us >= held_us")
                   .groupBy(F.col("dest_ip").alias("host_ip")).agg(F.min("at_us").alias("at_us")))
        earlier = F.col("at_us").isNotNull() & (F.col("held_us").isNull() | (F.col("at_us") < F.col("held_us")))
        held = write_and_read(held.drop("news").join(reached, "host_ip", "full")
                              .select("host_ip", F.least("held_us", "at_us").alias("held_us"), F.coalesce("hops", F.lit(rounds)).alias("hops"),
                                      earlier.alias("news")), f"{folder}/round-{rounds}")
    return held.select("host_ip", F.timestamp_micros("held_us").alias("held_since"), "hops")


def indicator(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def naming_signals(signals: DataFrame) -> DataFrame:
    """Signals that name an address or a tunnel domain or count downloaded files, without their other attributes."""
    return (signals.select("signal_id", "signal_type", "src_ip", "dest_ip", "window_start", F.get_json_object("attributes", "$.tunnel_domain").alias("tunnel_domain"))
            .where("dest_ip IS NOT NULL OR tunnel_domain IS NOT NULL OR signal_type = 'EXECUTABLE_FILE_DOWNLOAD'"))


def detection_indicators(signals: DataFrame, rules: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct (kind, value, src_ip): addresses, tunnel domains and downloaded files in the evidence of each host's detections."""
    signals = C.signals_of_complete_hosts(signals, rules)
    found = C.correlate_rolling(signals, rules, extracts=[F.collect_set("signal_id").alias("evidence_ids")])
    evidence = naming_signals(signals).join(found.select(F.explode("evidence_ids").alias("signal_id")).distinct(), "signal_id", "left_semi")
    named = evidence.select("src_ip", F.explode(F.array(
        indicator("address", F.col("dest_ip")), indicator("domain", F.col("tunnel_domain")))).alias("i")).select("i.*", "src_ip")
    at = micros("t")
    files = downloads(events).select("src_ip", "filename", F.timestamp_micros(at - F.pmod(at, F.lit(DOWNLOAD_WINDOW_US))).alias("window_start"))
    files = files.join(evidence.where("signal_type = 'EXECUTABLE_FILE_DOWNLOAD'").select("src_ip", "window_start"), ["src_ip", "window_start"], "left_semi")
    return named.union(files.select(F.lit("file"), "filename", "src_ip")).where("value IS NOT NULL").distinct()


def indicator_sweep(indicators: DataFrame, events: DataFrame) -> DataFrame:
    """Every host with events that match one of ``indicators``, over the whole table.

    Distinct events are counted in two steps, which spreads a popular address over tasks."""
    values = F.array(indicator("address", F.col("dest_ip")), indicator("domain", dns.registered_domain(F.lower("query"))),
                     indicator("file", F.when(F.col("direction") == "inbound", F.col("filename"))))
    rows = timed(events).where("src_ip IS NOT NULL").select("event_id", "src_ip", "t", F.explode(F.filter(values, lambda v: v["value"].isNotNull())).alias("v"))
    wanted = C.broadcast_if_small(indicators.select("kind", "value").distinct(), MAX_BROADCAST_INDICATORS)
    seen = (rows.select("event_id", "src_ip", "t", "v.kind", "v.value").join(wanted, ["kind", "value"], "left_semi").groupBy("kind", "value", "src_ip")
            .agg(F.count_distinct("event_id").alias("event_count"), F.min("t").alias("first_seen"), F.max("t").alias("last_seen")))
    return (seen.join(indicators.withColumn("detected", F.lit(True)), ["kind", "value", "src_ip"], "left")
            .withColumn("detected", F.coalesce("detected", F.lit(False))))
