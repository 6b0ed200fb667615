"""Monitoring and triage views over signals and detections: hourly rates, severity
escalation, asset context and partial rule coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions.network import hour_start, utc_date, utc_hour_of_day
from nightjar.operators import correlate as C

EXFILTRATION_TYPES = ("DATA_STAGING", "OUTBOUND_SPIKE", "DESTINATION_DIVERSITY")
# Detections larger than this many uploaded bytes are always critical.
ESCALATION_BYTES = 5_000_000_000
# Office hours in UTC: detections outside [start, end) are escalated.
OFFICE_START_HOUR, OFFICE_END_HOUR = 8, 18
MAX_BROADCAST_ASSETS = 1_000_000


def signal_rate_report(signal_feed: DataFrame) -> DataFrame:
    """Signals, hosts and critical signals per UTC hour and signal type."""
    sig = C.usable_signals(signal_feed)
    return sig.groupBy(hour_start("signal_time").alias("hour_start"), "signal_type").agg(
        F.count(F.lit(1)).alias("signal_count"),
        F.count_distinct("src_ip").alias("host_count"),
        F.count(F.when(F.col("severity") == "CRITICAL", 1)).alias("critical_count"),
    )


def detection_rate_report(detections: DataFrame) -> DataFrame:
    """Detections and hosts per UTC hour of detection and rule."""
    return detections.groupBy(hour_start("detected_at").alias("hour_start"), "rule_id").agg(
        F.count(F.lit(1)).alias("detection_count"), F.count_distinct("src_ip").alias("host_count"))


def detection_escalation(signals: DataFrame, rules: DataFrame) -> DataFrame:
    """Rolling detections of every rule with the final severity: critical for uploads over
    5 GB (exfiltration rule) or detections outside office hours, else the rule's."""
    det = C.correlate_rolling(signals, rules, extracts=[
        C.count_attribute("OUTBOUND_SPIKE", "bytes_uploaded", "_bytes")])
    exfil = C.rule_with_types(rules, EXFILTRATION_TYPES).select("rule_id", F.lit(True).alias("_exfil"))
    det = det.join(C.broadcast_if_small(exfil, C.MAX_BROADCAST_RULES), "rule_id", "left")
    bytes_out = F.when(F.col("_exfil"), F.col("_bytes")).cast("long")
    hour = utc_hour_of_day("detected_at")
    final = F.when((bytes_out > ESCALATION_BYTES) | (hour < OFFICE_START_HOUR) | (hour >= OFFICE_END_HOUR),
                   F.lit("CRITICAL")).otherwise(F.col("severity"))
    return det.select("rule_id", "src_ip", "detected_at", "severity", bytes_out.alias("bytes_exfiltrated"),
                      final.alias("final_severity"),
                      (~final.eqNullSafe(F.col("severity"))).alias("escalated"))


def detection_asset_context(detections: DataFrame, assets: DataFrame) -> DataFrame:
    """Each detection with hostname, role, criticality and owner of its source host."""
    a = assets.select(F.col("asset_ip").alias("src_ip"), "hostname", "role", "criticality", "owner_team")
    a = C.broadcast_if_small(a, MAX_BROADCAST_ASSETS)
    return detections.join(a, "src_ip", "left").select(
        "rule_id", "src_ip", "detected_at", "hostname", "role", "criticality", "owner_team")


def rule_coverage_gaps(signals: DataFrame, rules: DataFrame) -> DataFrame:
    """Hosts holding some but not all required types of a rule, over the whole input."""
    tagged = C.signals_for_rules(signals, rules)
    out = tagged.groupBy("rule_id", "src_ip").agg(
        F.array_sort(F.collect_set("signal_type")).alias("present_types"),
        F.first("_types").alias("_types"))
    out = out.withColumn("missing_types", F.array_sort(F.array_except("_types", "present_types")))
    return out.filter(F.size("missing_types") > 0).select("rule_id", "src_ip", "present_types", "missing_types")


def attack_techniques() -> Column:
    """The distinct techniques that a rule's attack mapping names; empty without any."""
    attack = F.col("mitre_attack")
    named = F.concat(F.array(attack["technique"]), F.coalesce(F.transform(attack["techniques"], lambda t: t["id"]), F.array()))
    return F.array_distinct(F.filter(named, lambda t: t.isNotNull()))


def detection_attack_summary(detections: DataFrame, rules: DataFrame) -> DataFrame:
    """Detections and hosts per UTC day, ATT&CK tactic and technique of the detection's rule.

    A detection counts once under each technique that its rule names, under a null technique
    if it names none, and under a null tactic too if the rule has no mapping."""
    mapped = rules.select("rule_id", F.col("mitre_attack.tactic").alias("tactic"), F.explode_outer(attack_techniques()).alias("technique"))
    return detections.join(mapped, "rule_id").groupBy(utc_date("detected_at").alias("day"), "tactic", "technique").agg(
        F.count(F.lit(1)).alias("detection_count"), F.count_distinct("src_ip").alias("host_count"))
