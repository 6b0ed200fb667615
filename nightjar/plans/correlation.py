"""Correlation jobs: signals of the signal feed and the rule catalogue into detections.

Each job takes ``(spark, root)``, the folder holding the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.operators import correlate as C
from nightjar.sources.tables import read_table

LATERAL_MOVEMENT = ("PORT_SCAN", "CONNECTION_SPIKE", "PRIVILEGED_ACCESS")
C2_BEACON = ("PERIODIC_BEACON", "PERSISTENT_DESTINATION", "COMMAND_EXCHANGE")
BACKUP_ATTACK = ("BACKUP_SERVER_CONTACT", "ADMIN_MANAGEMENT_PROTOCOL", "DESTRUCTIVE_RECOVERY_ACTION")
EXFILTRATION = ("DATA_STAGING", "OUTBOUND_SPIKE", "DESTINATION_DIVERSITY")
DNS_EXFILTRATION = ("DNS_QUERY_BURST", "HIGH_ENTROPY_DNS", "ENCODED_TUNNELING_PATTERN")
MALWARE_DELIVERY = ("EXECUTABLE_FILE_DOWNLOAD", "RARE_EXTERNAL_SOURCE", "POST_DOWNLOAD_BEACON")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    signals = C.usable_signals(read_table(spark, root, "signal_feed"))
    return signals, read_table(spark, root, "detection_rules")


def correlate_span(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose signals for a rule cover all its required types within the rule's span."""
    return C.correlate_span(*_inputs(spark, root))


def correlate_pair(spark: SparkSession, root: str) -> DataFrame:
    """Source and destination pairs whose signals for a rule cover its required types within its span."""
    out = C.correlate_span(*_inputs(spark, root), entity=("src_ip", "dest_ip"))
    return out.select("rule_id", "src_ip", "dest_ip", "signal_count", "first_signal_time", "last_signal_time")


def correlate_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Detections wherever some window of a rule's length holds all its required types for one host."""
    out = C.correlate_rolling(*_inputs(spark, root))
    return out.select("rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count",
                      "detection_type", "severity", "confidence")


def correlate_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Detections where a host's signals follow a rule's stage order within its time window."""
    return C.correlate_ordered(*_inputs(spark, root))


def _use_case(spark: SparkSession, root: str, types, extracts, entity=("src_ip",)) -> DataFrame:
    signals, rules = _inputs(spark, root)
    return C.correlate_rolling(signals, C.rule_with_types(rules, types), entity=entity, extracts=extracts)


def lateral_movement_detection(spark: SparkSession, root: str) -> DataFrame:
    """Port scan, connection spike and privileged access from one host within the rule window."""
    out = _use_case(spark, root, LATERAL_MOVEMENT, [C.count_attribute("PORT_SCAN", "unique_ports")])
    return out.select("rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count", "unique_ports",
                      "severity", "confidence")


def c2_beacon_detection(spark: SparkSession, root: str) -> DataFrame:
    """Beacon, persistent destination and command exchange for one host pair."""
    out = _use_case(spark, root, C2_BEACON, [], entity=("src_ip", "dest_ip"))
    return out.select("rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count", "dest_ip",
                      "severity", "confidence")


def backup_attack_detection(spark: SparkSession, root: str) -> DataFrame:
    """Backup contact, admin protocols and destructive actions from one host."""
    extracts = [C.count_attribute(t, k) for t, k in zip(BACKUP_ATTACK, (
        "backup_target_count", "admin_service_count", "destructive_action_count"))]
    out = _use_case(spark, root, BACKUP_ATTACK, extracts)
    return out.select("rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count",
                      "backup_target_count", "admin_service_count", "destructive_action_count")


def exfiltration_detection(spark: SparkSession, root: str) -> DataFrame:
    """Staging, outbound spike and destination diversity from one host."""
    extracts = [C.count_attribute("OUTBOUND_SPIKE", "bytes_uploaded", "bytes_exfiltrated"),
                C.count_attribute("DESTINATION_DIVERSITY", "unique_destinations", "destination_count")]
    out = _use_case(spark, root, EXFILTRATION, extracts)
    return out.select("rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count",
                      "bytes_exfiltrated", "destination_count")


def dns_exfiltration_detection(spark: SparkSession, root: str) -> DataFrame:
    """Query burst, high-entropy names and encoded tunnelling from one host."""
    extracts = [C.text_attribute("ENCODED_TUNNELING_PATTERN", "tunnel_domain"),
                C.count_attribute("ENCODED_TUNNELING_PATTERN", "encoded_chunk_count"),
                C.count_attribute("HIGH_ENTROPY_DNS", "suspicious_query_count"),
                C.count_attribute("DNS_QUERY_BURST", "query_count")]
    out = _use_case(spark, root, DNS_EXFILTRATION, extracts)
    return out.select("rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count", "tunnel_domain",
                      "encoded_chunk_count", "suspicious_query_count", "query_count")


def malware_delivery_detection(spark: SparkSession, root: str) -> DataFrame:
    """Executable download, rare source and post-download beacon from one host."""
    extracts = [C.text_attribute("EXECUTABLE_FILE_DOWNLOAD", "filenames", "downloaded_files"),
                C.text_attribute("RARE_EXTERNAL_SOURCE", "sources", "rare_sources"),
                C.text_attribute("POST_DOWNLOAD_BEACON", "destinations", "beacon_destinations")]
    out = _use_case(spark, root, MALWARE_DELIVERY, extracts)
    return out.select("rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count",
                      "downloaded_files", "rare_sources", "beacon_destinations")
