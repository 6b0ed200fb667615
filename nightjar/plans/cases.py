"""Investigation jobs: cases with their context, the reach of an intrusion, unusual uploads, triage and silent machines.

Each job takes ``(spark, root)``, the folder holding the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.operators import cases, catalogue, spread, suppression, triage, uploads
from nightjar.operators import correlate as C
from nightjar.plans.correlation import lateral_movement_detection
from nightjar.plans.identity import impossible_travel
from nightjar.plans.pipelines import write_signals
from nightjar.session import run_dir
from nightjar.sources import ingest
from nightjar.sources.sinks import write_and_read, write_table
from nightjar.sources.tables import read_table


def analyst_case_run(spark: SparkSession, root: str) -> DataFrame:
    """From raw events to analyst cases: clean events, signals without allow-listed hosts, detections, context.
    Writes the quarantine, clean events, signals and cases; returns the cases."""
    out = run_dir(spark, "analyst_case_run")
    events = read_table(spark, root, "net_events")
    write_table(ingest.quarantined_events(events), f"{out}/quarantine")
    clean = write_and_read(ingest.clean_events(events), f"{out}/events", ["event_date"])
    signals = write_signals(clean.withColumn("ts", F.lit(None).cast("timestamp")), f"{out}/signals", numbered=True)
    signals = suppression.without_allowed(signals, read_table(spark, root, "allow_list"))
    found = cases.analyst_cases(signals.where("src_ip IS NOT NULL"),
                                *[read_table(spark, root, t) for t in ("detection_rules", "asset_inventory", "address_leases")])
    return write_and_read(found, f"{out}/cases")


def travel_then_network(spark: SparkSession, root: str) -> DataFrame:
    """Signals from a user's addresses within an hour after an impossible-travel login."""
    return cases.travel_then_network(impossible_travel(spark, root), read_table(spark, root, "address_leases"),
                                     C.usable_signals(read_table(spark, root, "signal_feed")))


def host_triage_score(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts ranked by day from their signals and detections."""
    signals = C.usable_signals(read_table(spark, root, "signal_feed"))
    return triage.host_triage_score(signals, C.correlate_rolling(signals, read_table(spark, root, "detection_rules")))


def sensor_silence(spark: SparkSession, root: str) -> DataFrame:
    """Inventory assets that send no events for an hour or more."""
    return triage.sensor_silence(read_table(spark, root, "net_events"), read_table(spark, root, "asset_inventory"))


def intrusion_spread(spark: SparkSession, root: str) -> DataFrame:
    """Hosts reachable from hosts with lateral-movement detections by administrative connections in time order."""
    origins = lateral_movement_detection(spark, root).select(F.col("src_ip").alias("host_ip"), "detected_at")
    return spread.intrusion_spread(origins, spread.admin_connections(read_table(spark, root, "net_events")), run_dir(spark, "intrusion_spread"))


def indicator_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Hosts that contacted the same address or tunnel domain, or downloaded the same file, as a detected host."""
    out, events = run_dir(spark, "indicator_sweep"), read_table(spark, root, "net_events")
    signals = write_signals(events, f"{out}/signals", numbered=True).where("src_ip IS NOT NULL")
    rules = catalogue.valid_rules(read_table(spark, root, "detection_rules"))
    return spread.indicator_sweep(write_and_read(spread.detection_indicators(signals, rules, events), f"{out}/indicators"), events)


def upload_baseline_spike(spark: SparkSession, root: str) -> DataFrame:
    """Uploads far above the host's usual volume for the hour of day; the baseline is written as a table."""
    windows, baseline = uploads.upload_baseline(read_table(spark, root, "net_events"))
    return uploads.upload_baseline_spike(windows, write_and_read(baseline, f"{run_dir(spark, 'upload_baseline_spike')}/baseline"))


def upload_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """Every upload window scored by a model of the same host's seven days before."""
    return uploads.upload_anomaly_score(read_table(spark, root, "net_events"))
