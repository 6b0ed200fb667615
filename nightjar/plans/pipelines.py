"""End-to-end jobs that write tables below the shared folder and return what they wrote.

The shared folder is the session's ``spark.checkpoint.dir``; every run writes below a
fresh folder of its own, so reruns and concurrent runs never touch each other's files.
Each job takes ``(spark, root)``, the folder holding the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.network import utc_date
from nightjar.operators import catalogue, envelope, upsert
from nightjar.operators import correlate as C
from nightjar.session import run_dir
from nightjar.sources import ingest
from nightjar.sources.sinks import read_written, write_and_read, write_table
from nightjar.sources.tables import read_table
from nightjar.streaming import topics

EXFILTRATION_TYPES = ("DATA_STAGING", "OUTBOUND_SPIKE", "DESTINATION_DIVERSITY")


def network_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean events partitioned by UTC date, quarantine beside them; returns the clean table."""
    out = run_dir(spark, "network_event_ingest")
    events = read_table(spark, root, "net_events")
    write_table(ingest.quarantined_events(events), f"{out}/quarantine")
    return write_and_read(ingest.clean_events(events), f"{out}/events", ["event_date"]).select(*ingest.CLEAN_COLUMNS)


def write_signals(events: DataFrame, path: str, numbered: bool = False) -> DataFrame:
    """All eighteen signals in the envelope, written partitioned by type and UTC date. ``numbered`` writes a
    ``signal_id`` with each, so that every later step sees the same one."""
    rows = envelope.all_signals(events).withColumn("signal_date", utc_date("signal_time"))
    if numbered:
        rows = rows.withColumn("signal_id", F.monotonically_increasing_id())
    return write_and_read(rows, path, ["signal_type", "signal_date"]).select(*envelope.ENVELOPE_COLUMNS, *["signal_id"] * numbered)


def signals_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """All eighteen signals over the event table, written as one signal envelope table."""
    out = run_dir(spark, "signals_batch_run")
    return write_signals(read_table(spark, root, "net_events"), f"{out}/signals")


def rule_catalogue_load(spark: SparkSession, root: str) -> DataFrame:
    """Validated rule rows per required type; invalid rules written to a quarantine."""
    out = run_dir(spark, "rule_catalogue_load")
    rules = read_table(spark, root, "detection_rules")
    write_table(catalogue.quarantined_rules(rules), f"{out}/quarantine")
    return catalogue.rule_signal_rows(rules)


def _detections(spark: SparkSession, root: str) -> DataFrame:
    signals = C.usable_signals(read_table(spark, root, "signal_feed"))
    return C.detection_table(signals, catalogue.valid_rules(read_table(spark, root, "detection_rules")))


def correlation_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The signal table correlated with the rule catalogue, written as the detection table."""
    out = run_dir(spark, "correlation_batch_run")
    return write_and_read(_detections(spark, root), f"{out}/detections", ["rule_id"]).select(*C.DETECTION_COLUMNS)


def events_to_detections(spark: SparkSession, root: str) -> DataFrame:
    """Events to signals (written) to rolling detections (written)."""
    out = run_dir(spark, "events_to_detections")
    signals = write_signals(read_table(spark, root, "net_events"), f"{out}/signals")
    signals = signals.filter(F.col("src_ip").isNotNull() & F.col("signal_time").isNotNull()) \
        .withColumn("signal_id", F.monotonically_increasing_id())
    rules = catalogue.valid_rules(read_table(spark, root, "detection_rules"))
    det = C.correlate_rolling(C.signals_of_complete_hosts(signals, rules), rules)
    return write_and_read(det, f"{out}/detections", ["rule_id"]).select(
        "rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count", "detection_type", "severity",
        "confidence")


def detection_store_widen(spark: SparkSession, root: str) -> DataFrame:
    """Write the detection store partitioned by rule, then rewrite the exfiltration rule's
    partition with two added metric columns. Readers merging schemas see the new columns
    (null for other rules); older readers still read every row."""
    out = run_dir(spark, "detection_store_widen")
    store = f"{out}/detections"
    written = write_and_read(_detections(spark, root), store, ["rule_id"])
    signals = C.usable_signals(read_table(spark, root, "signal_feed"))
    rules = C.rule_with_types(catalogue.valid_rules(read_table(spark, root, "detection_rules")), EXFILTRATION_TYPES)
    metrics = C.correlate_rolling(signals, rules, extracts=[
        C.count_attribute("OUTBOUND_SPIKE", "bytes_uploaded", "bytes_exfiltrated"),
        C.count_attribute("DESTINATION_DIVERSITY", "unique_destinations", "destination_count")])
    old = written.join(C.broadcast_if_small(rules.select("rule_id"), C.MAX_BROADCAST_RULES),
                                          "rule_id", "left_semi")
    wide = old.join(metrics.select("rule_id", "src_ip", "detected_at", "bytes_exfiltrated", "destination_count"),
                    ["rule_id", "src_ip", "detected_at"], "left")
    write_table(write_and_read(wide, f"{out}/widened", ["rule_id"]), store, ["rule_id"])
    return read_written(spark, store, wide.schema).select(
        *C.DETECTION_COLUMNS, "bytes_exfiltrated", "destination_count")


def detection_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The signal feed in hourly ingest batches, each batch's detections merged into the
    detection store by id; returns the final store."""
    out = run_dir(spark, "detection_upsert")
    store = f"{out}/detections"
    feed = read_table(spark, root, "signal_feed").withColumn(upsert.BATCH, upsert.ingest_hour())
    rules = catalogue.valid_rules(read_table(spark, root, "detection_rules"))
    upsert.merge_detections(spark, store, upsert.detection_changes(feed, rules))
    return upsert.read_store(spark, store)


def signal_topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Signals of the events published to a topic and read back by the correlation side."""
    out = run_dir(spark, "signal_topic_publish")
    signals = envelope.all_signals(read_table(spark, root, "net_events"))
    topics.publish_signals(signals, topics.FileTopic(f"{out}/topic"))
    return topics.read_signals(spark, topics.FileTopic(f"{out}/topic"))
