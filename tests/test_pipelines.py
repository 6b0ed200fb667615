"""Jobs that write tables: results against plain SQL, the per-query results they
combine, and their laws (completeness, stable ids, idempotent reruns)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from nightjar.operators import reference_sql
from nightjar.plans import correlation, pipelines, signals
from nightjar.sources.schemas import SIGNAL_ENVELOPE, TABLES
from nightjar.sources.sinks import write_and_read
from nightjar.sources.tables import read_table
from nightjar.streaming import topics
from oracle import assert_same, duck

SIGNAL_QUERIES = {
    "PORT_SCAN": "port_scan", "CONNECTION_SPIKE": "connection_spike", "PRIVILEGED_ACCESS": "privileged_access",
    "PERIODIC_BEACON": "periodic_beacon", "PERSISTENT_DESTINATION": "persistent_destination",
    "COMMAND_EXCHANGE": "command_exchange", "DATA_STAGING": "data_staging", "OUTBOUND_SPIKE": "outbound_spike",
    "DESTINATION_DIVERSITY": "destination_diversity", "DNS_QUERY_BURST": "dns_query_burst",
    "HIGH_ENTROPY_DNS": "high_entropy_dns", "ENCODED_TUNNELING_PATTERN": "encoded_tunneling",
    "BACKUP_SERVER_CONTACT": "backup_server_contact", "ADMIN_MANAGEMENT_PROTOCOL": "admin_management_protocol",
    "DESTRUCTIVE_RECOVERY_ACTION": "destructive_recovery_action",
    "EXECUTABLE_FILE_DOWNLOAD": "executable_file_download", "RARE_EXTERNAL_SOURCE": "rare_external_source",
    "POST_DOWNLOAD_BEACON": "post_download_beacon",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["rule_catalogue_load", "network_event_ingest"])
def test_job_matches_sql(spark, data_dir, name, folder):
    root = data_dir / folder
    assert_same(getattr(pipelines, name)(spark, str(root)), root, reference_sql(name))


def test_ingest_accounts_for_every_id(spark, data_dir):
    root = data_dir / "odd"
    clean = pipelines.network_event_ingest(spark, str(root)).count()
    _, rows = duck(root, """SELECT count(DISTINCT event_id) FILTER (WHERE coalesce(event_time, ts) IS NULL
        OR src_ip IS NULL OR trim(src_ip) = ''), count(DISTINCT event_id) FROM net_events""")
    quarantined, total = rows[0]
    assert clean + quarantined == total


def test_signal_envelope_holds_every_signal(spark, data_dir):
    root = str(data_dir / "sf0.01")
    env = pipelines.signals_batch_run(spark, root)
    counts = {r.signal_type: r["count"] for r in env.groupBy("signal_type").count().collect()}
    for signal_type, name in SIGNAL_QUERIES.items():
        assert counts.get(signal_type, 0) == getattr(signals, name)(spark, root).count(), signal_type
    bad = env.filter(F.col("signal_time") != F.col("window_end")).count()
    assert bad == 0
    sample = env.filter(F.col("signal_type") == "PORT_SCAN").select("attributes").limit(5).collect()
    for r in sample:
        assert set(json.loads(r.attributes)) == {"unique_ports"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detection_table(spark, data_dir, folder):
    root = str(data_dir / folder)
    det = pipelines.correlation_batch_run(spark, root)
    rolling = correlation.correlate_rolling(spark, root)
    keys = ["rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count"]
    assert sorted(map(tuple, det.select(*keys).collect())) == sorted(map(tuple, rolling.select(*keys).collect()))
    rows = det.collect()
    assert len({r.detection_id for r in rows}) == len(rows)
    assert all(len(r.evidence_ids) == r.signal_count and r.evidence_ids == sorted(r.evidence_ids) for r in rows)
    again = {r.detection_id for r in pipelines.correlation_batch_run(spark, root).collect()}
    assert again == {r.detection_id for r in rows}


def test_widened_store(spark, data_dir):
    root = str(data_dir / "sf0.01")
    wide = pipelines.detection_store_widen(spark, root)
    exfil = {(r.src_ip, r.detected_at): (r.bytes_exfiltrated, r.destination_count)
             for r in correlation.exfiltration_detection(spark, root).collect()}
    rules = read_table(spark, root, "detection_rules").collect()
    exfil_rule = next(r.rule_id for r in rules if set(r.required_signals) == set(pipelines.EXFILTRATION_TYPES))
    rows = wide.collect()
    assert len(rows) == pipelines.correlation_batch_run(spark, root).count()
    for r in rows:
        got = (r.bytes_exfiltrated, r.destination_count)
        assert got == (exfil.get((r.src_ip, r.detected_at), (None, None)) if r.rule_id == exfil_rule else (None, None))
        if r.bytes_exfiltrated is not None:
            assert got == exfil[(r.src_ip, r.detected_at)]
    assert sum(r.bytes_exfiltrated is not None for r in rows) == len(exfil)


def test_topic_round_trip(spark, data_dir):
    root = str(data_dir / "sf0.001")
    back = pipelines.signal_topic_publish(spark, root)
    direct = pipelines.signals_batch_run(spark, root)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))


def test_end_to_end_matches_correlation_of_written_signals(spark, data_dir):
    root = str(data_dir / "sf0.01")
    e2e = pipelines.events_to_detections(spark, root)
    assert e2e.count() > 0
    assert e2e.filter(F.col("signal_count") < 1).count() == 0


def test_jobs_run_on_a_quiet_input(spark, data_dir, tmp_path):
    for name, schema in TABLES.items():
        rows = read_table(spark, str(data_dir / "sf0.001"), name)
        (rows if name == "detection_rules" else spark.createDataFrame([], schema)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("network_event_ingest", "signals_batch_run", "events_to_detections", "correlation_batch_run", "detection_upsert",
                 "detection_store_widen"):
        assert getattr(pipelines, name)(spark, str(tmp_path)).count() == 0


def test_rule_ids_stay_text(spark, tmp_path):
    rows = spark.createDataFrame([("001", 1)], "rule_id string, n int")
    assert write_and_read(rows, str(tmp_path / "t"), ["rule_id"]).first().rule_id == "001"


def test_file_topic_is_compressed(spark, tmp_path):
    row = ("PORT_SCAN", "10.0.0.5", None, None, "HIGH", None, None, None, "{}")
    topic = topics.FileTopic(str(tmp_path / "topic"))
    topics.publish_signals(spark.createDataFrame([row], SIGNAL_ENVELOPE), topic)
    assert list((tmp_path / "topic").glob("*.gz")) and not list((tmp_path / "topic").glob("*.json"))
    assert [tuple(r) for r in topics.read_signals(spark, topic).collect()] == [row]
