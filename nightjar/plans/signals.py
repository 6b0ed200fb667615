"""Signal jobs: read the event table below a folder and compute one signal each.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the Parquet tables
and returns the signal rows as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightjar.operators import features
from nightjar.operators import signals as S
from nightjar.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "net_events")


def port_scan(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts touching more than 20 distinct ports in 60 s windows sliding by 10 s."""
    return S.port_scan(_events(spark, root))


def port_scan_approx(spark: SparkSession, root: str) -> DataFrame:
    """Port scans with sketch-estimated distinct port counts, for very large inputs."""
    return S.port_scan(_events(spark, root), approx=True)


def connection_spike(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts whose connections in a minute exceed the fixed baseline by over three deviations."""
    return S.connection_spike(_events(spark, root))


def privileged_access(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts reaching several administrative services or hosts within a minute."""
    return S.privileged_access(_events(spark, root))


def periodic_beacon(spark: SparkSession, root: str) -> DataFrame:
    """Machine-regular contact timing to one external destination (gaps over the whole input)."""
    return S.periodic_beacon(_events(spark, root), interval_scope="global")


def periodic_beacon_window_scope(spark: SparkSession, root: str) -> DataFrame:
    """Beacon timing measured only from gaps inside each window, as a stream keeps it."""
    return S.periodic_beacon(_events(spark, root), interval_scope="window")


def persistent_destination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated contact to a rarely used external destination on an unusual port."""
    return S.persistent_destination(_events(spark, root))


def command_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of small requests and larger replies between an internal host and an external peer."""
    return S.command_exchange(_events(spark, root))


def data_staging(spark: SparkSession, root: str) -> DataFrame:
    """Large internal copies onto one host in five minutes."""
    return S.data_staging(_events(spark, root))


def outbound_spike(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts uploading far more than the fixed baseline over five minutes."""
    return S.outbound_spike(_events(spark, root))


def destination_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts sending sizeable data to many external destinations within ten minutes."""
    return S.destination_diversity(_events(spark, root))


def dns_query_burst(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts issuing many distinct DNS queries in five minutes."""
    return S.dns_query_burst(_events(spark, root))


def dns_query_burst_approx(spark: SparkSession, root: str) -> DataFrame:
    """DNS bursts with sketch-estimated distinct query counts, for unbounded name sets."""
    return S.dns_query_burst(_events(spark, root), approx=True)


def high_entropy_dns(spark: SparkSession, root: str) -> DataFrame:
    """Internal hosts sending many DNS queries whose first label looks random."""
    return S.high_entropy_dns(_events(spark, root))


def encoded_tunneling(spark: SparkSession, root: str) -> DataFrame:
    """Many distinct encoded labels under one registered domain from one host."""
    return S.encoded_tunneling(_events(spark, root))


def backup_server_contact(spark: SparkSession, root: str) -> DataFrame:
    """A host contacting several backup or snapshot servers within five minutes."""
    return S.backup_server_contact(_events(spark, root))


def admin_management_protocol(spark: SparkSession, root: str) -> DataFrame:
    """A host using several administration protocols against backup infrastructure."""
    return S.admin_management_protocol(_events(spark, root))


def destructive_recovery_action(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deletion or disabling of backups and snapshots by one host."""
    return S.destructive_recovery_action(_events(spark, root))


def executable_file_download(spark: SparkSession, root: str) -> DataFrame:
    """Inbound executable or script downloads per host in five minutes."""
    return S.executable_file_download(_events(spark, root))


def rare_external_source(spark: SparkSession, root: str) -> DataFrame:
    """Inbound traffic from new, unknown or rarely contacted sources, per host."""
    return S.rare_external_source(_events(spark, root))


def post_download_beacon(spark: SparkSession, root: str) -> DataFrame:
    """Repeated small outbound connections to newly seen destinations, per host."""
    return S.post_download_beacon(_events(spark, root))


def post_download_beacon_after(spark: SparkSession, root: str) -> DataFrame:
    """Post-download beacons counted only within ten minutes after a risky download."""
    return S.post_download_beacon_after(_events(spark, root))


def dns_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-query DNS features: normalised name, labels, registered domain, entropy, encoded flag."""
    return features.dns_features(_events(spark, root))


def event_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Per-event flags and labels the signals share."""
    return features.event_enrichment(_events(spark, root))


def destination_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First/last contact and popularity of every external destination contacted from inside."""
    return features.destination_first_seen(_events(spark, root))


def connection_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Learned per-host, per-hour-of-day baseline of connections per minute."""
    return features.connection_baseline(_events(spark, root))


def baseline_connection_spike(spark: SparkSession, root: str) -> DataFrame:
    """Connection spikes judged against each host's learned hour-of-day baseline."""
    return features.baseline_connection_spike(_events(spark, root))


def iqr_volume_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which a host's connection count is an interquartile-rule outlier."""
    return features.iqr_volume_outliers(_events(spark, root))
