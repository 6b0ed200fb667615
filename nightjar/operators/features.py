"""Per-event features and learned baselines that the signals and hunts share.

Row-wise features are plain projections. Baselines are aggregates over the whole event
table; they shuffle only small per-minute counts, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import dns
from nightjar.functions.network import (
    event_time,
    internal_flag,
    is_external,
    is_internal,
    ladder,
    micros,
    peer_name,
    risky_file,
    service_label,
    utc_date,
    utc_hour_of_day,
)
from nightjar.operators.signals import timed
from nightjar.operators.windows import roll_up, count_rows

MINUTE_US = 60_000_000


def dns_features(events: DataFrame) -> DataFrame:
    """One row per DNS event with a query: normalised name, labels, entropy, encoding."""
    rows = events.filter((F.col("protocol") == "DNS") & F.col("query").isNotNull())
    ql = F.lower("query")
    parts = dns.labels(ql)
    left = parts.getItem(0)
    return rows.select(
        "event_id",
        ql.alias("query_lower"),
        left.alias("left_label"),
        F.size(parts).cast("int").alias("label_count"),
        dns.registered_domain(ql).alias("registered_domain"),
        dns.shannon_entropy(left).alias("label_entropy"),
        dns.is_encoded_label(left).alias("is_encoded"),
    )


def event_enrichment(events: DataFrame) -> DataFrame:
    """One row per event with direction classes, service label, peer name and risky file."""
    src_int, dest_int = internal_flag("src_ip"), internal_flag("dest_ip")
    return events.select(
        "event_id",
        event_time().alias("event_time"),
        src_int.alias("src_internal"),
        dest_int.alias("dest_internal"),
        (src_int & F.col("dest_ip").isNotNull() & ~dest_int).alias("is_egress"),
        service_label("dest_port").alias("service_label"),
        peer_name().alias("peer_name"),
        risky_file().alias("risky_file"),
    )


def destination_first_seen(events: DataFrame) -> DataFrame:
    """First and last contact, distinct internal hosts and connections per external
    destination contacted from inside, over the whole table."""
    rows = timed(events).filter(is_internal("src_ip") & is_external("dest_ip"))
    return rows.groupBy("dest_ip").agg(
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
        F.count_distinct("src_ip").alias("internal_hosts"),
        F.count(F.lit(1)).alias("connections"),
    )


def _minute_counts(events: DataFrame) -> DataFrame:
    """Rows per (internal src_ip, minute) for minutes holding rows."""
    rows = timed(events).filter(is_internal("src_ip"))
    us = micros("t")
    return rows.groupBy("src_ip", (us - F.pmod(us, F.lit(MINUTE_US))).alias("_m")).agg(count_rows("n"))


def connection_baseline(events: DataFrame) -> DataFrame:
    """Per internal host and UTC hour of day: mean and population deviation of rows per
    minute over every minute of that hour on every day the table covers (empty minutes
    count as zero). Computed from sums of counts and of squared counts, so only
    non-empty minutes are ever materialised."""
    timed_rows = timed(events)
    # Number of UTC days the table covers: one scalar.
    days = timed_rows.select(utc_date("t").alias("_d")).distinct().count()
    minutes = _minute_counts(events).withColumn("hour_of_day", utc_hour_of_day(F.timestamp_micros("_m")))
    sums = minutes.groupBy("src_ip", "hour_of_day").agg(
        F.sum("n").alias("_s1"), F.sum(F.col("n") * F.col("n")).alias("_s2"))
    hosts = minutes.select("src_ip").distinct().withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = hosts.join(sums, ["src_ip", "hour_of_day"], "left")
    m = F.lit(days * 60).cast("long")
    s1 = F.coalesce("_s1", F.lit(0)).cast("decimal(38,0)")
    s2 = F.coalesce("_s2", F.lit(0)).cast("decimal(38,0)")
    var = ((s2 * m - s1 * s1).cast("double") / (m.cast("double") * m.cast("double")))
    return grid.select(
        "src_ip",
        F.col("hour_of_day").cast("int"),
        (s1.cast("double") / m).alias("mean_per_minute"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev_per_minute"),
        m.alias("minutes"),
    )


def baseline_connection_spike(events: DataFrame) -> DataFrame:
    """Minutes in which an internal host's connections exceed its own hour-of-day
    baseline by more than three deviations."""
    base = connection_baseline(events)
    counts = timed(events).filter(is_internal("src_ip"))
    win = roll_up(counts, ["src_ip"], "t", 60, 60, partials=[count_rows()],
                  finals=[F.sum("_n").alias("connection_count")])
    win = win.withColumn("hour_of_day", utc_hour_of_day("window_start"))
    out = win.join(base, ["src_ip", "hour_of_day"]).filter(F.col("stddev_per_minute") > 0)
    dev = (F.col("connection_count") - F.col("mean_per_minute")) / F.col("stddev_per_minute")
    out = out.withColumn("deviation_score", dev).filter(F.col("deviation_score") > 3)
    sev = ladder(F.col("deviation_score"), [(">", 5, "CRITICAL"), (">", 4, "HIGH")], "MEDIUM")
    return out.select("src_ip", "window_start", "window_end", "connection_count",
                      F.col("mean_per_minute").alias("baseline_mean"),
                      F.col("stddev_per_minute").alias("baseline_stddev"),
                      "deviation_score", sev.alias("severity"))


def iqr_volume_outliers(events: DataFrame) -> DataFrame:
    """Minutes whose connection count lies above Q3 + 1.5 IQR of the host's non-empty
    minutes. The exact percentile keeps a value -> frequency map per host, whose size is
    bounded by the distinct per-minute counts, not by the rows."""
    counts = _minute_counts(events)
    q = counts.groupBy("src_ip").agg(
        F.percentile(F.col("n").cast("double"), F.lit(0.25)).alias("q1"),
        F.percentile(F.col("n").cast("double"), F.lit(0.75)).alias("q3"),
    ).withColumn("upper_fence", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    out = counts.join(q, "src_ip").filter(F.col("n") > F.col("upper_fence"))
    return out.select(
        "src_ip",
        F.timestamp_micros("_m").alias("window_start"),
        F.timestamp_micros(F.col("_m") + F.lit(MINUTE_US)).alias("window_end"),
        F.col("n").cast("long").alias("connection_count"),
        "q1", "q3", "upper_fence",
    )
