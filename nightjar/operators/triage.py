"""Where to look first: hosts ranked by day, and machines that have gone quiet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.network import event_time, is_internal, micros, utc_date

HOUR_US = 3_600_000_000
SEVERITIES = ("critical", "high", "medium", "low")
# What one more signal of a severity, or one more detection, adds to a host's score of the day.
WEIGHTS = {"critical_signals": 30.0, "high_signals": 10.0, "medium_signals": 3.0, "low_signals": 1.0, "detection_count": 50.0}


def host_triage_score(signals: DataFrame, detections: DataFrame) -> DataFrame:
    """Internal hosts by UTC day with their signals by severity, detections, score and rank.

    Ranks come from the number of hosts of each score, so no task sorts the hosts of a day;
    equal scores share a rank."""
    level = F.lower("severity")
    events = signals.select(utc_date("signal_time").alias("day"), "src_ip", F.lit(1).alias("signal_count"),
                            *[F.when(level == s, 1).otherwise(0).alias(f"{s}_signals") for s in SEVERITIES], F.lit(0).alias("detection_count"))
    found = detections.select(utc_date("detected_at").alias("day"), "src_ip", F.lit(0).alias("signal_count"),
                              *[F.lit(0).alias(f"{s}_signals") for s in SEVERITIES], F.lit(1).alias("detection_count"))
    counts = ["signal_count", *[f"{s}_signals" for s in SEVERITIES], "detection_count"]
    hosts = events.union(found).where(is_internal("src_ip")).groupBy("day", "src_ip").agg(*[F.sum(c).alias(c) for c in counts])
    hosts = hosts.withColumn("score", sum((F.col(c) * weight for c, weight in WEIGHTS.items()), F.lit(0.0)))
    higher = Window.partitionBy("day").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (hosts.groupBy("day", "score").agg(F.count("*").alias("n"))
             .select("day", "score", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int").alias("day_rank")))
    return hosts.join(ranks, ["day", "score"]).select("day", "src_ip", *counts, "score", "day_rank")


def sensor_silence(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Stretches of an hour or more in which an asset sends nothing, and how many events were sent to it meanwhile.

    A silence is longer than the events of one clock hour can be apart, so each hour's first and last
    event are enough to find it. The span of the whole table bounds the first and last silence."""
    rows = events.select("event_id", "src_ip", "dest_ip", micros(event_time()).alias("at_us")).where("at_us IS NOT NULL")
    start, end = rows.agg(F.min("at_us"), F.max("at_us")).first()
    if start is None:
        start, end = 0, -1
    known = assets.select("asset_ip", "hostname", "role", "criticality")
    hours = rows.groupBy(F.col("src_ip").alias("asset_ip"), F.floor(F.col("at_us") / HOUR_US)).agg(F.min("at_us").alias("first"), F.max("at_us").alias("last"))
    edges = known.select("asset_ip", F.explode(F.array(*[F.struct(F.lit(t).alias("first"), F.lit(t).alias("last")) for t in (start, end)])).alias("e"))
    sent = hours.select("asset_ip", "first", "last").join(known.select("asset_ip"), "asset_ip", "left_semi").union(edges.select("asset_ip", "e.first", "e.last"))
    later = F.lead("first").over(Window.partitionBy("asset_ip").orderBy("first", "last"))
    silences = sent.select("asset_ip", F.col("last").alias("from_us"), later.alias("to_us")).where(F.col("to_us") - F.col("from_us") >= HOUR_US)
    touched = F.explode(F.sequence(F.floor(F.col("from_us") / HOUR_US), F.floor(F.col("to_us") / HOUR_US)))
    received = (rows.select(F.col("dest_ip").alias("asset_ip"), "event_id", "at_us", F.floor(F.col("at_us") / HOUR_US).alias("hour"))
                .join(silences.withColumn("hour", touched), ["asset_ip", "hour"]).where("at_us BETWEEN from_us AND to_us")
                .groupBy("asset_ip", "from_us").agg(F.count_distinct("event_id").alias("n")))
    return (silences.join(received, ["asset_ip", "from_us"], "left").join(known, "asset_ip")
            .select("asset_ip", "hostname", "role", "criticality", F.timestamp_micros("from_us").alias("silence_start"),
                    F.timestamp_micros("to_us").alias("silence_end"), ((F.col("to_us") - F.col("from_us")) / 60e6).alias("silence_minutes"),
                    F.coalesce("n", F.lit(0)).alias("received_count")))
