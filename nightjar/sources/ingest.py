"""Ingest of raw network telemetry: fixed schema, quarantine of unusable rows, one row per
event_id, written partitioned by UTC event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.network import event_time, utc_date
from nightjar.operators.correlate import broadcast_if_small
from nightjar.sources.schemas import NET_EVENTS

# Up to this many ids of repeated events are sent to every executor.
MAX_BROADCAST_IDS = 2_000_000
CLEAN_COLUMNS = [f.name for f in NET_EVENTS.fields if f.name != "ts"]


def _reason() -> F.Column:
    return (F.when(event_time().isNull(), "no event time")
            .when(F.col("src_ip").isNull() | ~F.col("src_ip").rlike(r"\S"), "no source address"))


def one_delivery(events: DataFrame) -> DataFrame:
    """One row per event_id. Deliveries of an event are equal, and most events have one: those that
    have more are found from the ids alone, and only their rows are compared."""
    again = events.groupBy("event_id").count().where("count > 1 AND event_id IS NOT NULL").select("event_id", F.lit(True).alias("again"))
    marked = events.join(broadcast_if_small(again, MAX_BROADCAST_IDS), "event_id", "left")
    once = F.col("again").isNull() & F.col("event_id").isNotNull()
    repeated = marked.where(~once).dropDuplicates(["event_id"])
    return marked.where(once).unionByName(repeated).select(*events.columns)


def clean_events(events: DataFrame) -> DataFrame:
    """Usable events: event_time filled from ts, other columns unchanged, plus the UTC
    ``event_date`` used as the table partition."""
    ok = one_delivery(events.filter(_reason().isNull())).withColumn("event_time", event_time())
    return ok.select(*CLEAN_COLUMNS, utc_date("event_time").alias("event_date"))


def quarantined_events(events: DataFrame) -> DataFrame:
    """Unusable events, one row per event_id, with the ``reason``."""
    return events.withColumn("reason", _reason()).filter(F.col("reason").isNotNull()).dropDuplicates(["event_id"])
