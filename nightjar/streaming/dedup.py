"""Repeated deliveries removed from the event stream, however late an event arrives.

A repeated delivery repeats the whole row, ingest time included, so copies of an event lie
in one ingest hour. Each micro-batch is compared with the stored events of its own ingest
hours only, and what is new is appended there. Nothing is dropped for being late, no
state grows with the run, and a micro-batch that is run again adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.functions.network import micros
from nightjar.sources.schemas import NET_EVENTS
from nightjar.sources.sinks import read_stored
from nightjar.sources.tables import stream_files

HOUR = "ingest_hour"
STORED = T.StructType([*NET_EVENTS.fields, T.StructField(HOUR, T.LongType())])


def stored_events(spark: SparkSession, out: str) -> DataFrame:
    """The de-duplicated events at ``out``; none before the first micro-batch."""
    return read_stored(spark, out, STORED)


def append_new_events(batch: DataFrame, out: str) -> None:
    """Append the events of ``batch`` whose id is not stored yet in their ingest hour."""
    rows = batch.dropDuplicates(["event_id"]).withColumn(HOUR, F.floor(micros("ingest_time") / F.lit(3_600_000_000)))
    hours = [r[0] for r in rows.select(HOUR).distinct().collect()]
    known = stored_events(batch.sparkSession, out).where(F.col(HOUR).isin(hours)).select("event_id", HOUR)
    rows.join(known, ["event_id", HOUR], "left_anti").select(*STORED.names).write.mode("append").partitionBy(HOUR).parquet(out)


def run_dedup_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, pattern: str = "*.parquet",
                     files_per_trigger: int | None = None) -> None:
    """Append the new events of the files the source holds now to Parquet at ``out``;
    restartable from ``checkpoint``."""
    query = (stream_files(spark, NET_EVENTS, folder, pattern, files_per_trigger).writeStream
             .foreachBatch(lambda batch, _: append_new_events(batch, out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
