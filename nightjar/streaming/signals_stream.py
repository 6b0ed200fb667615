"""The eighteen signals computed continuously over a stream of network events.

Spark holds the events of an hour, and of the ten minutes after it, as state until the watermark has
passed them. Then the batch job's functions find the signals of all windows that start in that hour, so
the state is one copy of the events of the last hours, however many signals and windows use them.

Two signals look back further and have state of their own: exchange sessions, which may be of any length,
and the time since a pair's previous contact, which beacon timing needs however long ago that was.

Events arrive at most six hours after their event time, so none is dropped as late. The watermark follows
the earlier of an event's own time and its arrival, so an event stamped in the future closes no window early."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from nightjar.functions.network import event_time, hour_start, micros
from nightjar.operators import envelope
from nightjar.operators import signals as S
from nightjar.sources.schemas import NET_EVENTS
from nightjar.sources.sinks import read_stored, read_written, write_table
from nightjar.sources.tables import stream_files
from nightjar.streaming.keyed import start_available, state_partitions, stateful_session

# One minute more than events may be late, as the watermark excludes its own time.
ALLOWED_LATENESS = "361 minutes"
# Before and after every event.
START, END = dt.datetime(1, 1, 2), dt.datetime(9000, 1, 1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MINUTE_US, HOUR_US = 60_000_000, 3_600_000_000
# No window of a signal is longer than the time held after each hour.
HELD, HOUR = "70 minutes", "60 minutes"
# Entries that the hosts of one minute are spread over.
SLOTS = 8
# What the signals read of an event, beside its time.
EVENT_COLUMNS = ["log_type", "src_ip", "dest_ip", "dest_port", "protocol", "service", "dest_role", "action", "direction", "is_outbound",
                 "bytes_transferred", "bytes_sent", "bytes_received", "connection_count", "query", "query_type", "host", "server_name",
                 "filename", "mime_type", "reputation", "first_seen_days", "internal_hosts_contacting"]
# Signals with state of their own.
LONG_MEMORY = ("PERIODIC_BEACON", "COMMAND_EXCHANGE")
# End marks leave every column but the times empty.
MARKS = T.StructType([T.StructField(f.name, f.dataType) for f in NET_EVENTS.fields])
CONTACTS = "hour timestamp, src_ip string, dest_ip string, port int, t timestamp, before_us long"
SIGNAL_ROWS = ("signal_type string, src_ip string, dest_ip string, dest_port int, severity string, window_start timestamp, "
               "window_end timestamp, signal_time timestamp, attributes string")


class PreviousContact(StatefulProcessor):
    """Contacts of one host pair in order of time, each with the time of the one before.

    They come by complete hours, each with the minutes after it, so only the time of the last one stays."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "time_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last = self.last.get()[0] if self.last.exists() else None
        for hour_us, contacts in sorted((row.hour_us, sorted((c["time_us"], c["port"]) for c in row.contacts)) for row in rows):
            before = last
            for time_us, port in contacts:
                yield Row(hour=at_us(hour_us), src_ip=key[0], dest_ip=key[1], port=port, t=at_us(time_us), before_us=before)
                before = time_us
                if time_us < hour_us + HOUR_US:
                    last = time_us
        if last is not None:
            self.last.update((last,))


def at_us(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def contact_hours(events: DataFrame) -> DataFrame:
    """``held_hours`` of egress contacts, with the time of the host pair's previous one taken from keyed state."""
    contact = F.struct(micros("t").alias("time_us"), F.coalesce("dest_port", F.lit(-1)).alias("port"))
    found = (S.beacon_traffic(events).groupBy(F.window("t", HELD, HOUR), "src_ip", "dest_ip").agg(F.collect_list(contact).alias("contacts"))
             .select("src_ip", "dest_ip", micros("window.start").alias("hour_us"), "contacts")
             .groupBy("src_ip", "dest_ip").transformWithState(PreviousContact(), CONTACTS, "Append", "None"))
    before = F.when(F.col("before_us").isNotNull(), F.struct(F.timestamp_micros("before_us").alias("t")))
    return found.select("hour", "src_ip", "dest_ip", F.when(F.col("port") >= 0, F.col("port")).alias("dest_port"), "t", before.alias("prev"))


def window_signals(events: DataFrame) -> DataFrame:
    """The signals that need no more than the events of their window."""
    events = events.withColumnRenamed("t", "event_time").withColumn("ts", F.lit(None).cast("timestamp"))
    return reduce(DataFrame.unionByName, [envelope.envelope(name, signal(events)) for name, signal in S.SIGNALS.items() if name not in LONG_MEMORY])


def beacon_signals(rows: DataFrame) -> DataFrame:
    return envelope.envelope("PERIODIC_BEACON", S.regular_contacts(rows))


def held_hours(events: DataFrame) -> DataFrame:
    """Events of each hour and of the ten minutes after it, appended once the watermark has passed both. An
    entry holds one minute of some hosts, so a micro-batch writes only the minutes that it adds to."""
    minute, slot = F.floor(micros("t") / MINUTE_US).alias("minute"), F.pmod(F.hash("src_ip"), F.lit(SLOTS)).alias("slot")
    return (events.where("t IS NOT NULL").groupBy(F.window("t", HELD, HOUR), minute, slot).agg(F.collect_list(F.struct("t", *EVENT_COLUMNS)).alias("rows"))
            .select(F.col("window.start").alias("hour"), F.inline("rows")))


def signals_of_hours(hours: DataFrame, signals: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Signals whose windows start in one of ``hours``, which follow one another; None without any.

    A row in the first ten minutes of an hour is also held with the hour before. It counts once, in its own hour
    unless that is still to come."""
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        return None
    once = hours.where((hour_start("t") == F.col("hour")) | (F.col("hour") == F.lit(last))).drop("hour")
    return signals(once).where((F.col("window_start") >= F.lit(first)) & (F.col("window_start") < F.lit(last + dt.timedelta(hours=1))))


def timed_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events with their time ``t`` and its watermark, and a part without rows that only adds the watermark of
    the earlier of time and arrival, as Spark follows the slowest watermark of a query."""
    times = events.withColumns({"t": event_time(), "seen": F.least(event_time(), "ingest_time")})
    # Filters stay above the metrics, so that every watermark follows all events.
    timely = times.withWatermark("t", ALLOWED_LATENESS).observe("events", F.max("t").alias("latest"))
    return timely, times.withWatermark("seen", ALLOWED_LATENESS).where(F.col("seen") < F.lit(START))


def with_clock(rows: DataFrame, clock: DataFrame) -> DataFrame:
    return rows.unionByName(clock.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]))


def run_signals_stream(spark: SparkSession, folder: str, state_dir: str, pattern: str = "*.parquet",
                       files_per_trigger: int | None = None, close: bool = True) -> None:
    """Process the event files that the source holds now, from the checkpoints in ``state_dir`` on.

    ``close`` says that the input is complete: it moves the watermark past every event, which appends
    what is still open. Later events are then too late."""
    end = f"{state_dir}/end"

    def mark_end(*times: dt.datetime) -> None:
        marks = [tuple({"event_time": t, "ingest_time": t}.get(f.name) for f in NET_EVENTS.fields) for t in times]
        spark.createDataFrame(marks, MARKS).coalesce(1).write.mode("append").parquet(end)

    def source() -> tuple[DataFrame, DataFrame]:
        return timed_events(stream_files(spark, NET_EVENTS, folder, pattern, files_per_trigger).union(stream_files(spark, NET_EVENTS, end)))

    def run_hours(part: str, held: DataFrame, signals: Callable[[DataFrame], DataFrame]) -> None:
        def append(batch: DataFrame, number: int) -> None:
            # Written first, as every signal reads them. A micro-batch that is run again replaces what it wrote.
            path = f"{state_dir}/hours/{part}/{number}"
            write_table(batch, path)
            found = signals_of_hours(read_written(spark, path, batch.schema), signals)
            if found is not None:
                write_table(found, f"{state_dir}/signals/{part}/batch={number}")

        with state_partitions(spark):
            query = (held.writeStream.foreachBatch(append).option("checkpointLocation", f"{state_dir}/checkpoint/{part}")
                     .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()

    def run() -> None:
        events, clock = source()
        run_hours("windows", with_clock(held_hours(events), clock), window_signals)
        events, clock = source()
        run_hours("beacons", with_clock(contact_hours(events), clock), beacon_signals)
        events, clock = source()
        exchanges = envelope.envelope("COMMAND_EXCHANGE", S.command_exchange(events))
        start_available(with_clock(exchanges, clock), f"{state_dir}/signals/exchanges", f"{state_dir}/checkpoint/exchanges")

    with stateful_session(spark):
        mark_end()
        run()
        if close:
            # An event of no host far in the future.
            mark_end(END)
            run()


def stored_signals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The signals appended so far."""
    parts = [read_stored(spark, f"{state_dir}/signals/{part}", SIGNAL_ROWS) for part in ("windows", "beacons", "exchanges")]
    return reduce(DataFrame.unionByName, [part.select(*envelope.ENVELOPE_COLUMNS) for part in parts])
