"""Keyed upsert of detections into the stored detection table.

Signals arrive in ingest batches (UTC hours of ingest time). After each batch, the
detections over all signals ingested so far are merged into the store by detection id:
a new id is inserted, a known id is replaced, and an id that no longer occurs keeps its
last written row. Every stored row records the batch that wrote it, and a row only
replaces one written by an earlier batch, so rerunning any batch leaves the store
unchanged. The store is append-only (merged on read), so a merge never deletes files.

A batch does not change every detection. A new signal at time t can only change
completions in [t, t + W] and incident starts and evidence in [t, t + 2W]; computing
those needs the signals from t - 2W. ``detection_changes`` therefore computes, for every
batch at once, only the detections in the ranges its signals touch, from the signals
ingested up to that batch: each signal is copied into the (few) batches whose ranges
cover it, found by an equi-join on (source host, hour of signal time).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.functions.network import micros
from nightjar.operators import correlate as C
from nightjar.sources.sinks import read_stored

HOUR_US = 3_600_000_000
BATCH = "_batch"
BUCKET = "_hb"
WRITTEN = "written_batch"


def ingest_hour(col: str = "ingest_time") -> Column:
    """Batch number of a row: its UTC hour of ingest since the epoch."""
    return F.floor(micros(col) / F.lit(HOUR_US))


def _hours(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(F.floor(lo / F.lit(HOUR_US)), F.floor(hi / F.lit(HOUR_US))))


def detection_changes(signals: DataFrame, rules: DataFrame, batch: str = BATCH) -> DataFrame:
    """Detections (with ``batch``) that each batch writes: those over signals of batches
    up to it, in the ranges touched by its own signals. ``rules`` must be valid rules."""
    span = 2 * C.longest_span_us(rules)
    sig = C.usable_signals(signals).withColumn(batch, F.col(batch).cast("long")) \
        .withColumn("_t", micros("signal_time"))
    touched = sig.groupBy("src_ip", batch, F.floor(F.col("_t") / F.lit(HOUR_US)).alias("_g")).agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    inputs = touched.select("src_ip", F.col(batch).alias("_into"), (F.col("_lo") - span).alias("_in_lo"),
                            (F.col("_hi") + span).alias("_in_hi"))
    inputs = inputs.select("*", _hours(F.col("_in_lo"), F.col("_in_hi")).alias(BUCKET))
    placed = sig.withColumn(BUCKET, F.floor(F.col("_t") / F.lit(HOUR_US))).join(inputs, ["src_ip", BUCKET]) \
        .filter((F.col(batch) <= F.col("_into")) & F.col("_t").between(F.col("_in_lo"), F.col("_in_hi")))
    placed = placed.select(*[c for c in signals.columns if c != batch], F.col("_into").alias(batch)) \
        .dropDuplicates(["signal_id", batch])
    det = C.detection_table(placed, rules, entity=("src_ip", batch))
    outputs = touched.select("src_ip", batch, F.col("_lo").alias("_out_lo"), (F.col("_hi") + span).alias("_out_hi"))
    outputs = outputs.select("*", _hours(F.col("_out_lo"), F.col("_out_hi")).alias(BUCKET))
    d = micros("detected_at")
    keyed = det.withColumn(BUCKET, F.floor(d / F.lit(HOUR_US)))
    cond = ((keyed["src_ip"] == outputs["src_ip"]) & (keyed[batch] == outputs[batch]) &
            (keyed[BUCKET] == outputs[BUCKET]) & d.between(outputs["_out_lo"], outputs["_out_hi"]))
    return keyed.join(outputs, cond, "left_semi").drop(BUCKET)


MERGE = "merge"


def _latest(rows: DataFrame, cols: list[str]) -> DataFrame:
    """One row per detection id: the one written by the latest batch."""
    rest = [c for c in cols if c != "detection_id"]
    latest = rows.groupBy("detection_id").agg(F.max_by(F.struct(*rest), F.col(WRITTEN)).alias("r"))
    return latest.select("detection_id", "r.*")


STORE_SCHEMA = T.StructType([
    *(T.StructField(c, T.StringType()) for c in ("detection_id", "rule_id", "src_ip", "detection_type", "severity", "confidence")),
    T.StructField("detected_at", T.TimestampType()), T.StructField("first_signal_time", T.TimestampType()),
    T.StructField("signal_count", T.LongType()), T.StructField("evidence_ids", T.ArrayType(T.LongType())),
    T.StructField(WRITTEN, T.LongType())])


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all merges; none while nothing was merged yet."""
    return read_stored(spark, store, STORE_SCHEMA)


def merge_detections(spark: SparkSession, store: str, changes: DataFrame, batch: str = BATCH) -> int:
    """Merge ``changes`` (detection rows with ``batch``) into the store at ``store``.

    The store is append-only and merged on read: each merge adds, in a folder of its own,
    only the rows that are newer than what the store holds for their id (a later batch,
    or an id not stored yet), and readers take per id the row of the latest batch. A
    rerun of any batch therefore adds nothing. Returns the number of rows added."""
    cols = [*C.DETECTION_COLUMNS, WRITTEN]
    new = _latest(changes.withColumn(WRITTEN, F.col(batch).cast("long")).select(*cols), cols)
    known = _stored_rows(spark, store).groupBy("detection_id").agg(F.max(WRITTEN).alias("_known"))
    new = new.join(known, "detection_id", "left") \
        .filter(F.col("_known").isNull() | (F.col(WRITTEN) > F.col("_known"))).drop("_known")
    new = new.persist()
    added = new.count()
    if added:
        new.write.mode("errorifexists").parquet(f"{store}/{MERGE}=m{uuid.uuid4().hex}")
    new.unpersist()
    return added


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored detections, one row per id as last written, in the detection-table columns."""
    rows = _stored_rows(spark, store)
    return _latest(rows.select(*C.DETECTION_COLUMNS, WRITTEN), [*C.DETECTION_COLUMNS, WRITTEN]) \
        .select(*C.DETECTION_COLUMNS)
