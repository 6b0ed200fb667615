"""Impossible-travel detection over the four vendor login feeds read as streams.

Each micro-batch adds its successful logins to a stored table and works out anew the
detections of the users it touches. A login therefore pairs by its own time, however late
it arrives, and detections that it changes or withdraws are corrected. Results are
appended with the number of their micro-batch, and readers take each user's latest. A
micro-batch that runs again adds copies of logins, which form no pairs, and a newer result.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.operators import identity as I
from nightjar.sources.schemas import AD_LOGONS, ENTRA_SIGNINS, OKTA_EVENTS, VPN_LOGINS
from nightjar.sources.sinks import read_stored, read_written
from nightjar.sources.tables import stream_files

SOURCES = {
    "entra_signins": (ENTRA_SIGNINS, I.normalize_entra),
    "okta_events": (OKTA_EVENTS, I.normalize_okta),
    "vpn_logins": (VPN_LOGINS, I.normalize_vpn),
    "ad_logons": (AD_LOGONS, I.normalize_ad),
}

TRAVEL = """detection_type string, severity string, user_id string, previous_source string, current_source string,
    previous_city string, current_city string, previous_time timestamp, current_time timestamp, elapsed_minutes double,
    distance_km double, speed_kmh double, current_ip string, mfa_result string, device_trust string,
    asn_reputation string, risk_score int"""
# ``travel`` is null in the row that says only that a user was looked at.
RESULTS = f"user_id string, travel struct<{TRAVEL}>, batch long, attempt long"


def correct_detections(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store the logins of ``batch`` and the present detections of their users."""
    new = I.successful(batch).select(*I.COLUMNS)
    new.write.mode("append").parquet(f"{state_dir}/logins")
    logins = read_written(batch.sparkSession, f"{state_dir}/logins", new.schema)
    users = new.select(F.col("user_id").alias("touched")).distinct()
    found = I.impossible_travel(logins.join(users, F.col("user_id").eqNullSafe(F.col("touched")), "left_semi"))
    looked_at = users.select(F.col("touched").alias("user_id"), F.lit(None).cast(f"struct<{TRAVEL}>").alias("travel"))
    (looked_at.unionByName(found.select("user_id", F.struct(*I.TRAVEL_COLUMNS).alias("travel")))
     .withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(time.time_ns()).cast("long")})
     .write.mode("append").parquet(f"{state_dir}/results"))


def stored_travel(spark: SparkSession, state_dir: str) -> DataFrame:
    """The detections as they stand; none before the first micro-batch."""
    results = read_stored(spark, f"{state_dir}/results", RESULTS)
    latest = (results.groupBy(F.col("user_id").alias("known")).agg(F.max(F.struct("batch", "attempt")).alias("latest"))
              .select("known", F.col("latest.batch").alias("last_batch"), F.col("latest.attempt").alias("last_attempt")))
    current = (F.col("user_id").eqNullSafe(F.col("known")) & (F.col("batch") == F.col("last_batch")) &
               (F.col("attempt") == F.col("last_attempt")))
    return results.where("travel IS NOT NULL").join(latest, current, "left_semi").select("travel.*")


def login_stream(spark: SparkSession, folders: dict[str, tuple[str, str]],
                 files_per_trigger: int | None = None) -> DataFrame:
    """The four vendor feeds as one stream of normalised logins. ``folders`` maps each
    source table name to (folder, file name pattern)."""
    parts = []
    for name, (schema, normalize) in SOURCES.items():
        folder, pattern = folders[name]
        parts.append(normalize(stream_files(spark, schema, folder, pattern, files_per_trigger)))
    return reduce(DataFrame.unionByName, parts)


def run_travel_stream(spark: SparkSession, folders: dict[str, tuple[str, str]], state_dir: str,
                      files_per_trigger: int | None = None) -> None:
    """Process what the four sources hold now, from the checkpoint in ``state_dir`` on."""
    query = (login_stream(spark, folders, files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: correct_detections(batch, batch_id, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
