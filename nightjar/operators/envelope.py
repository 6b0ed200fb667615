"""The signal envelope: every signal's rows in one schema, metrics packed as JSON.

Each signal scans the events for itself, with its own columns and filters pushed into the
Parquet files, so no copy of the events takes memory or disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.operators import signals as S

ENVELOPE_COLUMNS = ["signal_type", "src_ip", "dest_ip", "dest_port", "severity", "window_start", "window_end",
                    "signal_time", "attributes"]
_FIXED = {"src_ip", "dest_ip", "dest_port", "severity", "window_start", "window_end"}


def envelope(signal_type: str, rows: DataFrame) -> DataFrame:
    """Signal rows in the envelope: fixed columns, signal_time = window_end, other
    columns as a JSON object by name (nulls kept)."""
    extra = [c for c in rows.columns if c not in _FIXED]
    dest_ip = F.col("dest_ip") if "dest_ip" in rows.columns else F.lit(None).cast("string")
    dest_port = F.col("dest_port").cast("int") if "dest_port" in rows.columns else F.lit(None).cast("int")
    attrs = F.to_json(F.struct(*[F.col(c) for c in extra]), {"ignoreNullFields": "false"})
    return rows.select(F.lit(signal_type).alias("signal_type"), "src_ip", dest_ip.alias("dest_ip"),
                       dest_port.alias("dest_port"), "severity", "window_start", "window_end",
                       F.col("window_end").alias("signal_time"), attrs.alias("attributes"))


def all_signals(events: DataFrame) -> DataFrame:
    """Union of the eighteen signals in the envelope."""
    return reduce(DataFrame.unionByName, [envelope(name, fn(events)) for name, fn in S.SIGNALS.items()])
