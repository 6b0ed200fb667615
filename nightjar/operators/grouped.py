"""Grouped pandas functions over many small groups.

``applyInPandas`` starts one Python call per group; with thousands of small groups
(one per host and signal type, say) that overhead dominates. Here rows are hashed on
the group keys into a bounded number of slots and one Python call handles a slot,
treating its groups apart with one sort. Each group is still handled whole by one call,
and the slots spread the groups over all tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOT = "_slot"
# Slots per shuffle partition: enough that slots stay small and spread evenly.
SLOTS_PER_PARTITION = 4


def apply_per_slot(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: T.StructType, slots: int | None = None) -> DataFrame:
    """``fn`` applied to slots of whole groups of ``keys``: each call receives every row
    of some groups (the ``_slot`` column removed) and must treat the groups apart itself,
    which lets it vectorise over many small groups at once."""
    keys = list(keys)
    if slots is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slots = max(1, partitions * SLOTS_PER_PARTITION)
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.drop(columns=[SLOT]))[names]

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    slotted = df.withColumn(SLOT, F.pmod(F.xxhash64(*keys), F.lit(slots)))
    return slotted.groupBy(SLOT).applyInPandas(run, schema)
