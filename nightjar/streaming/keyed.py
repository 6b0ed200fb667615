"""Running streams that keep their own state for each key in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch writes only what it changed instead of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def stateful_session(spark: SparkSession) -> Iterator[None]:
    """Within it, queries start with the state store that keyed state needs."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries that start within it for the first time split their state by the cores there are, not by the
    partitions of a shuffle: each part is a store of its own, which takes some megabytes even when empty."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_available(rows: DataFrame, out: str, checkpoint: str) -> None:
    """Append ``rows`` to Parquet files at ``out``, each once, until the sources hold nothing more."""
    with state_partitions(rows.sparkSession):
        query = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
                 .trigger(availableNow=True).start(out))
    query.awaitTermination()
