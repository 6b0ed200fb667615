"""Message-bus topics between the layers.

A topic carries records of (key, value) where value is a signal envelope as JSON. In a
deployment the topic is a Kafka topic (Spark's ``kafka`` source and sink); a folder of
JSON records with the same columns stands in for it where no broker is reachable, and
works with the same batch and streaming readers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.sources.schemas import SIGNAL_ENVELOPE

RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


@dataclass
class KafkaTopic:
    servers: str
    topic: str
    options: dict = field(default_factory=dict)


@dataclass
class FileTopic:
    path: str


def to_records(signals: DataFrame) -> DataFrame:
    """Key = source host, value = the envelope as JSON."""
    cols = [F.col(f.name) for f in SIGNAL_ENVELOPE.fields]
    return signals.select(F.col("src_ip").alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def publish_signals(signals: DataFrame, topic: KafkaTopic | FileTopic) -> None:
    records = to_records(signals)
    if isinstance(topic, KafkaTopic):
        (records.write.format("kafka").option("kafka.bootstrap.servers", topic.servers)
         .option("topic", topic.topic).options(**topic.options).save())
    else:
        # Envelopes repeat their field names in every record, which compression takes away.
        records.write.mode("append").option("compression", "gzip").json(topic.path)


def _parse(records: DataFrame) -> DataFrame:
    return records.select(F.from_json(F.col("value").cast("string"), SIGNAL_ENVELOPE).alias("s")).select("s.*")


def read_signals(spark: SparkSession, topic: KafkaTopic | FileTopic) -> DataFrame:
    """All signals on the topic, as envelope rows."""
    if isinstance(topic, KafkaTopic):
        records = (spark.read.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                   .option("subscribe", topic.topic).options(**topic.options).load())
    else:
        records = spark.read.schema(RECORD).json(topic.path)
    return _parse(records)


def stream_signals(spark: SparkSession, topic: KafkaTopic | FileTopic) -> DataFrame:
    """The topic as a stream of envelope rows."""
    if isinstance(topic, KafkaTopic):
        records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                   .option("subscribe", topic.topic).options(**topic.options).load())
    else:
        records = spark.readStream.schema(RECORD).json(topic.path)
    return _parse(records)
