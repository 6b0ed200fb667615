"""Readers for the telemetry tables and the catalogues, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nightjar.sources.schemas import NET_EVENTS, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root`` with its fixed schema.

    The explicit schema keeps column pruning and predicate push-down at the scan and
    makes a drifting file fail loudly instead of changing types.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False,
              corrupt_column: str | None = None) -> DataFrame:
    """JSON records with a fixed schema: an array or one object per file (``multi_line``),
    or one object per line. Unparseable records are dropped, or kept as text in
    ``corrupt_column``."""
    reader = spark.read.option("multiLine", multi_line)
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType(), True)])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    else:
        reader = reader.option("mode", "DROPMALFORMED")
    return reader.schema(schema).json(path)


def read_events_json(spark: SparkSession, path: str, multi_line: bool = False,
                     corrupt_column: str | None = None) -> DataFrame:
    """Network events from JSON files (see ``read_json``)."""
    return read_json(spark, path, NET_EVENTS, multi_line, corrupt_column)


def read_table_json(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Table ``name`` (a rule catalogue, a vendor login log, ...) exported as JSON, read
    with the table's fixed schema; vendor exports are usually one array per file."""
    return read_json(spark, path, TABLES[name], multi_line)


def stream_files(spark: SparkSession, schema, folder: str, pattern: str = "*.parquet",
                 files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` whose names match ``pattern`` as a stream, oldest file
    first; ``files_per_trigger`` bounds the files of one micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
