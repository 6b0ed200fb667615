"""Table sinks: Parquet folders below the shared folder, written idempotently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet. With partitions, an overwrite replaces only the partitions
    present in ``df`` (dynamic overwrite), so rerunning a job rewrites the same files."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A written table with the types it was written with. The schema keeps partition values
    such as rule "001" as text, makes a table without rows readable, and gives null for
    columns that older files lack."""
    return spark.read.schema(schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """As ``read_written``, and no rows while nothing has been written to ``path``."""
    try:
        return read_written(spark, path, schema)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    write_table(df, path, partition_by)
    return read_written(df.sparkSession, path, df.schema)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines into ``path``, a folder that must not exist yet (for
    hand-off files such as normalised logins or travel detections). Times keep their
    microseconds and UTC offset."""
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
