"""Shared helpers of the corpus jobs: table reading, stable splits by id, bounded training
samples and Arrow-batched text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.session import run_dir

PIECE_CHARS = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written below the cluster's shared folder and read back: later steps start
    from the files, so a lost executor costs no recomputation of what came before."""
    path = f"{run_dir(rows.sparkSession, job)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def one_row_per_id(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` with one row of each repeated ``doc_id``, the first by a hash of all its columns.
    Rows without an id all stay. Only repeated ids are gathered; other rows stay in place.
    Columns may have any names and types, maps too."""
    repeated = saved(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("repeated_id")).agg(F.count("*").alias("n"))
                     .where("n > 1").select("repeated_id"), job)
    rows, same_id = docs.select(F.struct("*").alias("row")), F.col("row.doc_id") == F.col("repeated_id")
    first = (rows.join(repeated, same_id, "left_semi").groupBy("row.doc_id")
             .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")).select("row"))
    return rows.join(repeated, same_id, "left_anti").union(first).select("row.*")


def fold(parts: int, column: str = "doc_id") -> Column:
    """Stable remainder of an id: crc32 of its text modulo ``parts``; null for a null id."""
    return F.crc32(F.col(column).cast("string")) % parts


def held_out(parts: int, remainder: int) -> Column:
    """True for the rows kept away from training; a null id is never held out."""
    return F.coalesce(fold(parts) == remainder, F.lit(False))


def hashed_sample(rows: DataFrame, label: str, per_label: int, *key: str) -> DataFrame:
    """At most ``per_label`` rows of each value of ``label``: the first by the hash of ``key``.

    The hashes of a common value are cut to the lowest share that holds about four times as
    many rows as wanted, so no task sorts all rows of a value, however many there are."""
    place = F.xxhash64(*key)
    # One row for each value, as many as the models have classes.
    share = F.broadcast(rows.groupBy(F.col(label).alias("value")).agg((4 * per_label / F.count("*")).alias("share")))
    low = rows.join(share, F.col(label) == F.col("value")).where(place / F.lit(2.0**64) + 0.5 <= F.col("share")).drop("value", "share")
    order = Window.partitionBy(label).orderBy(place, *key)
    return low.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place")


def sampled_ids(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, ``label``) of at most ``per_label`` ids for each label value: the same ids on
    every run, and few enough to broadcast. Rows without an id or a label are left out."""
    return hashed_sample(rows.select("doc_id", label).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()),
                         label, per_label, "doc_id")


def annotate(docs: DataFrame, keep: list[str], schema: str, function: Callable[..., list[list]],
             inputs: tuple[str, ...] = ("text",)) -> DataFrame:
    """Columns ``keep`` as the struct ``row``, plus the columns that ``function`` makes.

    ``function`` gets the values of ``inputs`` in one Arrow batch (None for null), a list for
    each, and returns one list of values for each column of ``schema``. Keeping the input in
    a struct leaves room for any column names in it."""
    row = T.StructType([docs.schema[c] for c in keep])
    added = T._parse_datatype_string(schema)
    out = T.StructType([T.StructField("row", row, False), *added.fields])
    columns = [c for c in docs.columns if c in keep or c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            made = function(*(batch.column(c).to_pylist() for c in inputs))
            kept = [batch.column(c) for c in keep]
            fields = [batch.schema.field(c) for c in keep]
            arrays = [pa.StructArray.from_arrays(kept, fields=fields)]
            arrays += [pa.array(v, type=t) for v, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return docs.select(*columns).mapInArrow(run, out)


def pieces(texts: list, limit: int = PIECE_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Blocks of about ``limit`` characters: (row numbers, texts). A longer text comes in
    several pieces with the same row number, so that no block outgrows memory. It is cut at
    blanks; only a single word longer than ``limit`` is cut inside."""
    rows, block, size = [], [], 0
    for i, text in enumerate(texts):
        text = text or ""
        start = 0
        while start < len(text) or not start:
            end = start + limit
            if end < len(text):
                blank = max(text.rfind(b, start + 1, end + 1) for b in " \n\t")
                end = blank if blank > 0 else end
            part, start = text[start:end], end
            if size + len(part) > limit and rows:
                yield rows, block
                rows, block, size = [], [], 0
            rows.append(i)
            block.append(part)
            size += len(part)
    if rows:
        yield rows, block
