"""Removal of passages that repeat across documents, by overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.corpus import one_row_per_id, saved, table

# Every three consecutive lines, as two independent 64-bit hashes; windows of blank lines
# are left out.
_WINDOWS = """
    filter(transform(sequence(0, size(lines) - 3), i -> struct(
        i AS at,
        xxhash64(lines[i], lines[i + 1], lines[i + 2]) AS h1,
        xxhash64(lines[i + 2], lines[i], lines[i + 1]) AS h2,
        trim(concat(lines[i], lines[i + 1], lines[i + 2])) <> '' AS filled)), w -> w.filled)"""


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, starts): for each document, the first lines of its windows that occurred before.

    The first occurrence of a window is the one with the smallest document id, then line. First
    occurrences are written before the join, which lets Spark split a window that is in very
    many documents over several tasks."""
    windows = (docs.select("doc_id", F.split("text", "\n").alias("lines")).where("size(lines) >= 3 AND doc_id IS NOT NULL")
               .select("doc_id", F.explode(F.expr(_WINDOWS)).alias("w")).select("doc_id", "w.at", "w.h1", "w.h2"))
    first = saved(windows.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("h1", "h2", "first"), "line-dedup")
    return (windows.join(first, ["h1", "h2"]).where(F.struct("doc_id", "at") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("at").alias("starts")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text_left``, ``n_lines`` and ``n_removed``.

    Lines covered by any later occurrence of a repeated window go; overlapping windows
    count together, so a passage of any length from three lines up leaves no rest. Every
    distinct line keeps at least its first occurrence. Texts of fewer than three lines and
    rows without an id stay as they are; a null text stays null and has no lines."""
    repeated = repeated_windows(docs.select("doc_id", "text")).withColumnsRenamed({"doc_id": "repeat_id"})
    left = "array_except(sequence(0, size(lines) - 1), flatten(transform(starts, s -> array(s, s + 1, s + 2))))"
    # A line may occur twice among the lines kept, so positions are compared, not lines.
    return (docs.select(F.struct("*").alias("row")).join(repeated, F.col("row.doc_id") == F.col("repeat_id"), "left")
            .withColumn("lines", F.when(F.col("starts").isNotNull(), F.split("row.text", "\n")))
            .withColumn("left", F.expr(left))
            .select("row",
                    F.when(F.col("starts").isNull(), F.col("row.text"))
                    .otherwise(F.expr("array_join(transform(left, i -> lines[i]), '\n')")).alias("text_left"),
                    F.coalesce(F.regexp_count("row.text", F.lit("\n")) + 1, F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).cast("long").alias("n_removed")))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after the removal, and how many lines went."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("row.doc_id", F.col("text_left").alias("text"), "n_lines", "n_removed")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the remaining texts; a document that is nothing but repeats goes. Rows without
    an id stay as they are, and one row of each repeated id stays."""
    gone = (F.col("n_removed") > 0) & (F.trim("text_left") == "")
    return (remove_repeated_lines(one_row_per_id(docs, "line-dedup")).where(~gone | F.col("text_left").isNull())
            .select(*[(F.col("text_left") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns]))
