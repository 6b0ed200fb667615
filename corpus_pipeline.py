"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, sf_dir), with ``docs`` what the stage before it kept, and
returns a DataFrame; all but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightjar.llm.corpus import saved, table
from nightjar.llm.decontamination import clean_documents
from nightjar.llm.jaccard_join import one_of_each_group
from nightjar.llm.line_dedup import without_repeated_lines
from nightjar.llm.packing import default_tokenizer, pack_texts
from nightjar.llm.quality import good_documents, quality_model


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier refuses."""
    return good_documents(docs, quality_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three lines or more that an earlier document already has."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent or more of its five-word shingles."""
    return one_of_each_group(docs, shingle=5, similar=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that are mostly benchmark."""
    return clean_documents(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and fill sequences."""
    return pack_texts(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
