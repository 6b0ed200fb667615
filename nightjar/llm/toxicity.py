"""Toxicity scores of documents from averaged subword embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.corpus import held_out, table
from nightjar.llm.subword import Bag, classify, learn

TOXIC_BAG = Bag(sizes=(3, 4, 5, 6), words=True, fold_case=True)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents not held out.

    ``score`` is the probability that the whole text is toxic; ``predicted`` is 1 from 0.5."""
    docs, out = table(spark, root, "documents"), held_out(5, 0)
    labels = table(spark, root, "labels").where(~out)
    model = learn(docs, labels, "toxic", TOXIC_BAG)
    return (classify(docs.select("doc_id", "text"), model, ["doc_id"])
            .select("row.doc_id", "score")
            .select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
