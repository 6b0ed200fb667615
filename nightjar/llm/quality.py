"""Quality scores of documents from learned word and character n-gram vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.corpus import held_out, table
from nightjar.llm.subword import Bag, Model, classify, learn

QUALITY_BAG = Bag(sizes=(3, 4), words=True, fold_case=False)
ACCEPT_FROM = 0.3


def quality_model(spark: SparkSession, root: str) -> Model:
    """Model learned from the labelled documents not held out."""
    labels = table(spark, root, "labels").where(~held_out(5, 0))
    return learn(table(spark, root, "documents"), labels, "quality", QUALITY_BAG)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``score`` is the probability that the whole text is good;
    ``predicted`` is 1 from 0.3, so that only clear junk is refused."""
    docs = table(spark, root, "documents")
    return (classify(docs.select("doc_id", "text"), quality_model(spark, root), ["doc_id"])
            .select("row.doc_id", "score")
            .select("doc_id", held_out(5, 0).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, model: Model, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accept_from``, columns unchanged."""
    return classify(docs, model, docs.columns).where(F.col("score") >= accept_from).select("row.*")
