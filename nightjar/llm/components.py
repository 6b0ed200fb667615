"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.corpus import saved


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): the smallest starting label that is reachable from each node.

    ``nodes`` has every node once with its own ``label``; ``links`` has pairs ``a``, ``b`` in one
    direction. Each step takes the smallest label among the neighbours, then the label
    of the node that this label belongs to, so long chains shorten fast. Labels are written
    at each step; only the number of changes comes to the driver."""
    both = saved(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    now = saved(nodes.select("node", "label", F.col("label").alias("first")), "components")
    while True:
        near = (both.join(now.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        reached = now.join(near, "node", "left").withColumn("to", F.least("label", "near"))
        beyond = now.select(F.col("first").alias("to"), F.col("label").alias("beyond"))
        after = saved(reached.join(beyond, "to", "left").select("node", F.least("to", "beyond").alias("label"), "first",
                                                                 (F.least("to", "beyond") < F.col("label")).alias("moved")), "components")
        now = after.select("node", "label", "first")
        if after.where("moved").isEmpty():
            return now.select("node", "label")
