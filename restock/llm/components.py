"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: node, component.

    `links` has columns a and b, in any direction and with repeats.  In each round a node
    takes the smallest label around it, then the label of its label, so the number of
    rounds grows with the logarithm of the longest chain, not with its length.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        around = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("component").alias("near")))
        lower = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("low"))
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        new = stored(lower.join(target, "low").select(
            "node", F.least("low", "lower").alias("component"), (F.least("low", "lower") < F.col("component")).alias("moved")))
        labels = new.select("node", "component")
        if new.where("moved").isEmpty():
            return labels
