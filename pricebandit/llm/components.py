"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: (node, component).

    Each round a node takes the least label among itself and its neighbours, then
    the label of that label, so chains shorten by half.  Rounds end when no label
    changes.  Every round is written to the shared folder, so a lost executor costs
    one round at most.  Null ends are ignored.
    """
    links = links.select("a", "b").where("a != b")
    edges = cut_lineage(links.union(links.select("b", "a")).distinct(), "links")
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        least = labels.join(near, "node").select("node", F.least("component", "near").alias("mid"), F.col("component").alias("before"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        moved = cut_lineage(least.join(jump, "mid").select("node", F.least("mid", "far").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
