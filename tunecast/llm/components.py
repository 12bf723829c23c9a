"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.llm.store import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for the nodes of ``edges`` (a, b); the label is the least node.

    Each round takes the least label among a node's neighbours and then that
    label's own label, which halves the way still to go, and writes the labels.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        stepped = (labels.join(near, "node")
                   .select("node", F.col("label").alias("old"), F.least("label", "near").alias("via")))
        jumped = (stepped.join(labels.select(F.col("node").alias("via"), F.col("label").alias("far")), "via")
                  .select("node", "old", F.least("via", "far").alias("label")))
        after = stored(jumped, "labels")
        labels = after.drop("old")
        if after.where("label <> old").isEmpty():
            return labels
