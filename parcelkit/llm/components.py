"""Connected components of a graph whose links don't fit in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.snapshot import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the links (a, b): each node's component is its smallest node.

    Every round gives a node the smallest label among itself and its neighbours, then follows that
    label's own label, so labels travel twice as far each time. Each round is written to the shared
    folder, and it ends when no label changes. A node with many links costs partial minima only.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label"))
                         .withColumnRenamed("a", "node"), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        hops = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        moved = materialize(
            labels.join(hops, "label").join(near, "node")
            .select("node", F.least("far", "near").alias("next"), "label"), "labels")
        changed = moved.where("next != label").limit(1).count()
        labels = moved.select("node", F.col("next").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")
