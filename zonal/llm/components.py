"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of an edge; a component is named by its smallest id.

    ``edges`` has columns a and b. In each round every node is merged into its
    smallest neighbour, and the edges between merged nodes go; a star takes one
    round. No node's edges are gathered in one place.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("component", F.col("id"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        merged = merged.select("node", F.least("node", "least").alias("into")).checkpoint()
        to_a = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        to_b = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        edges = (
            edges.join(to_a, "a")
            .join(to_b, "b")
            .where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct()
            .checkpoint()
        )
        labels = (
            labels.join(merged, labels.component == merged.node, "left")
            .select("id", F.coalesce("into", "component").alias("component"))
            .checkpoint()
        )
    return labels
