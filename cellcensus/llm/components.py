"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.sources.workspace import stored


def _flatten(parents: DataFrame) -> DataFrame:
    """``parents(node, root)`` with every node pointing at the top of its tree; depth halves each time."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("_above"))
        parents = stored(
            parents.join(above, "root", "left").select(
                "node", F.coalesce("_above", "root").alias("root"),
                (F.coalesce("_above", "root") != F.col("root")).alias("_moved"),
            )
        )
        if parents.where("_moved").isEmpty():
            return parents.drop("_moved")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links(a, b)``; the component is its smallest node.

    Each step hangs every node below its smallest neighbour, flattens the trees
    and keeps only links between different trees. At least half of the linked
    trees vanish with each step, so chains and hubs alike take few steps. Links
    with a null end and links of a node to itself join nothing.
    """
    links = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    found = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        parents = _flatten(both.groupBy("node").agg(F.min("other").alias("root")).select(
            "node", F.least("node", "root").alias("root")
        ))
        up_a = parents.select(F.col("node").alias("a"), F.col("root").alias("_a"))
        up_b = parents.select(F.col("node").alias("b"), F.col("root").alias("_b"))
        links = stored(
            links.join(up_a, "a").join(up_b, "b").where(F.col("_a") != F.col("_b"))
            .select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
        )
        if found is None:
            found = parents
        else:
            higher = parents.select(F.col("node").alias("root"), F.col("root").alias("_root"))
            found = stored(found.join(higher, "root", "left").select("node", F.coalesce("_root", "root").alias("root")))
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.select("node", F.col("root").alias("component"))
