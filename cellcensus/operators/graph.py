"""Connected components of sites linked by cells that moved between them.

The graph is bipartite: a cell is linked to every site it was ever reported
on. Components are found by iterative minimum-label propagation over the edge
list with DataFrame joins and aggregations: each round, a cell takes the
smallest label of its sites and a site the smallest label of its cells, then
each site also takes the label of its label (pointer jumping), so long chains
converge in few rounds. No pairs of sites are ever enumerated, so a cell or
site with many links costs a partially aggregated ``min``, not a quadratic
blow-up, and adaptive skew joins split hub sites and large components. The loop
stops when no label changes; each round is checkpointed to the shared folder,
which cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.columns import identity_key
from cellcensus.sources.workspace import cut_lineage


def cell_site_edges(cells: DataFrame) -> DataFrame:
    """Distinct ``(feed, cell_identity, site_id)`` links of cells that were on at least two sites.

    Cells that never moved link nothing and are left out before the links are
    made distinct. Null and blank identities and null sites are ignored.
    """
    cell = ["feed", "cell_identity"]
    links = cells.select("feed", identity_key().alias("cell_identity"), "site_id").where(
        F.col("cell_identity").isNotNull() & F.col("site_id").isNotNull()
    )
    moved = links.groupBy(*cell).agg(F.min("site_id").alias("_lo"), F.max("site_id").alias("_hi")).where("_lo < _hi")
    return links.join(moved.select(*cell), cell, "left_semi").distinct()


def site_components(cells: DataFrame) -> DataFrame:
    """``site_id, component_id, sites`` for every site in a linked group of two or more sites."""
    edges = cut_lineage(cell_site_edges(cells))
    labels = cut_lineage(edges.select("site_id").distinct().withColumn("label", F.col("site_id")))
    while True:
        linked = edges.join(labels, "site_id")
        cell_label = linked.groupBy("feed", "cell_identity").agg(F.min("label").alias("label"))
        proposed = edges.join(cell_label, ["feed", "cell_identity"]).groupBy("site_id").agg(
            F.min("label").alias("_new")
        )
        stepped = labels.join(proposed, "site_id", "left").select(
            "site_id", "label", F.least("label", F.coalesce("_new", "label")).alias("_stepped")
        )
        # Pointer jumping: a site also takes the label of its label, so long
        # chains shrink geometrically instead of by one link per round.
        jump = labels.select(F.col("site_id").alias("_stepped"), F.col("label").alias("_jump"))
        jumped = stepped.join(jump, "_stepped", "left")
        updated = cut_lineage(
            jumped.select(
                "site_id",
                F.least("_stepped", F.coalesce("_jump", "_stepped")).alias("label"),
                F.col("label").alias("_old"),
            )
        )
        labels = updated.drop("_old")
        if updated.where(F.col("label") < F.col("_old")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("sites"))
    return labels.join(sizes, "label").where(F.col("sites") >= 2).select(
        "site_id", F.col("label").alias("component_id"), F.col("sites").cast("long")
    )
