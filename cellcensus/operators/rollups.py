"""Daily summaries: totals, rollups, technology mixes, top sites and approximate statistics.

All of them aggregate before any join: cells are reduced to one row per site
and day (or per feed and day) with partial aggregation, so skewed sites cost
nothing extra, and sketches (HyperLogLog, quantile summaries) keep the
approximate statistics to fixed-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.functions.columns import day_date, identity_key
from cellcensus.model import DAY, GENERATIONS, KEY, catalog_bands
from cellcensus.operators.counts import counted_cells_per_site, listed_sites


def site_feed_band_counts(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Cell rows per listed site, day, feed and band (null band is its own group), every feed and band."""
    per = cells.where(F.col("site_id").isNotNull()).groupBy(*KEY, "feed", "frequency_band") \
        .agg(F.count(F.lit(1)).alias("cell_rows"))
    return per.join(listed_sites(sites), KEY, "left_semi").select(
        *DAY, "site_id", "feed", "frequency_band", "cell_rows"
    )


def daily_network_totals(cells: DataFrame) -> DataFrame:
    """Per path day and feed: rows, distinct (trimmed) cells and distinct referenced sites.

    A cell is rarely listed twice in a day and feed. So cells are dealt before they are grouped, which spares the
    tasks that read them a table of nearly all their rows.
    """
    group = [*DAY, "feed"]
    named = cells.select(*group, identity_key().alias("_ident")).where(F.col("_ident").isNotNull())
    per_cell = named.repartition(*group, "_ident").distinct().select(
        *group, F.lit(0).alias("cell_rows"), F.lit(1).alias("distinct_cells"), F.lit(0).alias("distinct_sites"))
    per_site = cells.groupBy(*group, "site_id").agg(F.count(F.lit(1)).alias("cell_rows")).select(
        *group, "cell_rows", F.lit(0).alias("distinct_cells"), F.col("site_id").isNotNull().cast("int").alias("distinct_sites"))
    counts = [F.sum(name).alias(name) for name in ("cell_rows", "distinct_cells", "distinct_sites")]
    return per_site.unionByName(per_cell).groupBy(*group).agg(*counts)


def technology_band_rollup(cells: DataFrame) -> DataFrame:
    """Cell rows per (day, feed, band), with subtotals per (day, feed) and per day.

    A grouping-sets aggregation: one pass, and ``grouping_id`` tells a subtotal
    apart from a group whose band is genuinely null.
    """
    rolled = cells.withColumn("_date", day_date()).rollup("_date", "feed", "frequency_band").agg(
        F.count(F.lit(1)).alias("cell_rows"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "band").when(F.col("_gid") == 1, "feed").when(F.col("_gid") == 3, "day")
    return rolled.where(F.col("_gid") != 7).select(
        level.alias("level"),
        F.year("_date").cast("int").alias("year"), F.month("_date").cast("int").alias("month"),
        F.dayofmonth("_date").cast("int").alias("day"),
        "feed", "frequency_band", "cell_rows",
    )


def sites_by_technology_mix(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Listed sites per day by which of 2g, 3g, 4g they carry (``2g+4g``, ``none``, ...)."""
    per = cells.where(F.col("site_id").isNotNull()).groupBy(*KEY).agg(
        *[F.count_if(F.col("feed") == feed).alias(gen) for feed, gen, _ in GENERATIONS]
    )
    joined = listed_sites(sites).join(per, KEY, "left")
    labels = F.concat_ws("+", *[F.when(F.col(gen) > 0, F.lit(gen)) for _, gen, _ in GENERATIONS])
    mix = F.when(labels == "", F.lit("none")).otherwise(labels)
    return joined.groupBy(*DAY, mix.alias("mix")).agg(F.count(F.lit(1)).alias("sites"))


def top_sites_by_cells(cells: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed sites with most gsm/umts/lte rows per day (ties: smaller site id first).

    ``row_number() <= k`` lets Spark insert a partial per-day limit before the
    shuffle, so each task sends at most ``k`` rows per day.
    """
    per = counted_cells_per_site(cells, sites)
    w = Window.partitionBy(*DAY).orderBy(F.col("cells").desc(), F.col("site_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*DAY, F.col("rank").cast("int").alias("rank"), "site_id", "cells")


def cells_per_site_quantiles(cells: DataFrame, sites: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: listed sites and approximate p50/p90/p99 of their gsm/umts/lte cell counts.

    ``percentile_approx`` keeps a bounded summary per day; its rank error is at
    most 1/``accuracy`` of the number of sites.
    """
    per = counted_cells_per_site(cells, sites)
    q = F.percentile_approx("cells", [0.5, 0.9, 0.99], accuracy)
    return per.groupBy(*DAY).agg(F.count(F.lit(1)).alias("sites"), q.alias("_q")).select(
        *DAY, "sites",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_cells_per_day(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per path day and feed, a HyperLogLog estimate of distinct trimmed cell identities."""
    return cells.groupBy(*DAY, "feed").agg(
        F.approx_count_distinct(identity_key(), rsd).cast("long").alias("distinct_cells")
    )


def approx_sites_per_band(cells: DataFrame, sites: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and catalog band label, an estimate of listed sites carrying a cell on that band.

    Cells are first reduced to distinct (site, day, label) with map-side
    de-duplication, restricted to listed sites, then counted with HyperLogLog.
    """
    bands = catalog_bands()
    label = None
    for b in bands:
        cond = (F.col("feed") == b.feed) & (F.col("frequency_band") == b.mhz)
        label = F.when(cond, F.lit(b.label)) if label is None else label.when(cond, F.lit(b.label))
    tagged = cells.where(F.col("site_id").isNotNull()).select(*KEY, label.alias("band_label")) \
        .where(F.col("band_label").isNotNull()).distinct()
    on_listed = tagged.join(listed_sites(sites), KEY, "left_semi")
    return on_listed.groupBy(*DAY, "band_label").agg(
        F.approx_count_distinct("site_id", rsd).cast("long").alias("sites")
    )
