"""Counting cells per site and day: the deviceCount and frequencyCount results.

The plan follows one shape for every count:

1. cells are aggregated per ``KEY`` (path day + site) with one conditional
   count per output column; partial aggregation happens before the shuffle, so
   a site with a huge number of cells costs one row per task, not a hot task;
2. site rows are aggregated per ``KEY`` to the number of times the site is
   listed;
3. the two aggregates are left-joined (sites drive the output: a site without
   cells gets zeros, a cell without a listed site is dropped) and each count is
   multiplied by the listing count, which reproduces the result of joining the
   raw rows;
4. a null ``site_id`` is turned into 0 only at the very end, so the null group
   stays a separate row from a real site 0.

Both aggregates are hash-partitioned on ``KEY``, so the join needs no further
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.columns import band_label
from cellcensus.model import (
    BAND_COLUMNS,
    CELL_FEEDS,
    DAY,
    GENERATION_COLUMNS,
    GENERATIONS,
    KEY,
    catalog_bands,
)


def technology_categories(feed: str = "feed") -> dict[str, Column]:
    """``site_2g_cnt`` .. ``site_4g_cnt``: rows of feed gsm, umts, lte."""
    return {f"site_{gen}_cnt": F.col(feed) == name for name, gen, _ in GENERATIONS}


def band_categories(feed: str = "feed", band: str = "frequency_band",
                    catalog: dict[str, list[int]] | None = None) -> dict[str, Column]:
    """One ``frequency_band_XB`` column per catalog band (nine by default): rows of that feed and band."""
    return {b.column: (F.col(feed) == b.feed) & (F.col(band) == b.mhz) for b in catalog_bands(catalog)}


def all_categories(catalog: dict[str, list[int]] | None = None) -> dict[str, Column]:
    return {**technology_categories(), **band_categories(catalog=catalog)}


def cell_counts_per_key(cells: DataFrame, categories: dict[str, Column], keys: list[str] = KEY) -> DataFrame:
    """One row per key with a cell, one conditional count per category (null keys dropped)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        cells.where(not_null)
        .groupBy(*keys)
        .agg(*[F.count_if(cond).alias(name) for name, cond in categories.items()])
    )


def count_by_category(
    parents: DataFrame,
    children: DataFrame,
    categories: dict[str, Column],
    keys: list[str] = KEY,
    multiply_by_listings: bool = True,
    drop_null_parents: bool = False,
    id_col: str = "site_id",
) -> DataFrame:
    """Count children per parent key and category, every listed parent kept.

    ``multiply_by_listings`` makes a parent listed n times count every child n
    times, as a join of the raw rows would. ``drop_null_parents`` removes
    parents with a null id; otherwise they form one group reported as id 0.
    Output: ``id_col``, the category counts (BIGINT), then the other keys.
    """
    p = parents
    if drop_null_parents:
        p = p.where(F.col(id_col).isNotNull())
    listed = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("_listings"))
    counted = cell_counts_per_key(children, categories, keys)
    joined = listed.join(counted, keys, "left")
    factor = F.col("_listings") if multiply_by_listings else F.lit(1)
    counts = [(F.coalesce(F.col(n), F.lit(0)) * factor).cast("long").alias(n) for n in categories]
    other_keys = [k for k in keys if k != id_col]
    return joined.select(F.coalesce(F.col(id_col), F.lit(0)).cast("int").alias(id_col), *counts, *other_keys)


def site_profile(cells: DataFrame, sites: DataFrame, catalog: dict[str, list[int]] | None = None) -> DataFrame:
    """All technology and catalog band counts (twelve by default) per listed site and day, in one pass."""
    return count_by_category(sites, cells, all_categories(catalog))


def device_counts_from_profile(profile: DataFrame) -> DataFrame:
    return profile.select("site_id", *GENERATION_COLUMNS, *DAY)


def band_counts_from_profile(profile: DataFrame) -> DataFrame:
    return profile.select("site_id", *BAND_COLUMNS, *DAY)


def site_technology_counts(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """deviceCount: 2G, 3G and 4G cells per listed site and day.

    Counts are multiplied by the number of times a site is listed that day; a
    null site id gives one all-zero row with site_id 0; other feeds, unlisted
    sites and null sites count nowhere; bands and row dates play no part.
    """
    return count_by_category(sites, cells, technology_categories())


def site_technology_counts_dedup(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Technology counts with each listed site counted once and null site rows dropped."""
    return count_by_category(
        sites, cells, technology_categories(), multiply_by_listings=False, drop_null_parents=True
    )


def site_band_counts(cells: DataFrame, sites: DataFrame, catalog: dict[str, list[int]] | None = None) -> DataFrame:
    """frequencyCount: cells per listed site and day in each catalog band (nine by default)."""
    return count_by_category(sites, cells, band_categories(catalog=catalog))


def site_band_counts_dedup(cells: DataFrame, sites: DataFrame,
                           catalog: dict[str, list[int]] | None = None) -> DataFrame:
    """Band counts with each listed site counted once and null site rows dropped."""
    return count_by_category(sites, cells, band_categories(catalog=catalog), multiply_by_listings=False,
                             drop_null_parents=True)


def site_band_presence(cells: DataFrame, sites: DataFrame, catalog: dict[str, list[int]] | None = None) -> DataFrame:
    """Which catalog bands exist on each listed site and day, as 0/1 integers."""
    bands = band_categories(catalog=catalog)
    counts = count_by_category(sites, cells, bands, multiply_by_listings=False)
    return counts.select(
        "site_id", *[(F.col(c) > 0).cast("int").alias(c) for c in bands], *DAY
    )


def rekey_by_row_date(df: DataFrame) -> DataFrame:
    """Replace the path day with the row's own date; rows with any null date part are dropped."""
    return (
        df.where(F.col("row_year").isNotNull() & F.col("row_month").isNotNull() & F.col("row_day").isNotNull())
        .drop(*DAY)
        .withColumnsRenamed({"row_year": "year", "row_month": "month", "row_day": "day"})
    )


def site_counts_by_row_date(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """deviceCount keyed by each row's own date, so misfiled rows count toward their true day."""
    return site_technology_counts(rekey_by_row_date(cells), rekey_by_row_date(sites))


def listed_sites(sites: DataFrame) -> DataFrame:
    """Distinct non-null ``KEY`` of the site rows: which sites are listed on which day."""
    return sites.where(F.col("site_id").isNotNull()).select(*KEY).distinct()


def counted_cells_per_site(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Per listed (non-null) site and day: its gsm, umts and lte cell rows, 0 if none."""
    counted = cell_counts_per_key(cells, {"cells": F.col("feed").isin(CELL_FEEDS)})
    return (
        listed_sites(sites)
        .join(counted, KEY, "left")
        .select(*KEY, F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells"))
    )


ENRICHED_COLUMNS = ["feed", "cell_identity", "frequency_band", "site_id", *GENERATION_COLUMNS, *BAND_COLUMNS, *DAY]


def enrich_cells(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per cell row on a listed site, carrying that site's twelve counts for the day.

    Counts describe the site that day with each cell row counted once (repeated
    site rows do not multiply). Cells with a null or unlisted site are dropped;
    every feed is kept. The per-site counts are aggregated first and joined back
    to the raw cells; Spark's adaptive skew join splits a site that holds a large
    share of the cells.
    """
    cats = all_categories()
    counted = cell_counts_per_key(cells, cats)
    site_info = listed_sites(sites).join(counted, KEY, "inner")
    raw = cells.where(F.col("site_id").isNotNull()).select("feed", "cell_identity", "frequency_band", *KEY)
    # Adaptive joins split a hot key only between two fresh shuffles; the sites' own one is small.
    joined = raw.join(site_info.repartition(*KEY), KEY)
    return joined.select(*ENRICHED_COLUMNS)


def band_label_counts(cells: DataFrame) -> DataFrame:
    """Long-form per-site band-label counts, any band included (labels as in ``band_label``)."""
    return (
        cells.where(F.col("site_id").isNotNull())
        .withColumn("band_label", band_label())
        .groupBy(*KEY, "band_label")
        .count()
    )


def stamp_day(df: DataFrame, d) -> DataFrame:
    """Add or replace ``year, month, day`` with the constant day ``d`` (a ``datetime.date``)."""
    return df.withColumns({
        "year": F.lit(d.year).cast("int"), "month": F.lit(d.month).cast("int"), "day": F.lit(d.day).cast("int"),
    })


def category_counts(parents: DataFrame, children: DataFrame, category: Column, keys: list[str] = KEY) -> DataFrame:
    """Long form: joined rows per parent key and category (a parent without children gives one row
    with a null category and count 1, as a left join followed by a count does)."""
    return parents.join(children.withColumn("_category", category), keys, "left") \
        .groupBy(*keys, "_category").count().withColumnRenamed("_category", "category")


def pivot_fixed(long: DataFrame, keys: list[str], values: list[str], category: str = "category",
                count: str = "count") -> DataFrame:
    """Sum long-form counts into one column per listed category value, zero-filled.

    Categories not in ``values`` vanish but their key still gets a row. The value
    list is given, so Spark never has to scan the data to discover the columns.
    """
    pivoted = long.groupBy(*keys).pivot(category, values).agg(F.sum(count))
    return pivoted.select(*keys, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])
