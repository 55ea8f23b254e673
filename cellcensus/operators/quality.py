"""Data-quality checks over cell and site snapshots.

Each check counts or lists the rows that the counting jobs silently drop,
multiply or misattribute. Checks that relate cells to sites aggregate the cells
per site and day before joining, so a site with a huge share of the cells
never becomes one task; the only raw-row join (listing orphan rows) leaves hot
sites to adaptive skew joins, which need a fresh shuffle on both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.functions.columns import day_date, identity_key, in_catalog, trim_blank
from cellcensus.model import CELL_FEEDS, CELL_ROW_COLUMNS, DAY, KEY, ROW_DAY, SITE_FEED
from cellcensus.operators.counts import listed_sites


def right_day(df: DataFrame) -> F.Column:
    """Rows whose own date is complete and equals their path day."""
    return reduce(lambda a, b: a & b, [F.col(r).isNotNull() & (F.col(r) == F.col(d)) for r, d in zip(ROW_DAY, DAY)])


def drop_wrong_day_rows(cells: DataFrame) -> DataFrame:
    """Keep cell rows whose own date equals their path day; null or different dates are dropped."""
    return cells.where(right_day(cells))


def wrong_day_report(df: DataFrame) -> DataFrame:
    """Per path day: rows kept and rows dropped by ``drop_wrong_day_rows``."""
    ok = right_day(df)
    return df.groupBy(*DAY).agg(F.count_if(ok).alias("kept_rows"), F.count_if(~ok).alias("dropped_rows"))


def orphan_cells(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Cell rows that no listed site of their day can take: ``null_site`` or ``unknown_site``."""
    null_site = cells.where(F.col("site_id").isNull()).withColumn("reason", F.lit("null_site"))
    unknown = cells.where(F.col("site_id").isNotNull()).join(listed_sites(sites).repartition(*KEY), KEY, "left_anti") \
        .withColumn("reason", F.lit("unknown_site"))
    return null_site.unionByName(unknown).select(*CELL_ROW_COLUMNS, "reason")


def empty_sites(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Listed sites with no gsm, umts or lte cell that day, with their count of other-feed cells."""
    per_key = (
        cells.where(F.col("site_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count_if(F.col("feed").isin(CELL_FEEDS)).alias("_counted"),
            F.count_if(~F.col("feed").isin(CELL_FEEDS)).alias("_other"),
        )
    )
    joined = listed_sites(sites).join(per_key, KEY, "left")
    return joined.where(F.coalesce(F.col("_counted"), F.lit(0)) == 0).select(
        *DAY, "site_id", F.coalesce(F.col("_other"), F.lit(0)).cast("long").alias("other_cells")
    )


def off_catalog_cells(cells: DataFrame, catalog: dict[str, list[int]] | None = None) -> DataFrame:
    """gsm/umts/lte rows whose band is null (``null_band``) or outside the feed's catalog (``off_catalog``)."""
    counted = cells.where(F.col("feed").isin(CELL_FEEDS))
    reason = F.when(F.col("frequency_band").isNull(), F.lit("null_band")) \
        .when(~in_catalog(catalog=catalog), F.lit("off_catalog"))
    return counted.select(*CELL_ROW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_cell_keys(cells: DataFrame) -> DataFrame:
    """Cells (trimmed identity) listed more than once in a feed on a day, with copies and distinct rows.

    Rows are dealt by cell once. Cells listed once are dropped there, so only repeated ones are compared.
    """
    cell = [*DAY, "feed", "_ident"]
    keyed = cells.select(*CELL_ROW_COLUMNS, identity_key().alias("_ident")).where(F.col("_ident").isNotNull())
    repeated = keyed.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*cell))).where(F.col("copies") > 1)
    return (
        repeated.distinct().groupBy(*cell, "copies").agg(F.count(F.lit(1)).alias("distinct_rows"))
        .select(*DAY, "feed", F.col("_ident").alias("cell_identity"), "copies", "distinct_rows")
    )


def duplicate_site_rows(sites: DataFrame) -> DataFrame:
    """Sites listed more than once on a day (null ids form one group)."""
    return (
        sites.groupBy(*DAY, "site_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*DAY, "site_id", "copies")
    )


def identity_whitespace_variants(cells: DataFrame) -> DataFrame:
    """Identities delivered in several white-space variants within a feed."""
    trimmed = trim_blank("cell_identity")
    forms = (
        cells.where(F.col("cell_identity").isNotNull())
        .groupBy("feed", trimmed.alias("_ident"), "cell_identity")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        forms.groupBy("feed", "_ident")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("variants") > 1)
        .select("feed", F.col("_ident").alias("cell_identity"), "variants", "rows")
    )


def cross_feed_identity_conflicts(cells: DataFrame) -> DataFrame:
    """Identities (trimmed) seen in two or more feeds on the same day, with the sorted feeds."""
    # The set of feeds per identity holds at most one entry per feed, so the
    # aggregation state stays tiny and is combined map-side before the shuffle.
    keyed = cells.select(*DAY, identity_key().alias("cell_identity"), "feed").where(F.col("cell_identity").isNotNull())
    return (
        keyed.groupBy(*DAY, "cell_identity")
        .agg(F.collect_set("feed").alias("_feeds"))
        .where(F.size("_feeds") >= 2)
        .select(*DAY, "cell_identity", F.sort_array("_feeds").alias("feeds"))
    )


QUALITY_CHECKS = [
    "orphan_cells",
    "empty_sites",
    "off_catalog_bands",
    "unknown_technology",
    "duplicate_cell_keys",
    "duplicate_site_rows",
    "null_site_rows",
    "wrong_day_rows",
]


def snapshot_quality_report(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Per path day and check, the number of violations (zeros included).

    Every check is computed from per-day or per-site-day aggregates, then the
    per-day metrics are joined (one row per day each) and unpivoted.
    """
    known = F.col("feed").isin(CELL_FEEDS)
    # One pass over the cells per (day, site): row-level checks are summed per
    # site first and rolled up to the day after the join with the site listing.
    per_key = cells.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(known).alias("_counted"),
        F.count_if(known & (F.col("frequency_band").isNull() | ~in_catalog())).alias("_off"),
        F.count_if(~known | F.col("feed").isNull()).alias("_unknown"),
        F.count_if(~right_day(cells)).alias("_wrong"),
    )
    listed = listed_sites(sites).withColumn("_listed", F.lit(True))
    with_listing = per_key.join(listed, KEY, "full")
    orphan = with_listing.groupBy(*DAY).agg(
        F.sum(F.when(F.col("_listed").isNull(), F.col("_rows")).otherwise(0)).alias("orphan_cells"),
        F.count_if(F.col("_listed") & (F.coalesce(F.col("_counted"), F.lit(0)) == 0)).alias("empty_sites"),
        F.sum("_off").alias("off_catalog_bands"),
        F.sum("_unknown").alias("unknown_technology"),
        F.sum("_wrong").alias("_cell_wrong_day"),
    )
    dup_cells = (
        cells.groupBy(*DAY, "feed", "cell_identity").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*DAY).agg(F.sum(F.col("_n") - 1).alias("duplicate_cell_keys"))
    )
    site_day = (
        sites.groupBy(*DAY, "site_id").agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(~right_day(sites)).alias("_wrong")
        )
        .groupBy(*DAY)
        .agg(
            F.sum(F.col("_n") - 1).alias("duplicate_site_rows"),
            F.sum(F.when(F.col("site_id").isNull(), F.col("_n")).otherwise(0)).alias("null_site_rows"),
            F.sum("_wrong").alias("_site_wrong_day"),
        )
    )
    metrics = reduce(lambda a, b: a.join(b, DAY, "full"), [orphan, dup_cells, site_day])
    filled = metrics.select(
        *DAY,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS if c != "wrong_day_rows"],
        (F.coalesce(F.col("_cell_wrong_day"), F.lit(0)) + F.coalesce(F.col("_site_wrong_day"), F.lit(0)))
        .cast("long").alias("wrong_day_rows"),
    )
    return filled.unpivot(DAY, QUALITY_CHECKS, "check_name", "violations").select(*DAY, "check_name", "violations")


def feed_volume_drops(cells: DataFrame, sites: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Feed-days whose row count fell below ``ratio`` of the feed's previous calendar day.

    A day on which a feed delivered nothing counts as 0 rows once the feed has
    started; days run from each feed's first day to the last day of any feed.
    """
    counts = cells.groupBy("feed", *DAY).count().unionByName(
        sites.groupBy(*DAY).count().withColumn("feed", F.lit(SITE_FEED))
    ).select("feed", day_date().alias("date"), F.col("count").alias("rows"))
    per_feed = counts.groupBy("feed").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    # One row per feed (a handful), so a window over all of them is tiny.
    from pyspark.sql import Window

    spans = per_feed.withColumn("_end", F.max("_last").over(Window.partitionBy()))
    calendar = spans.select("feed", F.explode(F.sequence("_first", "_end")).alias("date"))
    series = calendar.join(counts, ["feed", "date"], "left").select(
        "feed", "date", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
    w = Window.partitionBy("feed").orderBy("date")
    prev = series.withColumn("prev_rows", F.lag("rows").over(w)).withColumn("_prev_date", F.lag("date").over(w))
    flagged = prev.where(
        (F.col("_prev_date") == F.date_sub("date", 1)) & (F.col("prev_rows") > 0)
        & (F.col("rows") < F.col("prev_rows") * F.lit(ratio))
    )
    return flagged.select(
        "feed",
        F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"), "rows", "prev_rows",
    )


def multiset_compare(prior: DataFrame, recomputed: DataFrame, columns: list[str]) -> DataFrame:
    """Per day: rows in both (with multiplicity), only in ``prior``, only in ``recomputed``.

    Only days present in ``prior`` are reported; their list has one row per
    calendar day and is broadcast.
    """
    p = prior.groupBy(*columns).agg(F.count(F.lit(1)).alias("_p"))
    r = recomputed.join(F.broadcast(prior.select(*DAY).distinct()), DAY, "left_semi") \
        .groupBy(*columns).agg(F.count(F.lit(1)).alias("_r"))
    cond = reduce(lambda a, b: a & b, [p[c].eqNullSafe(r[c]) for c in columns])
    both = p.join(r, cond, "full").select(
        *[F.coalesce(p[c], r[c]).alias(c) for c in DAY],
        F.coalesce(F.col("_p"), F.lit(0)).alias("_p"),
        F.coalesce(F.col("_r"), F.lit(0)).alias("_r"),
    )
    matched = F.least("_p", "_r")
    return both.groupBy(*DAY).agg(
        F.sum(matched).cast("long").alias("matched"),
        F.sum(F.col("_p") - matched).cast("long").alias("prior_only"),
        F.sum(F.col("_r") - matched).cast("long").alias("recomputed_only"),
    )


def prior_result_consistency(device: DataFrame, frequency: DataFrame) -> DataFrame:
    """Stored pairs where a technology's band counts add up to more than its cell count."""
    from cellcensus.model import GENERATIONS, catalog_bands

    bands = catalog_bands()
    pairs = device.alias("d").join(frequency.alias("f"), KEY, "inner")
    techs = []
    for feed, gen, _ in GENERATIONS:
        band_sum = reduce(lambda a, b: a + b, [F.col(f"f.{b.column}") for b in bands if b.feed == feed])
        techs.append(F.struct(F.lit(gen).alias("technology"), F.col(f"d.site_{gen}_cnt").alias("device_cnt"),
                              band_sum.alias("band_sum")))
    exploded = pairs.select(*KEY, F.explode(F.array(*techs)).alias("t"))
    return exploded.where(F.col("t.band_sum") > F.col("t.device_cnt")).select(
        "site_id", *DAY, "t.technology", F.col("t.device_cnt").cast("long").alias("device_cnt"),
        F.col("t.band_sum").cast("long").alias("band_sum"),
    )


def content_delta(cells: DataFrame, done_days: DataFrame) -> DataFrame:
    """Cell rows not yet processed judged by their own date, and how many sit in another day's folder."""
    counted = cells.where(F.col("feed").isin(CELL_FEEDS))
    own = counted.where(
        F.col("row_year").isNotNull() & F.col("row_month").isNotNull() & F.col("row_day").isNotNull()
    )
    done = done_days.select(
        F.col("year").alias("row_year"), F.col("month").alias("row_month"), F.col("day").alias("row_day")
    )
    per_day = own.groupBy(*ROW_DAY).agg(
        F.count(F.lit(1)).alias("cell_rows"),
        F.count_if(~right_day(own)).alias("misfiled_rows"),
    )
    return per_day.join(done, ROW_DAY, "left_anti")


def day_snapshot_scan(cells: DataFrame, feed: str, days) -> DataFrame:
    """One feed's rows for the given path days; absent days simply contribute nothing."""
    from cellcensus.functions.columns import day_in

    return cells.where((F.col("feed") == feed) & day_in(days)).select(*CELL_ROW_COLUMNS)
