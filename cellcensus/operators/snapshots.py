"""Making daily snapshots whole and clean, and following what changes between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.functions.columns import date_parts, day_date, identity_key, in_catalog
from cellcensus.model import BAND_CATALOG, CELL_FEEDS, DAY, KEY, ROW_DAY, SITE_FEED
from cellcensus.operators.counts import listed_sites
from cellcensus.operators.landing import DELIVERY, delivered_lines, late_deliveries, path_parts_of, typed_cells, typed_sites
from cellcensus.operators.quality import right_day


def feed_rows(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """``feed, year, month, day, cell_identity, frequency_band, site_id`` of all feeds, the sites' one included."""
    return cells.select("feed", *DAY, "cell_identity", "frequency_band", "site_id").unionByName(
        sites.select(F.lit(SITE_FEED).alias("feed"), *DAY, "site_id"), allowMissingColumns=True)


def missing_snapshots(rows: DataFrame) -> DataFrame:
    """``feed, source_date, date``: each feed's days without a row, and the last day before that has some.

    Days run from a feed's first snapshot to the latest day of any feed. There is one row per feed and day.
    """
    days = rows.select("feed", day_date().alias("source_date")).dropna().distinct()
    last = F.lit(days.agg(F.max("source_date")).head()[0]).cast("date")
    following = F.lead("source_date").over(Window.partitionBy("feed").orderBy("source_date"))
    gaps = days.select(
        "feed", "source_date", F.date_add("source_date", 1).alias("_from"),
        F.coalesce(F.date_sub(following, 1), last).alias("_to"),
    )
    return gaps.where("_from <= _to").select("feed", "source_date", F.explode(F.sequence("_from", "_to")).alias("date"))


def fill_missing_snapshots(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """All rows of the last snapshot before each missing one, under the missing day and with their ``source_date``."""
    rows = feed_rows(cells, sites)
    copied = rows.withColumn("source_date", day_date()).drop(*DAY).join(missing_snapshots(rows), ["feed", "source_date"])
    return copied.select("feed", *date_parts("date"), "source_date", "cell_identity", "frequency_band", "site_id")


def site_band_rollout(cells: DataFrame, sites: DataFrame, catalog: dict[str, list[int]] | None = None) -> DataFrame:
    """When each site gained or lost a catalog band, one row per change.

    A day counts for a site and feed if the site is listed and the feed was
    delivered, so a missing delivery is no loss. Each counting day is compared
    with the one before. The bands of a site, feed and day travel as one row.
    """
    feeds = list(BAND_CATALOG if catalog is None else catalog)
    delivered = cells.where(F.col("feed").isin(feeds)).select("feed", *DAY).distinct()
    bands = cells.where(F.col("site_id").isNotNull() & in_catalog(catalog=catalog)).groupBy("feed", *KEY).agg(
        F.collect_set("frequency_band").alias("_bands"))
    counting = listed_sites(sites).join(delivered, DAY).join(bands, ["feed", *KEY], "left").select(
        "site_id", "feed", day_date().alias("date"), F.coalesce("_bands", F.array().cast("array<int>")).alias("_bands"))
    by_day = Window.partitionBy("site_id", "feed").orderBy("date")
    compared = counting.withColumns({
        "previous_date": F.lag("date").over(by_day), "_before": F.lag("_bands").over(by_day)}).where("previous_date IS NOT NULL")

    def change(name: str, bands: str, others: str):
        return F.transform(F.array_except(bands, others), lambda band: F.struct(
            band.alias("frequency_band"), F.lit(name).alias("change")))

    changes = F.explode(F.concat(change("added", "_bands", "_before"), change("removed", "_before", "_bands")))
    return compared.select("site_id", "feed", "date", "previous_date", changes.alias("_change")).select(
        "site_id", "feed", "_change.frequency_band", *date_parts("date"), "previous_date", "_change.change")


def judged_cells(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Cell rows with the ``reason`` that keeps them out of the clean table, or null.

    The first of these that holds: ``wrong_day``, ``no_identity``, ``no_site`` (none, or not listed that day).
    """
    early = F.when(~right_day(cells), "wrong_day").when(identity_key().isNull(), "no_identity").when(F.col("site_id").isNull(), "no_site")
    judged = cells.withColumn("reason", early)
    # Only rows that may be clean have to meet the sites. Their own date is that of their day, so it stays behind.
    # Both sides get a fresh shuffle, so that adaptive joins can split a site that holds most rows.
    listed = listed_sites(sites).withColumn("_listed", F.lit(True)).repartition(*KEY)
    met = judged.where("reason IS NULL").drop("reason", *ROW_DAY).join(listed, KEY, "left")
    met = met.withColumns({own: F.col(part) for own, part in zip(ROW_DAY, DAY)})
    return judged.where("reason IS NOT NULL").unionByName(
        met.select(*cells.columns, F.when(F.col("_listed").isNull(), "no_site").alias("reason")))


#: Parts that the clean cells of a day are dealt to.
DAY_PARTS = 64


def curated_cells(judged: DataFrame) -> DataFrame:
    """One row per day, feed and cell from the rows without a ``reason``, and whether those disagreed.

    Rows are dealt by day and part of a day, so that the result can be written by day as it is.
    """
    differ = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in ("frequency_band", "site_id")]
    clean = judged.where("reason IS NULL").select(
        *DAY, "feed", identity_key().alias("cell_identity"), "frequency_band", "site_id")
    part = F.pmod(F.xxhash64("feed", "cell_identity"), F.lit(DAY_PARTS)).cast("int")
    return clean.withColumn("_part", part).repartition(*DAY, "_part").groupBy(*DAY, "_part", "feed", "cell_identity").agg(
        F.min("frequency_band").alias("frequency_band"), F.min("site_id").alias("site_id"),
        F.count(F.lit(1)).alias("source_rows"), (differ[0] | differ[1]).alias("conflict")).drop("_part")


def late_file_impact(lines: DataFrame, cells: DataFrame, sites: DataFrame) -> DataFrame:
    """``path, arrived_at, rows_changed``: how many device-count rows each late delivery changed on arrival.

    No day is counted twice. A delivery changes a site's counts only by the lines
    that it adds to or takes from those of the path's delivery before. These
    differences, summed in order of arrival on top of the archive's own counts,
    give every site's state at each arrival, for just the sites that are touched.
    """
    good = delivered_lines(lines).where("status = 'ok'")
    kinds = [SITE_FEED, *CELL_FEEDS]
    typed = typed_cells(good.where(F.col("feed").isin(CELL_FEEDS)), *DELIVERY).select("feed", *KEY, *DELIVERY).unionByName(
        typed_sites(good.where(F.col("feed") == SITE_FEED), *DELIVERY).select(F.lit(SITE_FEED).alias("feed"), *KEY, *DELIVERY))
    counted = typed.groupBy("feed", *KEY, *DELIVERY).agg(F.count(F.lit(1)).alias("n"))
    replaced_at = F.lead("arrived_at").over(Window.partitionBy("path").orderBy("arrived_at"))
    deliveries = lines.select(*DELIVERY).distinct().withColumn("_replaced_at", replaced_at)
    dated = counted.join(deliveries, DELIVERY)
    # A delivery takes the lines of the one before away.
    changes = dated.drop("_replaced_at").unionByName(dated.where("_replaced_at IS NOT NULL").select(
        "feed", *KEY, "path", F.col("_replaced_at").alias("arrived_at"), (-F.col("n")).alias("n")))
    changes = changes.groupBy("feed", *KEY, *DELIVERY).agg(F.sum("n").alias("n")).where("n <> 0")

    # Null site ids are one site; a number that no id can have lets them join.
    key = [*DAY, "_site"]
    site = F.coalesce(F.col("site_id").cast("long"), F.lit(1 << 40)).alias("_site")
    changes = changes.select("feed", *DAY, site, *DELIVERY, "n")
    touched = changes.select(*key).distinct()
    # One row for each day that has a delivery; all other days are left out where they are read.
    days = F.broadcast(path_parts_of(lines.select("path").distinct()).where("in_layout").select(*DAY).distinct())
    rows = feed_rows(cells, sites).select("feed", *DAY, site).join(days, DAY, "left_semi")
    stored = rows.where(F.col("feed").isin(kinds)).groupBy(*key).agg(
        *[F.count_if(F.col("feed") == kind).alias(f"_stored_{kind}") for kind in kinds]).join(touched, key, "left_semi")
    so_far = Window.partitionBy(*key).orderBy("arrived_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = changes.join(stored, key, "left").withColumns({
        kind: F.coalesce(f"_stored_{kind}", F.lit(0)) + F.sum(F.when(F.col("feed") == kind, F.col("n")).otherwise(0)).over(so_far)
        for kind in kinds})
    has_cells = reduce(lambda a, b: a | b, [F.col(feed) > 0 for feed in CELL_FEEDS]) & (F.col("_site") != 1 << 40)
    appears = (F.col(SITE_FEED) == 0) | (F.col(SITE_FEED) == F.col("n"))
    changed = F.when(F.col("feed") == SITE_FEED, appears | has_cells).otherwise((F.col(SITE_FEED) > 0) & (F.col("_site") != 1 << 40))
    per_delivery = state.where(changed).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows_changed"))
    return late_deliveries(lines).select(*DELIVERY).join(per_delivery, DELIVERY, "left").select(
        *DELIVERY, F.coalesce("rows_changed", F.lit(0)).cast("long").alias("rows_changed"))
