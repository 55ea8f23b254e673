"""Operators that follow cells and sites across daily snapshots.

A cell is ``(feed, trimmed cell_identity)``. Work is first reduced to one row
per cell and day (or site and day), then windows partitioned by the cell or
site order its days. A window partition holds one cell's or one site's days,
so its size is bounded by the number of days, never by the number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.functions.columns import date_parts, day_date, identity_key
from cellcensus.model import DAY
from cellcensus.operators.counts import counted_cells_per_site

CELL = ["feed", "cell_identity"]


def cell_days(cells: DataFrame) -> DataFrame:
    """One row per cell and path day it is present: ``feed, cell_identity, date, frequency_band, site_id``.

    The day's value is the smallest non-null band and site over the cell's rows.
    Rows with a null or blank identity are ignored.
    """
    return (
        cells.select("feed", identity_key().alias("cell_identity"), day_date().alias("date"),
                     "frequency_band", "site_id")
        .where(F.col("cell_identity").isNotNull())
        .groupBy(*CELL, "date")
        .agg(F.min("frequency_band").alias("frequency_band"), F.min("site_id").alias("site_id"))
    )


def cell_churn_daily(cells: DataFrame) -> DataFrame:
    """Per feed and day (when the feed also delivered the day before): cells, added and removed.

    One window per cell gives each present day its previous and next present
    day: a cell is added on a day not preceded by the calendar day before, and
    removed on the day after a present day not followed by it.
    """
    w = _by_cell()
    days = cell_days(cells).select(
        *CELL, "date", F.lag("date").over(w).alias("_prev"), F.lead("date").over(w).alias("_next")
    )
    present = days.groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("_prev").isNull() | (F.col("_prev") != F.date_sub("date", 1))).alias("added"),
    )
    gone = days.where(F.col("_next").isNull() | (F.col("_next") != F.date_add("date", 1))) \
        .groupBy("feed", F.date_add("date", 1).alias("date")).agg(F.count(F.lit(1)).alias("removed"))
    feed_days = cells.select("feed", day_date().alias("date")).distinct()
    eligible = feed_days.join(
        feed_days.select("feed", F.date_add("date", 1).alias("date")), ["feed", "date"], "left_semi"
    )
    joined = eligible.join(present, ["feed", "date"], "left").join(gone, ["feed", "date"], "left")
    return joined.select(
        "feed", *date_parts("date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("cells", "added", "removed")],
    )


def _by_cell():
    return Window.partitionBy(*CELL).orderBy("date")


def cell_attribute_changes(cells: DataFrame) -> DataFrame:
    """Cells whose band or site differs from their previous present day (gaps allowed)."""
    w = _by_cell()
    days = cell_days(cells).select(
        *CELL, "date", "frequency_band", "site_id",
        F.lag("frequency_band").over(w).alias("old_band"),
        F.lag("site_id").over(w).alias("old_site_id"),
        F.lag("date").over(w).alias("_prev_date"),
    )
    changed = F.col("_prev_date").isNotNull() & (
        ~F.col("old_band").eqNullSafe(F.col("frequency_band")) | ~F.col("old_site_id").eqNullSafe(F.col("site_id"))
    )
    return days.where(changed).select(
        *CELL, *date_parts("date"), "old_band", F.col("frequency_band").alias("new_band"),
        "old_site_id", F.col("site_id").alias("new_site_id"),
    )


def _versions(items: DataFrame) -> DataFrame:
    """Collapse ordered ``(cell, valid_from, valid_to, value)`` items into maximal equal-value runs."""
    w = Window.partitionBy(*CELL).orderBy("valid_from")
    same = F.lag("frequency_band").over(w).eqNullSafe(F.col("frequency_band")) & \
        F.lag("site_id").over(w).eqNullSafe(F.col("site_id"))
    marked = items.withColumn("_new", F.when(same, 0).otherwise(1))
    numbered = marked.withColumn(
        "_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = numbered.groupBy(*CELL, "_version").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
        F.first("frequency_band").alias("frequency_band"), F.first("site_id").alias("site_id"),
    )
    last = Window.partitionBy(*CELL)
    return runs.select(
        *CELL, "valid_from", "valid_to", "frequency_band", "site_id",
        (F.col("valid_to") == F.max("valid_to").over(last)).alias("is_current"),
    )


def _single_days(days: DataFrame) -> DataFrame:
    """Cell days as versions of one day each."""
    return days.select(
        *CELL, F.col("date").alias("valid_from"), F.col("date").alias("valid_to"), "frequency_band", "site_id"
    )


def history_of_days(days: DataFrame) -> DataFrame:
    """Versioned cell dimension of a table of cell days, as from ``cell_days``."""
    return _versions(_single_days(days))


def cell_history_scd2(cells: DataFrame) -> DataFrame:
    """Versioned cell dimension: one row per cell and run of present days with unchanged band and site."""
    return history_of_days(cell_days(cells))


def merge_cell_days(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Two tables of cell days as one; a day in both takes the smallest band and site, as if its rows came together."""
    return earlier.unionByName(later).groupBy(*CELL, "date").agg(
        F.min("frequency_band").alias("frequency_band"), F.min("site_id").alias("site_id")
    )


def changed_cell_days(known: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``days`` merged with those of ``known`` on the same dates, as far as ``known`` lacks them.

    Both are as from ``cell_days``, but ``known`` may hold a cell's day more than once.
    """
    same = known.join(F.broadcast(days.select("date").distinct()), "date", "left_semi").groupBy(*CELL, "date").agg(
        F.min("frequency_band").alias("_band"), F.min("site_id").alias("_site"), F.lit(True).alias("_known")
    )
    band, site = F.least("frequency_band", "_band"), F.least("site_id", "_site")
    changed = F.col("_known").isNull() | ~band.eqNullSafe(F.col("_band")) | ~site.eqNullSafe(F.col("_site"))
    return days.join(same, [*CELL, "date"], "left").where(changed).select(
        *CELL, "date", band.alias("frequency_band"), site.alias("site_id")
    )


def merge_cell_history(dimension: DataFrame, merged_days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Merge ``new_days`` into a stored dimension; the result equals a full build over all days.

    Both day tables are as from ``cell_days``; ``merged_days`` holds those that
    ``dimension`` was built from. Days after a cell's last ``valid_to`` extend its
    current version or open a new one. Cells with any other new day are rebuilt
    from all of their days, since a late day can split a version.
    """
    ends = dimension.where("is_current").select(*CELL, F.col("valid_to").alias("_end"))
    late = new_days.join(ends, CELL).where(F.col("date") <= F.col("_end")).select(*CELL).distinct()
    kept = dimension.drop("is_current").unionByName(_single_days(new_days)).join(late, CELL, "left_anti")
    rebuilt = merge_cell_days(merged_days.join(late, CELL, "left_semi"), new_days.join(late, CELL, "left_semi"))
    return _versions(kept.unionByName(_single_days(rebuilt)))


def cell_presence_streaks(cells: DataFrame) -> DataFrame:
    """Each cell's longest run of consecutive calendar days present (earliest run on ties)."""
    present = cell_days(cells).select(*CELL, "date")
    w = _by_cell()
    islands = present.withColumn("_island", F.date_sub("date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy(*CELL, "_island").agg(
        F.min("date").alias("streak_start"), F.max("date").alias("streak_end"), F.count(F.lit(1)).alias("streak_days")
    )
    best = runs.groupBy(*CELL).agg(
        F.min(F.struct((-F.col("streak_days")).alias("neg"), "streak_start", "streak_end")).alias("_b")
    )
    return best.select(
        *CELL, F.col("_b.streak_start").alias("streak_start"), F.col("_b.streak_end").alias("streak_end"),
        (-F.col("_b.neg")).cast("long").alias("streak_days"),
    )


def site_first_last_seen(sites: DataFrame) -> DataFrame:
    """First and last listed path day per site and the number of distinct listed days."""
    listed = sites.where(F.col("site_id").isNotNull()).select("site_id", day_date().alias("date")).distinct()
    return listed.groupBy("site_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days_listed"),
    )


def site_presence_gaps(sites: DataFrame) -> DataFrame:
    """Runs of snapshot days on which a site was missing between its first and last listing.

    Snapshot days (days with any site row) are numbered once; a site's gaps are
    then the jumps between consecutive listed day numbers. Days without a
    snapshot neither count nor break a run. The day table has one row per
    calendar day, so numbering it in a single window is cheap.
    """
    snapshot = sites.select(day_date().alias("date")).distinct()
    numbered = snapshot.withColumn("_n", F.row_number().over(Window.orderBy("date")))
    listed = sites.where(F.col("site_id").isNotNull()).select("site_id", day_date().alias("date")).distinct()
    with_n = listed.join(F.broadcast(numbered), "date")
    w = Window.partitionBy("site_id").orderBy("_n")
    jumps = with_n.withColumn("_prev_n", F.lag("_n").over(w)).where(F.col("_n") - F.col("_prev_n") > 1)
    start = numbered.select(F.col("_n").alias("_start_n"), F.col("date").alias("gap_start"))
    end = numbered.select(F.col("_n").alias("_end_n"), F.col("date").alias("gap_end"))
    gaps = jumps.select("site_id", (F.col("_prev_n") + 1).alias("_start_n"), (F.col("_n") - 1).alias("_end_n"))
    return gaps.join(F.broadcast(start), "_start_n").join(F.broadcast(end), "_end_n").select(
        "site_id", "gap_start", "gap_end", (F.col("_end_n") - F.col("_start_n") + 1).cast("long").alias("gap_days")
    )


def site_cell_series(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Per listed (non-null) site and day: ``site_id, date, cells`` (gsm+umts+lte rows, 0 if none)."""
    per = counted_cells_per_site(cells, sites)
    return per.select("site_id", day_date().alias("date"), "cells")


def site_cells_day_over_day(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Each listed site's cell count and its change from the previous calendar day (null if unlisted then)."""
    series = site_cell_series(cells, sites)
    w = Window.partitionBy("site_id").orderBy("date")
    with_prev = series.withColumn("_prev_cells", F.lag("cells").over(w)).withColumn("_prev_date", F.lag("date").over(w))
    prev = F.when(F.col("_prev_date") == F.date_sub("date", 1), F.col("_prev_cells"))
    return with_prev.select(
        "site_id", *date_parts("date"), "cells", prev.cast("long").alias("prev_cells"),
        (F.col("cells") - prev).cast("long").alias("change"),
    )


def site_cells_moving_average(cells: DataFrame, sites: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of each site's cell count over the days it was listed."""
    series = site_cell_series(cells, sites).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("site_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return series.select(
        "site_id", *date_parts("date"), "cells", F.avg("cells").over(w).cast("double").alias("avg_7d")
    )


def sudden_site_changes(cells: DataFrame, sites: DataFrame, min_change: int = 5, min_ratio: float = 0.5) -> DataFrame:
    """Site-days whose cell count moved by at least ``min_change`` and ``min_ratio`` of the previous day."""
    dod = site_cells_day_over_day(cells, sites)
    moved = F.abs(F.col("change"))
    return dod.where(
        F.col("prev_cells").isNotNull() & (moved >= min_change) & (moved >= F.col("prev_cells") * F.lit(min_ratio))
    ).select(
        "site_id", *DAY, "cells", "prev_cells",
        F.when(F.col("change") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )
