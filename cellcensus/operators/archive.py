"""Operators over file listings (``path, size_bytes, modified_at``) of the archive and the results.

Which days exist, which are done and which are due is decided from paths alone,
without opening a file. Listings have one row per file, so they are small next
to the data, and every operator here is a plain aggregation or a join of
per-day tables (one row per calendar day) that adaptive execution broadcasts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.columns import day_end
from cellcensus.functions.paths import counting_path, name_is_csv, name_is_hidden, parse_path
from cellcensus.model import CELL_FEEDS, DAY, RESULTS, SITE_FEED


def parse_listing(listing: DataFrame) -> DataFrame:
    """The listing with ``feed, year, month, day, file_name, month_text, day_text, in_layout`` added."""
    return listing.select("path", "size_bytes", "modified_at", *parse_path("path"))


def counting_files(listing: DataFrame) -> DataFrame:
    """Only the data files that make their day present (see ``functions.paths``)."""
    return parse_listing(listing).where(counting_path())


def archive_manifest(listing: DataFrame) -> DataFrame:
    """Data files of the archive with the feed and integer day each belongs to."""
    return counting_files(listing).select("path", "feed", *DAY, "size_bytes", "modified_at")


def archive_days(listing: DataFrame) -> DataFrame:
    """Distinct days per feed, every feed included, with the number of data files."""
    return counting_files(listing).groupBy("feed", *DAY).agg(F.count(F.lit(1)).alias("files"))


def input_days(listing: DataFrame, feeds: list[str] = CELL_FEEDS) -> DataFrame:
    """Days with a data file in any of ``feeds``: the days the daily job can compute."""
    return counting_files(listing).where(F.col("feed").isin(feeds)).select(*DAY).distinct()


def done_days(result_listing: DataFrame, result: str) -> DataFrame:
    """Days that a result has written (a non-empty data file under that result's folder)."""
    return counting_files(result_listing).where(F.col("feed") == result).select(*DAY).distinct()


def missing_days(input_listing: DataFrame, result_listing: DataFrame, result: str) -> DataFrame:
    """Input days that ``result`` has not written yet; the two listings may come from different roots."""
    return input_days(input_listing).join(done_days(result_listing, result), DAY, "left_anti")


def site_days(listing: DataFrame) -> DataFrame:
    return counting_files(listing).where(F.col("feed") == SITE_FEED).select(*DAY).distinct()


def pending_work(
    input_listing: DataFrame, result_listing: DataFrame, results: list[str] = RESULTS
) -> DataFrame:
    """The daily job's work list: one row per result and input day it lacks.

    ``has_sites`` says whether a site file exists for the day; days without one
    cannot be computed and stay pending.
    """
    per_result = [
        missing_days(input_listing, result_listing, r).select(F.lit(r).alias("result"), *DAY) for r in results
    ]
    missing = reduce(DataFrame.unionByName, per_result)
    flagged = site_days(input_listing).withColumn("has_sites", F.lit(True))
    return missing.join(flagged, DAY, "left").select(
        "result", *DAY, F.coalesce(F.col("has_sites"), F.lit(False)).alias("has_sites")
    )


def multi_file_days(listing: DataFrame) -> DataFrame:
    """Feed-days delivered as more than one data file, with the sorted file names."""
    return (
        counting_files(listing)
        .groupBy("feed", *DAY)
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("file_name")).alias("file_names"))
        .where(F.col("files") >= 2)
    )


def padded_path_days(listing: DataFrame) -> DataFrame:
    """Paths in the day layout whose month or day folder is zero-padded (e.g. ``month=02``)."""
    return (
        parse_listing(listing)
        .where(F.col("in_layout") & (F.col("month_text").rlike("^0[0-9]") | F.col("day_text").rlike("^0[0-9]")))
        .select("path", "feed", *DAY)
    )


def stray_files(listings: dict[str, DataFrame]) -> DataFrame:
    """Entries that are not data files, with the first reason that applies.

    Reasons, in order: ``outside_layout``, ``not_csv``, ``hidden`` (a ``_`` or
    ``.`` prefix), ``zero_bytes``. ``listings`` maps a root name to its listing.
    """
    parts = []
    for root, listing in listings.items():
        p = parse_listing(listing)
        reason = (
            F.when(~F.col("in_layout"), F.lit("outside_layout"))
            .when(~name_is_csv(), F.lit("not_csv"))
            .when(name_is_hidden(), F.lit("hidden"))
            .when(F.col("size_bytes") <= 0, F.lit("zero_bytes"))
        )
        parts.append(p.select(F.lit(root).alias("root"), "path", reason.alias("reason"), "size_bytes"))
    return reduce(DataFrame.unionByName, parts).where(F.col("reason").isNotNull())


def stale_result_days(
    input_listing: DataFrame,
    result_listing: DataFrame,
    results: list[str] = RESULTS,
    input_feeds: list[str] = CELL_FEEDS + [SITE_FEED],
) -> DataFrame:
    """Written result days whose input changed after the result was written."""
    written = (
        counting_files(result_listing)
        .where(F.col("feed").isin(results))
        .groupBy(F.col("feed").alias("result"), *DAY)
        .agg(F.max("modified_at").alias("written_at"))
    )
    latest_input = (
        counting_files(input_listing)
        .where(F.col("feed").isin(input_feeds))
        .groupBy(*DAY)
        .agg(F.max("modified_at").alias("latest_input_at"))
    )
    return (
        written.join(latest_input, DAY, "inner")
        .where(F.col("latest_input_at") > F.col("written_at"))
        .select("result", *DAY, "written_at", "latest_input_at")
    )


def hours_between(start, end):
    """Fractional hours from ``start`` to ``end`` (timestamps)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def file_arrival_lag(listing: DataFrame) -> DataFrame:
    """Per feed and day: files, first and last arrival, and hours from the day's end to the last one."""
    g = counting_files(listing).groupBy("feed", *DAY).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("modified_at").alias("first_arrival"),
        F.max("modified_at").alias("last_arrival"),
    )
    return g.select(
        "feed", *DAY, "files", "first_arrival", "last_arrival",
        hours_between(day_end(), F.col("last_arrival")).alias("max_lag_hours"),
    )


def blocked_days(listing: DataFrame, cell_feeds: list[str] = CELL_FEEDS) -> DataFrame:
    """Days with cell files but no site file: the daily job cannot compute them."""
    files = counting_files(listing).where(F.col("feed").isin(cell_feeds + [SITE_FEED]))
    is_cell = F.col("feed").isin(cell_feeds)
    g = files.groupBy(*DAY).agg(
        F.count_if(is_cell).alias("cell_files"),
        F.count_if(F.col("feed") == SITE_FEED).alias("site_files"),
        F.sort_array(F.collect_set(F.when(is_cell, F.col("feed")))).alias("feeds"),
    )
    return g.where((F.col("cell_files") > 0) & (F.col("site_files") == 0)).select(*DAY, "cell_files", "feeds")


def result_listing_vs_content(result_listing: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Days listed as written but without stored rows, or with stored rows but not listed."""
    parts = []
    for result, rows in stored.items():
        listed = done_days(result_listing, result).withColumn("_listed", F.lit(True))
        content = rows.groupBy(*DAY).agg(F.count(F.lit(1)).alias("_rows"))
        both = listed.join(content, DAY, "full")
        parts.append(
            both.where(F.col("_listed").isNull() | F.col("_rows").isNull()).select(
                F.lit(result).alias("result"),
                *DAY,
                F.col("_listed").isNotNull().alias("listed"),
                F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
