"""The daily job and its batch variants, writing day-partitioned results.

``refresh_results`` is the job: it finds which (result, day) pairs are due from
file listings, reads only those days, computes all twelve counts per site and
day in one aggregation, and writes each result with one action however many
days are due. Writes replace exactly the days written (dynamic partition
overwrite) and leave one file per day. A day that is due but has no site rows
cannot be computed; it is reported and stays due, so the next run picks it up
once its sites arrive. Re-running after a partial failure repairs it, because
each result's due days are derived from that result's own listing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcensus.functions.columns import day_in
from cellcensus.model import (
    BAND_COLUMNS,
    CELL_ROW_COLUMNS,
    CELL_ROWS_SCHEMA,
    DAY,
    DEVICE_COUNT,
    FREQUENCY_COUNT,
    GENERATION_COLUMNS,
    RESULT_SCHEMAS,
    RESULTS,
    SITE_FEED,
)
from cellcensus.operators import archive as archive_ops
from cellcensus.operators import counts
from cellcensus.operators import landing as landing_ops
from cellcensus.sources.listing import list_files
from cellcensus.sources.raw_lines import read_lines
from cellcensus.sources.sinks import read_days, replace_days, write_days
from cellcensus.sources.tables import archive_files, cell_rows, site_rows
from cellcensus.sources.workspace import cut_lineage, new_run_dir

RESULT_COLUMNS = {
    DEVICE_COUNT: ["site_id", *GENERATION_COLUMNS, *DAY],
    FREQUENCY_COUNT: ["site_id", *BAND_COLUMNS, *DAY],
}


@dataclass
class RefreshReport:
    """What a run wrote and what it had to leave."""

    written: dict[str, list[date]] = field(default_factory=dict)
    pending: list[tuple[str, date]] = field(default_factory=list)
    stale: list[tuple[str, date]] = field(default_factory=list)


def _as_date(row) -> date:
    return date(row["year"], row["month"], row["day"])


#: Name and columns of the table that lists the days a run could not compute.
REPORT = "refreshReport"
REPORT_SCHEMA = "result string, date date, state string"
#: Name and columns of the table that keeps the bad lines of each day written.
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in DAY]
)


def due_days(
    input_listing: DataFrame,
    result_listing: DataFrame | None,
    mode: str = "missing",
    force_days: list[date] | None = None,
    results: list[str] = RESULTS,
) -> list[tuple[str, date]]:
    """The (result, day) pairs a run should compute.

    ``missing``: input days each result has not written; ``all``: every input
    day for every result; ``force``: ``force_days`` for every result. The list
    has one small entry per result and day, so it is collected to the driver.
    """
    if mode == "force":
        return [(r, d) for r in results for d in sorted(set(force_days or []))]
    if mode == "all":
        days = [_as_date(r) for r in archive_ops.input_days(input_listing).collect()]
        return [(r, d) for r in results for d in sorted(days)]
    if mode != "missing":
        raise ValueError(f"unknown mode {mode!r}")
    rows = archive_ops.pending_work(input_listing, result_listing, results).collect()
    return sorted((r["result"], _as_date(r)) for r in rows)


def refresh_results(
    spark: SparkSession,
    cells: DataFrame,
    sites: DataFrame,
    output_root: str,
    input_listing: DataFrame | None = None,
    result_listing: DataFrame | None = None,
    mode: str = "missing",
    force_days: list[date] | None = None,
    results: list[str] = RESULTS,
    due: list[tuple[str, date]] | None = None,
) -> RefreshReport:
    """Compute and write the due days of each result under ``output_root/<result>``.

    ``cells`` and ``sites`` may cover any number of days; only the due days are
    read (the day predicate reaches the scan as a partition or row-group filter).
    ``result_listing`` defaults to a listing of ``output_root``. Days that could not
    be computed are also stored, for ``read_report``. ``due`` spares a caller that knows
    the ``due_days`` already from finding them twice.
    """
    if due is None:
        if mode == "missing" and result_listing is None:
            result_listing = list_files(spark, output_root)
        due = due_days(input_listing, result_listing, mode, force_days, results)
    report = _refresh(cells, sites, output_root, due, mode, results)
    days = [(r, d, state) for state in ("pending", "stale") for r, d in getattr(report, state)]
    if _stored_report(spark, output_root) != sorted(days):
        spark.createDataFrame(days, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{output_root.rstrip('/')}/{REPORT}"
        )
    return report


def _stored_report(spark: SparkSession, output_root: str) -> list[tuple] | None:
    """The rows of the last run's report, or None before the first run."""
    try:
        return sorted(tuple(row) for row in read_report(spark, output_root).collect())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_report(spark: SparkSession, output_root: str) -> DataFrame:
    """``result, date, state`` for each day that the last run could not compute for lack of site rows.

    ``pending`` days were due; ``stale`` ones were to be recomputed, so older counts may remain.
    """
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{output_root.rstrip('/')}/{REPORT}")


def clear_days(spark: SparkSession, output_root: str, days: list[tuple[str, date]]) -> None:
    """Empty those of the ``(result, day)`` pairs that are stored; they count as not written afterwards."""
    for result in sorted({r for r, _ in days}):
        chosen = [d for r, d in days if r == result]
        for row in read_result(spark, output_root, result).where(day_in(chosen)).select(*DAY).distinct().collect():
            folder = f"{output_root.rstrip('/')}/{result}/year={row.year}/month={row.month}/day={row.day}"
            # Without a header the file is empty, as listings of finished days expect.
            spark.createDataFrame([], "line string").write.mode("overwrite").text(folder)


def _refresh(cells: DataFrame, sites: DataFrame, output_root: str, due: list[tuple[str, date]], mode: str,
             results: list[str]) -> RefreshReport:
    report = RefreshReport()
    all_days = sorted({d for _, d in due})
    if not all_days:
        return report
    with_sites = {
        _as_date(r) for r in sites.where(day_in(all_days)).select(*DAY).distinct().collect()
    }
    computable = [d for d in all_days if d in with_sites]
    report.pending = [(r, d) for r, d in due if d not in with_sites]
    if mode == "force":
        report.stale = list(report.pending)
    if not computable:
        return report
    day_cells = cells.where(day_in(computable))
    day_sites = sites.where(day_in(computable))
    profile = counts.site_profile(day_cells, day_sites).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for result in results:
            days = sorted(d for r, d in due if r == result and d in with_sites)
            if not days:
                continue
            out = profile.where(day_in(days)).select(*RESULT_COLUMNS[result])
            write_days(out, f"{output_root.rstrip('/')}/{result}")
            report.written[result] = days
    finally:
        profile.unpersist()
    return report


def run_daily(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    mode: str = "missing",
    force_days: list[date] | None = None,
) -> RefreshReport:
    """The daily job on a delivered CSV archive: list both roots, compute what is due, write it.

    ``mode`` is ``missing`` (the days each result lacks), ``all`` (every input
    day) or ``force`` (``force_days`` even if already written). Only the files of due
    days are read, line by line: bad lines are quarantined and count nowhere.
    """
    listing = list_files(spark, input_root)
    due = due_days(listing, list_files(spark, output_root), mode, force_days)
    return refresh_from_lines(spark, read_lines(spark, input_root, {d for _, d in due}), output_root, due, mode)


def refresh_from_lines(spark: SparkSession, lines: DataFrame, output_root: str, due: list[tuple[str, date]],
                       mode: str = "missing") -> RefreshReport:
    """Compute the ``due`` days of each result from the archive's raw ``lines(path, line_no, line)``.

    Good lines are counted. The bad ones of the days written go to quarantine with their reason, in
    place of those that an earlier run found for the same days.
    """
    labelled = landing_ops.archived_lines(lines)
    cells = landing_ops.typed_cells(landing_ops.cell_part(labelled))
    sites = landing_ops.typed_sites(landing_ops.site_part(labelled))
    report = refresh_results(spark, cells, sites, output_root, mode=mode, due=due)
    days = sorted({d for written in report.written.values() for d in written})
    if days:
        bad = labelled.where(day_in(days) & F.col("status").isin("empty", "wrong_width", "bad_value")).select(
            "feed", "path", "line_no", "line", F.col("status").alias("reason"), *DAY)
        replace_days(bad, f"{output_root.rstrip('/')}/{QUARANTINE}", QUARANTINE_SCHEMA, day_in(days), files_per_day=SPREAD_PER_DAY)
    return report


def backfill(spark: SparkSession, lines: DataFrame, output_root: str) -> RefreshReport:
    """Compute every day of the archive's raw ``lines`` that a result lacks; a second run finds nothing to do."""
    # One row for each file, stored so that the listing's rules on paths are not applied to each line.
    files = cut_lineage(lines.select("path").distinct()).select("path", F.lit(1).alias("size_bytes"), F.lit(None).cast("timestamp").alias("modified_at"))
    return refresh_from_lines(spark, lines, output_root, due_days(files, list_files(spark, output_root)))


def read_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    """``feed, path, line_no, line, reason, year, month, day`` of the bad lines in the days written so far."""
    return read_days(spark, f"{output_root.rstrip('/')}/{QUARANTINE}", QUARANTINE_SCHEMA, fmt="parquet")


def read_result(spark: SparkSession, output_root: str, result: str) -> DataFrame:
    """A stored result, in its column order; empty when nothing was written yet."""
    return read_days(spark, f"{output_root.rstrip('/')}/{result}", RESULT_SCHEMAS[result])


def merge_days(current: DataFrame, updates: DataFrame) -> DataFrame:
    """``current`` with every day present in ``updates`` replaced by the update rows.

    All rows of an updated day are replaced, never merged row by row, because a
    key can repeat (site 0). Applying the same updates twice gives the same result.
    """
    updated_days = updates.select(*DAY).distinct()
    kept = current.join(updated_days, DAY, "left_anti").select(*current.columns)
    return kept.unionByName(updates)


def upsert_days(updates: DataFrame, result_path: str) -> None:
    """Store ``merge_days(stored, updates)`` by overwriting only the updated days in place."""
    write_days(updates, result_path)


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Recompute both results for every input day into a fresh output root; return deviceCount."""
    out = new_run_dir(spark, "full_rebuild")
    refresh_results(spark, cell_rows(spark, root), site_rows(spark, root), out,
                    input_listing=archive_files(spark, root), mode="all")
    return read_result(spark, out, DEVICE_COUNT)


# Bulk outputs spread a day over up to this many tasks and cap the rows in one file.
SPREAD_PER_DAY = 256
ROWS_PER_FILE = 5_000_000


def export_enriched_cells(cells: DataFrame, sites: DataFrame, target: str,
                          files_per_day: int = SPREAD_PER_DAY) -> None:
    """Write every cell row on a listed site with its site's counts, partitioned by day, as Parquet."""
    write_days(counts.enrich_cells(cells, sites), target, fmt="parquet", files_per_day=files_per_day,
               max_records_per_file=ROWS_PER_FILE)


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    fields = [f for f in RESULT_SCHEMAS[DEVICE_COUNT].fields if f.name in GENERATION_COLUMNS]
    fields += [f for f in RESULT_SCHEMAS[FREQUENCY_COUNT].fields if f.name in BAND_COLUMNS]
    schema = T.StructType(
        [CELL_ROWS_SCHEMA["feed"], CELL_ROWS_SCHEMA["cell_identity"], CELL_ROWS_SCHEMA["frequency_band"],
         CELL_ROWS_SCHEMA["site_id"], *fields, *[CELL_ROWS_SCHEMA[c] for c in DAY]]
    )
    return spark.read.schema(schema).parquet(target).select(*counts.ENRICHED_COLUMNS)


def enriched_cells_export(spark: SparkSession, root: str) -> DataFrame:
    """Export all cells on a listed site, enriched with the site's counts, and return the export."""
    target = new_run_dir(spark, "enriched_cells_export")
    export_enriched_cells(cell_rows(spark, root), site_rows(spark, root), target)
    return read_enriched(spark, target)


def unified_rows(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Cell rows and site rows in one shape; site rows get feed ``site`` and null cell columns."""
    site_part = sites.select(
        F.lit(SITE_FEED).alias("feed"), *DAY, "file_name", "row_year", "row_month", "row_day",
        F.lit(None).cast("string").alias("cell_identity"), F.lit(None).cast("int").alias("frequency_band"),
        "site_id",
    )
    return cells.select(*CELL_ROW_COLUMNS).unionByName(site_part)


def convert_to_parquet(cells: DataFrame, sites: DataFrame, target: str,
                       files_per_day: int = SPREAD_PER_DAY) -> None:
    """Store cell and site rows as Parquet partitioned by feed and day, unchanged and with repeats.

    Only the feed-days present in the input are replaced, so converting one day
    again leaves every other day as it was.
    """
    write_days(unified_rows(cells, sites), target, fmt="parquet", files_per_day=files_per_day,
               partition_by=["feed", *DAY], max_records_per_file=ROWS_PER_FILE)


def convert_archive(spark: SparkSession, source_root: str, target_root: str, days=None) -> None:
    """Convert a delivered CSV archive (all feeds, or only ``days``) to typed Parquet."""
    from cellcensus.sources.csv_archive import read_cells, read_sites
    from cellcensus.model import LANDING_CELL_FEEDS

    convert_to_parquet(read_cells(spark, source_root, days, feeds=LANDING_CELL_FEEDS),
                       read_sites(spark, source_root, days), target_root)


def read_parquet_archive(spark: SparkSession, target: str) -> DataFrame:
    data = [f for f in CELL_ROWS_SCHEMA.fields if f.name not in ["feed", *DAY]]
    schema = T.StructType([*data, CELL_ROWS_SCHEMA["feed"], *[CELL_ROWS_SCHEMA[c] for c in DAY]])
    return spark.read.schema(schema).parquet(target).select(*CELL_ROW_COLUMNS)


def archive_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Convert the cell and site rows to Parquet partitioned by feed and day, and return the copy."""
    target = new_run_dir(spark, "archive_to_parquet")
    convert_to_parquet(cell_rows(spark, root), site_rows(spark, root), target)
    return read_parquet_archive(spark, target)


# Reference SQL for the export, the conversion and the rebuild.
ENRICHED_CELLS_EXPORT_SQL = """
WITH listed AS (SELECT DISTINCT year, month, day, site_id FROM site_rows WHERE site_id IS NOT NULL),
 k AS (SELECT year, month, day, site_id,
         count(*) FILTER (WHERE feed = 'gsm') AS site_2g_cnt, count(*) FILTER (WHERE feed = 'umts') AS site_3g_cnt,
         count(*) FILTER (WHERE feed = 'lte') AS site_4g_cnt,
         count(*) FILTER (WHERE feed = 'gsm' AND frequency_band = 900) AS frequency_band_G900,
         count(*) FILTER (WHERE feed = 'gsm' AND frequency_band = 1800) AS frequency_band_G1800,
         count(*) FILTER (WHERE feed = 'umts' AND frequency_band = 900) AS frequency_band_U900,
         count(*) FILTER (WHERE feed = 'umts' AND frequency_band = 2100) AS frequency_band_U2100,
         count(*) FILTER (WHERE feed = 'lte' AND frequency_band = 700) AS frequency_band_L700,
         count(*) FILTER (WHERE feed = 'lte' AND frequency_band = 800) AS frequency_band_L800,
         count(*) FILTER (WHERE feed = 'lte' AND frequency_band = 1800) AS frequency_band_L1800,
         count(*) FILTER (WHERE feed = 'lte' AND frequency_band = 2100) AS frequency_band_L2100,
         count(*) FILTER (WHERE feed = 'lte' AND frequency_band = 2600) AS frequency_band_L2600
       FROM cell_rows WHERE site_id IS NOT NULL GROUP BY year, month, day, site_id)
SELECT c.feed, c.cell_identity, c.frequency_band, c.site_id, k.site_2g_cnt, k.site_3g_cnt, k.site_4g_cnt,
       k.frequency_band_G900, k.frequency_band_G1800, k.frequency_band_U900, k.frequency_band_U2100,
       k.frequency_band_L700, k.frequency_band_L800, k.frequency_band_L1800, k.frequency_band_L2100,
       k.frequency_band_L2600, c.year, c.month, c.day
FROM cell_rows c
JOIN listed l ON l.site_id = c.site_id AND l.year = c.year AND l.month = c.month AND l.day = c.day
JOIN k ON k.site_id = c.site_id AND k.year = c.year AND k.month = c.month AND k.day = c.day
"""

ARCHIVE_TO_PARQUET_SQL = """
SELECT feed, year, month, day, file_name, row_year, row_month, row_day, cell_identity, frequency_band, site_id
FROM cell_rows
UNION ALL
SELECT 'site', year, month, day, file_name, row_year, row_month, row_day, CAST(NULL AS VARCHAR),
       CAST(NULL AS INTEGER), site_id
FROM site_rows
"""

FULL_REBUILD_SQL = """
WITH inp AS (
  SELECT DISTINCT
    TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 1) AS INTEGER) AS y,
    TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 2) AS INTEGER) AS m,
    TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 3) AS INTEGER) AS d
  FROM archive_files WHERE split_part(path, '/', 1) IN ('gsm', 'umts', 'lte') AND size_bytes > 0
    AND regexp_extract(path, '([^/]+)$', 1) LIKE '%.csv'
    AND NOT starts_with(regexp_extract(path, '([^/]+)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]+)$', 1), '.')),
 r AS (
  SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id,
         count(c.feed) FILTER (WHERE c.feed = 'gsm') AS site_2g_cnt,
         count(c.feed) FILTER (WHERE c.feed = 'umts') AS site_3g_cnt,
         count(c.feed) FILTER (WHERE c.feed = 'lte') AS site_4g_cnt, s.year, s.month, s.day
  FROM site_rows s LEFT JOIN cell_rows c
    ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
  GROUP BY s.site_id, s.year, s.month, s.day)
SELECT r.* FROM r WHERE (year, month, day) IN (SELECT y, m, d FROM inp WHERE y IS NOT NULL)
"""
