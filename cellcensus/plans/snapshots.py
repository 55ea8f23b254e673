"""Jobs that fill, clean and compare daily snapshots."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.functions.columns import day_in
from cellcensus.model import CELL_ROW_COLUMNS, DAY
from cellcensus.operators import snapshots as ops
from cellcensus.plans.jobs import SPREAD_PER_DAY
from cellcensus.sources.sinks import AS_DEALT, read_days, replace_days
from cellcensus.sources.tables import cell_rows, landing_lines, site_rows
from cellcensus.sources.workspace import new_run_dir

_DAY = "year int, month int, day int"
FILLED_SCHEMA = f"source_date date, cell_identity string, frequency_band int, site_id int, feed string, {_DAY}"
CURATED_SCHEMA = f"feed string, cell_identity string, frequency_band int, site_id int, source_rows long, conflict boolean, {_DAY}"
REJECTED_SCHEMA = (
    "feed string, file_name string, row_year int, row_month int, row_day int, cell_identity string, frequency_band int, "
    f"site_id int, reason string, {_DAY}"
)


def store_filled(cells: DataFrame, sites: DataFrame, target: str) -> None:
    """Write the fill of every missing snapshot below ``target``, by feed and day.

    Delivered rows are stored elsewhere, so a fill can't be mistaken for them. A day that was delivered since the
    last run loses its fill.
    """
    replace_days(ops.fill_missing_snapshots(cells, sites), target, FILLED_SCHEMA, F.lit(True), ["feed", *DAY], SPREAD_PER_DAY)


def curate_days(cells: DataFrame, sites: DataFrame, target: str) -> None:
    """Store the clean cells of the days in ``cells`` and, in quarantine, their other rows with the reason.

    Other days stay as they are.
    """
    judged = ops.judged_cells(cells.select(*CELL_ROW_COLUMNS), sites).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row for each day.
        days = day_in([tuple(r) for r in cells.select(*DAY).distinct().collect()])
        replace_days(ops.curated_cells(judged), f"{target}/cells", CURATED_SCHEMA, days, files_per_day=AS_DEALT)
        replace_days(judged.where("reason IS NOT NULL"), f"{target}/quarantine", REJECTED_SCHEMA, days,
                     files_per_day=SPREAD_PER_DAY)
    finally:
        judged.unpersist()


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined rows of ``curate_days``."""
    return read_days(spark, f"{target}/quarantine", REJECTED_SCHEMA, "parquet")


def rejected_per_day(spark: SparkSession, target: str) -> DataFrame:
    """How many rows of each day are in quarantine, by reason."""
    return read_rejected(spark, target).groupBy(*DAY, "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def fill_missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Fill each missing delivery with the feed's last earlier snapshot, and return what was stored."""
    target = new_run_dir(spark, "fill_missing_snapshots")
    store_filled(cell_rows(spark, root), site_rows(spark, root), target)
    return read_days(spark, target, FILLED_SCHEMA, "parquet").select(
        "feed", *DAY, "source_date", "cell_identity", "frequency_band", "site_id")


def curated_cell_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Build the clean cell table with its quarantine, and return the table."""
    target = new_run_dir(spark, "curated_cell_snapshots")
    curate_days(cell_rows(spark, root), site_rows(spark, root), target)
    return read_days(spark, f"{target}/cells", CURATED_SCHEMA, "parquet").select(
        *DAY, "feed", "cell_identity", "frequency_band", "site_id", "source_rows", "conflict")


def site_band_rollout(spark: SparkSession, root: str) -> DataFrame:
    """When each site gained or lost a technology band."""
    return ops.site_band_rollout(cell_rows(spark, root), site_rows(spark, root))


def late_file_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many device-count rows each late delivery changed."""
    return ops.late_file_impact(landing_lines(spark, root), cell_rows(spark, root), site_rows(spark, root))


FILL_MISSING_SNAPSHOTS_SQL = """
WITH r AS (SELECT feed, make_date(year, month, day) AS d, cell_identity, frequency_band, site_id FROM cell_rows
           UNION ALL SELECT 'site', make_date(year, month, day), NULL, NULL, site_id FROM site_rows),
 have AS (SELECT DISTINCT feed, d FROM r),
 calendar AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM have),
 fills AS (SELECT h.feed, c.d, max(h.d) AS source FROM calendar c JOIN have h ON h.d < c.d
           WHERE (h.feed, c.d) NOT IN (SELECT (feed, d) FROM have) GROUP BY h.feed, c.d)
SELECT r.feed, CAST(year(f.d) AS INT) AS year, CAST(month(f.d) AS INT) AS month, CAST(day(f.d) AS INT) AS day,
       f.source AS source_date, cell_identity, frequency_band, site_id
FROM fills f JOIN r ON r.feed = f.feed AND r.d = f.source
"""

CURATED_CELL_SNAPSHOTS_SQL = r"""
WITH c AS (SELECT *, regexp_replace(cell_identity, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS id FROM cell_rows
           WHERE row_year = year AND row_month = month AND row_day = day)
SELECT year, month, day, feed, id AS cell_identity, min(frequency_band) AS frequency_band, min(site_id) AS site_id,
       count(*) AS source_rows, count(DISTINCT frequency_band) > 1 OR count(DISTINCT site_id) > 1 AS conflict
FROM c WHERE id <> '' AND (year, month, day, site_id) IN
  (SELECT (year, month, day, site_id) FROM site_rows WHERE site_id IS NOT NULL)
GROUP BY year, month, day, feed, id
"""

SITE_BAND_ROLLOUT_SQL = """
WITH catalog(feed, band) AS (VALUES ('gsm', 900), ('gsm', 1800), ('umts', 900), ('umts', 2100), ('lte', 700), ('lte', 800),
                                    ('lte', 1800), ('lte', 2100), ('lte', 2600)),
 counting AS (SELECT DISTINCT site_id, feed, make_date(year, month, day) AS d, year, month, day FROM site_rows
              JOIN (SELECT DISTINCT feed, year, month, day FROM cell_rows) USING (year, month, day)
              WHERE site_id IS NOT NULL),
 present AS (SELECT DISTINCT site_id, feed, frequency_band AS band, year, month, day, 1 AS here FROM cell_rows),
 seen AS (SELECT site_id, feed, band, year, month, day, d, coalesce(here, 0) AS here,
                 lag(d) OVER w AS previous_date, lag(coalesce(here, 0)) OVER w AS before
          FROM counting JOIN catalog USING (feed) LEFT JOIN present USING (site_id, feed, band, year, month, day)
          WINDOW w AS (PARTITION BY site_id, feed, band ORDER BY d))
SELECT site_id, feed, band AS frequency_band, year, month, day, previous_date,
       if(here = 1, 'added', 'removed') AS change
FROM seen WHERE before <> here
"""
