"""Queries that check the snapshots, the stored results and the archive content."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellcensus.model import DAY, DEVICE_COUNT, DEVICE_COUNT_SCHEMA
from cellcensus.operators import archive as archive_ops
from cellcensus.operators import counts
from cellcensus.operators import quality as ops
from cellcensus.sources.sinks import write_days
from cellcensus.sources.workspace import new_run_dir
from cellcensus.sources.tables import (
    archive_files,
    cell_rows,
    prior_device_count,
    prior_frequency_count,
    result_files,
    site_rows,
)

# Reference SQL for each check, straight from its definition.
DROP_WRONG_DAY_ROWS_SQL = """
SELECT feed, year, month, day, file_name, row_year, row_month, row_day, cell_identity, frequency_band, site_id
FROM cell_rows WHERE row_year = year AND row_month = month AND row_day = day
"""

ORPHAN_CELLS_SQL = """
SELECT c.*, CASE WHEN c.site_id IS NULL THEN 'null_site' ELSE 'unknown_site' END AS reason
FROM cell_rows c
WHERE c.site_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM site_rows s WHERE s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day)
"""

EMPTY_SITES_SQL = """
SELECT s.year, s.month, s.day, s.site_id,
       (SELECT count(*) FROM cell_rows c WHERE c.site_id = s.site_id AND c.year = s.year AND c.month = s.month
          AND c.day = s.day AND c.feed NOT IN ('gsm', 'umts', 'lte')) AS other_cells
FROM (SELECT DISTINCT year, month, day, site_id FROM site_rows WHERE site_id IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM cell_rows c WHERE c.site_id = s.site_id AND c.year = s.year
                  AND c.month = s.month AND c.day = s.day AND c.feed IN ('gsm', 'umts', 'lte'))
"""

OFF_CATALOG_CELLS_SQL = """
SELECT *, CASE WHEN frequency_band IS NULL THEN 'null_band' ELSE 'off_catalog' END AS reason
FROM cell_rows
WHERE feed IN ('gsm', 'umts', 'lte') AND (frequency_band IS NULL OR NOT (
      (feed = 'gsm' AND frequency_band IN (900, 1800)) OR (feed = 'umts' AND frequency_band IN (900, 2100))
   OR (feed = 'lte' AND frequency_band IN (700, 800, 1800, 2100, 2600))))
"""

DUPLICATE_CELL_KEYS_SQL = r"""
WITH k AS (SELECT *, NULLIF(regexp_replace(cell_identity, '^\s+|\s+$', '', 'g'), '') AS ident FROM cell_rows)
SELECT year, month, day, feed, ident AS cell_identity, count(*) AS copies,
       count(DISTINCT (feed, year, month, day, file_name, row_year, row_month, row_day, cell_identity,
                       frequency_band, site_id)) AS distinct_rows
FROM k WHERE ident IS NOT NULL GROUP BY year, month, day, feed, ident HAVING count(*) > 1
"""

DUPLICATE_SITE_ROWS_SQL = """
SELECT year, month, day, site_id, count(*) AS copies FROM site_rows
GROUP BY year, month, day, site_id HAVING count(*) > 1
"""

IDENTITY_WHITESPACE_VARIANTS_SQL = r"""
WITH k AS (SELECT feed, cell_identity, regexp_replace(cell_identity, '^\s+|\s+$', '', 'g') AS ident
           FROM cell_rows WHERE cell_identity IS NOT NULL)
SELECT feed, ident AS cell_identity, count(DISTINCT cell_identity) AS variants, count(*) AS rows
FROM k GROUP BY feed, ident HAVING count(DISTINCT cell_identity) > 1
"""

CROSS_FEED_IDENTITY_CONFLICTS_SQL = r"""
WITH k AS (SELECT DISTINCT year, month, day, feed,
                  NULLIF(regexp_replace(cell_identity, '^\s+|\s+$', '', 'g'), '') AS ident FROM cell_rows)
SELECT year, month, day, ident AS cell_identity, list_sort(list(feed)) AS feeds
FROM k WHERE ident IS NOT NULL GROUP BY year, month, day, ident HAVING count(*) >= 2
"""

SNAPSHOT_QUALITY_REPORT_SQL = """
WITH days AS (SELECT DISTINCT year, month, day FROM cell_rows UNION SELECT DISTINCT year, month, day FROM site_rows),
 listed AS (SELECT DISTINCT year, month, day, site_id FROM site_rows WHERE site_id IS NOT NULL),
 m AS (
  SELECT d.year, d.month, d.day,
   (SELECT count(*) FROM cell_rows c WHERE c.year = d.year AND c.month = d.month AND c.day = d.day
      AND (c.site_id IS NULL OR NOT EXISTS (SELECT 1 FROM listed l WHERE l.site_id = c.site_id
           AND l.year = c.year AND l.month = c.month AND l.day = c.day))) AS orphan_cells,
   (SELECT count(*) FROM listed l WHERE l.year = d.year AND l.month = d.month AND l.day = d.day
      AND NOT EXISTS (SELECT 1 FROM cell_rows c WHERE c.site_id = l.site_id AND c.year = l.year
           AND c.month = l.month AND c.day = l.day AND c.feed IN ('gsm', 'umts', 'lte'))) AS empty_sites,
   (SELECT count(*) FROM cell_rows c WHERE c.year = d.year AND c.month = d.month AND c.day = d.day
      AND c.feed IN ('gsm', 'umts', 'lte') AND (c.frequency_band IS NULL OR NOT (
        (c.feed = 'gsm' AND c.frequency_band IN (900, 1800)) OR (c.feed = 'umts' AND c.frequency_band IN (900, 2100))
        OR (c.feed = 'lte' AND c.frequency_band IN (700, 800, 1800, 2100, 2600))))) AS off_catalog_bands,
   (SELECT count(*) FROM cell_rows c WHERE c.year = d.year AND c.month = d.month AND c.day = d.day
      AND c.feed NOT IN ('gsm', 'umts', 'lte')) AS unknown_technology,
   (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM cell_rows c WHERE c.year = d.year
      AND c.month = d.month AND c.day = d.day GROUP BY feed, cell_identity)) AS duplicate_cell_keys,
   (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM site_rows s WHERE s.year = d.year
      AND s.month = d.month AND s.day = d.day GROUP BY site_id)) AS duplicate_site_rows,
   (SELECT count(*) FROM site_rows s WHERE s.year = d.year AND s.month = d.month AND s.day = d.day
      AND s.site_id IS NULL) AS null_site_rows,
   (SELECT count(*) FROM cell_rows c WHERE c.year = d.year AND c.month = d.month AND c.day = d.day
      AND NOT coalesce(c.row_year = c.year AND c.row_month = c.month AND c.row_day = c.day, false))
   + (SELECT count(*) FROM site_rows s WHERE s.year = d.year AND s.month = d.month AND s.day = d.day
      AND NOT coalesce(s.row_year = s.year AND s.row_month = s.month AND s.row_day = s.day, false))
     AS wrong_day_rows
  FROM days d)
SELECT year, month, day, check_name, CAST(violations AS BIGINT) AS violations FROM m
UNPIVOT (violations FOR check_name IN (orphan_cells, empty_sites, off_catalog_bands, unknown_technology,
         duplicate_cell_keys, duplicate_site_rows, null_site_rows, wrong_day_rows))
"""

FEED_VOLUME_DROPS_SQL = """
WITH counts AS (SELECT feed, make_date(year, month, day) AS d, count(*) AS n FROM cell_rows GROUP BY ALL
                UNION ALL SELECT 'site', make_date(year, month, day), count(*) FROM site_rows GROUP BY ALL),
 spans AS (SELECT feed, min(d) AS first_d FROM counts GROUP BY feed),
 last_d AS (SELECT max(d) AS last_d FROM counts),
 grid AS (SELECT s.feed, CAST(g.d AS DATE) AS d FROM spans s, last_d l,
          LATERAL (SELECT unnest(generate_series(s.first_d, l.last_d, INTERVAL 1 DAY)) AS d) g),
 series AS (SELECT g.feed, g.d, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c ON c.feed = g.feed AND c.d = g.d)
SELECT cur.feed, CAST(year(cur.d) AS INT) AS year, CAST(month(cur.d) AS INT) AS month, CAST(day(cur.d) AS INT) AS day,
       CAST(cur.n AS BIGINT) AS rows, CAST(prev.n AS BIGINT) AS prev_rows
FROM series cur JOIN series prev ON prev.feed = cur.feed AND prev.d = cur.d - INTERVAL 1 DAY
WHERE prev.n > 0 AND cur.n < prev.n * 0.5
"""

RESULT_RECONCILIATION_SQL = """
WITH r AS (""" + """
SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id,
       count(c.feed) FILTER (WHERE c.feed = 'gsm')  AS site_2g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'umts') AS site_3g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'lte')  AS site_4g_cnt,
       s.year, s.month, s.day
FROM site_rows s LEFT JOIN cell_rows c
  ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
GROUP BY s.site_id, s.year, s.month, s.day""" + """),
 p AS (SELECT site_id, site_2g_cnt, site_3g_cnt, site_4g_cnt, year, month, day, count(*) AS np
       FROM prior_device_count GROUP BY ALL),
 rc AS (SELECT site_id, site_2g_cnt, site_3g_cnt, site_4g_cnt, year, month, day, count(*) AS nr FROM r
        WHERE (year, month, day) IN (SELECT DISTINCT year, month, day FROM prior_device_count) GROUP BY ALL),
 j AS (SELECT coalesce(p.year, rc.year) AS year, coalesce(p.month, rc.month) AS month,
              coalesce(p.day, rc.day) AS day, coalesce(np, 0) AS np, coalesce(nr, 0) AS nr
       FROM p FULL JOIN rc ON p.site_id = rc.site_id AND p.site_2g_cnt = rc.site_2g_cnt
         AND p.site_3g_cnt = rc.site_3g_cnt AND p.site_4g_cnt = rc.site_4g_cnt
         AND p.year = rc.year AND p.month = rc.month AND p.day = rc.day)
SELECT year, month, day, CAST(sum(least(np, nr)) AS BIGINT) AS matched,
       CAST(sum(np - least(np, nr)) AS BIGINT) AS prior_only, CAST(sum(nr - least(np, nr)) AS BIGINT) AS recomputed_only
FROM j GROUP BY year, month, day
"""

PRIOR_RESULT_CONSISTENCY_SQL = """
WITH pairs AS (SELECT d.site_id, d.year, d.month, d.day, d.site_2g_cnt, d.site_3g_cnt, d.site_4g_cnt,
                      f.frequency_band_G900 + f.frequency_band_G1800 AS b2,
                      f.frequency_band_U900 + f.frequency_band_U2100 AS b3,
                      f.frequency_band_L700 + f.frequency_band_L800 + f.frequency_band_L1800
                        + f.frequency_band_L2100 + f.frequency_band_L2600 AS b4
               FROM prior_device_count d JOIN prior_frequency_count f
                 ON d.site_id = f.site_id AND d.year = f.year AND d.month = f.month AND d.day = f.day)
SELECT site_id, year, month, day, '2g' AS technology, site_2g_cnt AS device_cnt, b2 AS band_sum FROM pairs WHERE b2 > site_2g_cnt
UNION ALL SELECT site_id, year, month, day, '3g', site_3g_cnt, b3 FROM pairs WHERE b3 > site_3g_cnt
UNION ALL SELECT site_id, year, month, day, '4g', site_4g_cnt, b4 FROM pairs WHERE b4 > site_4g_cnt
"""

CONTENT_DELTA_SQL = """
WITH r AS (SELECT
    TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 1) AS INTEGER) AS y,
    TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 2) AS INTEGER) AS m,
    TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 3) AS INTEGER) AS d,
    regexp_extract(path, '([^/]+)$', 1) AS name
  FROM result_files WHERE split_part(path, '/', 1) = 'deviceCount' AND size_bytes > 0),
 done AS (SELECT DISTINCT y, m, d FROM r WHERE y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
          AND name LIKE '%.csv' AND NOT starts_with(name, '_') AND NOT starts_with(name, '.'))
SELECT row_year, row_month, row_day, count(*) AS cell_rows,
       count(*) FILTER (WHERE NOT (row_year = year AND row_month = month AND row_day = day)) AS misfiled_rows
FROM cell_rows c
WHERE feed IN ('gsm', 'umts', 'lte') AND row_year IS NOT NULL AND row_month IS NOT NULL AND row_day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM done WHERE done.y = c.row_year AND done.m = c.row_month AND done.d = c.row_day)
GROUP BY row_year, row_month, row_day
"""

DAY_SNAPSHOT_SCAN_SQL = """
SELECT feed, year, month, day, file_name, row_year, row_month, row_day, cell_identity, frequency_band, site_id
FROM cell_rows WHERE feed = 'umts'
  AND (year * 10000 + month * 100 + day) IN (20240224, 20240225, 20240318)
"""

DEFAULT_SCAN_DAYS = [date(2024, 2, 24), date(2024, 2, 25), date(2024, 3, 18)]


def drop_wrong_day_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows whose own date equals the day of their folder (the per-day drop report is
    ``operators.quality.wrong_day_report``)."""
    return ops.drop_wrong_day_rows(cell_rows(spark, root))


def orphan_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows that no listed site of their day can take."""
    return ops.orphan_cells(cell_rows(spark, root), site_rows(spark, root))


def empty_sites(spark: SparkSession, root: str) -> DataFrame:
    """Listed sites that carry no 2G, 3G or 4G cell that day."""
    return ops.empty_sites(cell_rows(spark, root), site_rows(spark, root))


def off_catalog_cells(spark: SparkSession, root: str) -> DataFrame:
    """2G/3G/4G cell rows with a missing band or one outside the technology's catalog."""
    return ops.off_catalog_cells(cell_rows(spark, root))


def duplicate_cell_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cells listed more than once in one feed on one day."""
    return ops.duplicate_cell_keys(cell_rows(spark, root))


def duplicate_site_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sites listed more than once on a day (their counts get multiplied)."""
    return ops.duplicate_site_rows(site_rows(spark, root))


def identity_whitespace_variants(spark: SparkSession, root: str) -> DataFrame:
    """Cell identities delivered in several white-space variants."""
    return ops.identity_whitespace_variants(cell_rows(spark, root))


def cross_feed_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cell identities present in more than one technology feed on the same day."""
    return ops.cross_feed_identity_conflicts(cell_rows(spark, root))


QUALITY_REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])


def write_quality_report(report: DataFrame, target: str) -> None:
    """Store a quality report as Parquet partitioned by day; only the days in ``report`` are replaced."""
    write_days(report, target, fmt="parquet")


def read_quality_report(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(QUALITY_REPORT_SCHEMA).parquet(target).select(*DAY, "check_name", "violations")


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per day and check over cells and sites, written partitioned by day and read back."""
    target = new_run_dir(spark, "snapshot_quality_report")
    write_quality_report(ops.snapshot_quality_report(cell_rows(spark, root), site_rows(spark, root)), target)
    return read_quality_report(spark, target)


def feed_volume_drops(spark: SparkSession, root: str) -> DataFrame:
    """Feed-days whose row count fell below half of the previous day's."""
    return ops.feed_volume_drops(cell_rows(spark, root), site_rows(spark, root))


def result_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored deviceCount rows versus a recomputation from today's input, per stored day."""
    recomputed = counts.site_technology_counts(cell_rows(spark, root), site_rows(spark, root))
    prior = prior_device_count(spark, root).select(*[f.name for f in DEVICE_COUNT_SCHEMA.fields])
    return ops.multiset_compare(prior, recomputed, prior.columns)


def prior_result_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stored result pairs whose band counts exceed the technology's cell count."""
    return ops.prior_result_consistency(prior_device_count(spark, root), prior_frequency_count(spark, root))


def content_delta(spark: SparkSession, root: str) -> DataFrame:
    """Unprocessed cell rows judged by their own date, with how many are misfiled."""
    return ops.content_delta(cell_rows(spark, root), archive_ops.done_days(result_files(spark, root), DEVICE_COUNT))


def day_snapshot_scan(spark: SparkSession, root: str, feed: str = "umts", days=None) -> DataFrame:
    """One feed's cell rows for given days; only those days are read."""
    return ops.day_snapshot_scan(cell_rows(spark, root), feed, days if days is not None else DEFAULT_SCAN_DAYS)


WRONG_DAY_REPORT_SQL = """
SELECT year, month, day,
       count(*) FILTER (WHERE row_year = year AND row_month = month AND row_day = day) AS kept_rows,
       count(*) FILTER (WHERE NOT coalesce(row_year = year AND row_month = month AND row_day = day, false))
         AS dropped_rows
FROM cell_rows GROUP BY year, month, day
"""


def wrong_day_report(spark: SparkSession, root: str) -> DataFrame:
    """Per path day, cell rows kept and dropped by ``drop_wrong_day_rows``."""
    return ops.wrong_day_report(cell_rows(spark, root))


def _stale_days_sql() -> str:
    from cellcensus.plans.archive import _COUNTING, _PARSED

    return f"""
 a AS ({_PARSED.format(table='archive_files')}),
 rf AS ({_PARSED.format(table='result_files')}),
 w AS (SELECT year, month, day, max(modified_at) AS written_at FROM rf
       WHERE {_COUNTING} AND feed = 'deviceCount' GROUP BY ALL),
 i AS (SELECT year, month, day, max(modified_at) AS latest_input_at FROM a
       WHERE {_COUNTING} AND feed IN ('gsm', 'umts', 'lte', 'site') GROUP BY ALL),
 stale AS (SELECT w.year, w.month, w.day FROM w JOIN i USING (year, month, day)
           WHERE i.latest_input_at > w.written_at)"""


STALE_DAY_CHANGES_SQL = "WITH " + _stale_days_sql() + """,
 r AS (SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id,
              count(c.feed) FILTER (WHERE c.feed = 'gsm')  AS site_2g_cnt,
              count(c.feed) FILTER (WHERE c.feed = 'umts') AS site_3g_cnt,
              count(c.feed) FILTER (WHERE c.feed = 'lte')  AS site_4g_cnt, s.year, s.month, s.day
       FROM site_rows s LEFT JOIN cell_rows c
         ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
       GROUP BY s.site_id, s.year, s.month, s.day),
 p AS (SELECT site_id, site_2g_cnt, site_3g_cnt, site_4g_cnt, year, month, day, count(*) AS np
       FROM prior_device_count WHERE (year, month, day) IN (SELECT year, month, day FROM stale) GROUP BY ALL),
 rc AS (SELECT site_id, site_2g_cnt, site_3g_cnt, site_4g_cnt, year, month, day, count(*) AS nr FROM r
        WHERE (year, month, day) IN (SELECT year, month, day FROM p) GROUP BY ALL),
 j AS (SELECT coalesce(p.year, rc.year) AS year, coalesce(p.month, rc.month) AS month,
              coalesce(p.day, rc.day) AS day, coalesce(np, 0) AS np, coalesce(nr, 0) AS nr
       FROM p FULL JOIN rc ON p.site_id = rc.site_id AND p.site_2g_cnt = rc.site_2g_cnt
         AND p.site_3g_cnt = rc.site_3g_cnt AND p.site_4g_cnt = rc.site_4g_cnt
         AND p.year = rc.year AND p.month = rc.month AND p.day = rc.day)
SELECT year, month, day, CAST(sum(least(np, nr)) AS BIGINT) AS matched,
       CAST(sum(np - least(np, nr)) AS BIGINT) AS prior_only, CAST(sum(nr - least(np, nr)) AS BIGINT) AS recomputed_only
FROM j GROUP BY year, month, day
"""


def stale_day_changes(spark: SparkSession, root: str) -> DataFrame:
    """For deviceCount days whose input changed after they were written: stored rows versus a fresh count.

    Only the stale days are read (their list, one row per day, comes from the
    file listings); per day it reports rows that still match, stored-only rows
    and recomputed-only rows, i.e. what a forced recompute of the day would change.
    """
    from cellcensus.functions.columns import day_in

    stale = archive_ops.stale_result_days(archive_files(spark, root), result_files(spark, root), [DEVICE_COUNT])
    days = sorted({date(r.year, r.month, r.day) for r in stale.select(*DAY).distinct().collect()})
    recomputed = counts.site_technology_counts(
        cell_rows(spark, root).where(day_in(days)), site_rows(spark, root).where(day_in(days))
    )
    prior = prior_device_count(spark, root).where(day_in(days)).select(*[f.name for f in DEVICE_COUNT_SCHEMA.fields])
    return ops.multiset_compare(prior, recomputed, prior.columns)
