"""Queries over the archive and result listings: what exists, what is done, what is due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcensus.model import DEVICE_COUNT, FREQUENCY_COUNT
from cellcensus.operators import archive as ops
from cellcensus.sources.tables import archive_files, prior_device_count, prior_frequency_count, result_files

# Reference SQL building block: every listing entry parsed into feed, integer
# day parts and file name, with the counting-path rule (day layout, integer
# parts, a .csv name without _ or . prefix, more than zero bytes).
_PARSED = """
  SELECT path, size_bytes, modified_at,
         split_part(path, '/', 1) AS feed,
         regexp_matches(path, '^[^/]+/year=[0-9]+/month=[0-9]+/day=[0-9]+/[^/]+$') AS in_layout,
         TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 2) AS INTEGER) AS month,
         TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]+$', 3) AS INTEGER) AS day,
         regexp_extract(path, '([^/]+)$', 1) AS file_name
  FROM {table}
"""
_COUNTING = "in_layout AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL " \
            "AND file_name LIKE '%.csv' AND NOT starts_with(file_name, '_') " \
            "AND NOT starts_with(file_name, '.') AND size_bytes > 0"

ARCHIVE_MANIFEST_SQL = f"""
WITH p AS ({_PARSED.format(table='archive_files')})
SELECT path, feed, year, month, day, size_bytes, modified_at FROM p WHERE {_COUNTING}
"""

ARCHIVE_DAYS_SQL = f"""
WITH p AS ({_PARSED.format(table='archive_files')})
SELECT feed, year, month, day, count(*) AS files FROM p WHERE {_COUNTING} GROUP BY feed, year, month, day
"""

INPUT_DAYS_SQL = f"""
WITH p AS ({_PARSED.format(table='archive_files')})
SELECT DISTINCT year, month, day FROM p WHERE {_COUNTING} AND feed IN ('gsm', 'umts', 'lte')
"""

MISSING_DAYS_SQL = f"""
WITH a AS ({_PARSED.format(table='archive_files')}),
     r AS ({_PARSED.format(table='result_files')})
SELECT DISTINCT year, month, day FROM a WHERE {_COUNTING} AND feed IN ('gsm', 'umts', 'lte')
EXCEPT
SELECT DISTINCT year, month, day FROM r WHERE {_COUNTING} AND feed = 'deviceCount'
"""

PENDING_WORK_SQL = f"""
WITH a AS ({_PARSED.format(table='archive_files')}),
     r AS ({_PARSED.format(table='result_files')}),
     inp AS (SELECT DISTINCT year, month, day FROM a WHERE {_COUNTING} AND feed IN ('gsm', 'umts', 'lte')),
     sites AS (SELECT DISTINCT year, month, day FROM a WHERE {_COUNTING} AND feed = 'site'),
     res AS (SELECT * FROM (VALUES ('deviceCount'), ('frequencyCount')) t(result)),
     done AS (SELECT DISTINCT feed AS result, year, month, day FROM r WHERE {_COUNTING})
SELECT res.result, inp.year, inp.month, inp.day,
       EXISTS (SELECT 1 FROM sites s WHERE s.year = inp.year AND s.month = inp.month AND s.day = inp.day) AS has_sites
FROM res, inp
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.result = res.result AND d.year = inp.year
                  AND d.month = inp.month AND d.day = inp.day)
"""

MULTI_FILE_DAYS_SQL = f"""
WITH p AS ({_PARSED.format(table='archive_files')})
SELECT feed, year, month, day, count(*) AS files, list_sort(list(file_name)) AS file_names
FROM p WHERE {_COUNTING} GROUP BY feed, year, month, day HAVING count(*) >= 2
"""

PADDED_PATH_DAYS_SQL = f"""
WITH p AS ({_PARSED.format(table='archive_files')})
SELECT path, feed, year, month, day FROM p
WHERE in_layout AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  AND (regexp_matches(path, '/month=0[0-9]') OR regexp_matches(path, '/day=0[0-9]'))
"""

STRAY_ARCHIVE_FILES_SQL = f"""
WITH p AS (SELECT 'input' AS root, * FROM ({_PARSED.format(table='archive_files')})
           UNION ALL SELECT 'output' AS root, * FROM ({_PARSED.format(table='result_files')})),
     c AS (SELECT root, path, size_bytes,
                  CASE WHEN NOT (in_layout AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
                         THEN 'outside_layout'
                       WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
                       WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
                       WHEN size_bytes <= 0 THEN 'zero_bytes' END AS reason
           FROM p)
SELECT root, path, reason, size_bytes FROM c WHERE reason IS NOT NULL
"""

STALE_RESULT_DAYS_SQL = f"""
WITH a AS ({_PARSED.format(table='archive_files')}),
     r AS ({_PARSED.format(table='result_files')}),
     w AS (SELECT feed AS result, year, month, day, max(modified_at) AS written_at FROM r
           WHERE {_COUNTING} AND feed IN ('deviceCount', 'frequencyCount') GROUP BY ALL),
     i AS (SELECT year, month, day, max(modified_at) AS latest_input_at FROM a
           WHERE {_COUNTING} AND feed IN ('gsm', 'umts', 'lte', 'site') GROUP BY ALL)
SELECT w.result, w.year, w.month, w.day, w.written_at, i.latest_input_at
FROM w JOIN i USING (year, month, day) WHERE i.latest_input_at > w.written_at
"""

FILE_ARRIVAL_LAG_SQL = f"""
WITH p AS ({_PARSED.format(table='archive_files')})
SELECT feed, year, month, day, count(*) AS files, min(modified_at) AS first_arrival,
       max(modified_at) AS last_arrival,
       (epoch_us(max(modified_at)) - epoch_us(make_timestamptz(year, month, day, 0, 0, 0, 'UTC') + INTERVAL 1 DAY))
         / 3600000000.0 AS max_lag_hours
FROM p WHERE {_COUNTING} GROUP BY feed, year, month, day
"""

BLOCKED_DAYS_REPORT_SQL = f"""
WITH p AS ({_PARSED.format(table='archive_files')})
SELECT year, month, day, count(*) FILTER (WHERE feed IN ('gsm', 'umts', 'lte')) AS cell_files,
       list_sort(list(DISTINCT feed) FILTER (WHERE feed IN ('gsm', 'umts', 'lte'))) AS feeds
FROM p WHERE {_COUNTING} AND feed IN ('gsm', 'umts', 'lte', 'site')
GROUP BY year, month, day
HAVING count(*) FILTER (WHERE feed = 'site') = 0 AND count(*) FILTER (WHERE feed IN ('gsm', 'umts', 'lte')) > 0
"""

RESULT_LISTING_VS_CONTENT_SQL = f"""
WITH r AS ({_PARSED.format(table='result_files')}),
     listed AS (SELECT DISTINCT feed AS result, year, month, day FROM r
                WHERE {_COUNTING} AND feed IN ('deviceCount', 'frequencyCount')),
     stored AS (SELECT 'deviceCount' AS result, year, month, day, count(*) AS n FROM prior_device_count GROUP BY ALL
                UNION ALL
                SELECT 'frequencyCount', year, month, day, count(*) FROM prior_frequency_count GROUP BY ALL)
SELECT coalesce(l.result, s.result) AS result, coalesce(l.year, s.year) AS year,
       coalesce(l.month, s.month) AS month, coalesce(l.day, s.day) AS day,
       l.result IS NOT NULL AS listed, CAST(coalesce(s.n, 0) AS BIGINT) AS rows
FROM listed l FULL JOIN stored s
  ON l.result = s.result AND l.year = s.year AND l.month = s.month AND l.day = s.day
WHERE l.result IS NULL OR s.result IS NULL
"""


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Data files of the input archive with their feed and day."""
    return ops.archive_manifest(archive_files(spark, root))


def archive_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct days per feed of the input archive, from paths alone."""
    return ops.archive_days(archive_files(spark, root))


def input_days(spark: SparkSession, root: str) -> DataFrame:
    """Days present in any cell feed: the days the daily job could compute."""
    return ops.input_days(archive_files(spark, root))


def missing_days(spark: SparkSession, root: str, result: str = DEVICE_COUNT) -> DataFrame:
    """Input days that ``result`` has not written yet."""
    return ops.missing_days(archive_files(spark, root), result_files(spark, root), result)


def pending_work(spark: SparkSession, root: str) -> DataFrame:
    """The daily job's work list, per result, with whether the day has a site file."""
    return ops.pending_work(archive_files(spark, root), result_files(spark, root))


def multi_file_days(spark: SparkSession, root: str) -> DataFrame:
    """Feed-days delivered as several data files (a one-file reader would truncate them)."""
    return ops.multi_file_days(archive_files(spark, root))


def padded_path_days(spark: SparkSession, root: str) -> DataFrame:
    """Archive paths with a zero-padded month or day folder."""
    return ops.padded_path_days(archive_files(spark, root))


def stray_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the input and output roots that are not day data files, with a reason."""
    return ops.stray_files({"input": archive_files(spark, root), "output": result_files(spark, root)})


def stale_result_days(spark: SparkSession, root: str) -> DataFrame:
    """Written result days whose input files changed after the result was written."""
    return ops.stale_result_days(archive_files(spark, root), result_files(spark, root))


def file_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day, how long after the day ended its files arrived."""
    return ops.file_arrival_lag(archive_files(spark, root))


def blocked_days_report(spark: SparkSession, root: str) -> DataFrame:
    """Days with cell files but no site file, which stay pending."""
    return ops.blocked_days(archive_files(spark, root))


def result_listing_vs_content(spark: SparkSession, root: str) -> DataFrame:
    """Days listed as written for a result versus days its stored rows cover."""
    return ops.result_listing_vs_content(
        result_files(spark, root),
        {DEVICE_COUNT: prior_device_count(spark, root), FREQUENCY_COUNT: prior_frequency_count(spark, root)},
    )
