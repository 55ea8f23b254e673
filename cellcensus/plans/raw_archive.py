"""Jobs on the archive's raw lines: counting them, judging their quality and inferring their types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcensus.model import DEVICE_COUNT
from cellcensus.operators import inference
from cellcensus.operators.landing import archived_lines, file_quality
from cellcensus.plans import jobs
from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import new_run_dir


def csv_archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job on raw archive lines, for every day with cells and sites, and return deviceCount."""
    out = new_run_dir(spark, "csv_archive_backfill")
    jobs.backfill(spark, read_table(spark, root, "archive_lines"), out)
    return jobs.read_result(spark, out, DEVICE_COUNT)


def archive_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Good, bad and empty lines of each data file of the archive."""
    quality = file_quality(archived_lines(read_table(spark, root, "archive_lines")))
    return quality.select("path", "good", "bad", "empty_lines")


def archive_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The type that each feed's raw values have per column, and how many depart from the declared one."""
    return inference.inferred_types(archived_lines(read_table(spark, root, "archive_lines")))


# Reference SQL: the lines of data files with their fields, and whether those of a good line fit.
_LINES = r"""
WITH parts AS (
  SELECT path, line_no, split_part(path, '/', 1) AS feed,
         regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/', ['y', 'm', 'd']) AS folders,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS clean
  FROM archive_lines
  WHERE regexp_full_match(path, '[^/]+/year=[0-9]+/month=[0-9]+/day=[0-9]+/[^_./][^/]*\.csv')),
 lines AS (
  SELECT path, line_no, feed, clean, CAST(folders.y AS INT) AS year, CAST(folders.m AS INT) AS month,
         CAST(folders.d AS INT) AS day, list_transform(string_split(clean, ';'), lambda x: trim(x)) AS f, len(f) = if(feed = 'site', 4, 6) AS fits
  FROM parts),
 good AS (
  SELECT *, TRY_CAST(NULLIF(f[-1], '') AS INT) AS site_id FROM lines
  WHERE line_no <> 1 AND fits AND len(list_filter(list_zip(f, range(1, 7)),
    lambda x: NOT (x[2] = 4 AND feed <> 'site') AND NOT regexp_full_match(coalesce(x[1], ''), '([+-]?[0-9]+)?'))) = 0)
"""

CSV_ARCHIVE_BACKFILL_SQL = _LINES + """
SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id, count(c.feed) FILTER (c.feed = 'gsm') AS site_2g_cnt,
       count(c.feed) FILTER (c.feed = 'umts') AS site_3g_cnt, count(c.feed) FILTER (c.feed = 'lte') AS site_4g_cnt,
       s.year, s.month, s.day
FROM good s LEFT JOIN good c ON c.feed IN ('gsm', 'umts', 'lte')
  AND s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
WHERE s.feed = 'site' AND (s.year, s.month, s.day) IN
  (SELECT (year, month, day) FROM lines WHERE feed IN ('gsm', 'umts', 'lte'))
GROUP BY s.site_id, s.year, s.month, s.day
"""

ARCHIVE_FILE_QUALITY_SQL = _LINES + """
, g AS (SELECT path, count(*) AS good FROM good GROUP BY path)
SELECT l.path, coalesce(any_value(good), 0) AS good,
       count(*) FILTER (line_no <> 1 AND clean <> '') - coalesce(any_value(good), 0) AS bad,
       count(*) FILTER (line_no <> 1 AND clean = '') AS empty_lines
FROM lines l LEFT JOIN g USING (path) GROUP BY l.path
"""

ARCHIVE_SCHEMA_INFERENCE_SQL = _LINES + """
, declared AS (
  SELECT DISTINCT feed, unnest(if(feed = 'site', ['year', 'month', 'day', 'site_id'],
           ['year', 'month', 'day', 'cell_identity', 'frequency_band', 'site_id'])) AS column_name,
         unnest(if(feed = 'site', [1, 2, 3, 4], [1, 2, 3, 4, 5, 6])) AS i FROM lines),
 typed AS (
  SELECT feed, column_name, v,
         CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') THEN 3 WHEN contains(v, '.') THEN 2
              WHEN TRY_CAST(v AS INT) IS NOT NULL THEN 0 WHEN TRY_CAST(v AS BIGINT) IS NOT NULL THEN 1 ELSE 2 END AS t
  FROM (SELECT d.feed, column_name, NULLIF(f[i], '') AS v FROM declared d
        LEFT JOIN lines l ON l.feed = d.feed AND line_no <> 1 AND fits))
SELECT feed, column_name, ['INT', 'BIGINT', 'DOUBLE', 'STRING'][coalesce(max(t) FILTER (v IS NOT NULL), 3) + 1]
         AS inferred_type,
       count(v) AS filled, count(*) FILTER (v IS NOT NULL AND t > 0 AND column_name <> 'cell_identity') AS misfits
FROM typed GROUP BY feed, column_name
"""
