"""Site counts per day: the two results of the daily job and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcensus.operators import counts
from cellcensus.sources.tables import cell_rows, site_rows

# Reference SQL: the counts stated directly as a left join of the raw site rows
# to the raw cell rows followed by grouping.
SITE_TECHNOLOGY_COUNTS_SQL = """
SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id,
       count(c.feed) FILTER (WHERE c.feed = 'gsm')  AS site_2g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'umts') AS site_3g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'lte')  AS site_4g_cnt,
       s.year, s.month, s.day
FROM site_rows s
LEFT JOIN cell_rows c
  ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
GROUP BY s.site_id, s.year, s.month, s.day
"""

SITE_BAND_COUNTS_SQL = """
SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id,
       count(c.feed) FILTER (WHERE c.feed = 'gsm'  AND c.frequency_band = 900)  AS frequency_band_G900,
       count(c.feed) FILTER (WHERE c.feed = 'gsm'  AND c.frequency_band = 1800) AS frequency_band_G1800,
       count(c.feed) FILTER (WHERE c.feed = 'umts' AND c.frequency_band = 900)  AS frequency_band_U900,
       count(c.feed) FILTER (WHERE c.feed = 'umts' AND c.frequency_band = 2100) AS frequency_band_U2100,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 700)  AS frequency_band_L700,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 800)  AS frequency_band_L800,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 1800) AS frequency_band_L1800,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 2100) AS frequency_band_L2100,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 2600) AS frequency_band_L2600,
       s.year, s.month, s.day
FROM site_rows s
LEFT JOIN cell_rows c
  ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
GROUP BY s.site_id, s.year, s.month, s.day
"""

SITE_BAND_PRESENCE_SQL = """
WITH b AS (""" + SITE_BAND_COUNTS_SQL + """)
SELECT site_id,
       CAST(frequency_band_G900 > 0 AS INT) AS frequency_band_G900,
       CAST(frequency_band_G1800 > 0 AS INT) AS frequency_band_G1800,
       CAST(frequency_band_U900 > 0 AS INT) AS frequency_band_U900,
       CAST(frequency_band_U2100 > 0 AS INT) AS frequency_band_U2100,
       CAST(frequency_band_L700 > 0 AS INT) AS frequency_band_L700,
       CAST(frequency_band_L800 > 0 AS INT) AS frequency_band_L800,
       CAST(frequency_band_L1800 > 0 AS INT) AS frequency_band_L1800,
       CAST(frequency_band_L2100 > 0 AS INT) AS frequency_band_L2100,
       CAST(frequency_band_L2600 > 0 AS INT) AS frequency_band_L2600,
       year, month, day
FROM b
"""

SITE_TECHNOLOGY_COUNTS_DEDUP_SQL = """
SELECT s.site_id,
       count(c.feed) FILTER (WHERE c.feed = 'gsm')  AS site_2g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'umts') AS site_3g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'lte')  AS site_4g_cnt,
       s.year, s.month, s.day
FROM (SELECT DISTINCT year, month, day, site_id FROM site_rows WHERE site_id IS NOT NULL) s
LEFT JOIN cell_rows c
  ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
GROUP BY s.site_id, s.year, s.month, s.day
"""

SITE_BAND_COUNTS_DEDUP_SQL = """
SELECT s.site_id,
       count(c.feed) FILTER (WHERE c.feed = 'gsm'  AND c.frequency_band = 900)  AS frequency_band_G900,
       count(c.feed) FILTER (WHERE c.feed = 'gsm'  AND c.frequency_band = 1800) AS frequency_band_G1800,
       count(c.feed) FILTER (WHERE c.feed = 'umts' AND c.frequency_band = 900)  AS frequency_band_U900,
       count(c.feed) FILTER (WHERE c.feed = 'umts' AND c.frequency_band = 2100) AS frequency_band_U2100,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 700)  AS frequency_band_L700,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 800)  AS frequency_band_L800,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 1800) AS frequency_band_L1800,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 2100) AS frequency_band_L2100,
       count(c.feed) FILTER (WHERE c.feed = 'lte'  AND c.frequency_band = 2600) AS frequency_band_L2600,
       s.year, s.month, s.day
FROM (SELECT DISTINCT year, month, day, site_id FROM site_rows WHERE site_id IS NOT NULL) s
LEFT JOIN cell_rows c
  ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
GROUP BY s.site_id, s.year, s.month, s.day
"""

SITE_COUNTS_BY_ROW_DATE_SQL = """
WITH s AS (SELECT row_year AS year, row_month AS month, row_day AS day, site_id FROM site_rows
           WHERE row_year IS NOT NULL AND row_month IS NOT NULL AND row_day IS NOT NULL),
     c AS (SELECT row_year AS year, row_month AS month, row_day AS day, site_id, feed FROM cell_rows
           WHERE row_year IS NOT NULL AND row_month IS NOT NULL AND row_day IS NOT NULL)
SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id,
       count(c.feed) FILTER (WHERE c.feed = 'gsm')  AS site_2g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'umts') AS site_3g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'lte')  AS site_4g_cnt,
       s.year, s.month, s.day
FROM s LEFT JOIN c
  ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
GROUP BY s.site_id, s.year, s.month, s.day
"""


def site_technology_counts(spark: SparkSession, root: str) -> DataFrame:
    """deviceCount over every day: 2G/3G/4G cells per listed site and day."""
    return counts.site_technology_counts(cell_rows(spark, root), site_rows(spark, root))


def site_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """frequencyCount over every day: cells per listed site and day in each catalog band."""
    return counts.site_band_counts(cell_rows(spark, root), site_rows(spark, root))


def site_band_presence(spark: SparkSession, root: str) -> DataFrame:
    """0/1 flags of which catalog bands each listed site carries each day."""
    return counts.site_band_presence(cell_rows(spark, root), site_rows(spark, root))


def site_technology_counts_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Technology counts with repeated site rows counted once and null site rows dropped."""
    return counts.site_technology_counts_dedup(cell_rows(spark, root), site_rows(spark, root))


def site_band_counts_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Band counts with repeated site rows counted once and null site rows dropped."""
    return counts.site_band_counts_dedup(cell_rows(spark, root), site_rows(spark, root))


def site_counts_by_row_date(spark: SparkSession, root: str) -> DataFrame:
    """Technology counts keyed by each row's own date instead of its folder's day."""
    return counts.site_counts_by_row_date(cell_rows(spark, root), site_rows(spark, root))


BAND_LABEL_COUNTS_SQL = """
SELECT year, month, day, site_id,
       'frequency_band_' || CASE feed WHEN 'gsm' THEN 'G' WHEN 'umts' THEN 'U' WHEN 'lte' THEN 'L' END
         || CAST(frequency_band AS VARCHAR) AS band_label,
       count(*) AS count
FROM cell_rows WHERE site_id IS NOT NULL GROUP BY ALL
"""


def band_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long-form cell rows per site, day and band label, off-catalog labels included (null label
    for other feeds or a null band)."""
    return counts.band_label_counts(cell_rows(spark, root)).select(
        "year", "month", "day", "site_id", "band_label", "count"
    )
