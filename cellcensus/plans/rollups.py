"""Daily summary queries: totals, rollups, technology mixes, top sites and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcensus.operators import rollups as ops
from cellcensus.sources.tables import cell_rows, site_rows

SITE_FEED_BAND_COUNTS_SQL = """
SELECT c.year, c.month, c.day, c.site_id, c.feed, c.frequency_band, count(*) AS cell_rows
FROM cell_rows c
WHERE c.site_id IS NOT NULL AND EXISTS (SELECT 1 FROM site_rows s WHERE s.site_id = c.site_id
      AND s.year = c.year AND s.month = c.month AND s.day = c.day)
GROUP BY c.year, c.month, c.day, c.site_id, c.feed, c.frequency_band
"""

DAILY_NETWORK_TOTALS_SQL = r"""
SELECT year, month, day, feed, count(*) AS cell_rows,
       count(DISTINCT NULLIF(regexp_replace(cell_identity, '^\s+|\s+$', '', 'g'), '')) AS distinct_cells,
       count(DISTINCT site_id) AS distinct_sites
FROM cell_rows GROUP BY year, month, day, feed
"""

TECHNOLOGY_BAND_ROLLUP_SQL = """
SELECT 'band' AS level, year, month, day, feed, frequency_band, count(*) AS cell_rows
FROM cell_rows GROUP BY year, month, day, feed, frequency_band
UNION ALL
SELECT 'feed', year, month, day, feed, CAST(NULL AS INT), count(*) FROM cell_rows GROUP BY year, month, day, feed
UNION ALL
SELECT 'day', year, month, day, CAST(NULL AS VARCHAR), CAST(NULL AS INT), count(*) FROM cell_rows
GROUP BY year, month, day
"""

_PER_LISTED_SITE = """
WITH listed AS (SELECT DISTINCT year, month, day, site_id FROM site_rows WHERE site_id IS NOT NULL),
 per AS (SELECT l.year, l.month, l.day, l.site_id,
                count(c.feed) FILTER (WHERE c.feed = 'gsm') AS g,
                count(c.feed) FILTER (WHERE c.feed = 'umts') AS u,
                count(c.feed) FILTER (WHERE c.feed = 'lte') AS l4
         FROM listed l LEFT JOIN cell_rows c ON c.site_id = l.site_id AND c.year = l.year
           AND c.month = l.month AND c.day = l.day
         GROUP BY l.year, l.month, l.day, l.site_id)
"""

SITES_BY_TECHNOLOGY_MIX_SQL = _PER_LISTED_SITE + """
SELECT year, month, day,
       coalesce(NULLIF(concat_ws('+', CASE WHEN g > 0 THEN '2g' END, CASE WHEN u > 0 THEN '3g' END,
                                 CASE WHEN l4 > 0 THEN '4g' END), ''), 'none') AS mix,
       count(*) AS sites
FROM per GROUP BY ALL
"""

TOP_SITES_BY_CELLS_SQL = _PER_LISTED_SITE + """
SELECT year, month, day, CAST(rank AS INT) AS rank, site_id, cells FROM (
  SELECT year, month, day, site_id, CAST(g + u + l4 AS BIGINT) AS cells,
         row_number() OVER (PARTITION BY year, month, day ORDER BY g + u + l4 DESC, site_id) AS rank
  FROM per) WHERE rank <= 10
"""


def site_feed_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows per listed site, day, feed and band in long form."""
    return ops.site_feed_band_counts(cell_rows(spark, root), site_rows(spark, root))


def daily_network_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per day and feed: rows, distinct cells and distinct referenced sites."""
    return ops.daily_network_totals(cell_rows(spark, root))


def technology_band_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows by day, feed and band with feed and day subtotals."""
    return ops.technology_band_rollup(cell_rows(spark, root))


def sites_by_technology_mix(spark: SparkSession, root: str) -> DataFrame:
    """Listed sites per day by the combination of 2G/3G/4G they carry."""
    return ops.sites_by_technology_mix(cell_rows(spark, root), site_rows(spark, root))


def top_sites_by_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten listed sites with most 2G/3G/4G cells each day."""
    return ops.top_sites_by_cells(cell_rows(spark, root), site_rows(spark, root))


def cells_per_site_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of 2G/3G/4G cells per listed site each day."""
    return ops.cells_per_site_quantiles(cell_rows(spark, root), site_rows(spark, root))


def approx_distinct_cells_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cells per day and feed."""
    return ops.approx_distinct_cells_per_day(cell_rows(spark, root))


def approx_sites_per_band(spark: SparkSession, root: str) -> DataFrame:
    """Estimated listed sites carrying each catalog band per day."""
    return ops.approx_sites_per_band(cell_rows(spark, root), site_rows(spark, root))
