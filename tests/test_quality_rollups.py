"""Quality checks and daily summaries against their reference SQL; approximate ones within tolerance."""

from __future__ import annotations

import pytest

from cellcensus.plans import quality, rollups
from tests.conftest import duck_rows, normalise, rows_of

CASES = [
    ("drop_wrong_day_rows", quality.drop_wrong_day_rows, quality.DROP_WRONG_DAY_ROWS_SQL),
    ("orphan_cells", quality.orphan_cells, quality.ORPHAN_CELLS_SQL),
    ("empty_sites", quality.empty_sites, quality.EMPTY_SITES_SQL),
    ("off_catalog_cells", quality.off_catalog_cells, quality.OFF_CATALOG_CELLS_SQL),
    ("duplicate_cell_keys", quality.duplicate_cell_keys, quality.DUPLICATE_CELL_KEYS_SQL),
    ("duplicate_site_rows", quality.duplicate_site_rows, quality.DUPLICATE_SITE_ROWS_SQL),
    ("identity_whitespace_variants", quality.identity_whitespace_variants,
     quality.IDENTITY_WHITESPACE_VARIANTS_SQL),
    ("cross_feed_identity_conflicts", quality.cross_feed_identity_conflicts,
     quality.CROSS_FEED_IDENTITY_CONFLICTS_SQL),
    ("snapshot_quality_report", quality.snapshot_quality_report, quality.SNAPSHOT_QUALITY_REPORT_SQL),
    ("feed_volume_drops", quality.feed_volume_drops, quality.FEED_VOLUME_DROPS_SQL),
    ("result_reconciliation", quality.result_reconciliation, quality.RESULT_RECONCILIATION_SQL),
    ("prior_result_consistency", quality.prior_result_consistency, quality.PRIOR_RESULT_CONSISTENCY_SQL),
    ("content_delta", quality.content_delta, quality.CONTENT_DELTA_SQL),
    ("day_snapshot_scan", quality.day_snapshot_scan, quality.DAY_SNAPSHOT_SCAN_SQL),
    ("site_feed_band_counts", rollups.site_feed_band_counts, rollups.SITE_FEED_BAND_COUNTS_SQL),
    ("daily_network_totals", rollups.daily_network_totals, rollups.DAILY_NETWORK_TOTALS_SQL),
    ("technology_band_rollup", rollups.technology_band_rollup, rollups.TECHNOLOGY_BAND_ROLLUP_SQL),
    ("sites_by_technology_mix", rollups.sites_by_technology_mix, rollups.SITES_BY_TECHNOLOGY_MIX_SQL),
    ("top_sites_by_cells", rollups.top_sites_by_cells, rollups.TOP_SITES_BY_CELLS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, query, sql):
    assert normalise(rows_of(query(spark, sf001))) == normalise(duck_rows(duck, sql))


def test_approx_distinct_cells_within_five_percent(spark, sf001, duck):
    got = {tuple(r[:4]): r[4] for r in rollups.approx_distinct_cells_per_day(spark, sf001).collect()}
    exact = {tuple(r[:4]): r[5] for r in duck.execute(rollups.DAILY_NETWORK_TOTALS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_sites_per_band_within_five_percent(spark, sf001, duck):
    got = {tuple(r[:4]): r[4] for r in rollups.approx_sites_per_band(spark, sf001).collect()}
    sql = """
    SELECT c.year, c.month, c.day,
      CASE c.feed WHEN 'gsm' THEN 'G' WHEN 'umts' THEN 'U' ELSE 'L' END || c.frequency_band AS label,
      count(DISTINCT c.site_id)
    FROM cell_rows c
    WHERE ((c.feed = 'gsm' AND c.frequency_band IN (900, 1800)) OR (c.feed = 'umts' AND c.frequency_band IN (900, 2100))
       OR (c.feed = 'lte' AND c.frequency_band IN (700, 800, 1800, 2100, 2600)))
      AND EXISTS (SELECT 1 FROM site_rows s WHERE s.site_id = c.site_id AND s.year = c.year
                  AND s.month = c.month AND s.day = c.day)
    GROUP BY ALL"""
    exact = {tuple(r[:4]): r[4] for r in duck.execute(sql).fetchall()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_quantiles_within_one_percent_of_rank(spark, sf001, duck):
    got = {tuple(r[:3]): r for r in rollups.cells_per_site_quantiles(spark, sf001).collect()}
    per = duck.execute(rollups._PER_LISTED_SITE + " SELECT year, month, day, g + u + l4 FROM per").fetchall()
    by_day: dict = {}
    for y, m, d, c in per:
        by_day.setdefault((y, m, d), []).append(c)
    assert got.keys() == by_day.keys()
    for k, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row.sites == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (k, q, v)


EXTRA = [
    ("wrong_day_report", quality.wrong_day_report, quality.WRONG_DAY_REPORT_SQL),
    ("stale_day_changes", quality.stale_day_changes, quality.STALE_DAY_CHANGES_SQL),
]


@pytest.mark.parametrize("name,query,sql", EXTRA, ids=[c[0] for c in EXTRA])
def test_extra_matches_reference_sql(spark, sf001, duck, name, query, sql):
    assert normalise(rows_of(query(spark, sf001))) == normalise(duck_rows(duck, sql))
