"""Property checks of the site counts against a brute-force count on random small snapshots."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from cellcensus.model import CELL_ROWS_SCHEMA, SITE_ROWS_SCHEMA, catalog_bands
from cellcensus.operators import counts

DAYS = [(2024, 1, 1), (2024, 1, 2)]
FEEDS = ["gsm", "umts", "lte", "nr", "GSM"]
BANDS = [None, 700, 800, 900, 1800, 2100, 2600, 3500]
SITES = [None, 0, 1, 2, 3]

cell_st = st.tuples(st.sampled_from(FEEDS), st.sampled_from(BANDS), st.sampled_from(SITES), st.sampled_from(DAYS))
site_st = st.tuples(st.sampled_from(SITES), st.sampled_from(DAYS))


def _frames(spark, cells, sites):
    c = [Row(feed=f, year=d[0], month=d[1], day=d[2], file_name="f", row_year=d[0], row_month=d[1], row_day=d[2],
             cell_identity=f"c{i}", frequency_band=b, site_id=s) for i, (f, b, s, d) in enumerate(cells)]
    s = [Row(year=d[0], month=d[1], day=d[2], file_name="s", row_year=d[0], row_month=d[1], row_day=d[2],
             site_id=sid) for sid, d in sites]
    return spark.createDataFrame(c, CELL_ROWS_SCHEMA), spark.createDataFrame(s, SITE_ROWS_SCHEMA)


def _brute(cells, sites, columns):
    """Join every site row to the matching cell rows of its day, then count per (site, day) group."""
    groups = Counter((sid, d) for sid, d in sites)
    out = []
    for (sid, d), listings in groups.items():
        matched = [c for c in cells if sid is not None and c[2] == sid and c[3] == d]
        row = [0 if sid is None else sid]
        for cond in columns:
            row.append(listings * sum(1 for c in matched if cond(c)))
        out.append(tuple(row) + d)
    return sorted(out)


TECH = [lambda c, f=f: c[0] == f for f in ("gsm", "umts", "lte")]
BAND = [lambda c, b=b: c[0] == b.feed and c[1] == b.mhz for b in catalog_bands()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cell_st, max_size=25), st.lists(site_st, max_size=8))
def test_counts_equal_brute_force(spark, cells, sites):
    c, s = _frames(spark, cells, sites)
    assert sorted(tuple(r) for r in counts.site_technology_counts(c, s).collect()) == _brute(cells, sites, TECH)
    assert sorted(tuple(r) for r in counts.site_band_counts(c, s).collect()) == _brute(cells, sites, BAND)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cell_st, max_size=25), st.lists(site_st, max_size=8))
def test_multi_day_run_is_union_of_single_day_runs(spark, cells, sites):
    c, s = _frames(spark, cells, sites)
    whole = sorted(tuple(r) for r in counts.site_profile(c, s).collect())
    parts = []
    for y, m, d in DAYS:
        cond = f"year = {y} AND month = {m} AND day = {d}"
        parts += [tuple(r) for r in counts.site_profile(c.where(cond), s.where(cond)).collect()]
    assert whole == sorted(parts)
