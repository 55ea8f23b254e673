"""History operators against reference SQL; components against a brute-force union-find."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Row

from cellcensus.model import CELL_ROWS_SCHEMA
from cellcensus.operators import graph
from cellcensus.operators import history as ops
from cellcensus.plans import history
from tests.conftest import duck_rows, normalise, rows_of

CASES = [
    ("cell_churn_daily", history.cell_churn_daily, history.CELL_CHURN_DAILY_SQL),
    ("cell_attribute_changes", history.cell_attribute_changes, history.CELL_ATTRIBUTE_CHANGES_SQL),
    ("cell_history_scd2", history.cell_history_scd2, history.CELL_HISTORY_SCD2_SQL),
    ("site_first_last_seen", history.site_first_last_seen, history.SITE_FIRST_LAST_SEEN_SQL),
    ("site_presence_gaps", history.site_presence_gaps, history.SITE_PRESENCE_GAPS_SQL),
    ("cell_presence_streaks", history.cell_presence_streaks, history.CELL_PRESENCE_STREAKS_SQL),
    ("site_cells_day_over_day", history.site_cells_day_over_day, history.SITE_CELLS_DAY_OVER_DAY_SQL),
    ("site_cells_moving_average", history.site_cells_moving_average, history.SITE_CELLS_MOVING_AVERAGE_SQL),
    ("sudden_site_changes", history.sudden_site_changes, history.SUDDEN_SITE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, query, sql):
    assert normalise(rows_of(query(spark, sf001))) == normalise(duck_rows(duck, sql))


def test_scd2_merge_equals_full_build_and_is_idempotent(spark, sf001):
    from cellcensus.sources.tables import cell_rows

    cells = cell_rows(spark, sf001)
    first = cells.where("month = 2")
    full = ops.cell_history_scd2(cells)
    merged = ops.merge_cell_history(ops.cell_history_scd2(first), ops.cell_days(first), ops.cell_days(cells))
    assert rows_of(merged) == rows_of(full)
    again = ops.merge_cell_history(merged, ops.cell_days(cells), ops.cell_days(cells.where("month = 3")))
    assert rows_of(again) == rows_of(full)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_cell = {}
    for cell, site in edges:
        by_cell.setdefault(cell, set()).add(site)
    for sites in by_cell.values():
        if len(sites) < 2:
            continue
        sites = sorted(sites)
        for s in sites[1:]:
            a, b = find(sites[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for s in list(parent):
        groups.setdefault(find(s), []).append(s)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            out += [(s, min(members), len(members)) for s in members]
    return sorted(out)


def test_components_match_union_find(spark, sf001):
    from cellcensus.functions.columns import identity_key
    from cellcensus.sources.tables import cell_rows

    cells = cell_rows(spark, sf001)
    edges = [((r[0], r[1]), r[2]) for r in cells.select("feed", identity_key().alias("i"), "site_id")
             .where("i IS NOT NULL AND site_id IS NOT NULL").distinct().collect()]
    got = sorted(tuple(r) for r in history.site_rehoming_components(spark, sf001).collect())
    assert got == _brute_components(edges)


def test_components_chain_and_odd_rows(spark):
    d = datetime.date(2024, 1, 1)

    def row(ident, site, day=1):
        return Row(feed="lte", year=2024, month=1, day=day, file_name="f", row_year=2024, row_month=1, row_day=day,
                   cell_identity=ident, frequency_band=800, site_id=site)

    rows = [row("a", 5), row("a", 3, 2), row(" b", 3), row("b ", 9, 2), row("c", 7), row(None, 7), row("d", 11),
            row("d", None, 2), row("e", 20), row("e", 21), row("e", 20, 3)]
    cells = spark.createDataFrame(rows, CELL_ROWS_SCHEMA)
    got = sorted(tuple(r) for r in graph.site_components(cells).collect())
    assert got == [(3, 3, 3), (5, 3, 3), (9, 3, 3), (20, 20, 2), (21, 20, 2)]
    assert d.year == 2024


def test_components_match_union_find_on_odd_rows(spark):
    import os

    from cellcensus.functions.columns import identity_key
    from cellcensus.sources.tables import cell_rows

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    cells = cell_rows(spark, root)
    edges = [((r[0], r[1]), r[2]) for r in cells.select("feed", identity_key().alias("i"), "site_id")
             .where("i IS NOT NULL AND site_id IS NOT NULL").distinct().collect()]
    got = sorted(tuple(r) for r in history.site_rehoming_components(spark, root).collect())
    assert got == _brute_components(edges)


def test_stored_dimension_update_is_incremental_and_idempotent(spark, sf001, tmp_path):
    from cellcensus.sources.tables import cell_rows

    cells = cell_rows(spark, sf001)
    path = str(tmp_path / "dimension")
    history.update_cell_history(spark, cells.where("month = 2"), path)
    history.update_cell_history(spark, cells, path)
    stored = rows_of(history.read_dimension(spark, path))
    assert stored == rows_of(ops.cell_history_scd2(cells))
    history.update_cell_history(spark, cells.where("month = 3"), path)
    assert rows_of(history.read_dimension(spark, path)) == stored


def test_days_merged_in_any_order_equal_a_full_build(spark, tmp_path):
    # Made-up days of one cell: it is on site 2 only on the day that is merged last.
    def on(day, site):
        return Row(feed="lte", year=2024, month=1, day=day, file_name="f", row_year=2024, row_month=1, row_day=day,
                   cell_identity="A", frequency_band=800, site_id=site)

    days = [spark.createDataFrame([on(d, s)], CELL_ROWS_SCHEMA) for d, s in ((1, 1), (5, 1), (3, 2))]
    path = str(tmp_path / "dimension")
    for rows in days:
        history.update_cell_history(spark, rows, path)
    full = rows_of(ops.cell_history_scd2(days[0].union(days[1]).union(days[2])))
    assert len(full) == 3 and rows_of(history.read_dimension(spark, path)) == full
    # A write that never finished is not listed, so readers keep the last complete dimension.
    days[0].write.parquet(f"{path}/dimension/unfinished/bucket=0")
    assert rows_of(history.read_dimension(spark, path)) == full
    history.update_cell_history(spark, days[0], path)
    assert rows_of(history.read_dimension(spark, path)) == full


def test_merges_rewrite_only_the_buckets_of_changed_cells(spark, tmp_path):
    def on(cell, day, site):
        return Row(feed="lte", year=2024, month=1, day=day, file_name="f", row_year=2024, row_month=1, row_day=day,
                   cell_identity=cell, frequency_band=800, site_id=site)

    path = str(tmp_path / "dimension")
    first = spark.createDataFrame([on(f"c{i}", d, 1) for i in range(60) for d in (1, 2)], CELL_ROWS_SCHEMA)
    history.update_cell_history(spark, first, path, buckets=8)
    before = set(history.read_dimension(spark, path).inputFiles())
    history.update_cell_history(spark, first, path)
    assert set(history.read_dimension(spark, path).inputFiles()) == before
    # The other cells' rows bring nothing new; c7 moves to another site.
    second = spark.createDataFrame([on("c7", 3, 2), on("c8", 2, 1), on("c9", 1, None)], CELL_ROWS_SCHEMA)
    history.update_cell_history(spark, second, path)
    after = set(history.read_dimension(spark, path).inputFiles())
    assert len({f.split("bucket=")[1][:1] for f in before}) == 8
    assert len({f.split("bucket=")[1][:1] for f in before - after}) == 1
    assert {f.split("bucket=")[1][:1] for f in after - before} == {f.split("bucket=")[1][:1] for f in before - after}
    assert rows_of(history.read_dimension(spark, path)) == rows_of(ops.cell_history_scd2(first.union(second)))


def test_components_long_chain_and_hubs(spark):
    # Made-up cells forming a 40-site chain plus a hub site linked to many others.
    def row(ident, site):
        return Row(feed="lte", year=2024, month=1, day=1, file_name="f", row_year=2024, row_month=1, row_day=1,
                   cell_identity=ident, frequency_band=800, site_id=site)

    rows = []
    for i in range(40):
        rows += [row(f"chain{i}", 1000 - i), row(f"chain{i}", 1000 - i - 1)]
    for i in range(30):
        rows += [row(f"hub{i}", 5), row(f"hub{i}", 100 + i)]
    cells = spark.createDataFrame(rows, CELL_ROWS_SCHEMA)
    got = sorted(tuple(r) for r in graph.site_components(cells).collect())
    edges = [((r.feed, r.cell_identity), r.site_id) for r in rows]
    assert got == _brute_components(edges)
