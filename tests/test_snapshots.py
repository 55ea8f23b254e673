"""Filled, curated and compared snapshots, against reference SQL and counts by hand."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from cellcensus.model import CELL_ROWS_SCHEMA, LANDING_SCHEMA, SITE_ROWS_SCHEMA
from cellcensus.operators import snapshots as ops
from cellcensus.plans import snapshots
from cellcensus.sources.sinks import read_days
from cellcensus.sources.tables import cell_rows, landing_lines, site_rows
from tests.conftest import data_dir, duck_over, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["fill_missing_snapshots", "curated_cell_snapshots", "site_band_rollout"])
def test_against_reference_sql(spark, scale, name):
    want = duck_rows(duck_over(data_dir(scale)), getattr(snapshots, f"{name.upper()}_SQL"))
    assert rows_of(getattr(snapshots, name)(spark, data_dir(scale))) == want and want


def cell(feed, d, identity, band=900, site=1, row_day=None):
    return (feed, d.year, d.month, d.day, "a.csv", d.year, d.month, row_day or d.day, identity, band, site)


def site(d, site_id):
    return (d.year, d.month, d.day, "s.csv", d.year, d.month, d.day, site_id)


FIRST, SECOND, THIRD = (date(2024, 2, 28) + timedelta(days=i) for i in range(3))


def test_a_real_delivery_removes_the_fill(spark, tmp_path):
    cells = [cell("gsm", FIRST, " A "), cell("gsm", FIRST, None, None, None), cell("lte", THIRD, "B")]
    sites = spark.createDataFrame([site(d, 1) for d in (FIRST, SECOND, THIRD)], SITE_ROWS_SCHEMA)
    target = str(tmp_path / "filled")

    def stored(rows):
        snapshots.store_filled(spark.createDataFrame(rows, CELL_ROWS_SCHEMA), sites, target)
        filled = read_days(spark, target, snapshots.FILLED_SCHEMA, "parquet")
        return rows_of(filled.select("feed", "day", "source_date", "cell_identity"))

    assert stored(cells) == rows_of(spark.createDataFrame(
        [("gsm", d.day, FIRST, i) for d in (SECOND, THIRD) for i in (" A ", None)], "feed string, day int, source_date date, i string"))
    assert stored([*cells, cell("gsm", SECOND, "C")]) == [("gsm", THIRD.day, SECOND, "C")]
    assert stored([*cells, cell("gsm", SECOND, "C"), cell("gsm", THIRD, "D")]) == []


def test_rejected_rows_add_up_and_a_rerun_replaces_one_day(spark, tmp_path):
    rows = [cell("gsm", FIRST, "A"), cell("gsm", FIRST, " A\t", 1800, 2), cell("gsm", FIRST, "B", site=9), cell("gsm", FIRST, " "),
            cell("gsm", FIRST, None, site=None, row_day=9), cell("lte", SECOND, "C", None), cell("lte", SECOND, "D", site=None)]
    cells = spark.createDataFrame(rows, CELL_ROWS_SCHEMA)
    sites = spark.createDataFrame([site(d, i) for d in (FIRST, SECOND) for i in (1, 2, 2, None)], SITE_ROWS_SCHEMA)
    target = str(tmp_path)

    def table():
        return rows_of(read_days(spark, f"{target}/cells", snapshots.CURATED_SCHEMA, "parquet").select(
            "day", "cell_identity", "frequency_band", "site_id", "source_rows", "conflict"))

    snapshots.curate_days(cells, sites, target)
    assert table() == [(28, "A", 900, 1, 2, True), (29, "C", None, 1, 1, False)]
    assert rows_of(snapshots.rejected_per_day(spark, target).select("day", "reason", "rejected_rows")) == [
        (28, "no_identity", 1), (28, "no_site", 1), (28, "wrong_day", 1), (29, "no_site", 1)]
    snapshots.curate_days(cells.where("cell_identity = 'C'"), sites, target)
    assert table() == [(28, "A", 900, 1, 2, True), (29, "C", None, 1, 1, False)]
    assert {r.day for r in snapshots.read_rejected(spark, target).collect()} == {28}


def recounted(lines, cells, sites):
    """For each late delivery, the difference between two full counts of its day."""
    def day_of(path):
        return tuple(int(part.split("=")[1]) for part in path.split("/")[1:4])

    good = defaultdict(list)
    for r in lines:
        fields = r.line.removeprefix("\ufeff").removesuffix("\r").split(";")
        numbers = [f.strip(" ") for i, f in enumerate(fields) if len(fields) == 4 or i != 3]
        width = 4 if r.path.startswith("site/") else 6
        if r.line_no > 1 and len(fields) == width and all(not n or n.lstrip("+-").isdigit() and len(n.lstrip("+-")) > len(n) - 2 for n in numbers):
            good[r.path, r.arrived_at].append(int(numbers[-1]) if numbers[-1] and abs(int(numbers[-1])) < 2**31 else None)
    deliveries = {(r.path, r.arrived_at) for r in lines}

    def counts(day, current):
        found = defaultdict(Counter)
        for feed, at, i in cells:
            found[feed].update([i] if at == day else [])
        found["site"].update(i for at, i in sites if at == day)
        for delivery in current:
            found[delivery[0].split("/")[0]].update(good[delivery])
        return {i: [n * found[f][i] * (i is not None) for f in ("gsm", "umts", "lte")] for i, n in found["site"].items()}

    out = []
    for path, arrived in deliveries:
        day = day_of(path)
        end = datetime(*day, tzinfo=timezone.utc).replace(tzinfo=None) + timedelta(days=1)
        if arrived - end <= timedelta(hours=24):
            continue
        latest = {}
        for p, at in sorted(deliveries, key=lambda d: d[1]):
            if day_of(p) == day and at <= arrived:
                latest[p] = at
        before = max((at for p, at in deliveries if p == path and at < arrived), default=None)
        new = counts(day, latest.items())
        old = counts(day, [d for d in latest.items() if d[0] != path] + ([(path, before)] if before else []))
        out.append((path, arrived, sum(new.get(i) != old.get(i) for i in {*new, *old})))
    return sorted(out)


def plain(cells, sites):
    return ([(r.feed, (r.year, r.month, r.day), r.site_id) for r in cells.collect()],
            [((r.year, r.month, r.day), r.site_id) for r in sites.collect()])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_file_impact_equals_two_recounts(spark, scale):
    root = data_dir(scale)
    lines = landing_lines(spark, root)
    days = lines.selectExpr("regexp_extract(path, 'month=0*([0-9]+)/day=0*([0-9]+)', 1) m",
                            "regexp_extract(path, 'month=0*([0-9]+)/day=0*([0-9]+)', 2) d").distinct().collect()
    touched = " OR ".join(f"(month = {r.m} AND day = {r.d})" for r in days if r.m)
    want = recounted(lines.collect(), *plain(cell_rows(spark, root).where(touched), site_rows(spark, root).where(touched)))
    assert rows_of(snapshots.late_file_impact(spark, root)) == want and any(n for *_, n in want)


def test_late_site_files_redeliveries_and_ties(spark):
    def file(feed, name, hours, ids):
        head, middle = ("y;m;d;s", "") if feed == "site" else ("y;m;d;c;b;s", "X;900;")
        at = datetime(2024, 2, 29) + timedelta(hours=hours)
        path = f"{feed}/year=2024/month=02/day=28/{name}.csv"
        return [(path, i, line, at) for i, line in enumerate([head, *[f"2024;2;28;{middle}{s}" for s in ids]], 1)]

    lines = [*file("gsm", "a", 30, [1, 1, 2]), *file("gsm", "a", 40, [1, 3]), *file("gsm", "a", 50, []), *file("site", "s", 10, [3]),
             *file("site", "s", 40, [3, 3, "", 5]), *file("site", "s", 45, [1]), *file("lte", "b", 40, [5, 7]), *file("nr", "n", 99, [1])]
    table = spark.createDataFrame(lines, LANDING_SCHEMA)
    cells = spark.createDataFrame([cell("umts", FIRST, "A", site=1), cell("umts", FIRST, "A", site=None)], CELL_ROWS_SCHEMA)
    sites = spark.createDataFrame([site(FIRST, 1), site(FIRST, 2)], SITE_ROWS_SCHEMA)
    assert rows_of(ops.late_file_impact(table, cells, sites)) == recounted(table.collect(), *plain(cells, sites))
