"""Reading and writing the delivered CSV archive, and the daily job end to end on it."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from cellcensus.model import CELL_FILE_SCHEMA
from cellcensus.plans import jobs
from cellcensus.sources.csv_archive import read_cells, read_csv_typed, read_feed, read_sites
from cellcensus.sources.listing import list_files, path_below
from cellcensus.sources.sinks import read_days, write_days
from cellcensus.model import DEVICE_COUNT_SCHEMA

CELL_HEADER = "year;month;day;cell_identity;frequency_band;site_id"

# A small two-day archive made up for the test: cells as identity;band;site, one site file per day.
SAMPLE = {
    "gsm/year=2018/month=10/day=24/part-1.csv": [CELL_HEADER, "2018;10;24;C;1800;3", "2018;10;24;D;1800;3"],
    "umts/year=2018/month=10/day=24/part-1.csv": [CELL_HEADER, "2018;10;24;E;2100;3", "2018;10;24;F;2100;3"],
    "lte/year=2018/month=10/day=24/part-1.csv": [
        CELL_HEADER, "2018;10;24;I;700;3", "2018;10;24;J;1800;3", "2018;10;24;K;800;3",
        "2018;10;24;L;2600;3", "2018;10;24;M;1800;3"],
    "site/year=2018/month=10/day=24/part-1.csv": ["year;month;day;site_id", "2018;10;24;3"],
    "gsm/year=2018/month=10/day=25/part-2.csv": [CELL_HEADER, "2018;10;25;A;900;1", "2018;10;25;B;1800;1"],
    "lte/year=2018/month=10/day=25/part-2.csv": [
        CELL_HEADER, "2018;10;25;G;900;1", "2018;10;25;H;2100;1", "2018;10;25;N;2100;4"],
    "site/year=2018/month=10/day=25/part-2.csv": ["year;month;day;site_id", "2018;10;25;1", "2018;10;25;2"],
}


def write_tree(root, files: dict[str, list[str]], final_newline: bool = True) -> None:
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + ("\n" if final_newline else ""))


def test_typed_read_binds_by_position(spark, tmp_path):
    write_tree(str(tmp_path), {"c.csv": [CELL_HEADER, "2018;10;24;C;1800;3", "2018;10;24;D;1800;3"]})
    rows = read_csv_typed(spark, str(tmp_path / "c.csv"), CELL_FILE_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(2018, 10, 24, "C", 1800, 3), (2018, 10, 24, "D", 1800, 3)]


def test_feeds_union_all_files_padded_days_and_strays(spark, tmp_path):
    root = str(tmp_path)
    files = dict(SAMPLE)
    files["lte/year=2018/month=10/day=24/part-2.csv"] = [CELL_HEADER, "2018;10;24;X;800;3"]
    files["lte/year=2018/month=010/day=26/part-1.csv"] = [CELL_HEADER, "2018;10;26;Y;800;3"]
    files["lte/year=2018/month=10/day=x1/part-1.csv"] = [CELL_HEADER, "junk;;;;;"]
    files["lte/notes.csv"] = ["not;a;data;file"]
    files["lte/year=2018/month=10/day=24/_tmp.csv"] = [CELL_HEADER, "2018;10;24;Z;800;3"]
    write_tree(root, files)
    lte = read_feed(spark, root, "lte", CELL_FILE_SCHEMA)
    idents = sorted(r.cell_identity for r in lte.collect())
    assert idents == ["G", "H", "I", "J", "K", "L", "M", "N", "X", "Y"]
    padded = read_feed(spark, root, "lte", CELL_FILE_SCHEMA).where("day = 26").collect()
    assert [(r.cell_identity, r.month) for r in padded] == [("Y", 10)]
    assert read_feed(spark, root, "absent", CELL_FILE_SCHEMA).count() == 0
    one_day = read_cells(spark, root, days=[date(2018, 10, 25)])
    assert sorted(r.cell_identity for r in one_day.collect()) == ["A", "B", "G", "H", "N"]
    assert read_sites(spark, root).count() == 3


def test_daily_job_on_sample_archive_then_rerun_and_repair(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_tree(src, SAMPLE, final_newline=False)
    report = jobs.run_daily(spark, src, out)
    assert report.written == {"deviceCount": [date(2018, 10, 24), date(2018, 10, 25)],
                              "frequencyCount": [date(2018, 10, 24), date(2018, 10, 25)]}
    device = sorted(tuple(r) for r in jobs.read_result(spark, out, "deviceCount").collect())
    assert device == [(1, 2, 0, 2, 2018, 10, 25), (2, 0, 0, 0, 2018, 10, 25), (3, 2, 2, 5, 2018, 10, 24)]
    bands = sorted(tuple(r) for r in jobs.read_result(spark, out, "frequencyCount").collect())
    assert bands == [(1, 1, 1, 0, 0, 0, 0, 0, 1, 0, 2018, 10, 25), (2,) + (0,) * 9 + (2018, 10, 25),
                     (3, 0, 2, 0, 2, 1, 1, 2, 0, 1, 2018, 10, 24)]
    before = sorted(tuple(r) for r in list_files(spark, out).collect())
    assert jobs.run_daily(spark, src, out).written == {}
    assert sorted(tuple(r) for r in list_files(spark, out).collect()) == before


def test_blocked_day_stays_pending_until_sites_arrive(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    files = {k: v for k, v in SAMPLE.items() if "day=25" not in k or not k.startswith("site/")}
    write_tree(src, files)
    report = jobs.run_daily(spark, src, out)
    assert ("deviceCount", date(2018, 10, 25)) in report.pending
    assert report.written["deviceCount"] == [date(2018, 10, 24)]
    write_tree(src, {"site/year=2018/month=10/day=25/part-2.csv": SAMPLE["site/year=2018/month=10/day=25/part-2.csv"]})
    assert jobs.run_daily(spark, src, out).written["deviceCount"] == [date(2018, 10, 25)]


def test_overwrite_replaces_only_written_days(spark, tmp_path):
    path = str(tmp_path / "dc")
    first = spark.createDataFrame([(1, 1, 0, 0, 2024, 1, d) for d in (1, 2, 3)], DEVICE_COUNT_SCHEMA)
    write_days(first, path)
    write_days(spark.createDataFrame([(1, 9, 9, 9, 2024, 1, 2)], DEVICE_COUNT_SCHEMA), path)
    got = sorted(tuple(r) for r in read_days(spark, path, DEVICE_COUNT_SCHEMA).collect())
    assert got == sorted([(1, 1, 0, 0, 2024, 1, 1), (1, 9, 9, 9, 2024, 1, 2), (1, 1, 0, 0, 2024, 1, 3)])


def test_inferred_read_takes_types_from_the_data(spark, tmp_path):
    from cellcensus.plans.archive_read import read_feed_inferred

    root = str(tmp_path)
    write_tree(root, {
        "lte/year=2024/month=2/day=23/a.csv": [CELL_HEADER, "2024;2;23;X;800;5", "2024;2;23;Y;18OO;6"],
        "gsm/year=2024/month=2/day=23/a.csv": [CELL_HEADER, "2024;2;23;Z;900;5"],
    })
    lte = read_feed_inferred(spark, root, "lte")
    gsm = read_feed_inferred(spark, root, "gsm")
    assert dict(lte.dtypes)["frequency_band"] == "string"
    assert dict(gsm.dtypes)["frequency_band"] == "int"
    assert sorted(tuple(r) for r in gsm.select("feed", "cell_identity", "site_id", "year", "day").collect()) == [
        ("gsm", "Z", 5, 2024, 23)]
    assert read_feed_inferred(spark, root, "umts") is None


def test_rerun_rebuilds_only_a_lost_result_day(spark, tmp_path):
    import shutil

    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_tree(src, SAMPLE)
    jobs.run_daily(spark, src, out)
    before = sorted(tuple(r) for r in jobs.read_result(spark, out, "deviceCount").collect())
    untouched = sorted(tuple(r) for r in list_files(spark, out).where("path LIKE 'frequencyCount/%'").collect())
    # Simulate a run that stopped after writing only part of its output: one day folder of the
    # first result is gone (the test removes a folder it wrote itself).
    shutil.rmtree(os.path.join(out, "deviceCount", "year=2018", "month=10", "day=25"))
    report = jobs.run_daily(spark, src, out)
    assert report.written == {"deviceCount": [date(2018, 10, 25)]}
    assert sorted(tuple(r) for r in jobs.read_result(spark, out, "deviceCount").collect()) == before
    assert sorted(tuple(r) for r in list_files(spark, out).where("path LIKE 'frequencyCount/%'").collect()) == untouched


def test_site_only_day_is_not_computed_and_padded_folders_are_the_same_day(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    files = dict(SAMPLE)
    files["site/year=2018/month=10/day=26/part-3.csv"] = ["year;month;day;site_id", "2018;10;26;1"]
    files["gsm/year=2018/month=09/day=07/part-1.csv"] = [CELL_HEADER, "2018;9;7;P;900;8"]
    files["site/year=2018/month=9/day=7/part-1.csv"] = ["year;month;day;site_id", "2018;9;7;8"]
    write_tree(src, files)
    report = jobs.run_daily(spark, src, out)
    assert report.written["deviceCount"] == [date(2018, 9, 7), date(2018, 10, 24), date(2018, 10, 25)]
    device = sorted(tuple(r) for r in jobs.read_result(spark, out, "deviceCount").collect())
    assert (8, 1, 0, 0, 2018, 9, 7) in device
    assert all(r[-1] != 26 for r in device)


def test_archive_line_report_counts_good_bad_and_empty_lines(spark, tmp_path):
    from cellcensus.plans.archive_read import archive_line_report

    root = str(tmp_path)
    # Made-up files with broken lines.
    write_tree(root, {
        "lte/year=2024/month=2/day=23/a.csv": [CELL_HEADER, "2024;2;23;X;800;5", "2024;2;23;Y;18OO;6", "",
                                               "2024;2;23;Z;800"],
        "lte/year=2024/month=2/day=24/b.csv": [CELL_HEADER, "2024;2;24; W ;-1;7"],
        "site/year=2024/month=2/day=23/s.csv": ["year;month;day;site_id", "2024;2;23;5", "2024;2;23;5;x"],
    })
    lte = sorted(tuple(r) for r in archive_line_report(spark, root, "lte").collect())
    assert lte == [("lte", 2024, 2, 23, "a.csv", 1, 2, 1), ("lte", 2024, 2, 24, "b.csv", 1, 0, 0)]
    site = [tuple(r) for r in archive_line_report(spark, root, "site").collect()]
    assert site == [("site", 2024, 2, 23, "s.csv", 1, 1, 0)]
    assert archive_line_report(spark, root, "gsm").count() == 0


def test_day_selection_prunes_csv_day_folders(spark, tmp_path):
    import contextlib
    import io

    from cellcensus.functions.columns import day_in

    write_tree(str(tmp_path), SAMPLE)
    df = read_cells(spark, str(tmp_path)).where(day_in([date(2018, 10, 25)]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    filters = [ln for ln in plan.splitlines() if ln.startswith("PartitionFilters:")]
    assert len(filters) == 3 and all("day#" in ln and "25" in ln for ln in filters)
    assert sorted(r.cell_identity for r in df.collect()) == ["A", "B", "G", "H", "N"]


def test_listing_gives_relative_paths_and_sizes_and_skips_hidden_files(spark, tmp_path):
    root = str(tmp_path / "archive")
    write_tree(root, {
        "gsm/year=2024/month=3/day=1/part-0.csv": [CELL_HEADER],
        "gsm/year=2024/month=3/day=1/_SUCCESS": [""],
        "gsm/year=2024/month=3/day=1/.part-0.csv.crc": ["x"],
        "site/notes.txt": ["abc"],
    })
    got = sorted((r.path, r.size_bytes) for r in list_files(spark, root).collect())
    assert got == [("gsm/year=2024/month=3/day=1/part-0.csv", len(CELL_HEADER) + 1), ("site/notes.txt", 4)]
    assert list_files(spark, str(tmp_path / "absent")).count() == 0


def test_parquet_conversion_rerun_replaces_only_that_day(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from cellcensus.sources.tables import cell_rows, site_rows

    cells, sites = cell_rows(spark, sf001), site_rows(spark, sf001)
    target = str(tmp_path / "parquet")
    jobs.convert_to_parquet(cells, sites, target)
    before = jobs.read_parquet_archive(spark, target)
    from tests.conftest import rows_of

    other_days = rows_of(before.where("NOT (month = 3 AND day = 1)"))
    day = "month = 3 AND day = 1"
    changed = cells.where(day).withColumn("cell_identity", F.concat(F.lit("x-"), "cell_identity"))
    jobs.convert_to_parquet(changed, sites.where(day), target)
    after = jobs.read_parquet_archive(spark, target)
    assert rows_of(after.where("NOT (month = 3 AND day = 1)")) == other_days
    day_cells = after.where(day + " AND feed <> 'site'")
    assert day_cells.count() == cells.where(day).count()
    assert day_cells.where("cell_identity IS NOT NULL AND NOT cell_identity LIKE 'x-%'").count() == 0


def test_enriched_export_is_partitioned_by_day_in_the_given_folder(spark, sf001, tmp_path):
    import glob

    from cellcensus.operators import counts
    from cellcensus.sources.tables import cell_rows, site_rows
    from tests.conftest import rows_of

    cells, sites = cell_rows(spark, sf001), site_rows(spark, sf001)
    target = str(tmp_path / "export")
    jobs.export_enriched_cells(cells, sites, target)
    day_dirs = {p.split("/export/")[1].rsplit("/", 1)[0] for p in glob.glob(f"{target}/year=*/month=*/day=*/*.parquet")}
    days = {f"year={r.year}/month={r.month}/day={r.day}" for r in cells.select("year", "month", "day").distinct()
            .join(sites.select("year", "month", "day").distinct(), ["year", "month", "day"]).collect()}
    assert day_dirs and day_dirs <= days
    assert rows_of(jobs.read_enriched(spark, target)) == rows_of(counts.enrich_cells(cells, sites))


def test_daily_job_finds_its_input_under_every_form_of_root(spark, tmp_path):
    src = tmp_path / "in"
    write_tree(str(src), SAMPLE)
    roots = [str(src), f"file://{src}", f"file:{src}/", os.path.relpath(src)]
    for i, root in enumerate(roots):
        assert {r.path for r in list_files(spark, root).collect()} == set(SAMPLE)
        written = jobs.run_daily(spark, root, os.path.relpath(tmp_path / f"out{i}")).written
        assert written["deviceCount"] == [date(2018, 10, 24), date(2018, 10, 25)]


@pytest.mark.parametrize("root, path", [
    ("hdfs://name:8020/data/archive", "hdfs://name:8020/data/archive/lte/a.csv"),
    ("hdfs:///data/archive/", "hdfs://name:8020/data/archive/lte/a.csv"),
    ("s3a://bucket/archive", "s3a://bucket/archive/lte/a.csv"),
    ("s3a://bucket/", "s3a://bucket/lte/a.csv"),
    ("file:/data", "file:///data/lte/a.csv"),
])
def test_path_below_root(spark, root, path):
    assert spark.createDataFrame([(path,)], "path string").select(path_below(F.col("path"), root)).first()[0] == "lte/a.csv"
