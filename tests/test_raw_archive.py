"""Jobs on raw archive lines: against reference SQL, and on files below every form of root."""

from __future__ import annotations

import os

import duckdb
import pytest

from cellcensus.plans import jobs, raw_archive
from cellcensus.sources.listing import list_files
from cellcensus.sources.raw_lines import read_lines
from tests.conftest import data_dir, duck_rows, rows_of
from tests.test_sources import CELL_HEADER, write_tree

SITE_HEADER = "year;month;day;site_id"
# A small archive made up for the test, with broken lines, a day folder padded twice and a day without sites.
FILES = {
    "gsm/year=2024/month=010/day=02/a+1.csv": [
        "\ufeff" + CELL_HEADER + "\r", "2024;10;2;A;900;7\r", "2024;10;2;B;n/a;7", "", "2024;10;2;C;900;+7", "  ", CELL_HEADER],
    "lte/year=2024/month=10/day=2/b.csv": [CELL_HEADER, "2024;10;2;D;800;7", "2024;10;2;D;800\r;7", "2024;10;2;E;800"],
    "site/year=2024/month=10/day=2/s.csv": [SITE_HEADER, "2024;10;2;7", "rubbish", "2024;10;2;", "2024;10;2;0", "2024;10;2;7\r\r"],
    "gsm/year=2024/month=10/day=3/a.csv": [CELL_HEADER, "2024;10;3;A;900;7"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (raw_archive.csv_archive_backfill, raw_archive.CSV_ARCHIVE_BACKFILL_SQL),
    (raw_archive.archive_file_quality, raw_archive.ARCHIVE_FILE_QUALITY_SQL),
    (raw_archive.archive_schema_inference, raw_archive.ARCHIVE_SCHEMA_INFERENCE_SQL),
])
def test_against_reference_sql(spark, scale, query, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW archive_lines AS SELECT * FROM read_parquet('{data_dir(scale)}/archive_lines.parquet')")
    want = duck_rows(con, sql)
    assert rows_of(query(spark, data_dir(scale))) == want and want


def test_daily_job_quarantines_bad_lines_and_reruns(spark, tmp_path):
    root, out = str(tmp_path / "in put"), str(tmp_path / "out")
    write_tree(root, FILES)
    for form in (root, f"file://{root}", os.path.relpath(root)):
        lines = read_lines(spark, form).collect()
        assert sorted((r.path, r.line_no, r.line) for r in lines) == sorted(
            (path, i, line.lstrip("\ufeff")) for path, text in FILES.items() for i, line in enumerate(text, 1))
    report = jobs.run_daily(spark, root, out)
    assert [d.day for d in report.written["deviceCount"]] == [2] and {d.day for _, d in report.pending} == {3}
    device = rows_of(jobs.read_result(spark, out, "deviceCount"))
    assert device == [(0, 0, 0, 0, 2024, 10, 2), (0, 0, 0, 0, 2024, 10, 2), (7, 2, 0, 1, 2024, 10, 2)]
    bad = {(r.path.split("/")[0], r.line_no, r.reason) for r in jobs.read_quarantine(spark, out).collect()}
    assert bad == {("gsm", 3, "bad_value"), ("gsm", 4, "empty"), ("gsm", 6, "wrong_width"), ("gsm", 7, "bad_value"),
                   ("lte", 3, "bad_value"), ("lte", 4, "wrong_width"), ("site", 3, "wrong_width"), ("site", 6, "bad_value")}
    before = rows_of(list_files(spark, out))
    assert jobs.run_daily(spark, root, out).written == {} and rows_of(list_files(spark, out)) == before

    # The corrected files have no bad lines left.
    write_tree(root, {path: text[:2] for path, text in FILES.items()})
    jobs.run_daily(spark, root, out, mode="force", force_days=report.written["deviceCount"])
    assert rows_of(jobs.read_result(spark, out, "deviceCount")) == [(7, 1, 0, 1, 2024, 10, 2)]
    assert jobs.read_quarantine(spark, out).count() == 0


def test_lines_are_numbered_across_the_parts_of_a_file(spark, tmp_path):
    many = [CELL_HEADER, *[f"2024;1;1;cell {i};900;1" for i in range(3000)]]
    write_tree(str(tmp_path), {"gsm/year=2024/month=1/day=1/a.csv": many, "gsm/year=2024/month=1/day=1/b.csv": many[:2]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.path[-5:], r.line_no): r.line for r in lines.collect()}
    assert got == {("a.csv", i): line for i, line in enumerate(many, 1)} | {("b.csv", i): many[i - 1] for i in (1, 2)}
