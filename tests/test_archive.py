"""Listing-based operators against their reference SQL, plus small hand-made listings."""

from __future__ import annotations

import datetime

import pytest

from cellcensus.model import LISTING_SCHEMA
from cellcensus.operators import archive as ops
from cellcensus.plans import archive
from tests.conftest import duck_rows, normalise, rows_of

CASES = [
    ("archive_manifest", archive.archive_manifest, archive.ARCHIVE_MANIFEST_SQL),
    ("archive_days", archive.archive_days, archive.ARCHIVE_DAYS_SQL),
    ("input_days", archive.input_days, archive.INPUT_DAYS_SQL),
    ("missing_days", archive.missing_days, archive.MISSING_DAYS_SQL),
    ("pending_work", archive.pending_work, archive.PENDING_WORK_SQL),
    ("multi_file_days", archive.multi_file_days, archive.MULTI_FILE_DAYS_SQL),
    ("padded_path_days", archive.padded_path_days, archive.PADDED_PATH_DAYS_SQL),
    ("stray_archive_files", archive.stray_archive_files, archive.STRAY_ARCHIVE_FILES_SQL),
    ("stale_result_days", archive.stale_result_days, archive.STALE_RESULT_DAYS_SQL),
    ("file_arrival_lag", archive.file_arrival_lag, archive.FILE_ARRIVAL_LAG_SQL),
    ("blocked_days_report", archive.blocked_days_report, archive.BLOCKED_DAYS_REPORT_SQL),
    ("result_listing_vs_content", archive.result_listing_vs_content, archive.RESULT_LISTING_VS_CONTENT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, query, sql):
    assert normalise(rows_of(query(spark, sf001))) == normalise(duck_rows(duck, sql))


T0 = datetime.datetime(2019, 11, 15, 3, 0, 0)


def _listing(spark, paths):
    return spark.createDataFrame([(p, s, T0) for p, s in paths], LISTING_SCHEMA)


def test_days_from_paths_and_missing_days_across_roots(spark):
    inp = _listing(spark, [
        ("technology_A/year=2019/month=10/day=2/a.csv", 10),
        ("technology_A/year=2019/month=11/day=13/1.csv", 10),
        ("technology_A/year=2019/month=11/day=14/2.csv", 10),
        ("technology_A/year=2019/month=11/day=14/_SUCCESS", 0),
        ("technology_A/notes/readme.csv", 10),
        ("technology_A/year=2019/month=11/day=x1/bad.csv", 10),
    ])
    days = sorted(tuple(r) for r in ops.archive_days(inp).select("year", "month", "day").collect())
    assert days == [(2019, 10, 2), (2019, 11, 13), (2019, 11, 14)]
    out = _listing(spark, [("result/year=2019/month=11/day=13/result.csv", 10)])
    missing = ops.input_days(inp, ["technology_A"]).join(ops.done_days(out, "result"), ["year", "month", "day"],
                                                         "left_anti")
    assert sorted(tuple(r) for r in missing.collect()) == [(2019, 10, 2), (2019, 11, 14)]


def test_zero_byte_result_does_not_mark_day_done_and_padding_is_one_day(spark):
    inp = _listing(spark, [
        ("lte/year=2024/month=02/day=23/a.csv", 10),
        ("lte/year=2024/month=2/day=23/b.csv", 10),
        ("gsm/year=2024/month=2/day=24/a.csv", 10),
    ])
    out = _listing(spark, [
        ("deviceCount/year=2024/month=2/day=23/part-0.c000.csv", 100),
        ("deviceCount/year=2024/month=2/day=24/part-0.c000.csv", 0),
    ])
    assert [tuple(r) for r in ops.missing_days(inp, out, "deviceCount").collect()] == [(2024, 2, 24)]
    assert ops.archive_days(inp).where("feed = 'lte'").collect()[0].files == 2
    assert [r.path for r in ops.padded_path_days(inp).collect()] == ["lte/year=2024/month=02/day=23/a.csv"]
