"""The command line runs the daily job, the Parquet conversion and the quality report."""

from __future__ import annotations

from datetime import date

from cellcensus.__main__ import main
from cellcensus.plans import jobs
from cellcensus.plans.quality import read_quality_report
from tests.test_sources import SAMPLE, write_tree


def test_refresh_convert_and_quality_commands(spark, sf001, tmp_path, capsys):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_tree(src, SAMPLE)
    assert main(["refresh", src, out]) == 0
    assert "wrote deviceCount: 2 day(s)" in capsys.readouterr().out
    assert jobs.read_result(spark, out, "deviceCount").count() == 3
    assert main(["refresh", src, out, "--mode", "force", "--days", "2018-10-25,2018-10-26"]) == 0
    printed = capsys.readouterr().out
    assert "wrote deviceCount: 1 day(s)" in printed and "stale deviceCount 2018-10-26" in printed
    parquet = str(tmp_path / "parquet")
    assert main(["convert", src, parquet]) == 0
    assert jobs.read_parquet_archive(spark, parquet).count() == 17
    report = str(tmp_path / "report")
    assert main(["quality", sf001, report]) == 0
    days = {(r.year, r.month, r.day) for r in read_quality_report(spark, report).collect()}
    assert (2024, 2, 20) in days and date(2024, 2, 20)
