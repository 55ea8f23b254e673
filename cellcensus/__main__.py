"""Command line: ``python -m cellcensus <command> ...`` (run through ``spark-submit`` on a cluster).

Commands:

* ``refresh INPUT OUTPUT [--mode missing|all|force] [--days YYYY-MM-DD,...]`` -
  the daily job: compute and write the days each result lacks (or every day,
  or the named days) from the CSV archive at INPUT into OUTPUT.
* ``convert INPUT TARGET [--days ...]`` - copy the CSV archive to typed Parquet.
* ``quality TABLES TARGET`` - write the daily data-quality report for the
  tables stored under TABLES, partitioned by day.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession


def _days(text: str | None) -> list[date] | None:
    if not text:
        return None
    return [date.fromisoformat(d.strip()) for d in text.split(",") if d.strip()]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellcensus")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("input")
    refresh.add_argument("output")
    refresh.add_argument("--mode", choices=["missing", "all", "force"], default="missing")
    refresh.add_argument("--days")
    convert = sub.add_parser("convert")
    convert.add_argument("input")
    convert.add_argument("target")
    convert.add_argument("--days")
    quality = sub.add_parser("quality")
    quality.add_argument("tables")
    quality.add_argument("target")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cellcensus-{args.command}").getOrCreate()
    if args.command == "refresh":
        from cellcensus.plans.jobs import run_daily

        report = run_daily(spark, args.input, args.output, mode=args.mode, force_days=_days(args.days))
        for result, days in report.written.items():
            print(f"wrote {result}: {len(days)} day(s)")
        for result, day in report.pending:
            print(f"pending {result} {day}: no site rows")
        for result, day in report.stale:
            print(f"stale {result} {day}: forced day produced no rows, previous content kept")
    elif args.command == "convert":
        from cellcensus.plans.jobs import convert_archive

        convert_archive(spark, args.input, args.target, _days(args.days))
    else:
        from cellcensus.operators.quality import snapshot_quality_report
        from cellcensus.sources.sinks import write_days
        from cellcensus.sources.tables import cell_rows, site_rows

        report = snapshot_quality_report(cell_rows(spark, args.tables), site_rows(spark, args.tables))
        write_days(report, args.target, fmt="parquet")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
