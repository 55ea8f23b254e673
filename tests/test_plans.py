"""Physical plans: pruned and pushed-down scans, no Python evaluation, bounded shuffles."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from cellcensus.operators import quality as quality_ops
from cellcensus.operators import rollups as rollup_ops
from cellcensus.operators import snapshots as snapshot_ops
from cellcensus.plans import archive, counting, history, quality, rollups
from cellcensus.sources.tables import cell_rows, landing_lines, site_rows


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH_QUERIES = [
    counting.site_technology_counts, counting.site_band_counts, counting.site_band_presence,
    quality.orphan_cells, quality.result_reconciliation,
    rollups.top_sites_by_cells, rollups.cells_per_site_quantiles, rollups.approx_sites_per_band,
    history.cell_history_scd2, history.site_cells_moving_average, archive.pending_work,
]


def test_no_python_evaluation_in_batch_queries(spark, sf001):
    for query in BATCH_QUERIES:
        plan = _formatted(query(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, query.__name__


def test_flagship_reads_only_needed_columns_and_pushes_null_filter(spark, sf001):
    plan = _formatted(counting.site_technology_counts(spark, sf001))
    assert "ReadSchema: struct<feed:string,year:int,month:int,day:int,site_id:int>" in plan
    assert "IsNotNull(site_id)" in plan
    assert "cell_identity" not in plan and "frequency_band" not in plan


def test_flagship_aggregates_before_joining(spark, sf001):
    plan = _formatted(counting.site_technology_counts(spark, sf001))
    join_at = max(plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin"))
    assert plan.count("HashAggregate") >= 4
    assert join_at > 0


def test_day_scan_pushes_feed_and_day_filters(spark, sf001):
    plan = _formatted(quality.day_snapshot_scan(spark, sf001))
    assert "EqualTo(feed,umts)" in plan
    assert "EqualTo(year,2024)" in plan and "In(month, [2,3])" in plan and "In(day, [18,24,25])" in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _formatted(rollups.top_sites_by_cells(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_cartesian_products(spark, sf001):
    from cellcensus.operators import quality as quality_ops
    from cellcensus.sources.tables import cell_rows, site_rows

    report = quality_ops.snapshot_quality_report(cell_rows(spark, sf001), site_rows(spark, sf001))
    for df in (report, quality.feed_volume_drops(spark, sf001), history.site_presence_gaps(spark, sf001)):
        plan = _formatted(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_scan_prunes_partitions_of_the_parquet_archive(spark, sf001, tmp_path):
    from datetime import date

    from cellcensus.operators.quality import day_snapshot_scan
    from cellcensus.plans import jobs
    from cellcensus.sources.tables import cell_rows, site_rows

    target = str(tmp_path / "archive")
    jobs.convert_to_parquet(cell_rows(spark, sf001), site_rows(spark, sf001), target)
    archive = jobs.read_parquet_archive(spark, target)
    days = [date(2024, 2, 24), date(2024, 2, 25)]
    scan = day_snapshot_scan(archive, "umts", days)
    plan = _formatted(scan)
    assert "PartitionFilters: [isnotnull(feed" in plan and "(feed#" in plan
    assert "year#" in plan.split("PartitionFilters:")[1].split("\n")[0]
    expected = day_snapshot_scan(cell_rows(spark, sf001), "umts", days)
    assert sorted(tuple(r) for r in scan.collect()) == sorted(tuple(r) for r in expected.collect())


def test_flagship_join_reuses_the_aggregation_partitioning(spark, sf001):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            counting.site_technology_counts(spark, sf001).explain()
        plan = out.getvalue()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("partial_count") >= 2


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_cells_are_dealt_once(spark, sf001):
    cells = cell_rows(spark, sf001)
    assert shuffles(quality_ops.duplicate_cell_keys(cells)) == 1
    judged = cells.withColumn("reason", F.lit(None).cast("string"))
    assert shuffles(snapshot_ops.curated_cells(judged)) == 1


def test_network_totals_do_not_multiply_rows(spark, sf001):
    plan = rollup_ops.daily_network_totals(cell_rows(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_late_files_are_compared_with_their_own_days(spark, sf001):
    impact = snapshot_ops.late_file_impact(landing_lines(spark, sf001), cell_rows(spark, sf001), site_rows(spark, sf001))
    plan = impact._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftSemi, \(+year#\d+ = year#\d+\) AND \(month#\d+ = month#\d+\)\) AND \(day#\d+ = day#\d+\)\), rightHint", plan)
