"""Streaming jobs: final content equals the batch computation, and restarts repeat nothing."""

from __future__ import annotations

import datetime

from cellcensus.model import LANDING_SCHEMA
from cellcensus.operators import landing as ops
from cellcensus.plans import counting, landing
from cellcensus.sources.tables import landing_lines
from cellcensus.streaming import landing as streams
from tests.conftest import normalise, rows_of


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    assert rows_of(streams.stream_landing_ingest(spark, sf001)) == rows_of(landing.landing_ingest(spark, sf001))


def test_arrival_log_and_monitor_match_batch(spark, sf001):
    lines = landing_lines(spark, sf001)
    assert rows_of(streams.stream_arrival_log(spark, sf001)) == rows_of(ops.delivery_log(lines))
    batch = ops.per_delivery_counts(ops.label_lines(lines))
    assert rows_of(streams.stream_bad_line_monitor(spark, sf001)) == rows_of(batch)
    assert rows_of(streams.late_file_alerts(spark, sf001)) == rows_of(ops.late_deliveries(lines))


def test_hourly_counts_cover_every_line(spark, sf001):
    from pyspark.sql import functions as F

    got = streams.hourly_arrival_counts(spark, sf001)
    lines = landing_lines(spark, sf001)
    assert got.agg(F.sum("lines")).first()[0] == lines.count()
    assert got.agg(F.sum("deliveries")).first()[0] == lines.select("path", "arrived_at").distinct().count()
    assert got.where("window_end <> window_start + INTERVAL 1 HOUR").count() == 0


def _write(spark, rows, folder):
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


T1 = datetime.datetime(2024, 3, 19, 2, 0)
T2 = datetime.datetime(2024, 3, 19, 9, 0)


def test_restart_picks_up_new_files_once_and_redelivery_replaces(spark, tmp_path):
    # Made-up deliveries landing in two rounds with a restart in between.
    src = str(tmp_path / "landing")
    arch, quar, ckpt = str(tmp_path / "a"), str(tmp_path / "q"), str(tmp_path / "c")
    p = "gsm/year=2024/month=3/day=18/a.csv"
    _write(spark, [(p, 1, "h", T1), (p, 2, "2024;3;18;A;900;1", T1), (p, 3, "2024;3;18;B;900;1", T1)], src)
    streams.ingest_stream(spark, streams.landing_stream(spark, src), arch, quar, ckpt)
    assert sorted(r.cell_identity for r in landing.read_cell_archive(spark, arch).collect()) == ["A", "B"]
    streams.ingest_stream(spark, streams.landing_stream(spark, src), arch, quar, ckpt)
    assert landing.read_cell_archive(spark, arch).count() == 2
    _write(spark, [(p, 1, "h", T2), (p, 2, "2024;3;18;C;900;1", T2)], src)
    streams.ingest_stream(spark, streams.landing_stream(spark, src), arch, quar, ckpt)
    assert sorted(r.cell_identity for r in landing.read_cell_archive(spark, arch).collect()) == ["C"]


def test_stream_refresh_matches_batch_counts_of_touched_days(spark, sf001, duck):
    got = streams.stream_refresh(spark, sf001)
    days = {(r.year, r.month, r.day) for r in got.select("year", "month", "day").distinct().collect()}
    assert (2024, 3, 18) in days and (2024, 3, 13) in days
    landed_cells = landing.landing_ingest(spark, sf001)
    landed_sites = landing.landing_site_ingest(spark, sf001)
    from cellcensus.operators import counts
    from cellcensus.sources.tables import cell_rows, site_rows
    from cellcensus.model import CELL_ROW_COLUMNS, SITE_ROW_COLUMNS

    cells = cell_rows(spark, sf001).select(*CELL_ROW_COLUMNS).unionByName(landed_cells.select(*CELL_ROW_COLUMNS))
    sites = site_rows(spark, sf001).select(*SITE_ROW_COLUMNS).unionByName(landed_sites.select(*SITE_ROW_COLUMNS))
    expected = counts.site_technology_counts(cells, sites)
    keep = got.select("year", "month", "day").distinct()
    assert normalise(rows_of(got)) == normalise(rows_of(expected.join(keep, ["year", "month", "day"], "left_semi")
                                                        .select(*got.columns)))
    assert counting is not None


def test_stream_refresh_restart_with_late_file(spark, tmp_path):
    # Made-up landed files: the lte file for a day lands first, its site file later.
    from cellcensus.model import CELL_ROWS_SCHEMA, SITE_ROWS_SCHEMA
    from cellcensus.plans import jobs

    src, work, out, ckpt = (str(tmp_path / n) for n in ("landing", "work", "out", "ckpt"))
    base_cells = spark.createDataFrame([], CELL_ROWS_SCHEMA)
    base_sites = spark.createDataFrame([], SITE_ROWS_SCHEMA)
    cell_path = "lte/year=2024/month=3/day=18/part-0.csv"
    site_path = "site/year=2024/month=3/day=18/part-0.csv"
    _write(spark, [(cell_path, 1, "year;month;day;cell_identity;frequency_band;site_id", T1),
                   (cell_path, 2, "2024;3;18;A;800;7", T1), (cell_path, 3, "2024;3;18;B;800;7", T1)], src)
    streams.refresh_stream(spark, streams.landing_stream(spark, src), base_cells, base_sites, work, out, ckpt)
    assert jobs.read_result(spark, out, "deviceCount").count() == 0
    _write(spark, [(site_path, 1, "year;month;day;site_id", T2), (site_path, 2, "2024;3;18;7", T2)], src)
    streams.refresh_stream(spark, streams.landing_stream(spark, src), base_cells, base_sites, work, out, ckpt)
    assert [tuple(r) for r in jobs.read_result(spark, out, "deviceCount").collect()] == [(7, 0, 0, 2, 2024, 3, 18)]
    streams.refresh_stream(spark, streams.landing_stream(spark, src), base_cells, base_sites, work, out, ckpt)
    assert [tuple(r) for r in jobs.read_result(spark, out, "deviceCount").collect()] == [(7, 0, 0, 2, 2024, 3, 18)]
    bands = [tuple(r) for r in jobs.read_result(spark, out, "frequencyCount").collect()]
    assert bands == [(7, 0, 0, 0, 0, 0, 2, 0, 0, 0, 2024, 3, 18)]


def test_stream_refresh_matches_reference_sql(spark, sf001, duck):
    from tests.conftest import duck_rows

    got = streams.stream_refresh(spark, sf001)
    assert normalise(rows_of(got)) == normalise(duck_rows(duck, streams.STREAM_REFRESH_SQL))


def test_older_redelivery_arriving_later_is_ignored(spark, tmp_path):
    # Made-up deliveries of one path reaching the landing area out of order.
    src = str(tmp_path / "landing")
    arch, quar, ckpt = str(tmp_path / "a"), str(tmp_path / "q"), str(tmp_path / "c")
    p = "lte/year=2024/month=3/day=18/a.csv"
    _write(spark, [(p, 1, "h", T2), (p, 2, "2024;3;18;NEW;800;1", T2)], src)
    streams.ingest_stream(spark, streams.landing_stream(spark, src), arch, quar, ckpt)
    _write(spark, [(p, 1, "h", T1), (p, 2, "2024;3;18;OLD;800;1", T1)], src)
    streams.ingest_stream(spark, streams.landing_stream(spark, src), arch, quar, ckpt)
    assert [r.cell_identity for r in landing.read_cell_archive(spark, arch).collect()] == ["NEW"]


def test_hourly_windows_are_emitted_once_the_watermark_passes(spark, tmp_path):
    # Made-up deliveries landing hours apart, one landed file per micro-batch.
    src, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "windows"), str(tmp_path / "ckpt")
    early = datetime.datetime(2024, 3, 19, 1, 10)
    late = datetime.datetime(2024, 3, 19, 12, 30)
    _write(spark, [("gsm/year=2024/month=3/day=18/a.csv", i, "x", early) for i in range(1, 4)], src)
    _write(spark, [("lte/year=2024/month=3/day=18/b.csv", i, "x", late) for i in range(1, 3)], src)
    stream = streams.landing_stream(spark, src, max_files_per_trigger=1)
    mark = streams.hourly_arrivals(spark, stream, sink, ckpt, watermark="2 hours")
    emitted = [(r.feed, r.lines) for r in spark.read.parquet(sink).collect()]
    assert emitted == [("gsm", 3)]
    assert mark.startswith("2024-03-19T10:30")
    streams.hourly_arrivals(spark, stream, sink, ckpt, watermark="2 hours")
    report = streams.hourly_report(spark, sink, spark.read.parquet(src))
    got = sorted((r.window_start, r.feed, r.deliveries, r.lines) for r in report.collect())
    assert got == [(datetime.datetime(2024, 3, 19, 1, 0), "gsm", 1, 3),
                   (datetime.datetime(2024, 3, 19, 12, 0), "lte", 1, 2)]
    # A late file, and later lines of a delivery that was emitted already, land after a restart.
    _write(spark, [("gsm/year=2024/month=3/day=18/c.csv", 1, "x", early)], src)
    _write(spark, [("gsm/year=2024/month=3/day=18/a.csv", 4, "x", early)], src)
    streams.hourly_arrivals(spark, stream, sink, ckpt, watermark="2 hours")
    report = streams.hourly_report(spark, sink, spark.read.parquet(src))
    assert sorted((r.feed, r.deliveries, r.lines) for r in report.collect()) == [("gsm", 2, 5), ("lte", 1, 2)]


def test_redelivery_without_good_lines_removes_counts(spark, tmp_path):
    # Made-up files: first the cells, then the sites are delivered again without a good line.
    from cellcensus.model import CELL_ROWS_SCHEMA, SITE_ROWS_SCHEMA
    from cellcensus.plans import jobs

    src, work, out, ckpt = (str(tmp_path / n) for n in ("landing", "work", "out", "ckpt"))
    cells = "lte/year=2024/month=3/day=18/part-0.csv"
    sites = "site/year=2024/month=3/day=18/part-0.csv"

    def land(*rows):
        _write(spark, list(rows), src)
        streams.refresh_stream(spark, streams.landing_stream(spark, src), spark.createDataFrame([], CELL_ROWS_SCHEMA),
                               spark.createDataFrame([], SITE_ROWS_SCHEMA), work, out, ckpt)
        return [[tuple(r)[:4] for r in jobs.read_result(spark, out, name).collect()]
                for name in ("deviceCount", "frequencyCount")]

    device, bands = land((cells, 2, "2024;3;18;A;800;7", T1), (sites, 2, "2024;3;18;7", T1))
    assert device == [(7, 0, 0, 1)] and len(bands) == 1
    device, bands = land((cells, 2, "broken", T2))
    assert device == [(7, 0, 0, 0)] and len(bands) == 1
    assert land((sites, 2, "broken", T2)) == [[], []]
    assert {(r.result, r.state) for r in jobs.read_report(spark, out).collect()} == {
        (name, state) for name in ("deviceCount", "frequencyCount") for state in ("pending", "stale")}
