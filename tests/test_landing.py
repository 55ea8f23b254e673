"""Landed-line parsing against reference SQL and small made-up deliveries."""

from __future__ import annotations

import datetime
import re

import pytest

from cellcensus.functions import lines
from cellcensus.model import LANDING_SCHEMA
from cellcensus.operators import landing as ops
from cellcensus.plans import landing
from tests.conftest import duck_rows, normalise, rows_of

CASES = [
    ("schema_contract_check", landing.schema_contract_check, landing.SCHEMA_CONTRACT_CHECK_SQL),
    ("header_mismatch_files", landing.header_mismatch_files, landing.HEADER_MISMATCH_FILES_SQL),
    ("landing_ingest", landing.landing_ingest, landing.LANDING_INGEST_SQL),
    ("landing_site_ingest", landing.landing_site_ingest, landing.LANDING_SITE_INGEST_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, query, sql):
    assert normalise(rows_of(query(spark, sf001))) == normalise(duck_rows(duck, sql))


T1 = datetime.datetime(2024, 3, 19, 2, 0)
T2 = datetime.datetime(2024, 3, 19, 9, 0)


def test_labels_and_latest_delivery(spark, tmp_path):
    # Made-up deliveries exercising each label; the second delivery of a.csv replaces the first.
    p = "lte/year=2024/month=3/day=18/a.csv"
    rows = [
        (p, 1, "\ufeffyear;month;day;cell_identity;frequency_band;site_id\r", T1),
        (p, 2, "2024;3;18;X;800;1", T1),
        (p, 1, "year;month;day;cell_identity;frequency_band;site_id", T2),
        (p, 2, '2024;3;18;"Y";  800 ;\r', T2),
        (p, 3, "", T2),
        (p, 4, "2024;3;18;Z;18OO;1", T2),
        (p, 5, "2024;3;18;Z;800", T2),
        (p, 6, "2024;3;18; ;-5;+7", T2),
        ("site/year=2024/month=3/day=13/s.csv", 1, "year;month;day;site_id", T1),
        ("site/year=2024/month=3/day=13/s.csv", 2, "2024;3;13;5;", T1),
        ("site/year=2024/month=3/day=13/s.csv", 3, "2024;3;13;6", T1),
    ]
    lines = spark.createDataFrame(rows, LANDING_SCHEMA)
    labels = {(r.path[:4], r.line_no, r.arrived_at): (r.status, r.field_count)
              for r in ops.schema_contract_check(lines).collect()}
    assert labels[("lte/", 4, T2)] == ("bad_value", 6)
    assert labels[("lte/", 5, T2)] == ("wrong_width", 5)
    assert labels[("lte/", 3, T2)] == ("empty", 0)
    assert labels[("site", 2, T1)] == ("wrong_width", 5)
    got = sorted(tuple(r) for r in ops.typed_cells(ops.cell_lines(lines)).collect())
    assert got == [("lte", 2024, 3, 18, "a.csv", 2, 2024, 3, 18, "Y", 800, None),
                   ("lte", 2024, 3, 18, "a.csv", 6, 2024, 3, 18, " ", -5, 7)]
    assert [tuple(r) for r in ops.header_mismatches(lines).collect()] == []


def test_ingest_is_idempotent_and_redelivery_replaces(spark, tmp_path):
    p = "gsm/year=2024/month=3/day=18/a.csv"
    first = spark.createDataFrame([(p, 1, "h", T1), (p, 2, "2024;3;18;A;900;1", T1),
                                   (p, 3, "2024;3;18;B;900;1", T1)], LANDING_SCHEMA)
    second = spark.createDataFrame([(p, 1, "h", T2), (p, 2, "2024;3;18;C;900;1", T2)], LANDING_SCHEMA)
    other = spark.createDataFrame([("gsm/year=2024/month=3/day=18/b.csv", 2, "2024;3;18;D;900;1", T1)],
                                  LANDING_SCHEMA)
    arch, quar = str(tmp_path / "a"), str(tmp_path / "q")
    landing.ingest_cells(first.unionByName(other), arch, quar)
    landing.ingest_cells(first.unionByName(other), arch, quar)
    assert sorted(r.cell_identity for r in landing.read_cell_archive(spark, arch).collect()) == ["A", "B", "D"]
    landing.ingest_cells(second, arch, quar)
    assert sorted(r.cell_identity for r in landing.read_cell_archive(spark, arch).collect()) == ["C", "D"]


def test_file_counts_match_reference_sql(spark, sf001, duck):
    got = landing.landing_file_counts(spark, sf001)
    assert normalise(rows_of(got)) == normalise(duck_rows(duck, landing.LANDING_FILE_COUNTS_SQL))


def test_redelivery_without_good_lines_still_replaces(spark, tmp_path):
    # Made-up deliveries: the second delivery of a.csv has only a header and a broken line.
    p = "umts/year=2024/month=3/day=18/a.csv"
    first = spark.createDataFrame([(p, 1, "h", T1), (p, 2, "2024;3;18;A;900;1", T1)], LANDING_SCHEMA)
    broken = spark.createDataFrame([(p, 1, "h", T2), (p, 2, "2024;3;18;A;9OO;1", T2)], LANDING_SCHEMA)
    header_only = spark.createDataFrame([(p, 1, "h", T2)], LANDING_SCHEMA)
    arch, quar = str(tmp_path / "a"), str(tmp_path / "q")
    landing.ingest_cells(first, arch, quar)
    assert [r.cell_identity for r in landing.read_cell_archive(spark, arch).collect()] == ["A"]
    landing.ingest_cells(broken, arch, quar)
    assert landing.read_cell_archive(spark, arch).count() == 0
    quarantine = landing.read_quarantine(spark, quar, arch).collect()
    assert [(r.line_no, r.reason) for r in quarantine] == [(2, "bad_value")]
    landing.ingest_cells(first, arch, quar)
    landing.ingest_cells(header_only, arch, quar)
    assert landing.read_cell_archive(spark, arch).count() == 0


def test_older_delivery_ingested_later_is_not_used(spark, tmp_path):
    # Made-up deliveries ingested in two runs, the newer one first.
    p = "gsm/year=2024/month=3/day=18/a.csv"
    newer = spark.createDataFrame([(p, 1, "h", T2), (p, 2, "2024;3;18;NEW;900;1", T2)], LANDING_SCHEMA)
    older = spark.createDataFrame([(p, 1, "h", T1), (p, 2, "2024;3;18;OLD;900;1", T1)], LANDING_SCHEMA)
    arch, quar = str(tmp_path / "a"), str(tmp_path / "q")
    landing.ingest_cells(newer, arch, quar)
    landing.ingest_cells(older, arch, quar)
    landing.ingest_cells(newer, arch, quar)
    assert [r.cell_identity for r in landing.read_cell_archive(spark, arch).collect()] == ["NEW"]


def test_delivery_in_parts_keeps_every_line_and_many_tasks_write_it(spark, tmp_path):
    # Made-up delivery whose lines come in two runs that overlap.
    p = "gsm/year=2024/month=3/day=18/a.csv"
    lines = spark.range(1, 4001).selectExpr(f"'{p}' path", "CAST(id AS INT) line_no",
                                            "concat('2024;3;18;C', id, ';900;1') line", "TIMESTAMP '2024-03-19' arrived_at")
    arch, quar = str(tmp_path / "a"), str(tmp_path / "q")
    # So few lines would otherwise be merged into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        landing.ingest_cells(lines.where("line_no <= 2500"), arch, quar)
        landing.ingest_cells(lines.where("line_no > 1500"), arch, quar)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = landing.read_cell_archive(spark, arch)
    assert sorted(r.line_no for r in stored.collect()) == list(range(2, 4001))
    assert len(spark.read.parquet(f"{arch}/rows").inputFiles()) > 4


def test_only_one_final_carriage_return_is_dropped(spark):
    lines_in = spark.createDataFrame([("1;2\r",), ("1;2\r\r",), ("1\r;2",)], "line string")
    fields = lines.line_fields(lines.clean_line())
    assert [tuple(r) for r in lines_in.select(lines.is_int_text(fields[0]), lines.is_int_text(fields[1])).collect()] == [
        (True, True), (True, False), (False, True)]


def test_lines_are_judged_as_their_fields_are(spark):
    # Made-up lines: blanks, signs, marks and carriage returns in every place.
    parts = ["", " ", " 7 ", "+7", "-", "7 7", "\ufeff7", "7\r", "7\r\r", "é", "7\n"]
    texts = [";".join(["1"] * at + [part] + ["1"] * (width - at - 1)) for width in (3, 4, 6) for at in range(width) for part in parts]
    texts += ["", "\ufeff", "\r", "\ufeff\r", "\ufeff\ufeff", "\r\r"]
    table = spark.createDataFrame([(f"{feed}/a", 2, t) for feed in ("gsm", "site") for t in texts], "path string, line_no int, line string")

    def expected(path, text):
        clean = text.removeprefix("\ufeff").removesuffix("\r")
        fields, site = clean.split(";"), path.startswith("site/")
        if clean == "":
            return "empty", 0
        if len(fields) != (4 if site else 6):
            return "wrong_width", len(fields)
        numbers = [f.strip(" ") for i, f in enumerate(fields) if site or i != 3]
        good = all(re.fullmatch("([+-]?[0-9]+)?", n) for n in numbers)
        return "ok" if good else "bad_value", len(fields)

    for r in ops.label_lines(table).collect():
        assert (r.status, r.field_count) == expected(r.path, r.line), r
        assert r.clean == r.line.removeprefix("\ufeff").removesuffix("\r") and r._fields == r.clean.split(";")


def test_paths_are_parsed_once_for_each_file(spark):
    table = spark.range(100).selectExpr("concat('gsm/year=2024/month=3/day=18/', id, '.csv') path", "id line_no", "'x' line", "now() arrived_at")
    for rows in (ops.archived_lines(table), ops.landed_lines(table), ops.delivered_lines(table), ops.late_deliveries(table)):
        plan = rows.where("year = 2024")._jdf.queryExecution().optimizedPlan().toString()
        parsing = [step for step in plan.splitlines() if "month=(" in step]
        assert parsing and all("Generate" in step for step in parsing)
