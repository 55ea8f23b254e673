"""Batch jobs over landed files: ingest with quarantine, schema labels and header checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.functions.columns import day_in
from cellcensus.model import DAY
from cellcensus.operators import landing as ops
from cellcensus.sources.tables import landing_lines
from cellcensus.sources.workspace import new_run_dir

_DELIVERY = "path string, arrived_at timestamp"
_DAY = "year int, month int, day int"
CELL_ARCHIVE_SCHEMA = (
    "file_name string, line_no int, row_year int, row_month int, row_day int, cell_identity string, "
    f"frequency_band int, site_id int, {_DELIVERY}, feed string, {_DAY}"
)
SITE_ARCHIVE_SCHEMA = (
    f"file_name string, line_no int, row_year int, row_month int, row_day int, site_id int, {_DELIVERY}, {_DAY}"
)
QUARANTINE_SCHEMA = f"file_name string, line_no int, line string, reason string, {_DELIVERY}, feed string, {_DAY}"

# Reference SQL for the line labels.
_LABELS = r"""
WITH c AS (SELECT path, line_no, arrived_at,
                  regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS clean,
                  starts_with(path, 'site/') AS is_site FROM landing_lines),
 f AS (SELECT *, string_split(clean, ';') AS fs FROM c),
 v AS (SELECT *, len(fs) AS n,
         list_bool_and(list_transform(list_filter(list_zip(fs, generate_series(1, len(fs))),
             lambda x: is_site OR x[2] <> 4),
           lambda x: regexp_full_match(regexp_replace(x[1], '^ +| +$', '', 'g'), '([+-]?[0-9]+)?'))) AS numeric_ok
       FROM f),
 labelled AS (SELECT path, line_no, arrived_at, clean, fs, is_site,
   CASE WHEN line_no = 1 THEN 'header' WHEN clean = '' THEN 'empty'
        WHEN n <> CASE WHEN is_site THEN 4 ELSE 6 END THEN 'wrong_width'
        WHEN NOT numeric_ok THEN 'bad_value' ELSE 'ok' END AS status,
   CAST(CASE WHEN clean = '' THEN 0 ELSE n END AS INT) AS field_count
   FROM v)
"""

SCHEMA_CONTRACT_CHECK_SQL = _LABELS + "SELECT path, line_no, arrived_at, status, field_count FROM labelled"

HEADER_MISMATCH_FILES_SQL = _LABELS + """
SELECT path, arrived_at, clean AS header FROM labelled
WHERE line_no = 1 AND clean <> CASE WHEN is_site THEN 'year;month;day;site_id'
                                   ELSE 'year;month;day;cell_identity;frequency_band;site_id' END
"""

_LATEST = """
 latest AS (SELECT l.* FROM labelled l WHERE l.arrived_at = (SELECT max(arrived_at) FROM landing_lines x
            WHERE x.path = l.path)),
 parts AS (SELECT *, split_part(path, '/', 1) AS feed,
   regexp_matches(path, '^[^/]+/year=[0-9]+/month=[0-9]+/day=[0-9]+/[^/]+$') AS in_layout,
   TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/([^/]+)$', 1) AS INTEGER) AS y,
   TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/([^/]+)$', 2) AS INTEGER) AS m,
   TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/([^/]+)$', 3) AS INTEGER) AS d,
   regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/([^/]+)$', 4) AS file_name
   FROM latest)
"""

_CELL_ROWS_SELECT = """
SELECT feed, y AS year, m AS month, d AS day, file_name, line_no,
       TRY_CAST(NULLIF(trim(fs[1]), '') AS INTEGER) AS row_year, TRY_CAST(NULLIF(trim(fs[2]), '') AS INTEGER) AS row_month,
       TRY_CAST(NULLIF(trim(fs[3]), '') AS INTEGER) AS row_day,
       NULLIF(regexp_replace(fs[4], '^"(.*)"$', '\\1'), '') AS cell_identity,
       TRY_CAST(NULLIF(trim(fs[5]), '') AS INTEGER) AS frequency_band, TRY_CAST(NULLIF(trim(fs[6]), '') AS INTEGER) AS site_id
FROM parts WHERE in_layout AND feed IN ('gsm', 'umts', 'lte', 'nr') AND line_no <> 1 AND status = 'ok'
"""
LANDING_INGEST_SQL = _LABELS + "," + _LATEST + _CELL_ROWS_SELECT

_SITE_ROWS_SELECT = """
SELECT y AS year, m AS month, d AS day, file_name, line_no,
       TRY_CAST(NULLIF(trim(fs[1]), '') AS INTEGER) AS row_year, TRY_CAST(NULLIF(trim(fs[2]), '') AS INTEGER) AS row_month,
       TRY_CAST(NULLIF(trim(fs[3]), '') AS INTEGER) AS row_day, TRY_CAST(NULLIF(trim(fs[4]), '') AS INTEGER) AS site_id
FROM parts WHERE in_layout AND feed = 'site' AND line_no <> 1 AND status = 'ok'
"""
LANDING_SITE_INGEST_SQL = _LABELS + "," + _LATEST + _SITE_ROWS_SELECT


@dataclass
class IngestResult:
    """Where an ingest wrote, and the good, bad and empty lines of each delivery that it was given."""

    archive: str
    quarantine: str | None
    counts: DataFrame


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty when nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _add_lines(rows: DataFrame, path: str, schema: str, partition_by: list[str], days: list[tuple[int, int, int]]) -> None:
    """Append those of ``rows`` that the table does not hold yet.

    A line is known by its delivery and number, so a repeated or resumed run adds
    only what is missing. Tasks take ranges of lines: many tasks write a large file.
    """
    line = [*DAY, "path", "arrived_at", "line_no"]
    known = _stored(rows.sparkSession, path, schema).where(day_in(days)).select(*line)
    new = rows.join(known, line, "left_anti").select(*rows.columns)
    new.repartitionByRange(*partition_by, "path", "line_no").write.mode("append").partitionBy(*partition_by).parquet(path)


def _ingest(labelled: DataFrame, typed: Callable[..., DataFrame], schema: str, partition_by: list[str],
            archive_root: str, quarantine_root: str | None) -> IngestResult:
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per path day; it limits what is read of the stored lines.
        days = [tuple(r) for r in labelled.select(*DAY).distinct().collect()]
        if days:
            _add_lines(typed(labelled, "path", "arrived_at"), f"{archive_root}/rows", schema, partition_by, days)
            if quarantine_root:
                _add_lines(ops.quarantined(labelled), quarantine_root, QUARANTINE_SCHEMA, ["feed", *DAY], days)
            # Readers see a delivery once it is listed here, also when none of its lines is good.
            labelled.select("path", "arrived_at").distinct().write.mode("append").parquet(f"{archive_root}/deliveries")
    finally:
        labelled.unpersist()
    return IngestResult(archive_root, quarantine_root, ops.per_delivery_counts(labelled))


def ingest_cells(lines: DataFrame, archive_root: str, quarantine_root: str | None) -> IngestResult:
    """Parse landed cell files: good lines go to the typed archive, the others to quarantine.

    All deliveries are kept with their arrival time, and readers take the latest
    of each path. Deliveries may thus come in parts, repeatedly or out of order.
    """
    return _ingest(ops.cell_part(ops.delivered_lines(lines)), ops.typed_cells, CELL_ARCHIVE_SCHEMA, ["feed", *DAY],
                   archive_root, quarantine_root)


def ingest_sites(lines: DataFrame, archive_root: str, quarantine_root: str | None) -> IngestResult:
    """As ``ingest_cells`` for landed site files, into the typed site archive."""
    return _ingest(ops.site_part(ops.delivered_lines(lines)), ops.typed_sites, SITE_ARCHIVE_SCHEMA, DAY,
                   archive_root, quarantine_root)


def _current(spark: SparkSession, rows: DataFrame, archive_root: str) -> DataFrame:
    """Those of ``rows`` that belong to the latest delivery of their path."""
    latest = _stored(spark, f"{archive_root}/deliveries", _DELIVERY).groupBy("path").agg(
        F.max("arrived_at").alias("arrived_at")
    )
    return rows.join(latest.repartition(*ops.DELIVERY), ops.DELIVERY, "left_semi")


def read_cell_archive(spark: SparkSession, root: str) -> DataFrame:
    """The rows of each cell file's latest delivery in the archive that ``ingest_cells`` writes."""
    return _current(spark, _stored(spark, f"{root}/rows", CELL_ARCHIVE_SCHEMA), root).select(*ops.CELL_OUTPUT)


def read_site_archive(spark: SparkSession, root: str) -> DataFrame:
    """The rows of each site file's latest delivery in the archive that ``ingest_sites`` writes."""
    return _current(spark, _stored(spark, f"{root}/rows", SITE_ARCHIVE_SCHEMA), root).select(*ops.SITE_OUTPUT)


def read_quarantine(spark: SparkSession, quarantine_root: str, archive_root: str) -> DataFrame:
    """The bad lines of each file's latest delivery, with their reason."""
    return _current(spark, _stored(spark, quarantine_root, QUARANTINE_SCHEMA), archive_root)


def landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed cell files into a fresh typed archive and return its rows."""
    run = new_run_dir(spark, "landing_ingest")
    ingest_cells(landing_lines(spark, root), f"{run}/cells", f"{run}/quarantine")
    return read_cell_archive(spark, f"{run}/cells")


def landing_site_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed site files into a fresh typed site archive and return its rows."""
    run = new_run_dir(spark, "landing_site_ingest")
    ingest_sites(landing_lines(spark, root), f"{run}/sites", f"{run}/quarantine")
    return read_site_archive(spark, f"{run}/sites")


def check_schema_contract(lines: DataFrame, quarantine_root: str) -> DataFrame:
    """Label every landed line and write the bad ones (with their reason) to ``quarantine_root``."""
    labelled = ops.label_lines(lines)
    bad = labelled.where(F.col("status").isin("empty", "wrong_width", "bad_value")).select(
        F.split("path", "/", 2).getItem(0).alias("feed"), "path", "line_no", "line", "arrived_at",
        F.col("status").alias("reason"),
    )
    bad.write.mode("overwrite").partitionBy("feed").parquet(quarantine_root)
    return labelled.select("path", "line_no", "arrived_at", "status", "field_count")


def schema_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Label every landed line against the declared cell or site schema."""
    run = new_run_dir(spark, "schema_contract_check")
    return check_schema_contract(landing_lines(spark, root), f"{run}/quarantine")


def header_mismatch_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed deliveries whose header is not the one expected for their feed."""
    return ops.header_mismatches(landing_lines(spark, root))


LANDING_FILE_COUNTS_SQL = _LABELS + "," + _LATEST + """
SELECT path, arrived_at, count(*) FILTER (WHERE status = 'ok') AS good,
       count(*) FILTER (WHERE status IN ('wrong_width', 'bad_value')) AS bad,
       count(*) FILTER (WHERE status = 'empty') AS empty_lines
FROM parts WHERE in_layout AND feed IN ('gsm', 'umts', 'lte', 'nr') AND line_no <> 1
GROUP BY path, arrived_at
"""


def landing_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Good, bad and empty lines per landed cell file (latest delivery), as counted by the ingest."""
    return ops.per_delivery_counts(ops.cell_lines(landing_lines(spark, root)))
