"""Parsing files that landed after the archive was read.

Landed files arrive as raw lines (``path, line_no, line, arrived_at``); a path
can be delivered more than once, and only its latest delivery counts. Each
line is labelled against the declared schema of its feed:

* ``header`` - line 1;
* ``empty`` - nothing left after removing a byte-order mark and a final ``\\r``;
* ``wrong_width`` - not exactly 6 ``;``-separated fields (4 for ``site/`` paths);
* ``bad_value`` - a numeric field (every field but the cell identity) that is
  not empty or optionally signed digits after trimming spaces;
* ``ok`` - otherwise.

Good lines become typed rows; the others go to quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.lines import (
    clean_line, field_count, fields_are_valid, identity_text, int_or_null, is_empty_line, line_fields,
)
from cellcensus.functions.paths import name_is_csv, name_is_hidden, parse_path
from cellcensus.model import CELL_HEADER, DAY, LANDING_CELL_FEEDS, SITE_FEED, SITE_HEADER

CELL_NUMERIC = [0, 1, 2, 4, 5]
SITE_NUMERIC = [0, 1, 2, 3]
DELIVERY = ["path", "arrived_at"]


def _field(i: int):
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def label_lines(lines: DataFrame) -> DataFrame:
    """Lines with cleaned text, split fields, ``status`` and ``field_count`` added.

    Filters on ``status`` are evaluated where the lines are read, so it is found without the split fields.
    """
    site, width = F.col("_site"), field_count()
    valid = F.when(site, fields_are_valid(4, SITE_NUMERIC)).otherwise(fields_are_valid(6, CELL_NUMERIC))
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(is_empty_line(), F.lit("empty"))
        .when(width != F.when(site, F.lit(4)).otherwise(F.lit(6)), F.lit("wrong_width"))
        .when(~valid, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    df = lines.withColumn("clean", clean_line()).withColumn("_site", F.col("path").startswith(f"{SITE_FEED}/"))
    return df.withColumns({
        "_fields": line_fields(F.col("clean")), "status": status,
        "field_count": F.when(is_empty_line(), F.lit(0)).otherwise(width).cast("int"),
    })


def path_parts_of(files: DataFrame) -> DataFrame:
    """``files``, one row for each, with what their ``path`` says: feed, day, file name and whether it is in the day layout.

    The parts are unpacked from one value. As plain expressions of the path, filters on them would be moved below the
    grouping and to the other side of joins, and be evaluated for each line instead of each file.
    """
    parts = F.struct(*parse_path("path")).dropFields("month_text", "day_text")
    return files.select("*", F.inline(F.array(parts)))


def latest_deliveries(lines: DataFrame, path_parts: bool = False) -> DataFrame:
    """Only the lines of each path's latest delivery; earlier deliveries are superseded.

    The few latest deliveries get a shuffle of their own, so that adaptive joins
    can split a file that holds most lines. With ``path_parts`` the path is
    parsed once per file and its parts (feed, day, file name, layout flag) ride
    along the join.
    """
    latest = lines.groupBy("path").agg(F.max("arrived_at").alias("arrived_at")).repartition(*DELIVERY)
    if not path_parts:
        return lines.join(latest, DELIVERY, "left_semi").select(*lines.columns)
    return lines.join(path_parts_of(latest), DELIVERY)


def landed_lines(lines: DataFrame) -> DataFrame:
    """Labelled lines of every path's latest delivery in the day layout (headers keep status ``header``)."""
    labelled = label_lines(latest_deliveries(lines, path_parts=True))
    return labelled.where(F.col("in_layout"))


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Labelled lines in the day layout of every delivery, superseded ones included."""
    files = path_parts_of(lines.select("path").distinct()).where(F.col("in_layout"))
    return label_lines(lines.join(files.repartition("path"), "path"))


def archived_lines(lines: DataFrame) -> DataFrame:
    """Labelled lines of the archive's data files, whatever their feed; ``lines`` has ``path, line_no, line``.

    Each path is parsed once. The paths get a shuffle of their own, so that
    adaptive joins can split a file that holds most lines.
    """
    files = path_parts_of(lines.select("path").distinct())
    data = files.where(F.col("in_layout") & name_is_csv() & ~name_is_hidden())
    return label_lines(lines.select("path", "line_no", "line").join(data.repartition("path"), "path"))


def file_quality(labelled: DataFrame) -> DataFrame:
    """Good, bad and empty lines of each data file; line 1 is not counted, and a file with nothing else has zeros."""
    body = F.col("line_no") != 1
    return labelled.groupBy("path", "feed", *DAY, "file_name").agg(
        F.count_if(body & (F.col("status") == "ok")).alias("good"),
        F.count_if(body & F.col("status").isin("wrong_width", "bad_value")).alias("bad"),
        F.count_if(body & (F.col("status") == "empty")).alias("empty_lines"),
    )


def cell_part(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("feed").isin(LANDING_CELL_FEEDS))


def site_part(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("feed") == SITE_FEED)


def schema_contract_check(lines: DataFrame) -> DataFrame:
    """One label per landed line, every delivery included."""
    return label_lines(lines).select("path", "line_no", "arrived_at", "status", "field_count")


def header_mismatches(lines: DataFrame) -> DataFrame:
    """Deliveries whose first line (cleaned) is not the expected header for their feed."""
    first = lines.where(F.col("line_no") == 1).select("path", "arrived_at", clean_line().alias("header"))
    expected = F.when(F.col("path").startswith(f"{SITE_FEED}/"), F.lit(SITE_HEADER)).otherwise(F.lit(CELL_HEADER))
    return first.where(F.col("header") != expected).select("path", "arrived_at", "header")


def cell_lines(lines: DataFrame) -> DataFrame:
    """Labelled lines of the latest delivery of cell-feed paths in the day layout, headers excluded."""
    return cell_part(landed_lines(lines))


def site_lines(lines: DataFrame) -> DataFrame:
    """Labelled lines of the latest delivery of ``site/`` paths in the day layout, headers excluded."""
    return site_part(landed_lines(lines))


CELL_OUTPUT = ["feed", "year", "month", "day", "file_name", "line_no", "row_year", "row_month", "row_day",
               "cell_identity", "frequency_band", "site_id"]
SITE_OUTPUT = ["year", "month", "day", "file_name", "line_no", "row_year", "row_month", "row_day", "site_id"]


def typed_cells(labelled: DataFrame, *more: str) -> DataFrame:
    """Good cell lines as typed rows (identity as written, quotes removed, empty as null), then the columns ``more``."""
    good = labelled.where(F.col("status") == "ok")
    return good.select(
        "feed", *DAY, "file_name", F.col("line_no").cast("int").alias("line_no"),
        int_or_null(_field(0)).alias("row_year"), int_or_null(_field(1)).alias("row_month"),
        int_or_null(_field(2)).alias("row_day"), identity_text(_field(3)).alias("cell_identity"),
        int_or_null(_field(4)).alias("frequency_band"), int_or_null(_field(5)).alias("site_id"), *more,
    )


def typed_sites(labelled: DataFrame, *more: str) -> DataFrame:
    """Good site lines as typed rows, then the columns ``more``."""
    good = labelled.where(F.col("status") == "ok")
    return good.select(
        *DAY, "file_name", F.col("line_no").cast("int").alias("line_no"),
        int_or_null(_field(0)).alias("row_year"), int_or_null(_field(1)).alias("row_month"),
        int_or_null(_field(2)).alias("row_day"), int_or_null(_field(3)).alias("site_id"), *more,
    )


def quarantined(labelled: DataFrame) -> DataFrame:
    """Lines that are not good, with path, line number, text, arrival and reason."""
    return labelled.where(F.col("status").isin("empty", "wrong_width", "bad_value")).select(
        "feed", *DAY, "file_name", "path", "line_no", "line", "arrived_at", F.col("status").alias("reason")
    )


def per_delivery_counts(labelled: DataFrame) -> DataFrame:
    """Good, bad and empty lines per delivery, line 1 excluded."""
    body = labelled.where(F.col("line_no") != 1)
    return body.groupBy(*DELIVERY).agg(
        F.count_if(F.col("status") == "ok").alias("good"),
        F.count_if(F.col("status").isin("wrong_width", "bad_value")).alias("bad"),
        F.count_if(F.col("status") == "empty").alias("empty_lines"),
    )


def delivery_log(lines: DataFrame) -> DataFrame:
    """One row per delivery: feed, path day (null outside the layout), line count and delivery number."""
    from pyspark.sql import Window

    per = lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"))
    parsed = per.select(*DELIVERY, "lines", *parse_path("path"))
    w = Window.partitionBy("path").orderBy("arrived_at")
    return parsed.select(
        "path", "arrived_at", "feed", *DAY, F.col("lines").cast("long"),
        F.row_number().over(w).cast("int").alias("delivery_no"),
    )


def late_deliveries(lines: DataFrame, grace_hours: float = 24.0) -> DataFrame:
    """Deliveries arriving more than ``grace_hours`` after the end of their path day."""
    from cellcensus.functions.columns import day_end
    from cellcensus.operators.archive import hours_between

    deliveries = path_parts_of(lines.select(*DELIVERY).distinct())
    late = hours_between(day_end(), F.col("arrived_at"))
    return deliveries.where(F.col("in_layout")).select(
        "path", "arrived_at", *DAY, late.alias("hours_late")
    ).where(F.col("hours_late") > grace_hours)
