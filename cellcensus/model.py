"""Schemas, key columns and the technology/band catalog.

Conventions used throughout the library:

* ``year, month, day`` (``DAY``) always mean the day of the directory a row was
  filed under (the *path day*).
* ``row_year, row_month, row_day`` (``ROW_DAY``) are the date written inside a
  row. The two can disagree for misfiled rows.
* ``KEY`` is a path day plus ``site_id``; it is the grain of both results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DAY = ["year", "month", "day"]
ROW_DAY = ["row_year", "row_month", "row_day"]
KEY = DAY + ["site_id"]

# Cell feeds that the counting jobs understand, in output order, with the
# generation label used in ``site_<gen>_cnt`` and the letter used in band labels.
GENERATIONS = [
    ("gsm", "2g", "G"),
    ("umts", "3g", "U"),
    ("lte", "4g", "L"),
]
CELL_FEEDS = [feed for feed, _, _ in GENERATIONS]
SITE_FEED = "site"
LANDING_CELL_FEEDS = ["gsm", "umts", "lte", "nr"]

# Frequency bands in MHz that each technology may operate on.
BAND_CATALOG = {
    "gsm": [900, 1800],
    "umts": [900, 2100],
    "lte": [700, 800, 1800, 2100, 2600],
}

# Result names as they appear as top-level folders of the output root.
DEVICE_COUNT = "deviceCount"
FREQUENCY_COUNT = "frequencyCount"
RESULTS = [DEVICE_COUNT, FREQUENCY_COUNT]


@dataclass(frozen=True)
class Band:
    feed: str
    letter: str
    mhz: int

    @property
    def label(self) -> str:
        return f"{self.letter}{self.mhz}"

    @property
    def column(self) -> str:
        return f"frequency_band_{self.label}"


def catalog_bands(catalog: dict[str, list[int]] | None = None) -> list[Band]:
    """A band catalog (default ``BAND_CATALOG``) as ordered ``Band`` entries, in feed order."""
    catalog = BAND_CATALOG if catalog is None else catalog
    letters = {feed: letter for feed, _, letter in GENERATIONS}
    return [Band(feed, letters[feed], mhz) for feed in CELL_FEEDS for mhz in catalog.get(feed, [])]


GENERATION_COLUMNS = [f"site_{gen}_cnt" for _, gen, _ in GENERATIONS]
BAND_COLUMNS = [b.column for b in catalog_bands()]

# Typed tables as read from the archive. The CSV files carry the row date first;
# the path day, feed and file name come from where the file sits.
CELL_FILE_SCHEMA = T.StructType([
    T.StructField("row_year", T.IntegerType()),
    T.StructField("row_month", T.IntegerType()),
    T.StructField("row_day", T.IntegerType()),
    T.StructField("cell_identity", T.StringType()),
    T.StructField("frequency_band", T.IntegerType()),
    T.StructField("site_id", T.IntegerType()),
])
SITE_FILE_SCHEMA = T.StructType([
    T.StructField("row_year", T.IntegerType()),
    T.StructField("row_month", T.IntegerType()),
    T.StructField("row_day", T.IntegerType()),
    T.StructField("site_id", T.IntegerType()),
])

# Header line each landed file must start with.
CELL_HEADER = "year;month;day;cell_identity;frequency_band;site_id"
SITE_HEADER = "year;month;day;site_id"

CELL_ROW_COLUMNS = [
    "feed", "year", "month", "day", "file_name",
    "row_year", "row_month", "row_day",
    "cell_identity", "frequency_band", "site_id",
]
SITE_ROW_COLUMNS = ["year", "month", "day", "file_name", "row_year", "row_month", "row_day", "site_id"]

CELL_ROWS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_year", T.IntegerType()),
    T.StructField("row_month", T.IntegerType()),
    T.StructField("row_day", T.IntegerType()),
    T.StructField("cell_identity", T.StringType()),
    T.StructField("frequency_band", T.IntegerType()),
    T.StructField("site_id", T.IntegerType()),
])
SITE_ROWS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_year", T.IntegerType()),
    T.StructField("row_month", T.IntegerType()),
    T.StructField("row_day", T.IntegerType()),
    T.StructField("site_id", T.IntegerType()),
])
LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])
LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
DEVICE_COUNT_SCHEMA = T.StructType(
    [T.StructField("site_id", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in GENERATION_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in DAY]
)
FREQUENCY_COUNT_SCHEMA = T.StructType(
    [T.StructField("site_id", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in BAND_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in DAY]
)
RESULT_SCHEMAS = {DEVICE_COUNT: DEVICE_COUNT_SCHEMA, FREQUENCY_COUNT: FREQUENCY_COUNT_SCHEMA}
