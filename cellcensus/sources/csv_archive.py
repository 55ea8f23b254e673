"""Reading the delivered CSV archive.

The archive holds one folder per feed (``gsm``, ``umts``, ``lte``, ``nr``,
``site``), each laid out as ``year=Y/month=M/day=D/*.csv`` with ``;``-separated,
headed files. The files repeat the date in their first three columns; here
those are read as ``row_year, row_month, row_day`` so that they do not shift the
other columns or collide with the path day that partition discovery provides.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcensus.functions.columns import day_in
from cellcensus.functions.paths import counting_path, parse_path
from cellcensus.model import (
    CELL_FEEDS,
    CELL_FILE_SCHEMA,
    CELL_ROW_COLUMNS,
    CELL_ROWS_SCHEMA,
    DAY,
    SITE_FEED,
    SITE_FILE_SCHEMA,
    SITE_ROW_COLUMNS,
)
from cellcensus.sources.listing import list_files

CSV_OPTIONS = {"sep": ";", "header": "true"}


def data_folders(spark: SparkSession, root: str, feeds: Iterable[str],
                 days: Iterable[date | tuple[int, int, int]] | None = None) -> list[str]:
    """The folders below ``root`` that hold data files of these feeds and days, written as they are there.

    Zero padding of any length counts as the same day, and stray folders and files are left out, just as in the
    listings that decide which days are due. There is one folder for each feed and day.
    """
    days = None if days is None else list(days)
    if days == []:
        return []
    base = root.rstrip("/")
    listed = [list_files(spark, f"{base}/{feed}").withColumn("path", F.concat(F.lit(f"{feed}/"), "path")) for feed in feeds]
    files = reduce(DataFrame.unionByName, listed).select("path", "size_bytes", *parse_path("path")).where(counting_path())
    if days is not None:
        files = files.where(day_in(days))
    folders = files.select(F.regexp_extract("path", "^(.*)/[^/]+$", 1).alias("folder")).distinct()
    return sorted(row.folder for row in folders.collect())


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headed ``;`` CSV with a declared schema; columns bind by position, header names are ignored."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_feed(
    spark: SparkSession,
    root: str,
    feed: str,
    file_schema: T.StructType,
    days: Iterable[date | tuple[int, int, int]] | None = None,
) -> DataFrame:
    """One feed's rows with ``feed``, path day and ``file_name`` added.

    ``days`` restricts the read to those path days through partition pruning, so
    only their folders are opened. A feed or day that is absent gives no rows.
    """
    base = root.rstrip("/")
    folders = data_folders(spark, root, [feed], days)
    if not folders:
        fields = [T.StructField("feed", T.StringType()), *[T.StructField(c, T.IntegerType()) for c in DAY],
                  T.StructField("file_name", T.StringType()), *file_schema.fields]
        return spark.createDataFrame([], T.StructType(fields))
    schema = T.StructType(list(file_schema.fields) + [T.StructField(c, T.IntegerType()) for c in DAY])
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("basePath", f"{base}/{feed}")
        .csv([f"{base}/{folder}/*.csv" for folder in folders])
    )
    if days is not None:
        df = df.where(day_in(days))
    return df.select(
        F.lit(feed).alias("feed"),
        *DAY,
        F.col("_metadata.file_name").alias("file_name"),
        *[f.name for f in file_schema.fields],
    )


def read_cells(
    spark: SparkSession,
    root: str,
    days: Iterable[date | tuple[int, int, int]] | None = None,
    feeds: Iterable[str] = CELL_FEEDS,
) -> DataFrame:
    """Union of the cell feeds that exist, each row tagged with its feed (the technology)."""
    days = list(days) if days is not None else None
    parts = [read_feed(spark, root, f, CELL_FILE_SCHEMA, days) for f in feeds]
    if not parts:
        return spark.createDataFrame([], CELL_ROWS_SCHEMA)
    return reduce(DataFrame.unionByName, parts).select(*CELL_ROW_COLUMNS)


def read_sites(
    spark: SparkSession,
    root: str,
    days: Iterable[date | tuple[int, int, int]] | None = None,
) -> DataFrame:
    """The site feed's rows with path day and file name."""
    return read_feed(spark, root, SITE_FEED, SITE_FILE_SCHEMA, days).select(*SITE_ROW_COLUMNS)
