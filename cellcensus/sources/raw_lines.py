"""The delivered CSV archive as numbered lines of text, before anything is parsed.

Spark's CSV reader turns a broken line into nulls and silently drops fields. Here
every line is kept as it was delivered, with the file and the number it has in
it, so that bad lines can be told from good ones and traced back.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcensus.model import CELL_FEEDS, SITE_FEED
from cellcensus.sources.csv_archive import data_folders
from cellcensus.sources.listing import path_below, qualified
from cellcensus.sources.workspace import new_run_dir

LINES_SCHEMA = "path string, line_no long, line string"


def read_lines(spark: SparkSession, root: str, days: Iterable[date] | None = None,
               feeds: Iterable[str] = (*CELL_FEEDS, SITE_FEED)) -> DataFrame:
    """``path, line_no, line`` of the data files of these feeds and days; paths are relative to ``root``.

    Only a line feed ends a line, and Spark drops a byte-order mark at the start of a file. Large files are read by
    many tasks, which see only their own part of a file. So the lines are stored with their order within a part first,
    and get their number from the sizes of the parts before.
    """
    folders = data_folders(spark, root, feeds, days)
    if not folders:
        return spark.createDataFrame([], LINES_SCHEMA)
    base = root.rstrip("/")
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    stored = new_run_dir(spark, "archive-lines")
    text.text([f"{base}/{folder}" for folder in folders]).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    ).write.parquet(stored)
    lines = spark.read.parquet(stored)
    parts = lines.groupBy("file", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Spark gives the file as a URL, in which a plus sign stands for itself.
    file = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    numbered = parts.select(
        "file", "part", path_below(file, qualified(spark, base)).alias("path"),
        (F.coalesce(F.sum("size").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"),
    )
    return lines.join(numbered, ["file", "part"]).select("path", (F.col("id") + F.col("shift")).alias("line_no"), "line")
