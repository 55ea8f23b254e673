"""Reading the delivered CSV archive with inferred column types, and how many of its lines are good."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.operators.landing import archived_lines, file_quality
from cellcensus.sources.csv_archive import CSV_OPTIONS
from cellcensus.sources.raw_lines import read_lines


def read_feed_inferred(spark: SparkSession, root: str, feed: str, pattern: str = "*.csv") -> DataFrame | None:
    """One feed of a CSV archive read with ``inferSchema``: types come from the data, not a declared schema.

    The day comes from the ``year=/month=/day=`` folders (Hive partition
    discovery). Because the files repeat the date under the same names, the
    folder's day wins over the row's, which is the behaviour of an inferred
    read. Returns None when the feed is absent.
    """
    base = f"{root.rstrip('/')}/{feed}"
    try:
        df = (
            spark.read.options(**CSV_OPTIONS)
            .option("inferSchema", "true")
            .option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "false")
            .csv(base)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise
    cleaned = df.toDF(*[c.replace("\ufeff", "").strip() for c in df.columns])
    return cleaned.select(F.lit(feed).alias("feed"), "*")


def archive_line_report(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Per data file of one feed: good, bad and empty lines against the declared schema.

    Lines are labelled with the same rules as landed files. A feed that is absent gives no rows.
    """
    lines = read_lines(spark, root, feeds=[feed])
    return file_quality(archived_lines(lines)).drop("path")
