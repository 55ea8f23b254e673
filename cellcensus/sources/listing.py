"""Listing a file tree as a DataFrame of ``path, size_bytes, modified_at``.

Uses Spark's ``binaryFile`` source with only metadata columns selected, so file
contents are never read and the listing is done by Spark's parallel file index
rather than a loop on the driver. Spark skips ``_``- and ``.``-prefixed files,
which are never data files.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.model import LISTING_SCHEMA


_SCHEME_AND_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def path_below(path: Column, root: str) -> Column:
    """``path`` relative to the absolute ``root``, however each of them writes its scheme and host."""
    folder = re.sub(_SCHEME_AND_HOST, "", root).rstrip("/")
    return F.substring(F.regexp_replace(path, _SCHEME_AND_HOST, ""), len(folder) + 2, 1 << 30)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as an absolute path with its scheme, as Spark writes the paths of files in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every (non-hidden) file below ``root`` with its path relative to ``root``; empty when absent."""
    base = root.rstrip("/") or "/"
    try:
        df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    return df.select(
        path_below(F.col("path"), qualified(spark, base)).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
