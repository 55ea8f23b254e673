"""Typed tables stored as Parquet, one ``NAME.parquet`` per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cell_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every cell feed file, with its feed, path day and file name."""
    return read_table(spark, root, "cell_rows")


def site_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every site file, with its path day and file name."""
    return read_table(spark, root, "site_rows")


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the input archive: ``path`` relative to the archive root, ``size_bytes``, ``modified_at``."""
    return read_table(spark, root, "archive_files")


def result_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the output root, in the same shape as ``archive_files``."""
    return read_table(spark, root, "result_files")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of files that landed after the archive was read, one row per line and delivery."""
    return read_table(spark, root, "landing_lines")


def prior_device_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored content of the deviceCount result."""
    return read_table(spark, root, "prior_device_count")


def prior_frequency_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored content of the frequencyCount result."""
    return read_table(spark, root, "prior_frequency_count")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
