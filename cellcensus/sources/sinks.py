"""Writing and reading day-partitioned results.

Results are ``;``-separated headed CSV, partitioned ``year=Y/month=M/day=D``.
Writes use dynamic partition overwrite: the days present in the written frame
are replaced and every other day is kept, so a job can write any set of days
in one action. Rows are repartitioned by day before writing so that each day is
written as one file by one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcensus.model import DAY

CSV_OPTIONS = {"sep": ";", "header": "true"}


#: For ``files_per_day``: rows are already dealt by day, and each task writes its own.
AS_DEALT = 0


def write_days(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    files_per_day: int = 1,
    partition_by: list[str] | None = None,
    max_records_per_file: int = 0,
) -> None:
    """Replace the days present in ``df`` under ``path`` and keep all other days.

    With ``files_per_day`` = 1 each day is written by one task as one file. A
    larger value spreads a day over up to that many tasks by a hash of the whole
    row (deterministic, so a retried task writes the same rows); tasks take
    contiguous ranges of (day, bucket), so small days still end up in few files.
    ``max_records_per_file`` additionally caps file size.
    """
    cols = partition_by or DAY
    if files_per_day == AS_DEALT:
        shaped = df
    elif files_per_day == 1:
        shaped = df.repartition(*cols)
    else:
        # Range partitioning keeps each task on a contiguous run of (day, bucket),
        # so a task writes into one or two days and the file count stays near
        # the task count instead of tasks x days.
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_day))
        shaped = df.repartitionByRange(*[F.col(c) for c in cols], bucket)
    writer = shaped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def replace_days(df: DataFrame, path: str, schema: T.StructType | str, covered: Column, partition_by: list[str] | None = None,
                 files_per_day: int = 1) -> None:
    """As ``write_days`` to Parquet, and empty the stored days under ``covered`` that ``df`` has no rows for any more.

    ``schema`` is that of the stored table, partition columns included.
    """
    spark, cols = df.sparkSession, partition_by or DAY
    # One row for each stored day.
    before = {tuple(r) for r in read_days(spark, path, schema, "parquet").where(covered).select(*cols).distinct().collect()}
    write_days(df, path, "parquet", files_per_day, cols)
    gone = before - {tuple(r) for r in df.select(*cols).distinct().collect()} if before else set()
    for values in gone:
        folder = "/".join(f"{c}={v}" for c, v in zip(cols, values))
        spark.createDataFrame([], schema).drop(*cols).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_days(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "csv") -> DataFrame:
    """Read a day-partitioned result written by ``write_days``; an absent result is empty.

    ``schema`` lists the file columns followed by ``year, month, day``.
    """
    try:
        reader = spark.read.schema(schema)
        if fmt == "csv":
            return reader.options(**CSV_OPTIONS).csv(path)
        return reader.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
