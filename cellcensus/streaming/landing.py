"""Streaming jobs over landed files.

Landed lines (``path, line_no, line, arrived_at``) are read as a file stream.
Each job checkpoints its progress, so a restart neither loses nor repeats a
micro-batch. Jobs that write through ``foreachBatch`` make every write
idempotent: a batch's output goes to its own ``batch_id`` partition, overwrites
the days that it recomputes, or adds only lines not stored yet. A batch that is
replayed after a failure thus leaves the same content as one that ran once.

The queries here run each stream with ``availableNow`` (process everything
that has landed, then stop) and return the final content of its output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcensus.functions.columns import day_date
from cellcensus.functions.paths import parse_path
from cellcensus.model import (
    CELL_ROW_COLUMNS, DAY, DEVICE_COUNT, LANDING_CELL_FEEDS, LANDING_SCHEMA, SITE_FEED, SITE_ROW_COLUMNS,
)
from cellcensus.operators import landing as ops
from cellcensus.plans import jobs
from cellcensus.plans import landing as landing_jobs
from cellcensus.sources.tables import cell_rows, landing_lines, site_rows
from cellcensus.sources.workspace import new_run_dir


def landing_stream(spark: SparkSession, source: str, base_path: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_stream(spark: SparkSession, root: str, name: str = "landing_lines") -> DataFrame:
    """Stream the table ``name`` stored under ``root`` (a single file or a folder of files)."""
    return landing_stream(spark, f"{root.rstrip('/')}/{{{name}.parquet}}", base_path=root)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True):
    """Run ``handler`` on every micro-batch with a checkpoint; with ``available_now``, until caught up."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output so that replaying the batch replaces it."""
    cols = ["batch_id", *(partition_by or [])]
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(root))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything written by ``write_batch`` under ``root`` (empty when nothing was written)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# --- arrival log ---------------------------------------------------------------

ARRIVALS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("lines", T.LongType()),
])


def log_arrivals(spark: SparkSession, stream: DataFrame, log_root: str, checkpoint: str):
    """Append each micro-batch's deliveries (path, arrival, line count) to a durable log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        per = batch.groupBy("path", "arrived_at").agg(F.count(F.lit(1)).cast("long").alias("lines"))
        write_batch(per, log_root, batch_id)

    return run_batches(stream, handle, checkpoint)


def read_arrival_log(spark: SparkSession, log_root: str) -> DataFrame:
    """One row per delivery with feed, path day, line count and delivery number."""
    from pyspark.sql import Window

    entries = read_batches(spark, log_root, ARRIVALS_SCHEMA)
    per = entries.groupBy("path", "arrived_at").agg(F.sum("lines").cast("long").alias("lines"))
    w = Window.partitionBy("path").orderBy("arrived_at")
    return per.select("path", "arrived_at", *parse_path("path"), "lines").select(
        "path", "arrived_at", "feed", *DAY, "lines", F.row_number().over(w).cast("int").alias("delivery_no")
    )


def stream_arrival_log(spark: SparkSession, root: str) -> DataFrame:
    """Log every landed delivery as it arrives; return the log."""
    run = new_run_dir(spark, "stream_arrival_log")
    log_arrivals(spark, table_stream(spark, root), f"{run}/log", f"{run}/checkpoint")
    return read_arrival_log(spark, f"{run}/log")


# --- bad-line monitor ----------------------------------------------------------

LINE_COUNTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("good", T.LongType()),
    T.StructField("bad", T.LongType()),
    T.StructField("empty_lines", T.LongType()),
])


def monitor_bad_lines(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str):
    """Per micro-batch, count good, bad and empty lines of each delivery (line 1 excluded)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(ops.per_delivery_counts(ops.label_lines(batch)), out, batch_id)

    return run_batches(stream, handle, checkpoint)


def read_line_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, LINE_COUNTS_SCHEMA).groupBy("path", "arrived_at").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("good", "bad", "empty_lines")]
    )


def stream_bad_line_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Good, bad and empty lines per landed delivery."""
    run = new_run_dir(spark, "stream_bad_line_monitor")
    monitor_bad_lines(spark, table_stream(spark, root), f"{run}/counts", f"{run}/checkpoint")
    return read_line_counts(spark, f"{run}/counts")


# --- late deliveries -----------------------------------------------------------

LATE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hours_late", T.DoubleType()),
])


def alert_late_files(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, grace_hours: float = 24.0):
    """Record deliveries that arrive more than ``grace_hours`` after their day ended."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(ops.late_deliveries(batch, grace_hours), out, batch_id)

    return run_batches(stream, handle, checkpoint)


def late_file_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Landed deliveries that arrived more than a day after the end of their day."""
    run = new_run_dir(spark, "late_file_alerts")
    alert_late_files(spark, table_stream(spark, root), f"{run}/alerts", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/alerts", LATE_SCHEMA).distinct()


# --- hourly windows ------------------------------------------------------------

def hourly_arrivals(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str,
                    watermark: str = "6 hours") -> str:
    """Watermarked one-hour tumbling windows per feed, emitted to ``sink`` once complete.

    The aggregation keys on the delivery as well, so the final report can count
    distinct deliveries without keeping a distinct-count state. Returns the last
    watermark (ISO text), below which every window has been emitted.
    """
    grouped = (
        stream.withColumn("feed", F.split("path", "/", 2).getItem(0))
        .withWatermark("arrived_at", watermark)
        .groupBy(F.window("arrived_at", "1 hour").alias("window"), "feed", "path",
                 F.unix_micros("arrived_at").alias("_arrived_us"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "feed", "path", F.timestamp_micros("_arrived_us").alias("arrived_at"), "lines")
    )
    query = (
        grouped.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
    )
    query.awaitTermination()
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark", "1970-01-01T00:00:00.000Z")


def hourly_report(spark: SparkSession, sink: str, source_batch: DataFrame) -> DataFrame:
    """Hourly counts over all of ``source_batch``: what the stream emitted, plus the lines it has not.

    Windows that are still open, and lines that landed after their window was
    emitted, are missing in ``sink``. Comparing the line count of each delivery
    finds them, whatever restarts lie in between, so every line counts once.
    """
    delivery = ["path", "arrived_at"]
    emitted = spark.read.schema("path string, arrived_at timestamp, lines long").parquet(sink) \
        .groupBy(*delivery).agg(F.sum("lines").alias("lines"))
    landed = source_batch.groupBy(*delivery).agg(F.count(F.lit(1)).alias("_landed"))
    missing = landed.join(emitted, delivery, "left").select(
        *delivery, (F.col("_landed") - F.coalesce("lines", F.lit(0))).alias("lines")
    ).where("lines > 0")
    counted = emitted.unionByName(missing).groupBy(*delivery).agg(F.sum("lines").alias("lines"))
    return counted.groupBy(F.window("arrived_at", "1 hour").alias("window"), F.split("path", "/", 2)[0].alias("feed")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("lines").cast("long").alias("lines")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "feed", "deliveries", "lines")


def hourly_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and lines per feed in hourly arrival windows over the whole landing stream."""
    run = new_run_dir(spark, "hourly_arrival_counts")
    hourly_arrivals(spark, table_stream(spark, root), f"{run}/windows", f"{run}/checkpoint")
    return hourly_report(spark, f"{run}/windows", landing_lines(spark, root))


# --- continuous ingest ---------------------------------------------------------

def ingest_stream(spark: SparkSession, stream: DataFrame, archive_root: str, quarantine_root: str,
                  checkpoint: str):
    """Continuously parse landed cell files into the typed archive, quarantining bad lines.

    A delivery may spread over several batches. The archive adds only lines that
    it lacks, so a replayed batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing_jobs.ingest_cells(batch, archive_root, quarantine_root)

    return run_batches(stream, handle, checkpoint)


def stream_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landing stream into a typed archive; return the archive's final content."""
    run = new_run_dir(spark, "stream_landing_ingest")
    ingest_stream(spark, table_stream(spark, root), f"{run}/cells", f"{run}/quarantine", f"{run}/checkpoint")
    return landing_jobs.read_cell_archive(spark, f"{run}/cells")


# --- streaming refresh of the results -------------------------------------------

def refresh_stream(spark: SparkSession, stream: DataFrame, base_cells: DataFrame, base_sites: DataFrame,
                   work: str, output_root: str, checkpoint: str):
    """Keep both results current as cell and site files land, late files included.

    Each micro-batch adds its lines to typed archives under ``work``. Then the day
    of every landed path is recomputed from the base rows plus the good lines of
    the latest deliveries, and overwritten in both results. Replaying a batch
    redoes the same overwrite, so restarts are harmless.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing_jobs.ingest_cells(batch, f"{work}/cells", None)
        landing_jobs.ingest_sites(batch, f"{work}/sites", None)
        paths = batch.select("path").distinct().select(*parse_path("path"))
        known = paths.where(F.col("in_layout") & F.col("feed").isin([*LANDING_CELL_FEEDS, SITE_FEED]))
        # One row per landed day; folders like month=13 name none.
        days = sorted(r.date for r in known.select(day_date().alias("date")).where("date IS NOT NULL").distinct().collect())
        if days:
            recompute_days(spark, days, base_cells, base_sites, work, output_root)

    return run_batches(stream, handle, checkpoint)


def recompute_days(spark: SparkSession, days: list[date], base_cells: DataFrame, base_sites: DataFrame,
                   work: str, output_root: str) -> None:
    """Recompute ``days`` of both results from base rows plus landed rows and overwrite them."""
    landed_cells = landing_jobs.read_cell_archive(spark, f"{work}/cells").select(*CELL_ROW_COLUMNS)
    landed_sites = landing_jobs.read_site_archive(spark, f"{work}/sites").select(*SITE_ROW_COLUMNS)
    cells = base_cells.select(*CELL_ROW_COLUMNS).unionByName(landed_cells)
    sites = base_sites.select(*SITE_ROW_COLUMNS).unionByName(landed_sites)
    report = jobs.refresh_results(spark, cells, sites, output_root, mode="force", force_days=days)
    jobs.clear_days(spark, output_root, report.stale)


def landed_days(spark: SparkSession, work: str) -> DataFrame:
    """Days for which a latest delivery holds a good line."""
    cells = landing_jobs.read_cell_archive(spark, f"{work}/cells").select(*DAY)
    return cells.union(landing_jobs.read_site_archive(spark, f"{work}/sites").select(*DAY)).distinct()


def stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming refresh over the landing stream; return deviceCount of every day with landed rows."""
    run = new_run_dir(spark, "stream_refresh")
    refresh_stream(spark, table_stream(spark, root), cell_rows(spark, root), site_rows(spark, root),
                   f"{run}/work", f"{run}/out", f"{run}/checkpoint")
    result = jobs.read_result(spark, f"{run}/out", DEVICE_COUNT)
    return result.join(F.broadcast(landed_days(spark, f"{run}/work")), DAY, "left_semi").select(*result.columns)


# Reference SQL for the streams' final content over the whole landing table.
STREAM_ARRIVAL_LOG_SQL = """
WITH d AS (SELECT path, arrived_at, count(*) AS lines FROM landing_lines GROUP BY path, arrived_at),
 p AS (SELECT *, regexp_matches(path, '^[^/]+/year=[0-9]+/month=[0-9]+/day=[0-9]+/[^/]+$') AS ok FROM d)
SELECT path, arrived_at, split_part(path, '/', 1) AS feed,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/', 1) AS INTEGER) END AS year,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/', 2) AS INTEGER) END AS month,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/', 3) AS INTEGER) END AS day,
  lines, CAST(row_number() OVER (PARTITION BY path ORDER BY arrived_at) AS INTEGER) AS delivery_no
FROM p
"""

LATE_FILE_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT path, arrived_at FROM landing_lines
           WHERE regexp_matches(path, '^[^/]+/year=[0-9]+/month=[0-9]+/day=[0-9]+/[^/]+$')),
 p AS (SELECT path, arrived_at,
   CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/', 1) AS INTEGER) AS year,
   CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/', 2) AS INTEGER) AS month,
   CAST(regexp_extract(path, '^[^/]+/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/', 3) AS INTEGER) AS day FROM d)
SELECT path, arrived_at, year, month, day,
  (epoch_us(arrived_at) - epoch_us(make_timestamptz(year, month, day, 0, 0, 0, 'UTC') + INTERVAL 1 DAY))
    / 3600000000.0 AS hours_late
FROM p
WHERE (epoch_us(arrived_at) - epoch_us(make_timestamptz(year, month, day, 0, 0, 0, 'UTC') + INTERVAL 1 DAY))
    / 3600000000.0 > 24
"""

HOURLY_ARRIVAL_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, arrived_at) + INTERVAL 1 HOUR AS window_end,
       split_part(path, '/', 1) AS feed, count(DISTINCT (path, arrived_at)) AS deliveries, count(*) AS lines
FROM landing_lines GROUP BY ALL
"""

STREAM_BAD_LINE_MONITOR_SQL = landing_jobs._LABELS + """
SELECT path, arrived_at, count(*) FILTER (WHERE status = 'ok') AS good,
       count(*) FILTER (WHERE status IN ('wrong_width', 'bad_value')) AS bad,
       count(*) FILTER (WHERE status = 'empty') AS empty_lines
FROM labelled WHERE line_no <> 1 GROUP BY path, arrived_at
"""

STREAM_LANDING_INGEST_SQL = landing_jobs.LANDING_INGEST_SQL

STREAM_REFRESH_SQL = landing_jobs._LABELS + "," + landing_jobs._LATEST + """,
 lc AS (""" + landing_jobs._CELL_ROWS_SELECT + """),
 ls AS (""" + landing_jobs._SITE_ROWS_SELECT + """),
 all_cells AS (SELECT feed, year, month, day, site_id FROM cell_rows
               UNION ALL SELECT feed, year, month, day, site_id FROM lc),
 all_sites AS (SELECT year, month, day, site_id FROM site_rows UNION ALL SELECT year, month, day, site_id FROM ls),
 touched AS (SELECT DISTINCT year, month, day FROM lc UNION SELECT DISTINCT year, month, day FROM ls)
SELECT CAST(coalesce(s.site_id, 0) AS INT) AS site_id,
       count(c.feed) FILTER (WHERE c.feed = 'gsm')  AS site_2g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'umts') AS site_3g_cnt,
       count(c.feed) FILTER (WHERE c.feed = 'lte')  AS site_4g_cnt,
       s.year, s.month, s.day
FROM all_sites s
LEFT JOIN all_cells c ON s.site_id = c.site_id AND s.year = c.year AND s.month = c.month AND s.day = c.day
WHERE (s.year, s.month, s.day) IN (SELECT year, month, day FROM touched)
GROUP BY s.site_id, s.year, s.month, s.day
"""
