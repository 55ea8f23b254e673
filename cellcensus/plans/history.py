"""Queries that follow cells and sites across days."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellcensus.operators import graph
from cellcensus.operators import history as ops
from cellcensus.sources.tables import cell_rows, site_rows
from cellcensus.sources.workspace import cut_lineage, new_run_dir

# Reference SQL. Cells are (feed, trimmed identity); a cell's value on a day is
# its smallest band and site.
_CELL_DAYS = r"""
cd AS (SELECT feed, ident AS cell_identity, d, min(frequency_band) AS band, min(site_id) AS site
       FROM (SELECT feed, NULLIF(regexp_replace(cell_identity, '^\s+|\s+$', '', 'g'), '') AS ident,
                    make_date(year, month, day) AS d, frequency_band, site_id FROM cell_rows)
       WHERE ident IS NOT NULL GROUP BY feed, ident, d)
"""

CELL_CHURN_DAILY_SQL = "WITH " + _CELL_DAYS + """,
 fd AS (SELECT DISTINCT feed, make_date(year, month, day) AS d FROM cell_rows)
SELECT f.feed, CAST(year(f.d) AS INT) AS year, CAST(month(f.d) AS INT) AS month, CAST(day(f.d) AS INT) AS day,
  (SELECT count(*) FROM cd WHERE cd.feed = f.feed AND cd.d = f.d) AS cells,
  (SELECT count(*) FROM cd WHERE cd.feed = f.feed AND cd.d = f.d AND NOT EXISTS (
     SELECT 1 FROM cd p WHERE p.feed = cd.feed AND p.cell_identity = cd.cell_identity AND p.d = cd.d - 1)) AS added,
  (SELECT count(*) FROM cd p WHERE p.feed = f.feed AND p.d = f.d - 1 AND NOT EXISTS (
     SELECT 1 FROM cd WHERE cd.feed = p.feed AND cd.cell_identity = p.cell_identity AND cd.d = f.d)) AS removed
FROM fd f WHERE EXISTS (SELECT 1 FROM fd g WHERE g.feed = f.feed AND g.d = f.d - 1)
"""

CELL_ATTRIBUTE_CHANGES_SQL = "WITH " + _CELL_DAYS + """,
 l AS (SELECT *, lag(band) OVER w AS old_band, lag(site) OVER w AS old_site, lag(d) OVER w AS pd
       FROM cd WINDOW w AS (PARTITION BY feed, cell_identity ORDER BY d))
SELECT feed, cell_identity, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       old_band, band AS new_band, old_site AS old_site_id, site AS new_site_id
FROM l WHERE pd IS NOT NULL AND (old_band IS DISTINCT FROM band OR old_site IS DISTINCT FROM site)
"""

CELL_HISTORY_SCD2_SQL = "WITH " + _CELL_DAYS + """,
 m AS (SELECT *, CASE WHEN lag(band) OVER w IS NOT DISTINCT FROM band AND lag(site) OVER w IS NOT DISTINCT FROM site
                      AND lag(d) OVER w IS NOT NULL THEN 0 ELSE 1 END AS nw
       FROM cd WINDOW w AS (PARTITION BY feed, cell_identity ORDER BY d)),
 v AS (SELECT *, sum(nw) OVER (PARTITION BY feed, cell_identity ORDER BY d) AS ver FROM m),
 r AS (SELECT feed, cell_identity, ver, min(d) AS valid_from, max(d) AS valid_to, any_value(band) AS frequency_band,
              any_value(site) AS site_id FROM v GROUP BY feed, cell_identity, ver)
SELECT feed, cell_identity, valid_from, valid_to, frequency_band, site_id,
       valid_to = max(valid_to) OVER (PARTITION BY feed, cell_identity) AS is_current
FROM r
"""

SITE_FIRST_LAST_SEEN_SQL = """
SELECT site_id, min(make_date(year, month, day)) AS first_day, max(make_date(year, month, day)) AS last_day,
       count(DISTINCT make_date(year, month, day)) AS days_listed
FROM site_rows WHERE site_id IS NOT NULL GROUP BY site_id
"""

SITE_PRESENCE_GAPS_SQL = """
WITH snap AS (SELECT d, row_number() OVER (ORDER BY d) AS n
              FROM (SELECT DISTINCT make_date(year, month, day) AS d FROM site_rows)),
 l AS (SELECT DISTINCT site_id, make_date(year, month, day) AS d FROM site_rows WHERE site_id IS NOT NULL),
 ln AS (SELECT l.site_id, snap.n, lag(snap.n) OVER (PARTITION BY l.site_id ORDER BY snap.n) AS pn
        FROM l JOIN snap USING (d))
SELECT ln.site_id, s1.d AS gap_start, s2.d AS gap_end, CAST(ln.n - ln.pn - 1 AS BIGINT) AS gap_days
FROM ln JOIN snap s1 ON s1.n = ln.pn + 1 JOIN snap s2 ON s2.n = ln.n - 1
WHERE ln.n - ln.pn > 1
"""

CELL_PRESENCE_STREAKS_SQL = "WITH " + _CELL_DAYS + """,
 i AS (SELECT feed, cell_identity, d, d - CAST(row_number() OVER (PARTITION BY feed, cell_identity ORDER BY d) AS INT)
              AS island FROM cd),
 runs AS (SELECT feed, cell_identity, min(d) AS streak_start, max(d) AS streak_end, count(*) AS streak_days
          FROM i GROUP BY feed, cell_identity, island)
SELECT feed, cell_identity, streak_start, streak_end, streak_days FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, cell_identity ORDER BY streak_days DESC, streak_start) AS rk
  FROM runs) WHERE rk = 1
"""

_SITE_SERIES = """
WITH listed AS (SELECT DISTINCT year, month, day, site_id FROM site_rows WHERE site_id IS NOT NULL),
 s AS (SELECT l.site_id, make_date(l.year, l.month, l.day) AS d, l.year, l.month, l.day,
              CAST(count(c.feed) FILTER (WHERE c.feed IN ('gsm', 'umts', 'lte')) AS BIGINT) AS cells
       FROM listed l LEFT JOIN cell_rows c ON c.site_id = l.site_id AND c.year = l.year AND c.month = l.month
         AND c.day = l.day
       GROUP BY l.site_id, l.year, l.month, l.day)
"""

SITE_CELLS_DAY_OVER_DAY_SQL = _SITE_SERIES + """
SELECT s.site_id, s.year, s.month, s.day, s.cells, p.cells AS prev_cells, s.cells - p.cells AS change
FROM s LEFT JOIN s p ON p.site_id = s.site_id AND p.d = s.d - 1
"""

SITE_CELLS_MOVING_AVERAGE_SQL = _SITE_SERIES + """
SELECT s.site_id, s.year, s.month, s.day, s.cells,
       (SELECT avg(p.cells) FROM s p WHERE p.site_id = s.site_id AND p.d BETWEEN s.d - 6 AND s.d) AS avg_7d
FROM s
"""

SUDDEN_SITE_CHANGES_SQL = _SITE_SERIES + """
SELECT s.site_id, s.year, s.month, s.day, s.cells, p.cells AS prev_cells,
       CASE WHEN s.cells > p.cells THEN 'up' ELSE 'down' END AS direction
FROM s JOIN s p ON p.site_id = s.site_id AND p.d = s.d - 1
WHERE abs(s.cells - p.cells) >= 5 AND abs(s.cells - p.cells) >= p.cells * 0.5
"""


def cell_churn_daily(spark: SparkSession, root: str) -> DataFrame:
    """Cells added and removed per feed from one daily snapshot to the next."""
    return ops.cell_churn_daily(cell_rows(spark, root))


def cell_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose band or site changed between consecutive appearances."""
    return ops.cell_attribute_changes(cell_rows(spark, root))


def site_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last listed day of each site, and on how many days it was listed."""
    return ops.site_first_last_seen(site_rows(spark, root))


def site_presence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of snapshot days a site was missing between its first and last listing."""
    return ops.site_presence_gaps(site_rows(spark, root))


def cell_presence_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's longest run of consecutive days present."""
    return ops.cell_presence_streaks(cell_rows(spark, root))


def site_cells_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Change of each site's 2G/3G/4G cell count from the previous day."""
    return ops.site_cells_day_over_day(cell_rows(spark, root), site_rows(spark, root))


def site_cells_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing average of each site's 2G/3G/4G cell count."""
    return ops.site_cells_moving_average(cell_rows(spark, root), site_rows(spark, root))


def sudden_site_changes(spark: SparkSession, root: str) -> DataFrame:
    """Site-days whose cell count jumped or dropped sharply from the previous day."""
    return ops.sudden_site_changes(cell_rows(spark, root), site_rows(spark, root))


def site_rehoming_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of sites linked, transitively, by cells that moved between them."""
    return graph.site_components(cell_rows(spark, root))


_VALUE = "frequency_band int, site_id int"
DIMENSION_SCHEMA = f"feed string, cell_identity string, valid_from date, valid_to date, {_VALUE}, is_current boolean"
CELL_DAYS_SCHEMA = f"feed string, cell_identity string, {_VALUE}, bucket int, date date"
MERGES_SCHEMA = "merge int, run string, buckets int, bucket int"

#: Buckets of a new dimension. Merges rewrite whole buckets, so one should hold what a few tasks write.
BUCKETS = 32


def _stored(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """The Parquet files under ``paths``; empty when there are none yet."""
    try:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_days(spark: SparkSession, path: str, runs: set[str]) -> DataFrame:
    """The cell days that the merges ``runs`` stored."""
    if not runs:
        return spark.createDataFrame([], CELL_DAYS_SCHEMA)
    reader = spark.read.schema(CELL_DAYS_SCHEMA).option("basePath", f"{path}/days")
    return reader.parquet(*[f"{path}/days/run={run}" for run in sorted(runs)]).drop("run")


def _merges(spark: SparkSession, path: str) -> list[Row]:
    """What the finished merges wrote, in order: one row for each merge and bucket."""
    return _stored(spark, [f"{path}/merges"], MERGES_SCHEMA).orderBy("merge").collect()


def _read_buckets(spark: SparkSession, path: str, merges: list[Row], buckets: set[int] | None = None) -> DataFrame:
    latest = {m.bucket: m.run for m in merges}
    folders = [f"{path}/dimension/{run}/bucket={b}" for b, run in latest.items() if buckets is None or b in buckets]
    return _stored(spark, folders, DIMENSION_SCHEMA)


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The stored cell dimension at ``path``; empty when none has been stored yet."""
    return _read_buckets(spark, path, _merges(spark, path))


def update_cell_history(spark: SparkSession, cells: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Merge the days in ``cells`` into the dimension stored at ``path``; they may come in any order.

    The dimension is split into ``buckets`` by a hash of the cell; their number is set
    by the first merge. Only cell days that differ from what was merged before count,
    and only their cells' buckets are read and written again, into new folders. A merge
    is listed once it is complete, so a failed one leaves the last state in use and can
    be repeated; one that brings nothing new leaves the dimension as it is.
    Replaced folders stay until someone removes them. The cell days merged so far are
    kept as well, by date and sorted by bucket, since a late day can split a version.
    """
    merges = _merges(spark, path)
    run = uuid.uuid4().hex
    count = merges[0].buckets if merges else buckets
    known = _read_days(spark, path, {m.run for m in merges})
    days = ops.cell_days(cells)
    if merges:
        days = ops.changed_cell_days(known.drop("bucket"), cut_lineage(days))
    days = days.withColumn("bucket", F.pmod(F.xxhash64(*ops.CELL), F.lit(count)).cast("int"))
    days.hint("rebalance", "date").sortWithinPartitions("date", "bucket").write.partitionBy("date").parquet(
        f"{path}/days/run={run}"
    )
    changed = _read_days(spark, path, {run})
    touched = {r.bucket for r in changed.select("bucket").distinct().collect()}
    if not touched:
        return
    if merges:
        dimension = _read_buckets(spark, path, merges, touched)
        earlier = known.where(F.col("bucket").isin(sorted(touched))).drop("bucket")
        history = ops.merge_cell_history(dimension, earlier, changed.drop("bucket"))
    else:
        history = ops.history_of_days(changed.drop("bucket"))
    bucketed = history.withColumn("bucket", F.pmod(F.xxhash64(*ops.CELL), F.lit(count)).cast("int"))
    bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/dimension/{run}")
    number = merges[-1].merge + 1 if merges else 1
    listed = spark.createDataFrame([(number, run, count, b) for b in sorted(touched)], MERGES_SCHEMA)
    listed.coalesce(1).write.mode("append").parquet(f"{path}/merges")


def cell_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned cell dimension with validity dates, stored by merging the days into a new dimension."""
    path = f"{new_run_dir(spark, 'cell_history_scd2')}/dimension"
    update_cell_history(spark, cell_rows(spark, root), path)
    return read_dimension(spark, path)
