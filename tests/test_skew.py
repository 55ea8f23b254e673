"""A site that holds most rows is split over tasks by adaptive joins."""

from __future__ import annotations

from cellcensus.model import CELL_ROWS_SCHEMA, SITE_ROWS_SCHEMA
from cellcensus.operators import counts, quality

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_joins_of_raw_rows_split_a_hot_site(spark):
    # Made-up rows: one site holds nine of ten cells.
    cells = spark.range(0, 40_000, 1, 8).selectExpr(
        "'lte' feed", "2024 year", "1 month", "1 day", "'f' file_name", "2024 row_year", "1 row_month", "1 row_day",
        "uuid() cell_identity", "800 frequency_band", "CAST(if(id % 10 > 0, 7, id) AS INT) site_id",
    ).select(*CELL_ROWS_SCHEMA.fieldNames())
    sites = spark.createDataFrame([(2024, 1, 1, "s", 2024, 1, 1, 7)],
                                  "year int, month int, day int, file_name string, row_year int, row_month int, "
                                  "row_day int, site_id int").select(*SITE_ROWS_SCHEMA.fieldNames())
    before = {name: spark.conf.get(name, None) for name in SMALL}
    for name, value in SMALL.items():
        spark.conf.set(name, value)
    try:
        for joined, rows in ((counts.enrich_cells(cells, sites), 36_000), (quality.orphan_cells(cells, sites), 4_000)):
            assert len(joined.collect()) == rows
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
