"""Site counts against their reference SQL and against hand-derived small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from cellcensus.model import CELL_ROWS_SCHEMA, SITE_ROWS_SCHEMA
from cellcensus.operators import counts
from cellcensus.plans import counting
from tests.conftest import duck_rows, normalise, rows_of

CASES = [
    ("site_technology_counts", counting.site_technology_counts, counting.SITE_TECHNOLOGY_COUNTS_SQL),
    ("site_band_counts", counting.site_band_counts, counting.SITE_BAND_COUNTS_SQL),
    ("site_band_presence", counting.site_band_presence, counting.SITE_BAND_PRESENCE_SQL),
    ("site_technology_counts_dedup", counting.site_technology_counts_dedup, counting.SITE_TECHNOLOGY_COUNTS_DEDUP_SQL),
    ("site_counts_by_row_date", counting.site_counts_by_row_date, counting.SITE_COUNTS_BY_ROW_DATE_SQL),
    ("site_band_counts_dedup", counting.site_band_counts_dedup, counting.SITE_BAND_COUNTS_DEDUP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, query, sql):
    got = query(spark, sf001)
    assert normalise(rows_of(got)) == normalise(duck_rows(duck, sql))


def test_flagship_schema(spark, sf001):
    df = counting.site_technology_counts(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("site_id", "int"), ("site_2g_cnt", "bigint"), ("site_3g_cnt", "bigint"),
        ("site_4g_cnt", "bigint"), ("year", "int"), ("month", "int"), ("day", "int"),
    ]


def _cell(feed, band, site, d=(2019, 10, 1), ident="c"):
    y, m, dd = d
    return Row(feed=feed, year=y, month=m, day=dd, file_name="f.csv", row_year=y, row_month=m, row_day=dd,
               cell_identity=ident, frequency_band=band, site_id=site)


def _site(site, d=(2019, 10, 1)):
    y, m, dd = d
    return Row(year=y, month=m, day=dd, file_name="s.csv", row_year=y, row_month=m, row_day=dd, site_id=site)


def _frames(spark, cells, sites):
    return spark.createDataFrame(cells, CELL_ROWS_SCHEMA), spark.createDataFrame(sites, SITE_ROWS_SCHEMA)


def test_cells_without_sites_give_no_rows(spark):
    c, s = _frames(spark, [_cell("gsm", 900, 1)], [])
    assert counts.site_technology_counts(c, s).count() == 0
    assert counts.site_band_counts(c, s).count() == 0


def test_site_without_cells_is_all_zeros(spark):
    c, s = _frames(spark, [], [_site(1)])
    assert [tuple(r) for r in counts.site_technology_counts(c, s).collect()] == [(1, 0, 0, 0, 2019, 10, 1)]
    assert [tuple(r) for r in counts.site_band_counts(c, s).collect()] == [(1,) + (0,) * 9 + (2019, 10, 1)]


def test_orphan_cell_is_dropped_and_mixed_technologies_count(spark):
    cells = [_cell("gsm", 900, 1), _cell("gsm", 900, 2), _cell("umts", 900, 1), _cell("umts", 900, 1)]
    cells += [_cell("lte", 900, 1)] * 3
    c, s = _frames(spark, cells, [_site(1)])
    assert [tuple(r) for r in counts.site_technology_counts(c, s).collect()] == [(1, 1, 2, 3, 2019, 10, 1)]


def test_band_counts_unknown_feed_and_band(spark):
    cells = [_cell("lte", 700, 1), _cell("lte", 700, 1), _cell("umts", 900, 1), _cell("xyz", 700, 1),
             _cell("lte", 999999, 1), _cell("lte", None, 1), _cell("lte", 2100, 1), _cell("lte", 2600, 1)]
    c, s = _frames(spark, cells, [_site(1)])
    row = counts.site_band_counts(c, s).collect()[0].asDict()
    assert row["frequency_band_L700"] == 2 and row["frequency_band_U900"] == 1
    assert row["frequency_band_L2100"] == 1 and row["frequency_band_L2600"] == 1
    assert sum(v for k, v in row.items() if k.startswith("frequency_band_")) == 5
    tech = counts.site_technology_counts(c, s).collect()[0]
    assert (tech.site_3g_cnt, tech.site_4g_cnt) == (1, 6)


def test_repeated_site_rows_multiply_and_null_site_is_separate_zero_row(spark):
    cells = [_cell("gsm", 900, 0), _cell("gsm", 900, 5)]
    sites = [_site(5), _site(5), _site(None), _site(0)]
    c, s = _frames(spark, cells, sites)
    got = sorted(tuple(r) for r in counts.site_technology_counts(c, s).collect())
    assert got == [(0, 0, 0, 0, 2019, 10, 1), (0, 1, 0, 0, 2019, 10, 1), (5, 2, 0, 0, 2019, 10, 1)]
    dedup = sorted(tuple(r) for r in counts.site_technology_counts_dedup(c, s).collect())
    assert dedup == [(0, 1, 0, 0, 2019, 10, 1), (5, 1, 0, 0, 2019, 10, 1)]


def test_days_do_not_mix(spark):
    cells = [_cell("gsm", 900, 1, d=(2019, 10, 1)), _cell("gsm", 900, 1, d=(2019, 10, 2))]
    c, s = _frames(spark, cells, [_site(1, d=(2019, 10, 2))])
    assert [tuple(r) for r in counts.site_technology_counts(c, s).collect()] == [(1, 1, 0, 0, 2019, 10, 2)]


def test_band_counts_never_exceed_technology_counts(spark, sf001):
    from cellcensus.sources.tables import cell_rows, site_rows

    profile = counts.site_profile(cell_rows(spark, sf001), site_rows(spark, sf001))
    bad = profile.where(
        "frequency_band_G900 + frequency_band_G1800 > site_2g_cnt"
        " OR frequency_band_U900 + frequency_band_U2100 > site_3g_cnt"
        " OR frequency_band_L700 + frequency_band_L800 + frequency_band_L1800 + frequency_band_L2100"
        " + frequency_band_L2600 > site_4g_cnt"
    )
    assert bad.count() == 0


def test_band_label_counts_match_reference_sql(spark, sf001, duck):
    got = counting.band_label_counts(spark, sf001)
    assert normalise(rows_of(got)) == normalise(duck_rows(duck, counting.BAND_LABEL_COUNTS_SQL))


def test_band_labels_are_not_limited_to_the_catalog(spark):
    from cellcensus.functions.columns import band_label

    df = spark.createDataFrame([("gsm", 100), ("lte", 400), ("umts", 5200), ("nr", 700), ("lte", None)],
                               "feed string, frequency_band int")
    assert [r[0] for r in df.select(band_label()).collect()] == [
        "frequency_band_G100", "frequency_band_L400", "frequency_band_U5200", None, None]


def test_pivot_of_long_counts_equals_conditional_counts(spark, sf001):
    from pyspark.sql import functions as F

    from cellcensus.model import KEY
    from cellcensus.sources.tables import cell_rows, site_rows

    cells, sites = cell_rows(spark, sf001), site_rows(spark, sf001)
    long = counts.category_counts(sites.select(*KEY), cells.select(*KEY, "feed"), F.col("feed"))
    pivoted = counts.pivot_fixed(long, KEY, ["gsm", "umts", "lte"])
    renamed = pivoted.select(F.coalesce("site_id", F.lit(0)).alias("site_id"), F.col("gsm").alias("site_2g_cnt"),
                             F.col("umts").alias("site_3g_cnt"), F.col("lte").alias("site_4g_cnt"),
                             "year", "month", "day")
    assert rows_of(renamed) == rows_of(counts.site_technology_counts(cells, sites))


def test_stamp_day(spark):
    import datetime

    df = spark.createDataFrame([(1, 2024, 1, 1)], "site_id int, year int, month int, day int")
    assert [tuple(r) for r in counts.stamp_day(df, datetime.date(2019, 10, 1)).collect()] == [(1, 2019, 10, 1)]


def test_merge_days_replaces_whole_days_and_keeps_column_order(spark):
    from cellcensus.model import DEVICE_COUNT_SCHEMA
    from cellcensus.plans.jobs import merge_days

    current = spark.createDataFrame([(0, 1, 1, 1, 2024, 1, 1), (0, 2, 2, 2, 2024, 1, 1), (5, 1, 0, 0, 2024, 1, 2)],
                                    DEVICE_COUNT_SCHEMA)
    updates = spark.createDataFrame([(0, 9, 9, 9, 2024, 1, 1)], DEVICE_COUNT_SCHEMA)
    merged = merge_days(current, updates)
    assert merged.columns == current.columns
    assert sorted(tuple(r) for r in merged.collect()) == [(0, 9, 9, 9, 2024, 1, 1), (5, 1, 0, 0, 2024, 1, 2)]
    assert sorted(tuple(r) for r in merge_days(merged, updates).collect()) == sorted(
        tuple(r) for r in merged.collect())


def test_band_catalog_is_a_parameter(spark):
    cells = [_cell("lte", 3500, 1), _cell("lte", 700, 1), _cell("gsm", 900, 1)]
    c, s = _frames(spark, cells, [_site(1)])
    custom = {"gsm": [900], "lte": [700, 3500]}
    got = counts.site_band_counts(c, s, catalog=custom)
    assert got.columns == ["site_id", "frequency_band_G900", "frequency_band_L700", "frequency_band_L3500",
                           "year", "month", "day"]
    assert [tuple(r) for r in got.collect()] == [(1, 1, 1, 1, 2019, 10, 1)]
    from cellcensus.operators.quality import off_catalog_cells

    assert off_catalog_cells(c, catalog=custom).count() == 0
    assert off_catalog_cells(c).count() == 1
