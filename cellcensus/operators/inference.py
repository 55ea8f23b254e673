"""Column types as the data shows them, found in one pass.

Each value has the narrowest type that fits it, and a column has the widest of
its values' types. That is a maximum, so tasks send one row per feed, whatever
the number of lines, and the results of two sets of files can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.model import CELL_HEADER, SITE_FEED, SITE_HEADER

#: From narrow to wide.
TYPES = ["INT", "BIGINT", "DOUBLE", "STRING"]
TEXT_COLUMNS = ["cell_identity"]


def type_rank(value: Column) -> Column:
    """The place in ``TYPES`` of the narrowest type that fits a text; null for null."""
    whole = value.rlike(r"^[+-]?[0-9]+\z")
    return (
        F.when(whole & value.try_cast("int").isNotNull(), 0)
        .when(whole & value.try_cast("bigint").isNotNull(), 1)
        .when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), 2)
        .when(value.isNotNull(), 3)
    )


def inferred_types(labelled: DataFrame) -> DataFrame:
    """``feed, column_name, inferred_type, filled, misfits`` from labelled lines of the archive.

    Lines with as many fields as their feed declares count, whatever else is wrong with them. Values are trimmed of
    spaces, and empty ones ignored. ``misfits`` don't fit the declared type: integers, but for identities.
    """
    counts = (F.col("line_no") != 1) & (F.size("_fields") == F.when(F.col("_site"), 4).otherwise(6))
    columns, site_columns = CELL_HEADER.split(";"), SITE_HEADER.split(";")
    ranks = {}
    for at, name in enumerate(columns):
        value = F.get("_fields", F.lit(at))
        if name in site_columns:
            value = F.when(F.col("_site"), F.get("_fields", F.lit(site_columns.index(name)))).otherwise(value)
        ranks[name] = type_rank(F.when(counts, F.nullif(F.trim(value), F.lit(""))))
    per_feed = labelled.select("feed", *[rank.alias(name) for name, rank in ranks.items()]).groupBy("feed").agg(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.get(F.array(*map(F.lit, TYPES)), F.coalesce(F.max(name), F.lit(len(TYPES) - 1))).alias("inferred_type"),
            F.count(name).alias("filled"),
            (F.lit(0).cast("long") if name in TEXT_COLUMNS else F.count_if(F.col(name) > 0)).alias("misfits"),
        ).alias(name) for name in columns
    ])
    rows = per_feed.select("feed", F.explode(F.array(*columns)).alias("_type")).select("feed", "_type.*")
    return rows.where((F.col("feed") != SITE_FEED) | F.col("column_name").isin(site_columns))
