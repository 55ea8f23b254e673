"""Number the rows of each key without bringing a key's rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, keys: list[str], order: list[str], name: str, blocks: int = 256) -> DataFrame:
    """``df`` with ``name``: each row's position from 0 among the rows that share ``keys``.

    A key's rows are dealt over ``blocks`` by a hash of ``order``, numbered within
    each block, and shifted by the sizes of the blocks before it. A key that holds
    most of the table is thus numbered by many tasks. ``keys`` must not be null.
    Rows equal in ``order`` may swap their numbers.
    """
    block = F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")
    blocked = df.withColumn("_block", block)
    together = [*keys, "_block"]
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy(*together).agg(F.count(F.lit(1)).alias("_rows")).select(
        *together, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(*together).orderBy(*order)) - 1
    return (
        blocked.withColumn("_within", within)
        .join(starts, together)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .select(*[c for c in df.columns if c != name], name)
    )


def words_in(text: Column) -> Column:
    """How many words ``text`` holds: runs of anything but ASCII white space. Null texts hold none."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")
