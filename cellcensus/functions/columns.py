"""Scalar expressions on cells, bands and days."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcensus.model import BAND_CATALOG, GENERATIONS


def day_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The calendar date of three integer columns; null when any part is null or invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), zero, zero, zero).cast("date")


def date_parts(date_col: Column | str, prefix: str = "") -> list[Column]:
    """Split a date column back into integer ``year, month, day`` columns."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return [
        F.year(c).cast("int").alias(f"{prefix}year"),
        F.month(c).cast("int").alias(f"{prefix}month"),
        F.dayofmonth(c).cast("int").alias(f"{prefix}day"),
    ]


def day_end(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The instant a day ends: the next midnight, as a UTC timestamp."""
    zero = F.lit(0)
    start = F.try_make_timestamp(F.col(year), F.col(month), F.col(day), zero, zero, zero, F.lit("UTC"))
    return start + F.expr("INTERVAL 1 DAY")


def day_in(days: Iterable[date | tuple[int, int, int]]) -> Column:
    """Predicate selecting the given path days.

    Written as one integer ``year*10000 + month*100 + day IN (...)`` so that it
    becomes a partition filter (or a pushed row-group filter) on the scan.
    """
    codes = sorted({_day_code(d) for d in days})
    if not codes:
        return F.lit(False)
    code = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    # Plain column IN lists (a superset of the days) reach the scan as pushed
    # filters or partition filters; the exact day code then removes the rest.
    years = sorted({c // 10000 for c in codes})
    months = sorted({c // 100 % 100 for c in codes})
    dom = sorted({c % 100 for c in codes})
    return F.col("year").isin(years) & F.col("month").isin(months) & F.col("day").isin(dom) & code.isin(codes)


def _day_code(d: date | tuple[int, int, int]) -> int:
    if isinstance(d, date):
        return d.year * 10000 + d.month * 100 + d.day
    y, m, dd = d
    return int(y) * 10000 + int(m) * 100 + int(dd)


def identity_key(col: str = "cell_identity") -> Column:
    """A cell identity trimmed of surrounding white space; null when empty.

    Case is kept. Identities are delivered with stray leading or trailing blanks,
    which would otherwise split one cell into several.
    """
    trimmed = trim_blank(col)
    return F.when(trimmed != "", trimmed)


# White-space characters removed around identities: space, tab, line feed,
# carriage return, form feed and vertical tab.
BLANKS = " \t\n\r\f\u000b"


def trim_blank(col: str = "cell_identity") -> Column:
    """A string with surrounding white space removed (a character-set trim, no regular expression)."""
    return F.trim(F.col(col), F.lit(BLANKS))


def band_label(feed: str = "feed", band: str = "frequency_band") -> Column:
    """``gsm, 900`` -> ``frequency_band_G900``; null for other feeds or a null band.

    Bands outside the catalog still get a label (``frequency_band_L400``); the
    counting jobs keep only catalog labels.
    """
    letter = reduce(
        lambda acc, g: acc.when(F.col(feed) == g[0], F.lit(g[2])),
        GENERATIONS[1:],
        F.when(F.col(feed) == GENERATIONS[0][0], F.lit(GENERATIONS[0][2])),
    )
    return F.concat(F.lit("frequency_band_"), letter, F.col(band).cast("string"))


def in_catalog(feed: str = "feed", band: str = "frequency_band",
               catalog: dict[str, list[int]] | None = None) -> Column:
    """True when the row's feed is a counted technology and its band is in that feed's catalog."""
    catalog = BAND_CATALOG if catalog is None else catalog
    return reduce(
        lambda acc, c: acc | c,
        [(F.col(feed) == f) & F.col(band).isin(bands) for f, bands in catalog.items()],
        F.lit(False),
    )
