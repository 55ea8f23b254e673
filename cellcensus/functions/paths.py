"""Parsing archive paths of the form ``FEED/year=Y/month=M/day=D/NAME``.

A *counting path* is a data file that makes its day present: it sits exactly in
that layout with integer (possibly zero-padded) Y, M and D, its NAME ends in
``.csv`` and does not start with ``_`` or ``.`` (markers, temporary and checksum
files), and it is not empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAYOUT = r"^([^/]+)/year=([^/]*)/month=([^/]*)/day=([^/]*)/([^/]+)$"
_DIGITS = r"^[0-9]+$"


def _int_text(text: Column) -> Column:
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))


def parse_path(path: str = "path") -> list[Column]:
    """Columns ``feed, year, month, day, file_name, month_text, day_text, in_layout`` of a path.

    ``feed`` is always the first path segment. The day parts are null unless the
    path is in the day layout with integer values; ``in_layout`` says whether it is.
    """
    p = F.col(path)
    matches = p.rlike(_LAYOUT)
    y = _int_text(F.regexp_extract(p, _LAYOUT, 2))
    m = _int_text(F.regexp_extract(p, _LAYOUT, 3))
    d = _int_text(F.regexp_extract(p, _LAYOUT, 4))
    in_layout = matches & y.isNotNull() & m.isNotNull() & d.isNotNull()
    return [
        F.split(p, "/", 2).getItem(0).alias("feed"),
        F.when(in_layout, y).alias("year"),
        F.when(in_layout, m).alias("month"),
        F.when(in_layout, d).alias("day"),
        F.when(matches, F.regexp_extract(p, _LAYOUT, 5)).alias("file_name"),
        F.when(in_layout, F.regexp_extract(p, _LAYOUT, 3)).alias("month_text"),
        F.when(in_layout, F.regexp_extract(p, _LAYOUT, 4)).alias("day_text"),
        F.coalesce(in_layout, F.lit(False)).alias("in_layout"),
    ]


def name_is_csv(name: str = "file_name") -> Column:
    return F.col(name).endswith(".csv")


def name_is_hidden(name: str = "file_name") -> Column:
    return F.col(name).startswith("_") | F.col(name).startswith(".")


def counting_path(in_layout: str = "in_layout", name: str = "file_name", size: str = "size_bytes") -> Column:
    """True for data files that make their day present (see module docstring)."""
    return (
        F.col(in_layout)
        & name_is_csv(name)
        & ~name_is_hidden(name)
        & (F.col(size) > 0)
    )
