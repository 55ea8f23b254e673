"""Parsing landed ``;``-separated text lines against the declared file schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"


def clean_line(line: str = "line") -> Column:
    """Remove a leading byte-order mark and one final carriage return."""
    text = F.col(line)
    start = F.when(F.startswith(text, F.lit("\ufeff")), 2).otherwise(1)
    end = F.length(text) - F.when(F.endswith(text, F.lit("\r")), 1).otherwise(0)
    return F.substring(text, start, end - start + 1)


def field_count(line: str = "line") -> Column:
    """How many ``;``-separated fields a line has, without splitting it."""
    return F.length(F.col(line)) - F.length(F.replace(F.col(line), F.lit(";"), F.lit(""))) + 1


def fields_are_valid(width: int, numeric: list[int], line: str = "line") -> Column:
    """Whether a line, cleaned or not, has ``width`` fields and those at ``numeric`` hold what ``is_int_text`` accepts.

    One expression reads the line once, so filters on it cost the same however many fields are checked.
    """
    fields = [" *+(?:[+-]?[0-9]++ *+)?+" if i in numeric else "[^;]*+" for i in range(width)]
    return F.col(line).rlike("^\ufeff?+" + ";".join(fields) + r"\r?+\z")


def is_empty_line(line: str = "line") -> Column:
    """Whether nothing is left of a line once cleaned."""
    return F.col(line).isin("", "\ufeff", "\r", "\ufeff\r")


def line_fields(cleaned: Column) -> Column:
    """All ``;``-separated fields of a line, empty trailing fields included."""
    return F.split(cleaned, ";", -1)


def _trim_spaces(text: Column) -> Column:
    return F.trim(text)


def is_int_text(field: Column) -> Column:
    """A numeric field is valid when, after trimming spaces, it is empty or optionally signed digits."""
    t = _trim_spaces(field)
    return (t == "") | t.rlike(_INT_TEXT)


def int_or_null(field: Column) -> Column:
    """The integer value of a valid numeric field; null when empty (or out of INT range)."""
    t = _trim_spaces(field)
    return F.when(t != "", t.try_cast("int"))


def identity_text(field: Column) -> Column:
    """A cell identity as written: surrounding double quotes removed, empty as null."""
    unquoted = F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    return F.when(unquoted != "", unquoted)
