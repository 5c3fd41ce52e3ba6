"""Column expressions for reading delimiter-separated raw lines by position.

All checks are built-in Spark expressions so they stay inside whole-stage
code generation. Patterns end in ``\\z`` rather than ``$`` because Java's ``$``
also matches before a trailing line terminator, which would let ``"10\\r"``
pass as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only (no blanks, no decimal point).
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
# Exactly eight ASCII digits, read as yyyyMMdd.
DATE_TEXT_PATTERN = r"^[0-9]{8}\z"


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_all(line: Column, sep: str = ",") -> Column:
    """Split at every occurrence of a literal one-character separator, keeping
    empty pieces (also trailing ones)."""
    return F.split(line, "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep, -1)


def field(parts: Column, position: int) -> Column:
    """1-based field access that yields null instead of failing when the line is
    too short (ANSI mode raises on out-of-range ``[]``)."""
    return F.get(parts, position - 1)


def int32_or_null(text: Column) -> Column:
    """The 32-bit integer spelled by ``text`` (optional sign and ASCII digits), or
    null when the text is anything else or out of range."""
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))


def date_or_null(text: Column) -> Column:
    """The calendar date spelled as eight ASCII digits ``yyyyMMdd``, or null when
    the text is not such a date (``20140230`` is null). Uses the plain
    ``yyyy-MM-dd`` cast, which is much cheaper than a pattern formatter."""
    iso = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(DATE_TEXT_PATTERN), iso.try_cast("date"))


def computed_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Project ``cols`` through a one-row generator. Catalyst pushes filters
    below ordinary projections by inlining the projected expressions, so a
    filter on a parsed field would repeat the whole parse; a filter above a
    generator stays above it, and each expression here runs once per row."""
    return df.select(F.inline(F.array(F.struct(*cols))))


def empty_to_null(text: Column) -> Column:
    """Null for empty or absent fields, the text otherwise."""
    return F.when(text != "", text)
