"""Scalar column expressions.

The record system compares keys and classes ignoring case and trailing
spaces; day differences count midnights crossed and year differences count
new years crossed.  These helpers spell those rules with built-in functions
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """A key as compared: lower-cased, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def encounter_class(c: str | Column = "ENCOUNTERCLASS") -> Column:
    """Encounter class as compared: lower-cased, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def day_diff(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (signed)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def minute_diff(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, remainder dropped."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def year_diff(birth: str | Column, as_of: Column) -> Column:
    """New years crossed between ``birth`` and ``as_of`` (not whole years)."""
    return (F.year(as_of) - F.year(_col(birth))).cast("int")


def clock(as_of: str | None) -> Column:
    """The analysis clock as a zone-free timestamp; the local time when ``None``."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of).cast("timestamp_ntz")


def full_name(first: str | Column = "FIRST", last: str | Column = "LAST") -> Column:
    """FIRST, one space, LAST; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def prefixed_id(prefix: str, c: str | Column) -> Column:
    return F.concat(F.lit(prefix), _col(c))


def strip_prefix(prefix: str, c: str | Column) -> Column:
    """The normalized key behind ``prefix``; NULL when the prefix is absent."""
    c = _col(c)
    return F.when(c.startswith(prefix), norm_key(F.substring(c, len(prefix) + 1, 1 << 30)))


def month_start(c: str | Column) -> Column:
    """First day of the month holding ``c`` as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def round4(c: Column) -> Column:
    return F.round(c.cast("double"), 4)


def epoch_instant(ntz: str | Column) -> Column:
    """A zone-free timestamp read as a UTC instant, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _col(ntz)))


def utc_instant(text: str) -> Column:
    """A wall-clock literal ``yyyy-MM-dd HH:mm:ss`` read as UTC."""
    return epoch_instant(F.lit(text).cast("timestamp_ntz"))
