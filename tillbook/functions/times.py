"""Date and local timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DOTTED_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)(?:[0-9]{4}|[0-9]{2})\z"
# Two-digit years at or above this value map to the 1900s.
_CENTURY_PIVOT = "69"


def dotted_day(text: Column) -> Column:
    """Parse a day.month.year date with a two- or four-digit year; return null if invalid."""
    day, month, year = (
        F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2, 3)
    )
    century = (
        F.when(F.length(year) == 4, "")
        .when(year >= _CENTURY_PIVOT, "19")
        .otherwise("20")
    )
    iso_text = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(text.rlike(_DOTTED_DATE_PATTERN), iso_text.try_cast("date"))


def iso_day(text: Column) -> Column:
    """Parse the first ten characters as an ISO date; return null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def iso_time(text: Column) -> Column:
    """Parse an ISO string as ``timestamp_ntz``, keeping fractional seconds; null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def local_timestamp_lit(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal, using midnight for a plain date."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    start, end = (F.col(col) if isinstance(col, str) else col for col in (start, end))
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp_col: str, hours: int) -> Column:
    """Return the index of a local timestamp's ``hours``-long bucket; indexes increase with time."""
    return F.floor(
        (F.unix_date(F.col(timestamp_col).cast("date")) * 24 + F.hour(timestamp_col))
        / hours
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1
