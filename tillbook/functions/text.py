"""Cleaning of hand-typed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def stripped(text: Column | str) -> Column:
    """``text`` without surrounding white space of any kind; ``trim`` knows only the space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_non_empty(text: Column | str) -> Column:
    """A filter that passes text which is neither null nor empty."""
    return (F.col(text) if isinstance(text, str) else text) != ""


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def strip_or_default(text: Column | str, default: str) -> Column:
    """The stripped text, or ``default`` where nothing is left."""
    return F.coalesce(null_if_empty(stripped(text)), F.lit(default))
