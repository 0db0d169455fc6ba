"""Helpers for finding and adding columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_present_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first of ``candidates`` that is a column of ``df``."""
    present = [name for name in candidates if name in df.columns]
    if not present:
        raise ValueError(
            f"expected one of the columns {list(candidates)}, found {df.columns}"
        )
    return present[0]


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so predicate pushdown cannot re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(value)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), func)[0]
