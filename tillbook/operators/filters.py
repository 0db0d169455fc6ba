"""Report filters, declared as data and turned into predicates that scans can push down."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.periods import Period


@dataclass(frozen=True)
class Include:
    """Keep the listed values, null only if it is listed. An empty list keeps everything."""

    field: str
    values: Sequence[object]

    def predicate(self) -> Column:
        if not self.values:
            return F.lit(True)
        listed = _is_listed(self.field, self.values)
        return listed | F.isnull(self.field) if None in self.values else listed


@dataclass(frozen=True)
class Exclude:
    """Drop the listed values, null only if it is listed."""

    field: str
    values: Sequence[object]

    def predicate(self) -> Column:
        other = ~_is_listed(self.field, self.values)
        if None in self.values:
            return F.isnotnull(self.field) & other
        return F.isnull(self.field) | other


@dataclass(frozen=True)
class DateRange:
    """Keep the days between two dates, either end open or closed."""

    field: str
    low: date
    high: date
    include_low: bool = True
    include_high: bool = True

    @classmethod
    def of(cls, field: str, period: Period) -> DateRange:
        return cls(field, period.first, period.last)

    def predicate(self) -> Column:
        day = F.col(self.field)
        above = day >= self.low if self.include_low else day > self.low
        below = day <= self.high if self.include_high else day < self.high
        return above & below


Filter = Include | Exclude | DateRange


def build_predicate(filters: Iterable[Filter]) -> Column:
    """The predicate that holds where all ``filters`` do."""
    return all_of(item.predicate() for item in filters)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _is_listed(field: str, values: Sequence[object]) -> Column:
    # A null inside an IN list would make its negation unknown for every row.
    return F.col(field).isin([value for value in values if value is not None])
