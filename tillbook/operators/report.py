"""Declarative reports defined by filters, group-by columns and measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tillbook.functions.numbers import decimal_sum, zero_if_null
from tillbook.operators.filters import (
    DateRange,
    Exclude,
    Filter,
    Include,
    build_predicate,
)

_SUMS = ("sum", "total")
_OTHER_AGGREGATES = {"count": F.count, "count_distinct": F.count_distinct, "max": F.max}


@dataclass(frozen=True)
class Measure:
    """An aggregated output column. For all-null input, ``sum`` returns null and ``total`` returns 0."""

    name: str
    aggregate: str
    field: str

    def __post_init__(self) -> None:
        supported = [*_SUMS, *_OTHER_AGGREGATES]
        if self.aggregate not in supported:
            raise ValueError(
                f"unknown aggregate {self.aggregate!r}; use one of {supported}"
            )

    def column(self, schema: StructType) -> Column:
        if self.aggregate not in _SUMS:
            return _OTHER_AGGREGATES[self.aggregate](self.field).alias(self.name)
        data_type = schema[self.field].dataType
        fits_long = isinstance(data_type, DecimalType) and data_type.precision <= 18
        sum_expr = (
            decimal_sum(self.field, data_type.scale) if fits_long else F.sum(self.field)
        )
        return (
            zero_if_null(sum_expr) if self.aggregate == "total" else sum_expr
        ).alias(self.name)


@dataclass(frozen=True)
class Report:
    """A report that applies all ``filters``, then aggregates ``measures`` by ``group_by``.

    Without measures it returns the distinct groups. With ``subtotals`` it uses a rollup and adds
    a ``depth`` column with the number of columns each row is grouped by.
    """

    group_by: Sequence[str]
    measures: Sequence[Measure] = ()
    filters: Sequence[Filter] = ()
    subtotals: bool = False

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Report:
        """Build a report from a config mapping, such as parsed JSON."""
        kwargs = dict(config)
        kwargs["measures"] = [Measure(**spec) for spec in kwargs.get("measures", ())]
        kwargs["filters"] = [
            _parse_filter(**spec) for spec in kwargs.get("filters", ())
        ]
        return cls(**kwargs)

    def narrowed(self, *filters: Filter) -> Report:
        return replace(self, filters=(*self.filters, *filters))

    def run(self, df: DataFrame) -> DataFrame:
        filtered_df = df.filter(build_predicate(self.filters))
        agg_exprs = [measure.column(df.schema) for measure in self.measures]
        if self.subtotals:
            depth = len(self.group_by) - F.bit_count(F.grouping_id())
            return filtered_df.rollup(*self.group_by).agg(
                *agg_exprs, depth.alias("depth")
            )
        if agg_exprs:
            return filtered_df.groupBy(*self.group_by).agg(*agg_exprs)
        return filtered_df.select(*self.group_by).distinct()


def _parse_filter(kind: str, **options: Any) -> Filter:
    if kind == "include":
        return Include(**options)
    if kind == "exclude":
        return Exclude(**options)
    if kind == "date_range":
        bounds = {
            bound: date.fromisoformat(options[bound]) for bound in ("low", "high")
        }
        return DateRange(**{**options, **bounds})
    raise ValueError(
        f"unknown filter kind {kind!r}; use include, exclude or date_range"
    )
