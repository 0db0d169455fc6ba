"""Margin in wide format: three sales metrics, overall and per delivery type."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY_SCALE, decimal_sum, zero_if_null
from tillbook.operators.merge import UpdateColumns
from tillbook.plans.sales import SALES_METRICS, SITE_DAY, filter_site_day_lines

# Maps each supported delivery type to its column suffix.
DELIVERY_TYPES = {"ALL": "", "COURIER": "_courier", "PICKUP": "_pickup"}
MARGIN_METRICS = [
    name + suffix for suffix in DELIVERY_TYPES.values() for name in SALES_METRICS
]

# Loaded metrics are never null, so null marks a delivery type that this write leaves unchanged.
UPDATE_LOADED_TYPES = UpdateColumns(
    on_update={name: f"coalesce(new.{name}, old.{name})" for name in MARGIN_METRICS},
    on_insert={name: f"coalesce(new.{name}, 0)" for name in SALES_METRICS},
)


def aggregate_margin(
    lines_df: DataFrame, delivery_types: Collection[str] = DELIVERY_TYPES
) -> DataFrame:
    """Aggregate all margin metrics per site and day in a single scan of batch or streaming input.

    A delivery type's metrics are null if it wasn't requested or has no lines for that site and day.
    """
    unknown_types = [name for name in delivery_types if name not in DELIVERY_TYPES]
    if unknown_types:
        raise ValueError(
            f"unknown delivery types {unknown_types}; use {list(DELIVERY_TYPES)}"
        )

    filtered_df = filter_site_day_lines(lines_df)
    service_type = F.col("delivery_service_type")
    if "ALL" not in delivery_types:
        filtered_df = filtered_df.filter(service_type.isin(list(delivery_types)))

    agg_exprs = []
    for delivery_type, suffix in DELIVERY_TYPES.items():
        is_included = F.lit(delivery_type in delivery_types)
        if delivery_type != "ALL":
            is_included &= service_type == delivery_type
        agg_exprs += [
            decimal_sum(
                F.when(is_included, zero_if_null(source_col)), MONEY_SCALE
            ).alias(name + suffix)
            for name, source_col in SALES_METRICS.items()
        ]
    return filtered_df.groupBy(*SITE_DAY).agg(*agg_exprs)
