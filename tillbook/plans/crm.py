"""Orders enriched with customer contact details for the CRM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.operators.joins import (
    Listed,
    attach,
    filter_by_values,
    filter_to_range_of,
)
from tillbook.operators.report import Measure, Report
from tillbook.periods import Period
from tillbook.plans.deliveries import get_latest_deliveries
from tillbook.plans.sales import LIVE

CRM_KEY = ("close_time", "department", "order_num", "pay_types_combo")
_DELIVERY_COLUMNS = (
    "delivery_close_time",
    "delivery_customer_name",
    "delivery_phone",
    "delivery_customer_phone",
    "delivery_email",
)
_GROUP_COLUMNS = (
    "banquet",
    "close_time",
    *_DELIVERY_COLUMNS,
    "delivery_service_type",
    "department",
    "order_num",
    "table_num",
    "order_discount_type",
    "pay_types_combo",
    "origin_name",
)
CRM_MONEY_COLUMNS = ("dish_sum_int", "discount_sum", "product_cost")
CRM_COLUMNS = (*_GROUP_COLUMNS, *CRM_MONEY_COLUMNS)

_MEASURES = (
    *(Measure(name, "sum", name) for name in CRM_MONEY_COLUMNS),
    Measure("line_id", "max", "line_id"),
)
_LINE_COLUMNS = [name for name in _GROUP_COLUMNS if name not in _DELIVERY_COLUMNS]
_ORDER_TOTALS_REPORT = Report(["order_id", *_LINE_COLUMNS], _MEASURES, LIVE)


def build_crm_report(
    lines_df: DataFrame,
    deliveries_df: DataFrame,
    period: Period,
    departments: Listed = (),
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sum the money columns and take the max ``line_id``, grouped by all other CRM columns.

    Lines are pre-aggregated per order before joining contacts, so the join shuffles fewer rows.
    ``repartition`` is applied before the final aggregation so later steps can reuse the partitioning.
    """
    lines_df = filter_by_values(
        lines_df.filter(period.holds("open_date")), "department", departments
    )
    contacts_df = get_latest_deliveries(
        filter_to_range_of(deliveries_df, lines_df, "order_id"), *_DELIVERY_COLUMNS
    )
    orders_df = attach(_ORDER_TOTALS_REPORT.run(lines_df), contacts_df, ["order_id"])
    return Report(_GROUP_COLUMNS, _MEASURES).run(
        repartition(orders_df) if repartition else orders_df
    )
