"""Order line filters, derived columns and aggregates shared by the sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY_TYPE, sum_money
from tillbook.functions.text import is_non_empty, strip_or_default
from tillbook.operators.filters import Include, build_predicate
from tillbook.operators.report import Measure, Report

# A line is live (counts as sold) if neither it nor its order was deleted or reversed.
ORDER_NOT_DELETED = Include("order_deleted", ["NOT_DELETED"])
LINE_NOT_DELETED = Include("deleted_with_writeoff", ["NOT_DELETED"])
NOT_REVERSED = Include("storned", ["FALSE"])
LIVE = (ORDER_NOT_DELETED, LINE_NOT_DELETED, NOT_REVERSED)

# The order types and service types of courier and pickup orders, and the label for "no discount".
COURIER_OR_PICKUP = Include("order_type", ["Delivery by courier", "Доставка самовывоз"])
DELIVERY_SERVICES = ("COURIER", "PICKUP")
NO_DISCOUNT = "Без скидки"

SITE_DAY = ("department", "oper_day")
SITE_HOUR = (*SITE_DAY, "hour")
DISCOUNT_KEY = (*SITE_DAY, "discount_type")

# Maps each daily sales metric to the order line column it sums.
SALES_METRICS = {
    "revenue": "dish_sum_int",
    "discount": "discount_sum",
    "product_cost": "product_cost",
}

ORDERS = Measure("orders_count", "count_distinct", "order_id")
REVENUE = Measure("revenue", "total", "dish_sum_int")
DISCOUNT = Measure("discount", "total", "discount_sum")

HOURLY_REPORT = Report(
    SITE_HOUR, (ORDERS, REVENUE, DISCOUNT), (*LIVE, COURIER_OR_PICKUP)
)
DISCOUNT_REPORT = Report(
    DISCOUNT_KEY,
    (ORDERS, REVENUE, Measure("discount_sum", "total", "discount_sum")),
    (*LIVE, COURIER_OR_PICKUP),
)


def discount_label(text: Column | str) -> Column:
    return strip_or_default(text, NO_DISCOUNT)


def with_report_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``oper_day``, ``hour`` and ``discount_type``.

    Labels are normalized before grouping because distinct order counts are not additive.
    """
    return lines_df.withColumns(
        {
            "oper_day": F.col("open_date"),
            "hour": F.hour("open_time"),
            "discount_type": discount_label("order_discount_type"),
        }
    )


def live_lines(lines_df: DataFrame) -> DataFrame:
    return with_report_fields(lines_df).filter(build_predicate(LIVE))


def filter_site_day_lines(lines_df: DataFrame) -> DataFrame:
    """Return live order lines that have both a site and a business day."""
    return live_lines(lines_df).filter(
        is_non_empty("department") & F.isnotnull("oper_day")
    )


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for ``revenue``, ``discount`` and ``product_cost``."""
    return [
        sum_money(source_col).alias(name) for name, source_col in SALES_METRICS.items()
    ]


def net_revenue() -> Column:
    """Return an aggregate expression for net revenue (revenue minus discount)."""
    return (sum_money("dish_sum_int") - sum_money("discount_sum")).cast(MONEY_TYPE)


def aggregate_site_day_sales(lines_df: DataFrame) -> DataFrame:
    """Sum revenue, discount and product cost per site and business day."""
    return filter_site_day_lines(lines_df).groupBy(*SITE_DAY).agg(*sales_aggregates())


def count_orders_per_hour(lines_df: DataFrame) -> DataFrame:
    """Count live orders per site, business day and hour opened, as ``orders_count``."""
    return Report(SITE_HOUR, [ORDERS]).run(
        live_lines(lines_df).dropna(subset=SITE_HOUR)
    )
