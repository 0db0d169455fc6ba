"""Specs for the warehouse tables shared by multiple jobs.

A load rewrites every partition it touches, so larger tables use finer partitions: monthly for
site-level aggregates, and weekly for tables with a row per order or document. The session setting
``spark.tillbook.partition.<table>`` overrides the granularity, for example with ``day``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import QUANTITY_TYPE, sum_quantity
from tillbook.plans.crm import CRM_KEY
from tillbook.plans.deliveries import TIMELINE_KEY
from tillbook.plans.sales import DISCOUNT_KEY, SITE_DAY, SITE_HOUR
from tillbook.plans.stock import STOCK_KEY, find_turnover_column
from tillbook.sinks.layout import CalendarPartitioning, IdRangePartitioning, TableSpec

_BY_MONTH = CalendarPartitioning("oper_day", "month")
_BY_COOKING_WEEK = CalendarPartitioning("delivery_cooking_finish_time", "week")

PAYROLL = TableSpec("payroll_daily", SITE_DAY, CalendarPartitioning("oper_day", "year"))
MARGIN = TableSpec("margin_daily", SITE_DAY, _BY_MONTH)
DISCOUNTS = TableSpec("discounts_daily", DISCOUNT_KEY, _BY_MONTH)
HOURLY = TableSpec("orders_hourly", SITE_HOUR, _BY_MONTH)
CRM = TableSpec("crm_orders", CRM_KEY, CalendarPartitioning("close_time", "week"))
TIMELINE = TableSpec("delivery_timeline", TIMELINE_KEY, _BY_COOKING_WEEK)
CRM_TIMELINE = TableSpec("crm_delivery_timeline", TIMELINE_KEY, _BY_COOKING_WEEK)
STOCK = TableSpec(
    "stock_transactions",
    STOCK_KEY,
    CalendarPartitioning("oper_day", "week"),
    locator="IF(document IS NULL, NULL, xxhash64(department, document))",
)

SHARED_TABLES = {
    spec.name: spec
    for spec in (PAYROLL, MARGIN, DISCOUNTS, HOURLY, CRM, TIMELINE, CRM_TIMELINE, STOCK)
}
_CONTROL_TOTAL_COLUMNS = {
    CRM.name: "dish_sum_int",
    MARGIN.name: "revenue",
    DISCOUNTS.name: "revenue",
    HOURLY.name: "revenue",
}


def build_control_totals(spec: TableSpec, df: DataFrame) -> list[Column]:
    """Build aggregates for the row count (``table_rows``) and control column sum (``total``).

    ``total`` is null if the table has no control column.
    """
    control_column = (
        find_turnover_column(df)
        if spec.name == STOCK.name
        else _CONTROL_TOTAL_COLUMNS.get(spec.name)
    )
    total = (
        sum_quantity(control_column)
        if control_column
        else F.lit(None).cast(QUANTITY_TYPE)
    )
    return [F.count("*").alias("table_rows"), total.alias("total")]


def build_response_table_spec(
    name: str, *extra_key_columns: str, rebalance: bool = True
) -> TableSpec:
    """Build a spec for a table derived from landed responses, partitioned by response ID range."""
    partitioning = IdRangePartitioning("response_id", width=1_000_000)
    return TableSpec(name, ("response_id", *extra_key_columns), partitioning, rebalance)
