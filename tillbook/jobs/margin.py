"""The daily margin table: revenue, discount and product cost, in total and per delivery type."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import sum_money
from tillbook.operators.counting import RowCounts
from tillbook.operators.joins import Listed, filter_by_values
from tillbook.operators.merge import UpdateColumns
from tillbook.periods import Period, PeriodRule
from tillbook.plans.margin import DELIVERY_TYPES, UPDATE_LOADED_TYPES, aggregate_margin
from tillbook.plans.sales import (
    SALES_METRICS,
    SITE_DAY,
    sales_aggregates,
    filter_site_day_lines,
)
from tillbook.season import CLOSED_DAYS
from tillbook.session import checkpoint_rows
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import MARGIN

MARGIN_PERIOD_RULE = PeriodRule()
# Each day's data is loaded at 04:00 the following day.
NIGHTLY_LOAD_DELAY = timedelta(days=1, hours=4)


def load_margin(
    lines: DataFrame,
    warehouse: Warehouse,
    period: Period | None = None,
    departments: Listed = (),
    delivery_types: Collection[str] = DELIVERY_TYPES,
) -> dict[str, int]:
    """Upsert a period (default: yesterday) and return written row counts per delivery type.

    A delivery type's columns are updated only for days that have an order line of that type.
    """
    period = period or MARGIN_PERIOD_RULE.default(warehouse.today)
    filtered_lines = filter_by_values(
        lines.filter(period.holds("open_date")), "department", departments
    )
    margin_df = aggregate_margin(filtered_lines, delivery_types)
    counts = RowCounts(MARGIN.name)
    type_conditions = {
        name: F.isnotnull("revenue" + DELIVERY_TYPES[name]) for name in delivery_types
    }
    margin_df = counts.watch(margin_df, written=True, **type_conditions)
    warehouse.table(MARGIN).upsert(warehouse.stamped(margin_df), UPDATE_LOADED_TYPES)
    return counts.report()


def refresh_late_days(
    lines: DataFrame, warehouse: Warehouse, start_date: date | None = None
) -> DataFrame:
    """Update and return the totals of site-days with lines received after their nightly load."""
    if start_date:
        lines = lines.filter(F.col("open_date") >= start_date)
    loaded_at = F.col("oper_day").cast("timestamp_ntz") + NIGHTLY_LOAD_DELAY
    is_late = F.col("received_at") >= loaded_at
    late_days = checkpoint_rows(
        filter_site_day_lines(lines)
        .groupBy(*SITE_DAY)
        .agg(
            *sales_aggregates(),
            F.count_if(is_late).alias("late_lines"),
            sum_money(F.when(is_late, F.col("dish_sum_int"))).alias("late_revenue"),
        )
        .filter("late_lines > 0")
    )
    totals = warehouse.stamped(late_days.select(*SITE_DAY, *SALES_METRICS))
    warehouse.table(MARGIN).upsert(totals, UpdateColumns(), staged=True)
    return late_days


def margin_daily_load(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Upsert a period into a copy of the stored margin table and return the result."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(MARGIN)
    table.replace(source.read("margin_stored"))
    load_margin(source.read("order_lines"), warehouse, period)
    return table.read().drop("updated_at")


def margin_late_lines_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days reloaded because order lines arrived after their nightly load."""
    return refresh_late_days(
        Source(spark, data_dir).read("order_lines"), Warehouse.scratch(spark)
    )
