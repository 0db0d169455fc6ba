"""Courier and pickup orders aggregated by site, business day and the hour they were opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.counting import RowCounts
from tillbook.operators.filters import DateRange
from tillbook.operators.joins import Listed, filter_by_values
from tillbook.operators.merge import UpdateColumns
from tillbook.periods import Period, PeriodRule
from tillbook.plans.sales import HOURLY_REPORT, with_report_fields
from tillbook.season import CLOSED_DAYS
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import HOURLY

HOURLY_PERIOD_RULE = PeriodRule()

_TIMESTAMP_ON_UPDATE_ONLY = UpdateColumns(on_insert={"updated_at": "NULL"})


def load_hourly(
    order_lines: DataFrame,
    warehouse: Warehouse,
    period: Period | None = None,
    departments: Listed = (),
) -> dict[str, int]:
    """Upsert the hourly report for a period; defaults to yesterday.

    In this table ``updated_at`` is null on insert and is set only on update.
    """
    period = period or HOURLY_PERIOD_RULE.default(warehouse.today)
    request = HOURLY_REPORT.narrowed(DateRange.of("open_date", period))
    order_lines = filter_by_values(order_lines, "department", departments)
    counts = RowCounts(HOURLY.name)
    has_key = F.isnotnull("department") & F.isnotnull("hour")
    report = counts.watch(
        request.run(with_report_fields(order_lines)),
        read=True,
        kept=has_key,
        written=has_key,
    )
    warehouse.table(HOURLY).upsert(
        warehouse.stamped(report.filter(has_key)), _TIMESTAMP_ON_UPDATE_ONLY
    )
    return counts.report()


def hourly_orders_load(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Load a period and return the hourly table: orders, revenue and discount per order hour."""
    warehouse = Warehouse.scratch(spark)
    load_hourly(Source(spark, data_dir).read("order_lines"), warehouse, period)
    return warehouse.table(HOURLY).read().drop("updated_at")
