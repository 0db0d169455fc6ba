"""Courier and pickup orders aggregated by site, day and discount type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.text import is_non_empty
from tillbook.operators.counting import RowCounts
from tillbook.operators.filters import DateRange
from tillbook.operators.merge import require_unique_keys
from tillbook.periods import Period, PeriodRule
from tillbook.plans.sales import DISCOUNT_REPORT, with_report_fields
from tillbook.season import CLOSED_DAYS
from tillbook.session import checkpoint_rows
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import DISCOUNTS

DISCOUNT_PERIOD_RULE = PeriodRule()


def load_discounts(
    order_lines: DataFrame, warehouse: Warehouse, period: Period | None = None
) -> dict[str, int]:
    """Upsert the discount report for a period; defaults to yesterday."""
    period = period or DISCOUNT_PERIOD_RULE.default(warehouse.today)
    request = DISCOUNT_REPORT.narrowed(DateRange.of("open_date", period))
    return upsert_discounts(request.run(with_report_fields(order_lines)), warehouse)


def upsert_discounts(report: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Upsert report rows with a non-empty site; fail before writing if any key is duplicated."""
    counts = RowCounts(DISCOUNTS.name)
    has_site = is_non_empty("department")
    report = counts.watch(report, read=True, kept=has_site, written=has_site)
    valid_df = checkpoint_rows(report.filter(has_site))
    require_unique_keys(valid_df, DISCOUNTS.key)
    warehouse.table(DISCOUNTS).upsert(warehouse.stamped(valid_df), staged=True)
    return counts.report()


def discount_types_daily_load(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Load a period and return the discount table: orders, revenue and discount per type."""
    warehouse = Warehouse.scratch(spark)
    load_discounts(Source(spark, data_dir).read("order_lines"), warehouse, period)
    return warehouse.table(DISCOUNTS).read().drop("updated_at")
