"""Load the CRM orders table with contact details and order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.counting import RowCounts
from tillbook.operators.joins import Listed
from tillbook.operators.pick import has_hot_key, last_per_key
from tillbook.periods import Period, PeriodRule
from tillbook.plans.crm import CRM_KEY, build_crm_report
from tillbook.season import ALL_DAYS
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import CRM

CRM_PERIOD_RULE = PeriodRule(loads_today=True, includes_date_to=True)


def load_crm(
    order_lines: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    period: Period | None = None,
    departments: Listed = (),
) -> dict[str, int]:
    """Upsert the orders for a period; defaults to yesterday and today.

    The table has a coarser grain than the report. Rows sharing a key are deduplicated to the one
    with the latest order line, dropping the other rows' amounts; ``crm_key_collisions`` measures
    that loss.
    """
    period = period or CRM_PERIOD_RULE.default(warehouse.today)
    counts = RowCounts(CRM.name)
    prepartitioned = not has_hot_key(
        order_lines.filter(period.holds("open_date")), CRM_KEY
    )
    report = build_crm_report(
        order_lines,
        deliveries,
        period,
        departments,
        CRM.arrange if prepartitioned else None,
    )
    report = counts.watch(report, read=True)
    orders = counts.watch(
        last_per_key(report, CRM_KEY, ["line_id"]).drop("line_id"), written=True
    )
    warehouse.table(CRM).upsert(
        warehouse.stamped(orders, "loaded_at"), arranged=prepartitioned
    )
    return counts.report()


def crm_orders_load(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Load a period's orders and return the resulting CRM table."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_crm(source.read("order_lines"), source.read("deliveries"), warehouse, period)
    return warehouse.table(CRM).read().drop("loaded_at")
