"""Nightly orchestration of the eight daily loads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import targets
from tillbook.jobs.crm import CRM_PERIOD_RULE, load_crm
from tillbook.jobs.discounts import DISCOUNT_PERIOD_RULE, load_discounts
from tillbook.jobs.hourly import HOURLY_PERIOD_RULE, load_hourly
from tillbook.jobs.margin import MARGIN_PERIOD_RULE, load_margin
from tillbook.jobs.payroll import load_payroll
from tillbook.jobs.stock import load_stock, get_tracked_products
from tillbook.jobs.timeline import (
    TIMELINE_PERIOD_RULE,
    backfill_timeline,
    load_timeline,
)
from tillbook.operators.joins import Listed
from tillbook.periods import DEFAULT_LOOKBACK_DAYS, Period, PeriodRule
from tillbook.season import TODAY
from tillbook.session import run_concurrently
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.table import OWNER_KEY
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyLoad:
    """A load function, its input tables and target, and whether it filters by period and site."""

    load: Callable[..., dict]
    inputs: Sequence[str]
    target: TableSpec
    days: PeriodRule | None = None
    by_site: bool = True

    def run(
        self,
        source: Source,
        warehouse: Warehouse,
        period: Period | None,
        departments: Listed = (),
        products: Listed | None = None,
    ) -> dict:
        """Run the load, or skip it if a stream owns the target and keeps it up to date."""
        if owner := warehouse.table(self.target).progress(OWNER_KEY):
            log.info("%s: left to stream %r", self.target.name, owner)
            return {}
        inputs = [source.read(name) for name in self.inputs]
        if self.target == targets.STOCK:
            inputs.append(get_tracked_products(source, products))
        filter_args = ([period] if self.days else []) + (
            [departments] if self.by_site else []
        )
        return self.load(*inputs, warehouse, *filter_args)


def build_daily_loads(
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> dict[str, DailyLoad]:
    sales_inputs = ["order_lines"]
    delivery_inputs = ["deliveries", "order_lines"]
    return {
        "payroll_daily_load": DailyLoad(
            load_payroll, ["payroll_grid"], targets.PAYROLL, by_site=False
        ),
        "crm_orders_load": DailyLoad(
            load_crm, [*sales_inputs, "deliveries"], targets.CRM, CRM_PERIOD_RULE
        ),
        "discount_types_daily_load": DailyLoad(
            load_discounts,
            sales_inputs,
            targets.DISCOUNTS,
            DISCOUNT_PERIOD_RULE,
            by_site=False,
        ),
        "hourly_orders_load": DailyLoad(
            load_hourly, sales_inputs, targets.HOURLY, HOURLY_PERIOD_RULE
        ),
        "margin_daily_load": DailyLoad(
            load_margin, sales_inputs, targets.MARGIN, MARGIN_PERIOD_RULE
        ),
        "stock_transactions_load": DailyLoad(
            load_stock, ["stock_moves"], targets.STOCK, PeriodRule(lookback_days)
        ),
        "delivery_timeline_load": DailyLoad(
            load_timeline, delivery_inputs, targets.TIMELINE, TIMELINE_PERIOD_RULE
        ),
        "delivery_timeline_backfill": DailyLoad(
            backfill_timeline,
            delivery_inputs,
            targets.CRM_TIMELINE,
            TIMELINE_PERIOD_RULE,
        ),
    }


def run_nightly_loads(
    source: Source,
    warehouse: Warehouse,
    today: date | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    departments: Listed = (),
    products: Listed | None = None,
) -> DataFrame:
    """Run all loads and return each load's date range and resulting target row count.

    Each load uses its own default period unless both ISO dates are given. ``departments`` filters
    every load except payroll and discounts, and ``products`` overrides the source's product list.
    The loads write to separate targets and run concurrently, so a failure in one does not prevent
    the others from finishing.
    """
    today = today or warehouse.today
    loads = build_daily_loads(lookback_days)
    periods = {
        job: load.days and load.days.resolve(today, date_from, date_to)
        for job, load in loads.items()
    }
    steps = {
        job: partial(load.run, source, warehouse, periods[job], departments, products)
        for job, load in loads.items()
    }
    run_concurrently(source.spark, steps)
    summaries = (
        _summarize_load(job, periods[job], warehouse.table(load.target).read())
        for job, load in loads.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_load(job: str, period: Period | None, target_df: DataFrame) -> DataFrame:
    return target_df.agg(
        F.lit(job).alias("job"),
        F.lit(period and period.first).cast("date").alias("first_day"),
        F.lit(period and period.last).cast("date").alias("last_day"),
        F.count("*").alias("rows_written"),
    )


def nightly_default_run(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    departments: Listed = (),
    products: Listed | None = None,
) -> DataFrame:
    """Run the eight loads for one night against empty targets and return a summary of each."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return run_nightly_loads(
        source, warehouse, today, departments=departments, products=products
    )
