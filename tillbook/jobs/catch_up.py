"""Backfill all eight daily tables after an outage."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.nightly import build_daily_loads
from tillbook.jobs.stock import (
    STOCK_PERIOD_RULE,
    reload_changed_keys,
    get_tracked_products,
    create_scratch_stock_warehouse,
)
from tillbook.operators.joins import Listed
from tillbook.periods import ONE_DAY, Period
from tillbook.season import OPENING_DAY, TODAY
from tillbook.session import run_concurrently, written
from tillbook.sinks.table import OWNER_KEY
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import MARGIN, STOCK, build_control_totals


def catch_up(
    source: Source,
    warehouse: Warehouse,
    today: date | None = None,
    departments: Listed = (),
    products: Listed | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Load the missed days as one period; return row counts and totals per table and site.

    The period starts after the margin table's latest date, falling back to ``first_day``, and runs
    up to today. Stock keys that received movements in the last week are then fully recomputed,
    since their documents may span the period boundary.

    The start date is journaled before any data is written. Restarts and same-day reruns reuse it,
    even though the margin table has advanced by then.
    """
    today = today or warehouse.today
    journal = warehouse.run_journal("catch_up")
    entry_number, last_entry = journal.latest()
    if last_entry and last_entry["finished_on"] in (None, today.isoformat()):
        start_date = date.fromisoformat(last_entry["first_missed"])
    else:
        start_date = _day_after_last_margin(warehouse) or first_day or today - ONE_DAY
    entry_number = journal.add(
        {"first_missed": start_date.isoformat(), "finished_on": None},
        after=entry_number,
    )

    loads = build_daily_loads()
    scope = (Period.up_to(start_date, today), departments, products)
    tasks = {
        job: partial(load.run, source, warehouse, *scope) for job, load in loads.items()
    }
    run_concurrently(source.spark, tasks)
    if not warehouse.table(STOCK).progress(OWNER_KEY):
        since = STOCK_PERIOD_RULE.default(today).first
        products = get_tracked_products(source, products)
        reload_changed_keys(
            source.read("stock_moves"), warehouse, since, departments, products
        )
    journal.add(
        {"first_missed": start_date.isoformat(), "finished_on": today.isoformat()},
        after=entry_number,
    )

    summaries = []
    for job, load in loads.items():
        target_df = warehouse.table(load.target).read()
        per_site = target_df.groupBy(F.lit(job).alias("job"), "department")
        summaries.append(per_site.agg(*build_control_totals(load.target, target_df)))
    return reduce(DataFrame.unionByName, summaries)


def _day_after_last_margin(warehouse: Warehouse) -> date | None:
    table = warehouse.table(MARGIN)
    return (
        table.read().agg(F.date_add(F.max("oper_day"), 1)).first()[0]
        if table.exists()
        else None
    )


def listed_sites_catch_up(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill the sites in the stored margin table; return control totals per table and site."""
    source = Source(spark, data_dir)
    warehouse = create_scratch_stock_warehouse(source)
    margin = source.read("margin_stored")
    warehouse.table(MARGIN).replace(margin)
    sites = written(margin.select("department").dropna().distinct())
    return catch_up(source, warehouse, today, sites, first_day=OPENING_DAY)
