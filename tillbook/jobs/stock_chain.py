"""The end-to-end stock pipeline: movements, then snapshots, then stock count differences."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import sum_quantity
from tillbook.jobs.balances import BALANCES, refresh_balances
from tillbook.jobs.batch_lifecycle import LIFECYCLE, refresh_lifecycle
from tillbook.jobs.count_differences import (
    DIFFERENCES,
    create_difference_table,
    rebuild_differences,
)
from tillbook.jobs.stock import (
    STOCK_PERIOD_RULE,
    load_stock,
    read_stock,
    get_tracked_products,
    create_scratch_stock_warehouse,
)
from tillbook.operators.joins import Listed, fingerprint_values
from tillbook.periods import Period
from tillbook.season import CLOSED_DAYS
from tillbook.sinks.table import OWNER_KEY
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import STOCK

_FROM_SECOND_WEEK = Period(CLOSED_DAYS.first + timedelta(weeks=1), CLOSED_DAYS.last)


def run_stock_pipeline(
    source: Source,
    warehouse: Warehouse,
    period: Period | None = None,
    departments: Listed = (),
    products: Listed | None = None,
    *,
    fresh_plan: bool = False,
) -> None:
    """Run the three pipeline stages for a period (default: the seven days before today).

    The second stage refreshes the daily balances, and stock counts are reconciled against the
    source's plan. With ``fresh_plan``, it recomputes the warehouse's batch lifecycle from the
    merged stock table instead, and the counts are reconciled against that.

    A failed stage stops the run, and a retry resumes from that stage. ``departments`` and
    ``products`` filter only the first stage, since the others overwrite whole days or tables. The
    first stage is skipped if the stock stream owns the table.
    """
    period = period or STOCK_PERIOD_RULE.default(warehouse.today)
    moves, products = source.read("stock_moves"), get_tracked_products(source, products)

    def merge_moves() -> None:
        if not warehouse.table(STOCK).progress(OWNER_KEY):
            load_stock(moves, products, warehouse, period, departments)

    def refresh() -> None:
        if fresh_plan:
            manual_counts = source.read_or_empty("batch_manual_anchor")
            refresh_lifecycle(read_stock(warehouse), manual_counts, warehouse, period)
        else:
            refresh_balances(moves, warehouse, period)

    def reconcile() -> None:
        if not fresh_plan:
            rebuild_differences(source, warehouse)
        elif (lifecycle_table := warehouse.table(LIFECYCLE)).exists():
            rebuild_differences(source, warehouse, lifecycle=lifecycle_table.read())

    filter_fingerprints = fingerprint_values(
        "department", departments
    ), fingerprint_values("product_num", products)
    run_key = f"{period} for {filter_fingerprints} with {'a fresh' if fresh_plan else 'the given'} plan"
    for stage in warehouse.remaining_steps(
        "stock", run_key, [merge_moves, refresh, reconcile]
    ):
        stage()


def stock_job_fresh_plan(
    spark: SparkSession, data_dir: str, period: Period = _FROM_SECOND_WEEK
) -> DataFrame:
    """Reconcile manual counts against a batch plan recomputed from the merged stock table."""
    source = Source(spark, data_dir)
    warehouse = create_scratch_stock_warehouse(source)
    warehouse.table(LIFECYCLE).replace(source.read("batch_daily_lifecycle"))
    create_difference_table(warehouse)
    run_stock_pipeline(source, warehouse, period, fresh_plan=True)
    return warehouse.table(DIFFERENCES).read().drop("created_at", "updated_at")


def stock_job_end_to_end(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Run the stock pipeline and return the row count and control total of each output table."""
    source = Source(spark, data_dir)
    warehouse = create_scratch_stock_warehouse(source)
    create_difference_table(warehouse)
    run_stock_pipeline(source, warehouse, period)

    closing_stock = F.when(F.col("snapshot_day") == period.last, F.col("qty_closing"))
    stage_outputs = [
        ("stock_transactions_load", read_stock(warehouse), "turnover"),
        ("stock_balance_refresh", warehouse.table(BALANCES).read(), closing_stock),
        ("anchor_diff_rebuild", warehouse.table(DIFFERENCES).read(), "diff_qty"),
    ]
    summaries = (
        df.agg(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("table_rows"),
            sum_quantity(quantity).alias("total_qty"),
        )
        for stage_no, (stage, df, quantity) in enumerate(stage_outputs, 1)
    )
    return reduce(DataFrame.unionByName, summaries)
