"""Daily stock balance snapshots per site and product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null, sum_quantity
from tillbook.functions.times import local_timestamp_lit
from tillbook.periods import ONE_DAY, Period
from tillbook.plans.stock import SITE_PRODUCT, aggregate_daily_flows, with_closing_stock
from tillbook.season import CLOSED_DAYS
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

BALANCES = TableSpec(
    "stock_balances",
    (*SITE_PRODUCT, "snapshot_day"),
    CalendarPartitioning("snapshot_day", "week"),
)
# Totals per site and product of the movements both booked and received before the stored cutoff.
_SETTLED_BALANCES = TableSpec("stock_balances_settled", SITE_PRODUCT)
_SETTLED_BEFORE_KEY = "before"
_SETTLED_MOVE_COUNT_KEY = "moves"


def compute_daily_balances(flows: DataFrame, period: Period) -> DataFrame:
    """Compute daily inflow, outflow and closing stock in ``period``, from a product's first flow."""
    # Aggregate all earlier history into one opening day to bound window size by the period length.
    history = (
        flows.filter(F.col("day") <= period.last)
        .groupBy(
            *SITE_PRODUCT, F.greatest("day", F.lit(period.first - ONE_DAY)).alias("day")
        )
        .agg(*_flow_sum_columns())
    )
    is_movement_day = F.col("snapshot_day") == F.col("day")
    return (
        with_closing_stock(history, period.last)
        .withColumn("snapshot_day", F.explode(F.sequence("day", "holds_through")))
        .filter(period.holds("snapshot_day"))
        .select(
            *BALANCES.key,
            zero_if_null(F.when(is_movement_day, F.col("qty_in"))).alias("qty_in"),
            zero_if_null(F.when(is_movement_day, F.col("qty_out"))).alias("qty_out"),
            "qty_closing",
        )
    )


def refresh_balances(
    moves: DataFrame, warehouse: Warehouse, days: Period | int
) -> bool:
    """Overwrite the snapshots for a period, or for the given number of days before today.

    Movements booked and received before the period are carried forward as one total per product,
    so the next refresh reads only newer movements, including late arrivals for any earlier day.
    If the source has more old movements than the totals cover (e.g. after a restore), the full
    history is reread. Return False if the period is empty.
    """
    period = days if isinstance(days, Period) else Period.before(warehouse.today, days)
    if not period.days:
        return False
    settled_table = warehouse.table(_SETTLED_BALANCES)
    cutoff = date.fromisoformat(
        settled_table.progress(_SETTLED_BEFORE_KEY) or date.min.isoformat()
    )
    settled_count = settled_table.progress(_SETTLED_MOVE_COUNT_KEY) or 0
    if (
        settled_table.exists()
        and cutoff <= period.first
        and _count_moves_before(moves, cutoff) <= settled_count
    ):
        moves = _filter_moves_since(moves, cutoff)
        flows = checkpoint_rows(
            _aggregate_flows(moves).unionByName(settled_table.read())
        )
    else:
        flows = checkpoint_rows(_aggregate_flows(moves))
        settled_count = 0
    warehouse.table(BALANCES).replace_days(
        compute_daily_balances(flows, period), period
    )

    (last_arrival,) = flows.agg(F.max("received_on")).first()
    new_cutoff = min(period.first - ONE_DAY, warehouse.today, last_arrival or date.min)
    if new_cutoff > cutoff:
        settled_groups = flows.filter(
            F.greatest("day", "received_on") < new_cutoff
        ).groupBy(*SITE_PRODUCT)
        max_dates = (F.max(name).alias(name) for name in ("day", "received_on"))
        settled_count += _count_moves_before(moves, new_cutoff)
        progress = {
            _SETTLED_BEFORE_KEY: new_cutoff.isoformat(),
            _SETTLED_MOVE_COUNT_KEY: settled_count,
        }
        settled_table.replace(
            settled_groups.agg(*max_dates, *_flow_sum_columns()), progress
        )
    return True


def _filter_moves_since(moves: DataFrame, day: date) -> DataFrame:
    return moves.filter(
        (F.col("accounting_day") >= day)
        | (F.col("received_at") >= local_timestamp_lit(day))
    )


def _count_moves_before(moves: DataFrame, day: date) -> int:
    """Count older movements by subtraction, so only the footers of old Parquet files are read."""
    return moves.count() - _filter_moves_since(moves, day).count()


def _aggregate_flows(moves: DataFrame) -> DataFrame:
    dated_moves = moves.withColumn("received_on", F.col("received_at").cast("date"))
    return aggregate_daily_flows(dated_moves, within=["received_on"])


def _flow_sum_columns() -> list[Column]:
    return [sum_quantity(name).alias(name) for name in ("qty_in", "qty_out")]


def stock_balance_refresh(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Refresh a period's snapshots and return closing stock per site, product and day."""
    warehouse = Warehouse.scratch(spark)
    refresh_balances(Source(spark, data_dir).read("stock_moves"), warehouse, period)
    return warehouse.table(BALANCES).read()
