"""Streaming jobs that maintain the daily margin and hourly order tables from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.numbers import sum_money
from tillbook.operators.joins import drop_null_keys
from tillbook.operators.merge import UpdateColumns, additive_updates
from tillbook.plans.margin import UPDATE_LOADED_TYPES, aggregate_margin
from tillbook.plans.sales import COURIER_OR_PICKUP, SITE_HOUR, live_lines
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.streaming.batches import MicroBatch, start_stream
from tillbook.targets import HOURLY, MARGIN

MAX_LATENESS_DAYS = 7
TOO_LATE_LINES = TableSpec(
    "order_lines_too_late", ["line_id"], CalendarPartitioning("received_at", "month")
)

_COUNTED_ORDERS = TableSpec(
    "orders_hourly_counted",
    [*SITE_HOUR, "order_id"],
    CalendarPartitioning("oper_day", "week"),
)
_INCREMENT_HOURLY_TOTALS = UpdateColumns(
    on_update=additive_updates("orders_count", "revenue", "discount")
)


def start_margin_stream(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep running totals per site and day in Spark's state, and upsert those that change."""
    return start_stream(
        "margin", aggregate_margin(lines), warehouse, _write_margin, every
    )


def _write_margin(batch: MicroBatch, warehouse: Warehouse) -> None:
    warehouse.table(MARGIN).upsert(warehouse.stamped(batch.rows), UPDATE_LOADED_TYPES)


def start_hourly_stream(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Increment hourly totals from order lines, counting each order once per site and hour.

    Lines more than ``MAX_LATENESS_DAYS`` days late are written to a separate table instead.
    """
    filtered_lines = drop_null_keys(
        live_lines(lines).filter(COURIER_OR_PICKUP.predicate()), SITE_HOUR
    )
    columns = ("line_id", "order_id", "dish_sum_int", "discount_sum", "received_at")
    return start_stream(
        "hourly",
        filtered_lines.select(*SITE_HOUR, *columns),
        warehouse,
        _update_hourly_totals,
        every,
    )


def _update_hourly_totals(batch: MicroBatch, warehouse: Warehouse) -> None:
    is_too_late = F.datediff("received_at", "oper_day") > MAX_LATENESS_DAYS
    late_lines_table = warehouse.table(TOO_LATE_LINES)
    if batch.is_new_to(late_lines_table):
        late_lines_table.append(batch.rows.filter(is_too_late), batch.progress)

    lines = batch.rows.filter(~is_too_late)
    orders = lines.select(*_COUNTED_ORDERS.key)
    with batch.first_sights(orders, warehouse.table(_COUNTED_ORDERS)) as new_orders:
        increments = (
            lines.drop("order_id")
            .unionByName(new_orders, allowMissingColumns=True)
            .groupBy(*SITE_HOUR)
            .agg(
                F.count("order_id").alias("orders_count"),
                sum_money("dish_sum_int").alias("revenue"),
                sum_money("discount_sum").alias("discount"),
            )
        )
        batch.add_to(
            warehouse.table(HOURLY),
            warehouse.stamped(increments),
            _INCREMENT_HOURLY_TOTALS,
        )


def stream_margin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the margin stream to completion and return the daily margin table."""
    warehouse = Warehouse.scratch(spark)
    start_margin_stream(
        Source(spark, data_dir).stream("order_lines"), warehouse
    ).awaitTermination()
    return warehouse.table(MARGIN).read().drop("updated_at")


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly stream to completion and return the hourly order table."""
    warehouse = Warehouse.scratch(spark)
    start_hourly_stream(
        Source(spark, data_dir).stream("order_lines"), warehouse
    ).awaitTermination()
    return warehouse.table(HOURLY).read().drop("updated_at")
