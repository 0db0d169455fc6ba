"""Streaming job that maintains the stock table, handling late and duplicate movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.merge import (
    UpdateColumns,
    additive_updates,
    conditional_updates,
)
from tillbook.plans.stock import (
    PRODUCT_DETAILS,
    STOCK_COLUMNS,
    STOCK_FIELDS,
    with_stock_key_columns,
    aggregate_by_stock_key,
)
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.streaming.batches import MicroBatch, start_stream
from tillbook.targets import STOCK

# Duplicates are exact copies, so deduplication only checks the partition for the week in which
# the movement was first received.
_SEEN_MOVES = TableSpec(
    "stock_moves_seen",
    ["move_id", "received_on"],
    CalendarPartitioning("received_on", "week"),
)
# Store the lowest move_id per key to decide whether a late movement overrides the product details.
_INCREMENT_STOCK_TOTALS = UpdateColumns(
    on_update={
        "oper_day": "greatest(old.oper_day, new.oper_day)",
        **additive_updates("turnover"),
        **conditional_updates("new.move_id < old.move_id", "move_id", *PRODUCT_DETAILS),
    }
)


def start_stock_stream(
    moves: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add each movement to its stock key's totals exactly once.

    Late and duplicate movements are handled without a lookback window.
    """
    received_on = F.col("received_at").cast("date").alias("received_on")
    keyed_moves = with_stock_key_columns(moves).select(
        "move_id", received_on, *STOCK_FIELDS, "amount"
    )
    return start_stream("stock", keyed_moves, warehouse, _update_stock_totals, every)


def _update_stock_totals(batch: MicroBatch, warehouse: Warehouse) -> None:
    with batch.first_sights(batch.rows, warehouse.table(_SEEN_MOVES)) as new_moves:
        increments = warehouse.stamped(aggregate_by_stock_key(new_moves, "move_id"))
        batch.add_to(warehouse.table(STOCK), increments, _INCREMENT_STOCK_TOTALS)


def stream_stock_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock stream to completion and return the stock transactions table."""
    warehouse = Warehouse.scratch(spark)
    start_stock_stream(
        Source(spark, data_dir).stream("stock_moves"), warehouse
    ).awaitTermination()
    return warehouse.table(STOCK).read().select(*STOCK_COLUMNS)
