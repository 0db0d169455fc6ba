"""Streaming jobs that maintain the CRM order and delivery timeline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.numbers import sum_money
from tillbook.operators.merge import (
    UpdateColumns,
    additive_updates,
    conditional_updates,
)
from tillbook.operators.pick import last_per_key
from tillbook.plans import layouts
from tillbook.plans.crm import CRM_MONEY_COLUMNS
from tillbook.plans.deliveries import TIMELINE_COLUMNS, TIMELINE_KEY
from tillbook.plans.landed import ARRIVAL_ORDER, get_accepted_rows, validate_responses
from tillbook.plans.sales import live_lines
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import IdRangePartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.streaming.batches import MicroBatch, start_stream
from tillbook.targets import CRM_TIMELINE, build_response_table_spec

ORDERS = TableSpec("crm_matched_orders", ["order_id"], IdRangePartitioning("order_id"))
REJECTED_TIMELINES = build_response_table_spec("crm_delivery_timeline_refused")

_DELIVERY_COLUMNS = (
    "revision",
    "delivery_customer_name",
    "delivery_phone",
    "delivery_close_time",
)
_MERGE_LINES_AND_DELIVERY = UpdateColumns(
    on_update={
        **additive_updates("line_count", *CRM_MONEY_COLUMNS),
        **conditional_updates(
            "old.line_id IS NULL OR new.line_id < old.line_id", "line_id", "department"
        ),
        **conditional_updates(
            "old.revision IS NULL OR new.revision > old.revision", *_DELIVERY_COLUMNS
        ),
    }
)
_UPDATE_IF_NEWER_RESPONSE = UpdateColumns(
    update_if="old.response_id IS NULL OR new.response_id > old.response_id"
)


def start_order_stream(
    lines: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Merge order lines and delivery revisions into one row per order, in any arrival order.

    Unlike a stream-stream join, this buffers no raw rows in state, and multiple revisions
    cannot fan out lines and inflate the totals.
    """
    order_lines = live_lines(lines).select(
        "order_id", "line_id", "department", *CRM_MONEY_COLUMNS
    )
    revisions = deliveries.select("order_id", *_DELIVERY_COLUMNS)
    events = order_lines.unionByName(revisions, allowMissingColumns=True)
    return start_stream("crm_orders", events, warehouse, _match_orders, every)


def _match_orders(batch: MicroBatch, warehouse: Warehouse) -> None:
    aggregated = batch.rows.groupBy("order_id").agg(
        F.min_by(F.struct("line_id", "department"), "line_id").alias("first_line"),
        F.count("line_id").alias("line_count"),
        *(sum_money(name).alias(name) for name in CRM_MONEY_COLUMNS),
        F.max_by(F.struct(*_DELIVERY_COLUMNS), "revision").alias("delivery"),
    )
    updates = aggregated.select(
        "order_id", "first_line.*", "line_count", *CRM_MONEY_COLUMNS, "delivery.*"
    )
    batch.add_to(warehouse.table(ORDERS), updates, _MERGE_LINES_AND_DELIVERY)


def read_matched_orders(warehouse: Warehouse) -> DataFrame:
    """Return orders with at least one line, excluding deliveries whose lines have not arrived."""
    return warehouse.table(ORDERS).read().filter("line_count > 0").drop("line_id")


def start_timeline_stream(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert timeline responses, allowing out-of-order arrival, and record rejected responses."""
    validated = validate_responses(responses, layouts.TIMELINE)
    return start_stream("crm_timeline", validated, warehouse, _load_timelines, every)


def _load_timelines(batch: MicroBatch, warehouse: Warehouse) -> None:
    validated = checkpoint_rows(batch.rows)
    rejected = validated.filter("refusal IS NOT NULL").select(
        "response_id", "fetched_at", "refusal"
    )
    warehouse.table(REJECTED_TIMELINES).upsert(rejected)

    accepted = get_accepted_rows(validated).select(*TIMELINE_COLUMNS, *ARRIVAL_ORDER)
    latest = last_per_key(accepted, TIMELINE_KEY, ARRIVAL_ORDER).drop("position")
    warehouse.table(CRM_TIMELINE).upsert(
        warehouse.stamped(latest), _UPDATE_IF_NEWER_RESPONSE
    )


def stream_crm_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order stream to completion and return orders with totals and contact details."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    streams = source.stream("order_lines"), source.stream("deliveries")
    start_order_stream(*streams, warehouse).awaitTermination()
    return read_matched_orders(warehouse)


def stream_landed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timeline stream to completion and return the CRM timeline table."""
    warehouse = Warehouse.scratch(spark)
    responses = Source(spark, data_dir).stream("report_responses")
    start_timeline_stream(responses, warehouse).awaitTermination()
    return warehouse.table(CRM_TIMELINE).read().drop("updated_at")
