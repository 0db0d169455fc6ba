"""Streaming jobs that maintain delivery status and courier shifts from delivery revisions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.intervals import merge_spans
from tillbook.operators.joins import having_match
from tillbook.operators.merge import UpdateColumns
from tillbook.operators.pick import last_per_key
from tillbook.periods import Period
from tillbook.plans.deliveries import BY_COURIER, SITE_COURIER, is_late
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import CalendarPartitioning, IdRangePartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.streaming.batches import MicroBatch, start_stream

DELIVERY_STATUS = TableSpec(
    "delivery_status", ["order_id"], IdRangePartitioning("order_id")
)
SHIFTS = TableSpec(
    "courier_shifts",
    [*SITE_COURIER, "shift_end"],
    CalendarPartitioning("shift_end", "week"),
)
MAX_SHIFT_GAP = timedelta(hours=2)

# Timestamp column for each status, in precedence order (latest delivery stage first).
_STATUS_TIME_COLUMNS = {
    "closed": "delivery_close_time",
    "delivered": "delivery_actual_time",
    "on_way": "delivery_send_time",
    "cooked": "delivery_cooking_finish_time",
}
_UPDATE_IF_NEWER_REVISION = UpdateColumns(update_if="new.revision > old.revision")
_DEPARTURES = TableSpec(
    "courier_departures",
    ["order_id", *SITE_COURIER, "delivery_send_time"],
    CalendarPartitioning("delivery_send_time", "week"),
)


def start_status_stream(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the status of each order's highest revision. The target table is the only state."""
    status_exprs = (
        F.when(F.isnotnull(column), status)
        for status, column in _STATUS_TIME_COLUMNS.items()
    )
    revisions = deliveries.select(
        "order_id",
        "revision",
        *SITE_COURIER,
        F.coalesce(*status_exprs, F.lit("open")).alias("status"),
        F.coalesce(*_STATUS_TIME_COLUMNS.values(), "open_time").alias("status_time"),
        is_late().alias("is_late"),
    )
    return start_stream(
        "delivery_status", revisions, warehouse, _upsert_delivery_status, every
    )


def _upsert_delivery_status(batch: MicroBatch, warehouse: Warehouse) -> None:
    latest = last_per_key(batch.rows, ["order_id"], ["revision"])
    warehouse.table(DELIVERY_STATUS).upsert(latest, _UPDATE_IF_NEWER_REVISION)


def start_shift_stream(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize courier departures into shifts. Late data may extend a shift or merge two."""
    departed = deliveries.filter(
        BY_COURIER.predicate() & F.isnotnull("delivery_send_time")
    )
    departures = departed.select(*_DEPARTURES.key)
    return start_stream("courier_shifts", departures, warehouse, _extend_shifts, every)


def _extend_shifts(batch: MicroBatch, warehouse: Warehouse) -> None:
    """Merge new departures with the same couriers' shifts that are recent enough to be affected."""
    table = warehouse.table(SHIFTS)
    with batch.first_sights(batch.rows, warehouse.table(_DEPARTURES)) as new_departures:
        if not batch.is_new_to(table):
            return
        new_spans = new_departures.selectExpr(
            *SITE_COURIER,
            "delivery_send_time AS start",
            "delivery_send_time AS end",
            "1L AS departure_count",
        )
        if not table.exists():
            table.replace(_sessionize_shifts(new_spans), batch.progress)
            return
        (first_day,) = new_spans.agg(
            (F.min("start") - MAX_SHIFT_GAP).cast("date")
        ).first()
        candidate_shifts = table.read_days(Period(first_day or date.max, date.max))
        old_shifts = checkpoint_rows(
            having_match(candidate_shifts, new_spans, SITE_COURIER)
        )
        old_spans = old_shifts.withColumnsRenamed(
            {"shift_start": "start", "shift_end": "end"}
        )
        new_shifts = checkpoint_rows(
            _sessionize_shifts(new_spans.unionByName(old_spans))
        )
        table.swap(
            old_shifts.exceptAll(new_shifts),
            new_shifts.exceptAll(old_shifts),
            batch.progress,
        )


def _sessionize_shifts(spans: DataFrame) -> DataFrame:
    shifts = merge_spans(spans, SITE_COURIER, {"departure_count": F.sum}, MAX_SHIFT_GAP)
    return shifts.selectExpr(
        *SITE_COURIER, "start AS shift_start", "end AS shift_end", "departure_count"
    )


def stream_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status stream to completion and return the latest status of each delivery."""
    warehouse = Warehouse.scratch(spark)
    start_status_stream(
        Source(spark, data_dir).stream("deliveries"), warehouse
    ).awaitTermination()
    return warehouse.table(DELIVERY_STATUS).read()


def stream_courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shift stream to completion and return the courier shifts table."""
    warehouse = Warehouse.scratch(spark)
    start_shift_stream(
        Source(spark, data_dir).stream("deliveries"), warehouse
    ).awaitTermination()
    return warehouse.table(SHIFTS).read()
