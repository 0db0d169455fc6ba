"""Delivery orders: latest revisions, timelines and courier assignments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.filters import DateRange, Exclude, build_predicate
from tillbook.operators.joins import (
    Listed,
    broadcast_if_small,
    anti_join,
    filter_by_values,
    filter_to_range_of,
)
from tillbook.operators.merge import UpdateColumns
from tillbook.operators.pick import last_per_key
from tillbook.periods import Period
from tillbook.plans.sales import live_lines
from tillbook.session import checkpoint_rows

# Placeholder value in the courier column for customer pickup orders.
PICKUP_COURIER = "Самовывоз"
BY_COURIER = Exclude("delivery_courier", [None, PICKUP_COURIER])
COOKED = Exclude("delivery_cooking_finish_time", [None])

SITE_COURIER = ("department", "delivery_courier")
TIMELINE_COLUMNS = (
    "delivery_cooking_finish_time",
    "open_time",
    "delivery_print_time",
    "delivery_send_time",
    "delivery_actual_time",
    "delivery_close_time",
    "delivery_expected_time",
    "open_date",
    "delivery_source_key",
    "delivery_comment",
    "department",
    "delivery_region",
    "delivery_number",
    "delivery_customer_name",
    "delivery_phone",
    "delivery_address",
    "delivery_courier",
)
TIMELINE_KEY = ("department", "delivery_cooking_finish_time", "delivery_number")
APPLY_ORDER = ("revision", "order_id")
FIRST_SEEN_COLUMNS = ("open_time", "open_date", "delivery_region")
KEEP_FIRST_SEEN = UpdateColumns(
    on_update={name: f"old.{name}" for name in FIRST_SEEN_COLUMNS}
)


def get_latest_deliveries(
    deliveries_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``order_id``, ``revision`` and ``columns`` from each order's latest revision.

    Columns are projected before the shuffle, so passing a derived column is cheaper than its inputs.
    """
    projected_df = deliveries_df.select("order_id", "revision", *columns)
    return last_per_key(projected_df, ["order_id"], ["revision"])


def courier_deliveries(deliveries_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``get_latest_deliveries``, but only for orders whose latest revision has a courier."""
    has_courier = BY_COURIER.predicate().alias("by_courier")
    latest_df = get_latest_deliveries(deliveries_df, has_courier, *columns)
    return latest_df.filter("by_courier").drop("by_courier")


def is_late() -> Column:
    """Return whether the order was delivered after its expected time; null if either time is null."""
    return F.col("delivery_actual_time") > F.col("delivery_expected_time")


def get_timeline_revisions(
    deliveries_df: DataFrame,
    lines_df: DataFrame,
    period: Period,
    departments: Listed = (),
) -> DataFrame:
    """Return all cooked, courier-assigned revisions of the period's orders that have a live line.

    Orders without a live line are found using ids only. If those ids are small enough to broadcast,
    the wide revision rows are filtered without a shuffle.
    """
    predicate = build_predicate([DateRange.of("open_date", period), COOKED, BY_COURIER])
    deliveries_df = filter_by_values(deliveries_df, "department", departments)
    revisions_df = deliveries_df.filter(predicate).select(
        "order_id", "revision", *TIMELINE_COLUMNS
    )
    live_lines_df = live_lines(filter_to_range_of(lines_df, revisions_df, "order_id"))
    unmatched_ids_df = anti_join(
        revisions_df.select("order_id"), live_lines_df, ["order_id"]
    ).distinct()
    unmatched_ids_df = broadcast_if_small(checkpoint_rows(unmatched_ids_df))
    return anti_join(revisions_df, unmatched_ids_df, ["order_id"], unique=True)
