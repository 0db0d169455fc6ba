"""Data quality checks for deliveries that are missing from the timeline or distort its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import seconds_between
from tillbook.operators.joins import attach
from tillbook.operators.pick import last_per_key
from tillbook.periods import Period
from tillbook.plans.deliveries import (
    APPLY_ORDER,
    TIMELINE_KEY,
    get_latest_deliveries,
    get_timeline_revisions,
)
from tillbook.plans.sales import DELIVERY_SERVICES
from tillbook.season import ALL_DAYS
from tillbook.sources.source import Source

# Delivery milestones and their timestamp columns, in expected chronological order.
MILESTONES = {
    "open": "open_time",
    "print": "delivery_print_time",
    "cooking_finish": "delivery_cooking_finish_time",
    "send": "delivery_send_time",
    "actual": "delivery_actual_time",
    "close": "delivery_close_time",
}


def delivery_order_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with no order lines, and courier or pickup orders with no delivery record."""
    source = Source(spark, data_dir)
    site_day = F.struct("department", "open_date")
    is_delivery = F.col("delivery_service_type").isin(*DELIVERY_SERVICES)
    delivery_line_id = F.when(is_delivery, F.col("line_id"))
    orders_df = (
        source.read("order_lines")
        .groupBy("order_id")
        .agg(
            F.lit(True).alias("has_lines"),
            F.min_by(site_day, delivery_line_id).alias("ordered"),
        )
    )
    deliveries_df = get_latest_deliveries(
        source.read("deliveries"), site_day.alias("delivered")
    )
    problem = F.when(F.isnull("has_lines"), "no_lines").when(
        F.isnotnull("ordered") & F.isnull("delivered"), "no_delivery"
    )
    return (
        orders_df.join(deliveries_df, "order_id", "full_outer")
        .withColumns({"problem": problem, "place": F.coalesce("delivered", "ordered")})
        .filter("problem IS NOT NULL")
        .select("order_id", "problem", "place.*")
    )


def delivery_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find milestones timestamped earlier than the preceding non-null milestone."""
    milestone_structs = [
        F.when(
            F.isnotnull(column),
            F.struct(F.lit(name).alias("name"), F.col(column).alias("at")),
        )
        for name, column in MILESTONES.items()
    ]
    milestone_pairs = (
        F.struct(
            milestone_structs[i].alias("this"),
            F.coalesce(*reversed(milestone_structs[:i])).alias("previous"),
        )
        for i in range(1, len(milestone_structs))
    )
    deliveries_df = Source(spark, data_dir).read("deliveries")
    return (
        get_latest_deliveries(deliveries_df, "department", *MILESTONES.values())
        .select("order_id", "department", F.inline(F.array(*milestone_pairs)))
        .filter("this.at < previous.at")
        .select(
            "order_id",
            F.col("this.name").alias("milestone"),
            F.col("previous.name").alias("previous_milestone"),
            "department",
            seconds_between("this.at", "previous.at")
            .cast("double")
            .alias("seconds_early"),
        )
    )


def timeline_key_collisions(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Find timeline keys shared by multiple orders, of which the table retains only one."""
    source = Source(spark, data_dir)
    return (
        get_timeline_revisions(
            source.read("deliveries"), source.read("order_lines"), period
        )
        .groupBy(*TIMELINE_KEY, "order_id")
        .agg(F.max("revision").alias("revision"))
        .groupBy(*TIMELINE_KEY)
        .agg(
            F.count("*").alias("order_count"),
            F.max_by("order_id", F.struct(*APPLY_ORDER)).alias("kept_order_id"),
        )
        .filter("order_count > 1")
    )


def timeline_stale_rows(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Find timeline rows left stale when a later revision changed the key or was filtered out."""
    source = Source(spark, data_dir)
    deliveries_df = source.read("deliveries")
    revisions_df = get_timeline_revisions(
        deliveries_df, source.read("order_lines"), period
    )
    loaded_df = last_per_key(
        revisions_df.select(*TIMELINE_KEY, *APPLY_ORDER), TIMELINE_KEY, APPLY_ORDER
    )
    current_df = deliveries_df.groupBy("order_id").agg(
        F.max("revision").alias("current_revision")
    )
    return attach(loaded_df, current_df, ["order_id"], "inner").filter(
        "revision < current_revision"
    )
