"""Courier performance and trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_ratio
from tillbook.functions.times import seconds_between
from tillbook.operators.intervals import merge_spans
from tillbook.operators.joins import attach
from tillbook.plans.deliveries import SITE_COURIER, courier_deliveries, is_late
from tillbook.session import checkpoint_rows
from tillbook.sources.source import Source


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery volume, late count and mean ride time for each courier.

    ``ride_index`` normalizes ride time by the mean for the same site and regions, so couriers
    serving distant regions are not penalized. A value below 1 is faster than average.
    """
    region_keys = ["department", "delivery_region"]
    grain = [*region_keys, "delivery_courier", "open_date"]
    daily_stats = checkpoint_rows(
        courier_deliveries(
            Source(spark, data_dir).read("deliveries"),
            *grain,
            seconds_between("delivery_send_time", "delivery_actual_time").alias(
                "seconds"
            ),
            is_late().alias("late"),
        )
        .filter("seconds > 0")
        .groupBy(*grain)
        .agg(
            F.count("*").alias("rides"),
            F.count_if("late").alias("late"),
            F.sum("seconds").alias("seconds"),
        )
    )
    mean_ride_seconds = safe_ratio(F.sum("seconds"), F.sum("rides"))
    region_baselines = daily_stats.groupBy(*region_keys).agg(
        mean_ride_seconds.alias("norm")
    )
    return (
        attach(daily_stats, region_baselines, region_keys, "inner")
        .groupBy(*SITE_COURIER)
        .agg(
            F.sum("rides").alias("delivery_count"),
            F.count_distinct("open_date").alias("days_worked"),
            F.sum("late").alias("late_count"),
            mean_ride_seconds.alias("mean_ride_seconds"),
            safe_ratio(F.sum("seconds"), F.sum(F.col("rides") * F.col("norm"))).alias(
                "ride_index"
            ),
        )
    )


def courier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each courier's overlapping rides into trips and compute the idle time before each."""
    rides = courier_deliveries(
        Source(spark, data_dir).read("deliveries"),
        *SITE_COURIER,
        F.col("delivery_send_time").alias("start"),
        F.col("delivery_actual_time").alias("end"),
    ).filter(F.col("end") >= F.col("start"))
    trips = merge_spans(
        rides.withColumn("orders", F.lit(1)),
        SITE_COURIER,
        {"orders": F.sum, "order_id": F.min},
    )
    return trips.select(
        *SITE_COURIER,
        F.col("start").alias("trip_start"),
        F.col("end").alias("trip_end"),
        F.col("orders").alias("order_count"),
        F.col("order_id").alias("first_order_id"),
        seconds_between("previous_end", "start").cast("double").alias("idle_seconds"),
    )
