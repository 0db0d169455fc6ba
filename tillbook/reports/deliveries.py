"""Delivery reports: stage durations, on-time rates and kitchen load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null, safe_ratio
from tillbook.functions.times import seconds_between, time_bucket, week_start
from tillbook.operators.joins import attach
from tillbook.operators.ranks import exact_quantiles
from tillbook.operators.report import Report
from tillbook.operators.running import with_running_aggregate
from tillbook.periods import Period
from tillbook.plans.deliveries import (
    TIMELINE_COLUMNS,
    courier_deliveries,
    get_latest_deliveries,
    is_late,
    get_timeline_revisions,
)
from tillbook.plans.sales import SITE_HOUR, live_lines, count_orders_per_hour
from tillbook.season import ALL_DAYS
from tillbook.session import checkpoint_rows
from tillbook.sources.source import Source

# Start and end timestamp columns for each delivery stage.
DELIVERY_STAGES = {
    "cooking": ("open_time", "delivery_cooking_finish_time"),
    "waiting": ("delivery_cooking_finish_time", "delivery_send_time"),
    "riding": ("delivery_send_time", "delivery_actual_time"),
    "total": ("open_time", "delivery_actual_time"),
}


def delivery_timeline_report(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Return all distinct states of a period's courier deliveries, without merging them by key."""
    source = Source(spark, data_dir)
    revisions = get_timeline_revisions(
        source.read("deliveries"), source.read("order_lines"), period
    )
    return Report(TIMELINE_COLUMNS).run(revisions)


def delivery_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact p50 and p90 duration of each stage, per site and week."""
    group_keys = ["department", "week_start", "stage"]
    durations = checkpoint_rows(
        courier_deliveries(
            Source(spark, data_dir).read("deliveries"),
            "department",
            week_start("open_date").alias("week_start"),
            *(
                seconds_between(*bounds).alias(stage)
                for stage, bounds in DELIVERY_STAGES.items()
            ),
        )
        .filter("week_start IS NOT NULL")
        .drop("order_id", "revision")
    )
    stages = durations.unpivot(
        group_keys[:2], list(DELIVERY_STAGES), "stage", "seconds"
    ).filter("seconds >= 0")
    means = stages.groupBy(*group_keys).agg(
        F.count("*").alias("delivery_count"),
        safe_ratio(F.sum("seconds"), F.count("*")).alias("mean_seconds"),
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    quantiles = exact_quantiles(stages, group_keys, "seconds", percentiles)
    return attach(means, quantiles, group_keys, "inner").withColumns(
        {name: F.col(name).cast("double") for name in percentiles}
    )


def delivery_on_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate of courier deliveries per site, day and region."""
    source = Source(spark, data_dir)
    group_keys = ["department", "open_date", "delivery_region"]
    delay = seconds_between("delivery_expected_time", "delivery_actual_time").alias(
        "delay"
    )
    live_orders = live_lines(source.read("order_lines")).select("order_id").distinct()
    is_delayed = F.col("delay") > 0
    return (
        courier_deliveries(source.read("deliveries"), *group_keys, delay)
        .filter("delay IS NOT NULL")
        .join(live_orders, "order_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(is_delayed).alias("late_count"),
            safe_ratio(F.count_if(~is_delayed), F.count("*")).alias("on_time_share"),
            safe_ratio(
                F.sum(F.when(is_delayed, F.col("delay"))), F.count_if(is_delayed)
            ).alias("mean_late_seconds"),
        )
    )


def kitchen_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent orders per kitchen and day, and when the peak was first reached."""
    orders = get_latest_deliveries(
        Source(spark, data_dir).read("deliveries"),
        "department",
        "open_date",
        *DELIVERY_STAGES["cooking"],
    ).filter("department IS NOT NULL AND delivery_cooking_finish_time > open_time")
    # Emit a +1 event when an order opens and a -1 event when cooking finishes. Only the
    # opening event has a business day.
    deltas = checkpoint_rows(
        orders.selectExpr(
            "department",
            """stack(2, open_time, open_date, 1, delivery_cooking_finish_time, NULL, -1)
                AS (moment, open_date, change)""",
        )
        .groupBy("department", "moment", "open_date")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_running_aggregate(
        deltas,
        "level",
        F.sum,
        F.col("change"),
        group=["department"],
        order="moment",
        slot=time_bucket("moment", hours=1),
    )
    return (
        concurrency.filter("open_date IS NOT NULL")
        .groupBy("department", "open_date")
        .agg(
            F.sum("change").alias("order_count"),
            F.max("level").alias("peak_orders"),
            F.min_by("moment", F.struct(-F.col("level"), "moment")).alias("peak_time"),
        )
    )


def lateness_by_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate and mean cooking time by site and hourly order count."""
    source = Source(spark, data_dir)
    cooking_seconds = seconds_between(*DELIVERY_STAGES["cooking"])
    hourly_stats = (
        courier_deliveries(
            source.read("deliveries"),
            "department",
            F.col("open_date").alias("oper_day"),
            F.hour("open_time").alias("hour"),
            is_late().alias("late"),
            F.when(cooking_seconds >= 0, cooking_seconds).alias("cooking"),
        )
        .dropna(subset=[*SITE_HOUR, "late"])
        .groupBy(*SITE_HOUR)
        .agg(
            F.count("*").alias("delivered"),
            F.count_if("late").alias("late"),
            F.count("cooking").alias("cooked"),
            F.sum("cooking").alias("cooking"),
        )
    )
    return (
        hourly_stats.join(
            count_orders_per_hour(source.read("order_lines")), list(SITE_HOUR), "left"
        )
        .groupBy("department", zero_if_null("orders_count").alias("hour_load"))
        .agg(
            F.sum("delivered").alias("delivery_count"),
            safe_ratio(F.sum("late"), F.sum("delivered")).alias("late_share"),
            safe_ratio(F.sum("cooking"), F.sum("cooked")).alias("mean_cooking_seconds"),
        )
    )
