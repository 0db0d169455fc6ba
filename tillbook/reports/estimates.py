"""Approximate metrics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.identifiers import normalize_phone
from tillbook.functions.times import seconds_between, week_start
from tillbook.periods import Period
from tillbook.plans.customers import get_customer_orders
from tillbook.plans.deliveries import courier_deliveries, get_latest_deliveries
from tillbook.plans.sales import DISCOUNT_KEY, SITE_DAY, filter_site_day_lines
from tillbook.season import ALL_DAYS
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

ORDER_SKETCHES = TableSpec(
    "order_sketches", DISCOUNT_KEY, CalendarPartitioning("oper_day", "month")
)

# 2^13 registers take at most 8 KiB and give a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_LEVEL_BY_GROUPING_ID = ["site_week", "site", "week", "total"]


def store_order_sketches(lines: DataFrame, warehouse: Warehouse) -> None:
    """Upsert HLL order sketches per site, day and discount type. Input must cover complete days."""
    grouped_lines = filter_site_day_lines(lines).groupBy(*DISCOUNT_KEY)
    warehouse.table(ORDER_SKETCHES).upsert(
        grouped_lines.agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
        )
    )


def roll_up_orders(sketches: DataFrame) -> DataFrame:
    """Roll up line counts and approximate distinct orders by site-week, site, week and total."""
    line_count = F.sum("line_count").alias("line_count")
    return (
        sketches.groupBy("department", week_start("oper_day").alias("week_start"))
        .agg(line_count, F.hll_union_agg("orders").alias("orders"))
        .cube("department", "week_start")
        .agg(
            F.get(F.lit(_LEVEL_BY_GROUPING_ID), F.grouping_id().cast("int")).alias(
                "level"
            ),
            line_count,
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
        .select("level", "department", "week_start", "line_count", "approx_orders")
    )


def approx_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily order sketches to four levels, as distinct counts are not additive."""
    warehouse = Warehouse.scratch(spark)
    store_order_sketches(Source(spark, data_dir).read("order_lines"), warehouse)
    return roll_up_orders(warehouse.table(ORDER_SKETCHES).read())


def approx_active_customers(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS, span_days: int = 28
) -> DataFrame:
    """Count orders and approximate distinct customers per site and day over a trailing window."""
    deliveries = Source(spark, data_dir).read("deliveries")
    window_end_dates = F.sequence("open_date", F.date_add("open_date", span_days - 1))
    return (
        get_customer_orders(deliveries, "department", "open_date")
        .dropna()
        .groupBy("department", "open_date")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer", _HLL_LG_CONFIG_K).alias("customers"),
        )
        .withColumn("oper_day", F.explode(window_end_dates))
        .filter(period.holds("oper_day"))
        .groupBy(*SITE_DAY)
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per site and region, for setting promised times."""
    group_keys = ["department", "delivery_region"]
    seconds = seconds_between("open_time", "delivery_actual_time").cast("double")
    quantiles = F.percentile_approx(
        "seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    deliveries = Source(spark, data_dir).read("deliveries")
    return (
        courier_deliveries(deliveries, *group_keys, seconds.alias("seconds"))
        .filter("seconds >= 0")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("delivery_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_frequent_phones(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find likely placeholder or shared phone numbers: those on at least ``1 / one_in`` of orders.

    Deduplicating to each order's latest revision already requires a shuffle, and counting per phone
    is cheaper than that, so the counts are exact rather than estimated from a sketch.
    """
    phone = normalize_phone("delivery_phone").alias("phone")
    phone_counts = (
        get_latest_deliveries(Source(spark, data_dir).read("deliveries"), phone)
        .filter("phone IS NOT NULL")
        .groupBy("phone")
        .agg(F.count("*").alias("approx_orders"))
    )
    total_orders = phone_counts.agg(F.sum("approx_orders")).scalar()
    return phone_counts.withColumn("total_orders", total_orders).filter(
        F.col("approx_orders") * one_in >= F.col("total_orders")
    )
