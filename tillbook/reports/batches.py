"""Production batch reports: age, consumption, and reconciliation against manual counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import (
    QUANTITY_TYPE,
    zero_if_null,
    sum_quantity,
    safe_ratio,
)
from tillbook.operators.fifo import compute_fifo_closing
from tillbook.operators.joins import drop_null_keys
from tillbook.plans.stock import SITE_PRODUCT, aggregate_daily_flows, sum_daily_quantity
from tillbook.season import TODAY
from tillbook.sources.source import Source

_PRODUCT_DAY = [*SITE_PRODUCT, "day"]


def _read_manual_counts(source: Source) -> DataFrame:
    return sum_daily_quantity(
        source.read("batch_manual_anchor"), "anchor_day", "qty_fact"
    )


def stock_shrinkage_ranking(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each site's top products by shortage (planned minus manually counted quantity).

    Quantities are summed across batches before comparison, so a correct count recorded under the
    wrong production day is not reported as a shortage.
    """
    source = Source(spark, data_dir)
    plan = sum_daily_quantity(
        source.read("batch_daily_lifecycle"), "snapshot_day", "qty_closing"
    )
    rank_window = Window.partitionBy("department").orderBy(
        F.desc("shortage_qty"), "product_num"
    )
    return (
        _read_manual_counts(source)
        .join(plan, _PRODUCT_DAY, "left")
        .groupBy(*SITE_PRODUCT)
        .agg(
            F.count("*").alias("count_days"),
            sum_quantity("qty_closing").alias("plan_qty"),
            sum_quantity("qty_fact").alias("fact_qty"),
        )
        .withColumn(
            "shortage_qty", (F.col("plan_qty") - F.col("fact_qty")).cast(QUANTITY_TYPE)
        )
        .filter("shortage_qty > 0")
        .select(
            "department",
            F.row_number().over(rank_window).alias("position"),
            "product_num",
            "count_days",
            "plan_qty",
            "fact_qty",
            "shortage_qty",
            safe_ratio("shortage_qty", "plan_qty").alias("shortage_rate"),
        )
        .filter(F.col("position") <= top)
    )


def stock_count_to_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each manual count against the previous count plus net movements in between."""
    source = Source(spark, data_dir)
    product_window = Window.partitionBy(*SITE_PRODUCT).orderBy("day")
    running_net_qty = zero_if_null(
        F.sum(F.col("qty_in") - F.col("qty_out")).over(product_window)
    )
    return (
        _read_manual_counts(source)
        .join(
            aggregate_daily_flows(source.read("stock_moves")),
            _PRODUCT_DAY,
            "full_outer",
        )
        .withColumn("moved_so_far", running_net_qty)
        .filter("qty_fact IS NOT NULL")
        .select(
            *SITE_PRODUCT,
            F.col("day").alias("anchor_day"),
            F.lag("day").over(product_window).alias("previous_day"),
            F.lag("qty_fact").over(product_window).alias("previous_qty"),
            (F.col("moved_so_far") - F.lag("moved_so_far").over(product_window))
            .cast(QUANTITY_TYPE)
            .alias("moved_qty"),
            F.col("qty_fact").alias("counted_qty"),
        )
        .filter("previous_day IS NOT NULL")
        .withColumn(
            "variance_qty",
            F.expr("counted_qty - previous_qty - moved_qty").cast(QUANTITY_TYPE),
        )
    )


def batch_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing quantity and batch age statistics per site, product and day."""
    group_keys = [*SITE_PRODUCT, "snapshot_day"]
    batches = drop_null_keys(
        Source(spark, data_dir).read("batch_daily_lifecycle"), group_keys
    )
    age_days = F.datediff("snapshot_day", "production_day")
    quantity = F.col("qty_closing")
    has_age = F.isnotnull("age")
    return (
        batches.filter(quantity > 0)
        .distinct()
        .groupBy(*group_keys, F.when(age_days >= 0, age_days).alias("age"))
        .agg(F.sum(quantity).alias("qty_closing"))
        .groupBy(*group_keys)
        .agg(
            sum_quantity(quantity).alias("qty_on_hand"),
            sum_quantity(F.when(~has_age, quantity)).alias("qty_undated"),
            F.count("age").alias("batch_count"),
            F.max("age").alias("oldest_age_days"),
            safe_ratio(
                F.sum(quantity * F.col("age")), F.sum(F.when(has_age, quantity))
            ).alias("mean_age_days"),
        )
    )


def stock_fifo_batches(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute daily FIFO closing quantities per batch, treating each day's inflow as one batch."""
    moves = (
        Source(spark, data_dir)
        .read("stock_moves")
        .filter(F.col("accounting_day") <= today)
    )
    flows = aggregate_daily_flows(moves).withColumn("production_day", F.col("day"))
    return compute_fifo_closing(flows, SITE_PRODUCT, F.lit(today))
