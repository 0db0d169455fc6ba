"""Data quality checks for filtered, deduplicated and late-arriving rows in the sales loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY_TYPE, sum_money, zero_if_null
from tillbook.functions.text import is_non_empty
from tillbook.operators.report import Measure, Report
from tillbook.periods import Period
from tillbook.plans import sales
from tillbook.plans.crm import CRM_KEY, build_crm_report
from tillbook.season import ALL_DAYS, CLOSED_DAYS
from tillbook.sources.source import Source


def sales_filter_funnel(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Aggregate lines, orders and revenue by site and the first report filter that drops them."""
    predicates = {
        "out_of_period": period.holds("open_date"),
        "order_deleted": sales.ORDER_NOT_DELETED.predicate(),
        "line_deleted": sales.LINE_NOT_DELETED.predicate(),
        "reversed": sales.NOT_REVERSED.predicate(),
        "other_order_type": sales.COURIER_OR_PICKUP.predicate(),
        "no_department": is_non_empty("department"),
    }
    failure_reasons = (
        F.when(predicate, None).otherwise(reason)
        for reason, predicate in predicates.items()
    )
    lines_df = Source(spark, data_dir).read("order_lines")
    funnel_report = Report(
        ["department", "outcome"],
        [Measure("line_count", "count", "order_id"), sales.ORDERS, sales.REVENUE],
    )
    return funnel_report.run(
        lines_df.withColumn("outcome", F.coalesce(*failure_reasons, F.lit("kept")))
    )


def crm_key_collisions(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Find CRM keys shared by multiple report rows, with the revenue retained and lost."""
    source = Source(spark, data_dir)
    report_df = build_crm_report(
        source.read("order_lines"), source.read("deliveries"), period
    )
    retained_revenue = zero_if_null(F.max_by("dish_sum_int", "line_id"))
    return (
        report_df.groupBy(*CRM_KEY)
        .agg(
            F.count("*").alias("report_rows"),
            retained_revenue.alias("kept_revenue"),
            (sum_money("dish_sum_int") - retained_revenue)
            .cast(MONEY_TYPE)
            .alias("lost_revenue"),
        )
        .filter("report_rows > 1")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days from business day to arrival, to size each job's lookback window."""
    source = Source(spark, data_dir)

    def arrival_lag_days(business_day_col: str) -> Column:
        return F.datediff("received_at", business_day_col).alias("lag_days")

    def build_histogram(source_name: str, lags_df: DataFrame) -> DataFrame:
        counts_df = lags_df.filter("lag_days IS NOT NULL").groupBy("lag_days").count()
        return counts_df.selectExpr(
            f"'{source_name}' AS source", "lag_days", "count AS row_count"
        )

    lines_df = source.read("order_lines").select(arrival_lag_days("open_date"))
    revisions_df = source.read("deliveries").select(
        "order_id", "revision", arrival_lag_days("open_date")
    )
    moves_df = source.read("stock_moves").select(
        "move_id", arrival_lag_days("accounting_day")
    )

    source_window = Window.partitionBy("source")
    cumulative_count = F.sum("row_count").over(source_window.orderBy("lag_days"))
    return (
        build_histogram("order_lines", lines_df)
        .union(build_histogram("deliveries", revisions_df.distinct()))
        .union(build_histogram("stock_moves", moves_df.distinct()))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("row_count").over(source_window)
        )
    )
