"""Profitability reports comparing sales with payroll and advertising costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY_TYPE, sum_money, zero_if_null, safe_ratio
from tillbook.functions.times import week_start
from tillbook.operators.ranks import with_rank
from tillbook.plans.deliveries import courier_deliveries
from tillbook.plans.payroll import get_payroll_costs
from tillbook.plans.sales import SALES_METRICS, SITE_DAY, aggregate_site_day_sales
from tillbook.sources.source import Source


def _join_sales_and_payroll(source: Source, how: str) -> DataFrame:
    sales = aggregate_site_day_sales(source.read("order_lines"))
    return sales.join(
        get_payroll_costs(source.read("payroll_grid")), list(SITE_DAY), how
    )


def daily_site_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily site profit after goods, labour and advertising; missing values count as 0."""
    metric_columns = [*SALES_METRICS, "labour", "advertising"]
    return (
        _join_sales_and_payroll(Source(spark, data_dir), "full_outer")
        .withColumns(
            {"has_sales": F.isnotnull("revenue"), "has_payroll": F.isnotnull("labour")}
        )
        .withColumns(
            {name: zero_if_null(name).cast(MONEY_TYPE) for name in metric_columns}
        )
        .selectExpr(
            *SITE_DAY,
            *metric_columns,
            f"CAST(revenue - discount - product_cost - labour - advertising AS {MONEY_TYPE}) AS profit",
            "has_sales",
            "has_payroll",
        )
    )


def weekly_labour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites weekly by labour share of net revenue, using days with both sales and payroll."""
    weekly_totals = (
        _join_sales_and_payroll(Source(spark, data_dir), "inner")
        .groupBy("department", week_start("oper_day").alias("week_start"))
        .agg(
            F.count("*").alias("day_count"),
            sum_money(F.col("revenue") - F.col("discount")).alias("net_revenue"),
            sum_money("labour").alias("labour"),
        )
        # Convert to whole cents, which doubles represent exactly, so equal shares rank equally.
        .withColumn(
            "labour_share",
            safe_ratio(F.col("labour") * 100, F.col("net_revenue") * 100),
        )
    )
    return with_rank(weekly_totals, "share_rank", ["week_start"], "labour_share")


def courier_cost_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute courier pay per completed delivery for each site and day."""
    source = Source(spark, data_dir)
    completed_deliveries = courier_deliveries(
        source.read("deliveries"),
        "department",
        F.col("open_date").alias("oper_day"),
        "delivery_courier",
        "delivery_actual_time",
    ).dropna()
    pay = get_payroll_costs(source.read("payroll_grid")).selectExpr(
        *SITE_DAY, "fot_kur AS courier_pay"
    )
    return (
        completed_deliveries.groupBy(*SITE_DAY)
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_distinct("delivery_courier").alias("courier_count"),
        )
        .join(pay, list(SITE_DAY), "left")
        .withColumn("cost_per_delivery", safe_ratio("courier_pay", "delivery_count"))
    )


def ad_budget_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's least-squares fit and correlation of daily revenue against ad budget."""
    budget, revenue = "reklama_budget", "revenue"
    budget_varies, revenue_varies = (
        F.min(name) < F.max(name) for name in (budget, revenue)
    )
    correlation = F.covar_pop(revenue, budget) / (
        F.stddev_pop(revenue) * F.stddev_pop(budget)
    )
    return (
        _join_sales_and_payroll(Source(spark, data_dir), "inner")
        .groupBy("department")
        .agg(
            F.count("*").alias("day_count"),
            F.when(budget_varies, F.regr_slope(revenue, budget)).alias("slope"),
            F.when(budget_varies, F.regr_intercept(revenue, budget)).alias("intercept"),
            F.when(budget_varies & revenue_varies, correlation).alias("correlation"),
        )
    )
