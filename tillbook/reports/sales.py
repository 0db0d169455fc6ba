"""Sales reports per site by channel, service, hour, discount type and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY_TYPE, sum_money, zero_if_null, safe_ratio
from tillbook.functions.times import iso_weekday, week_start
from tillbook.operators.filters import DateRange, Exclude, Include
from tillbook.operators.ranks import with_rank
from tillbook.operators.report import Measure, Report
from tillbook.periods import Period
from tillbook.plans import sales
from tillbook.plans.sales import (
    SITE_DAY,
    net_revenue,
    filter_site_day_lines,
    aggregate_site_day_sales,
)
from tillbook.season import ALL_DAYS, OPENING_DAY, TODAY
from tillbook.sources.source import Source

SALES_BY_CHANNEL = Report(
    group_by=["department", "origin_name", "pay_types_combo"],
    measures=[
        sales.ORDERS,
        *(Measure(name, "sum", name) for name in sales.SALES_METRICS.values()),
    ],
    filters=[
        *sales.LIVE,
        DateRange("open_date", OPENING_DAY, TODAY, include_low=False),
        Include("banquet", ["FALSE"]),
        Exclude("origin_name", ["Тест"]),
        Exclude("pay_types_combo", [None, ""]),
        Include("department", []),
    ],
)

_HOURS_WITH_SUBTOTALS = Report(
    group_by=["oper_day", "hour", "department"],
    measures=[sales.ORDERS, sales.REVENUE, sales.DISCOUNT],
    filters=sales.LIVE,
    subtotals=True,
)
_LEVEL_BY_DEPTH = ["total", "day", "hour", "detail"]

_MIN_COMPARABLE_DAYS = 5
_OUTLIER_THRESHOLD = 5


def sales_report_by_spec(
    spark: SparkSession, data_dir: str, report: Report = SALES_BY_CHANNEL
) -> DataFrame:
    """Run a report spec on the order lines; defaults to sales by site, channel and payment type."""
    return report.run(
        sales.with_report_fields(Source(spark, data_dir).read("order_lines"))
    )


def sales_report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly site sales to hour, day and total, counting distinct orders at each level."""
    rollup = sales_report_by_spec(spark, data_dir, _HOURS_WITH_SUBTOTALS)
    return rollup.select(
        F.get(F.lit(_LEVEL_BY_DEPTH), "depth").alias("level"), "*"
    ).drop("depth")


def service_margin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by gross margin per month and service type (courier, pickup or other)."""
    service = F.col("delivery_service_type")
    margins = (
        filter_site_day_lines(Source(spark, data_dir).read("order_lines"))
        .groupBy(
            F.trunc("oper_day", "month").alias("month_start"),
            F.when(service.isin(*sales.DELIVERY_SERVICES), service)
            .otherwise("OTHER")
            .alias("service"),
            "department",
        )
        .agg(
            net_revenue().alias("net_revenue"),
            (net_revenue() - sum_money("product_cost"))
            .cast(MONEY_TYPE)
            .alias("gross_margin"),
        )
        .withColumn("margin_rate", safe_ratio("gross_margin", "net_revenue"))
    )
    return with_rank(margins, "margin_rank", ["month_start", "service"], "gross_margin")


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum courier and pickup order count per site, weekday and hour."""
    lines = (
        Source(spark, data_dir)
        .read("order_lines")
        .filter(sales.COURIER_OR_PICKUP.predicate())
    )
    weekday_window = Window.partitionBy("department", "weekday")
    rank_window = weekday_window.orderBy(F.desc("orders"), "hour")
    trading_days = F.max("day_no").over(weekday_window).cast("bigint")
    return (
        sales.count_orders_per_hour(lines)
        .withColumn("weekday", iso_weekday("oper_day"))
        .withColumn("day_no", F.dense_rank().over(weekday_window.orderBy("oper_day")))
        .groupBy("department", "weekday", "hour")
        .agg(
            F.sum("orders_count").alias("orders"),
            F.max("orders_count").alias("max_orders"),
            F.max("day_no").alias("day_no"),
        )
        .select(
            "department",
            "weekday",
            "hour",
            trading_days.alias("trading_days"),
            (F.col("orders") / trading_days).alias("mean_orders"),
            "max_orders",
            (F.row_number().over(rank_window) == 1).alias("is_peak"),
        )
    )


def discount_mix_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order share, discount rate and gross margin per site, week and discount type."""
    week_keys = ["department", "week_start"]
    lines = filter_site_day_lines(Source(spark, data_dir).read("order_lines"))
    lines = lines.withColumn("week_start", week_start("oper_day"))
    discount_keys = [*week_keys, "discount_type"]
    rollup = lines.groupingSets([week_keys, discount_keys], *discount_keys).agg(
        F.count_distinct("order_id").alias("orders_count"),
        sum_money("dish_sum_int").alias("revenue"),
        sum_money("discount_sum").alias("discount_sum"),
        (net_revenue() - sum_money("product_cost"))
        .cast(MONEY_TYPE)
        .alias("gross_margin"),
    )
    total_orders = F.max("orders_count").over(Window.partitionBy(*week_keys))
    return (
        rollup.withColumn("all_orders", total_orders)
        .filter("discount_type IS NOT NULL")
        .withColumn("discount_rate", safe_ratio("discount_sum", "revenue"))
        .withColumn("order_share", safe_ratio("orders_count", "all_orders"))
        .drop("all_orders")
    )


def revenue_trend_daily(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Compute zero-filled daily site revenue with 7-day, month-to-date and week-on-week metrics."""
    lines = (
        Source(spark, data_dir).read("order_lines").filter(period.holds("open_date"))
    )
    # Each site's map is bounded to one entry per day of the period.
    revenue_by_day = F.map_from_entries(F.collect_list(F.struct("oper_day", "revenue")))
    site_window = Window.partitionBy("department").orderBy("oper_day")
    mtd_window = Window.partitionBy("department", F.trunc("oper_day", "month")).orderBy(
        "oper_day"
    )
    return (
        aggregate_site_day_sales(lines)
        .groupBy("department")
        .agg(revenue_by_day.alias("by_day"))
        .withColumn("oper_day", period.each_day())
        .select(
            *SITE_DAY, zero_if_null(F.col("by_day")[F.col("oper_day")]).alias("revenue")
        )
        .withColumns(
            {
                "revenue_7d": F.sum("revenue")
                .over(site_window.rowsBetween(-6, 0))
                .cast(MONEY_TYPE),
                "revenue_mtd": F.sum("revenue").over(mtd_window).cast(MONEY_TYPE),
                "week_change": safe_ratio(
                    "revenue", F.lag("revenue", 7).over(site_window)
                )
                - 1,
            }
        )
    )


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue outliers relative to the site's median for that weekday.

    ``spread`` is the median absolute deviation (MAD), so outliers do not mask each other.
    """
    weekday_window = Window.partitionBy("department", F.weekday("oper_day"))
    # Medians of whole cents are exact as doubles, so rounding cannot push a day past the threshold.
    return (
        aggregate_site_day_sales(Source(spark, data_dir).read("order_lines"))
        .withColumn("cents", (F.col("revenue") * 100).cast("double"))
        .withColumn("days", F.count("*").over(weekday_window))
        .withColumn("usual", F.median("cents").over(weekday_window))
        .withColumn("excess", F.col("cents") - F.col("usual"))
        .withColumn("spread", F.median(F.abs("excess")).over(weekday_window))
        .filter((F.col("days") >= _MIN_COMPARABLE_DAYS) & (F.col("spread") > 0))
        .filter(F.abs("excess") > F.col("spread") * _OUTLIER_THRESHOLD)
        .selectExpr(
            *SITE_DAY,
            "revenue",
            "usual / 100 AS usual_revenue",
            "spread / 100 AS spread",
            "excess / spread AS score",
        )
    )
