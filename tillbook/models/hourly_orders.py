"""A forecast of orders per site and hour, for staffing.

Each site's average weekly volume is distributed over the 168 hours of the week. Small sites have
too few orders for a reliable hourly profile, so each profile is shrunk toward the chain-wide one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.models.evaluation import report_errors
from tillbook.operators.joins import attach
from tillbook.periods import Period
from tillbook.plans.sales import SITE_HOUR, count_orders_per_hour
from tillbook.season import LAST_WEEK, OPENING_DAY
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

_WEEK_HOUR = ["weekday", "hour"]
MODEL = TableSpec("model_hourly_orders", ["department", *_WEEK_HOUR])

# The order count at which a site's profile and the chain-wide profile have equal weight.
_SHRINKAGE_ORDERS = 10_000


def fit_hourly_orders(
    hourly_orders: DataFrame, train_period: Period, warehouse: Warehouse
) -> None:
    """Save the expected orders per site, weekday and hour, from ``count_orders_per_hour`` rows."""
    train_df = hourly_orders.filter(train_period.holds("oper_day")).withColumn(
        "weekday", F.weekday("oper_day")
    )
    site_hourly = train_df.groupBy(*MODEL.key).agg(
        F.sum("orders_count").alias("own_orders")
    )
    site_totals = site_hourly.groupBy("department").agg(
        F.sum("own_orders").alias("site_orders")
    )
    chain_hourly = site_hourly.groupBy(*_WEEK_HOUR).agg(
        F.sum("own_orders").alias("chain_orders")
    )
    week_grid = site_totals.withColumn(
        "weekday", F.explode(F.lit(list(range(7))))
    ).withColumn("hour", F.explode(F.lit(list(range(24)))))

    chain_share = (
        zero_if_null("chain_orders") / site_hourly.agg(F.sum("own_orders")).scalar()
    )
    smoothed_share = (zero_if_null("own_orders") + _SHRINKAGE_ORDERS * chain_share) / (
        F.col("site_orders") + _SHRINKAGE_ORDERS
    )
    weekday_count = F.greatest(
        F.get(F.lit(train_period.days_per_weekday()), "weekday"), F.lit(1)
    )
    warehouse.table(MODEL).replace(
        attach(
            attach(week_grid, chain_hourly, _WEEK_HOUR), site_hourly, MODEL.key
        ).select(
            *MODEL.key,
            (F.col("site_orders") * smoothed_share / weekday_count).alias(
                "predicted_orders"
            ),
            (F.col("site_orders") / (train_period.days * 24)).alias("site_mean"),
        )
    )


def predict_hourly_orders(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return ``predicted_orders`` for each site in the saved model and each hour of ``period``."""
    return (
        warehouse.table(MODEL)
        .read()
        .withColumn("oper_day", period.each_day())
        .filter(F.weekday("oper_day") == F.col("weekday"))
        .drop("weekday")
    )


def hourly_orders_forecast(
    spark: SparkSession, data_dir: str, period: Period = LAST_WEEK
) -> DataFrame:
    """Train on days before ``period``; return its actual and predicted orders per site and hour."""
    warehouse = Warehouse.scratch(spark)
    hourly_orders = checkpoint_rows(
        count_orders_per_hour(Source(spark, data_dir).read("order_lines"))
    )
    fit_hourly_orders(hourly_orders, Period.up_to(OPENING_DAY, period.first), warehouse)
    forecast = checkpoint_rows(
        predict_hourly_orders(warehouse, period)
        .join(hourly_orders.filter(period.holds("oper_day")), list(SITE_HOUR), "left")
        .withColumn("actual_orders", zero_if_null("orders_count"))
    )
    prediction_cols = {
        "forecast": F.col("predicted_orders"),
        "site_mean": F.col("site_mean"),
    }
    report_errors(MODEL.name, forecast, "actual_orders", power=2, **prediction_cols)
    return forecast.select(*SITE_HOUR, "actual_orders", "predicted_orders")
