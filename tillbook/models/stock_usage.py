"""A forecast of daily usage per site and product, for production planning.

Daily usage is too noisy for more than a constant forecast: a recency-weighted mean of past days,
shrunk toward 0 for products that were used on only a few days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.models.evaluation import report_errors
from tillbook.periods import Period
from tillbook.plans.stock import SITE_PRODUCT, aggregate_daily_flows
from tillbook.season import LAST_WEEK, OPENING_DAY
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

MODEL = TableSpec("model_stock_usage", SITE_PRODUCT)

_PRODUCT_DAY = [*SITE_PRODUCT, "oper_day"]
# The number of days with usage at which the estimate is shrunk by half.
_SHRINKAGE_DAYS = 2


def get_daily_usage(stock_moves: DataFrame) -> DataFrame:
    """Return ``actual_use`` per site, product and accounting day with any outflow."""
    flows = aggregate_daily_flows(stock_moves.filter("amount < 0"))
    return flows.selectExpr(*SITE_PRODUCT, "day AS oper_day", "qty_out AS actual_use")


def fit_stock_usage(
    daily_usage: DataFrame, train_period: Period, warehouse: Warehouse
) -> None:
    """Fit and save usage estimates. The last training day has about twice the first's weight."""
    weight = train_period.days + F.datediff("oper_day", F.lit(train_period.first))
    total_weight = sum(range(train_period.days, 2 * train_period.days))
    weighted_mean = F.sum(F.col("actual_use") * weight).cast("double") / total_weight
    estimate = weighted_mean * F.count("*") / (F.count("*") + _SHRINKAGE_DAYS)
    train_df = daily_usage.filter(train_period.holds("oper_day"))
    warehouse.table(MODEL).replace(
        train_df.groupBy(*SITE_PRODUCT).agg(estimate.alias("predicted_use"))
    )


def predict_stock_usage(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return ``predicted_use`` for each product in the saved model and each day of ``period``."""
    return warehouse.table(MODEL).read().withColumn("oper_day", period.each_day())


def stock_usage_forecast(
    spark: SparkSession, data_dir: str, period: Period = LAST_WEEK
) -> DataFrame:
    """Train on days before ``period``; return actual and predicted usage per site, product, day."""
    warehouse = Warehouse.scratch(spark)
    daily_usage = checkpoint_rows(
        get_daily_usage(Source(spark, data_dir).read("stock_moves"))
    )
    fit_stock_usage(daily_usage, Period.up_to(OPENING_DAY, period.first), warehouse)

    lagged_usage = daily_usage.selectExpr(
        *SITE_PRODUCT, "oper_day + 7 AS oper_day", "actual_use AS week_ago"
    )
    forecast = checkpoint_rows(
        predict_stock_usage(warehouse, period)
        .join(daily_usage.filter(period.holds("oper_day")), _PRODUCT_DAY, "left")
        .join(lagged_usage.filter(period.holds("oper_day")), _PRODUCT_DAY, "left")
        .withColumn("actual_use", zero_if_null("actual_use"))
    )
    prediction_cols = {
        "forecast": F.col("predicted_use"),
        "week_ago": zero_if_null("week_ago"),
        "zero": F.lit(0),
    }
    report_errors(MODEL.name, forecast, "actual_use", power=2, **prediction_cols)
    return forecast.select(*_PRODUCT_DAY, "actual_use", "predicted_use")
