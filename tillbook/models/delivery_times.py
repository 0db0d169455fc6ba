"""Models for delivery duration and the risk of late delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import local_timestamp_lit, seconds_between
from tillbook.models.durations import DurationModel, exceedance_probability
from tillbook.models.evaluation import report_errors, report_roc_auc
from tillbook.plans.deliveries import courier_deliveries, is_late
from tillbook.season import LAST_TWO_WEEKS
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

TOTAL_DELIVERY_MODEL = TableSpec("model_delivery_time")
AFTER_COOKING_MODEL = TableSpec("model_time_after_cooking")

_INPUT_COLUMNS = ("department", "delivery_region", "open_time")
_COOKING_FINISH_TIME = "delivery_cooking_finish_time"
_EXPECTED_TIME = "delivery_expected_time"
_ACTUAL_TIME = "delivery_actual_time"


def get_timed_orders(deliveries: DataFrame) -> DataFrame:
    """Return the current courier deliveries with the columns needed to train both models."""
    return courier_deliveries(
        deliveries, *_INPUT_COLUMNS, _COOKING_FINISH_TIME, _EXPECTED_TIME, _ACTUAL_TIME
    )


def fit_delivery_minutes(train_df: DataFrame, warehouse: Warehouse) -> None:
    model = DurationModel(warehouse.table(TOTAL_DELIVERY_MODEL))
    model.fit(train_df, seconds_between("open_time", _ACTUAL_TIME))


def predict_delivery_minutes(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted_minutes`` from the saved model, using only site, region and open time."""
    predictions = DurationModel(warehouse.table(TOTAL_DELIVERY_MODEL)).predict(orders)
    return predictions.selectExpr(
        *orders.columns, "median_seconds / 60 AS predicted_minutes"
    )


def fit_late_risk(train_df: DataFrame, warehouse: Warehouse) -> None:
    model = DurationModel(warehouse.table(AFTER_COOKING_MODEL))
    model.fit(train_df, seconds_between(_COOKING_FINISH_TIME, _ACTUAL_TIME))


def score_late_risk(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``late_risk``: the probability of missing the promised time, as of the end of cooking."""
    predictions = DurationModel(warehouse.table(AFTER_COOKING_MODEL)).predict(orders)
    risk = exceedance_probability(seconds_between(_COOKING_FINISH_TIME, _EXPECTED_TIME))
    return predictions.select(*orders.columns, risk.alias("late_risk"))


def delivery_minutes_model(
    spark: SparkSession, data_dir: str, first_day: date = LAST_TWO_WEEKS.first
) -> DataFrame:
    """Return actual and predicted minutes for each delivery opened on or after ``first_day``.

    Predictions are made as of order open time. To avoid data leakage, the model is trained only on
    deliveries completed before ``first_day``.
    """
    deliveries = Source(spark, data_dir).read("deliveries")
    warehouse = Warehouse.scratch(spark)
    minutes = seconds_between("open_time", _ACTUAL_TIME).cast("double") / 60
    orders = checkpoint_rows(
        courier_deliveries(deliveries, *_INPUT_COLUMNS, _ACTUAL_TIME)
        .withColumn("actual_minutes", minutes)
        .filter("actual_minutes > 0")
    )
    train_df = orders.filter(F.col(_ACTUAL_TIME) < local_timestamp_lit(first_day))
    test_df = orders.filter(F.col("open_time") >= local_timestamp_lit(first_day))

    fit_delivery_minutes(train_df, warehouse)
    predictions = predict_delivery_minutes(test_df, warehouse)
    result = checkpoint_rows(
        predictions.select("order_id", "actual_minutes", "predicted_minutes")
    )

    (median_minutes,) = train_df.agg(F.percentile_approx("actual_minutes", 0.5)).first()
    prediction_cols = {
        "prediction": F.col("predicted_minutes"),
        "overall_median": F.lit(median_minutes),
    }
    report_errors(
        TOTAL_DELIVERY_MODEL.name, result, "actual_minutes", power=1, **prediction_cols
    )
    return result


def late_delivery_risk(
    spark: SparkSession, data_dir: str, first_day: date = LAST_TWO_WEEKS.first
) -> DataFrame:
    """Return whether each delivery from ``first_day`` on was late, and its risk after cooking."""
    deliveries = Source(spark, data_dir).read("deliveries")
    warehouse = Warehouse.scratch(spark)
    orders = checkpoint_rows(
        get_timed_orders(deliveries).dropna(
            subset=["open_time", _COOKING_FINISH_TIME, _EXPECTED_TIME, _ACTUAL_TIME]
        )
    )
    is_train = F.col("open_time") < local_timestamp_lit(first_day)

    fit_late_risk(orders.filter(is_train), warehouse)
    scored = score_late_risk(orders.filter(~is_train), warehouse)
    result = checkpoint_rows(
        scored.select("order_id", is_late().alias("was_late"), "late_risk")
    )
    report_roc_auc(AFTER_COOKING_MODEL.name, result, "was_late", "late_risk")
    return result
