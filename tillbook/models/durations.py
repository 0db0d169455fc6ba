"""A log-normal duration model for delivery orders.

The log duration is an intercept, plus one effect per factor, plus noise. Factors are fitted
sequentially: each effect is the mean residual of the earlier factors, shrunk toward 0 for levels
with few orders. Unseen levels have no effect. All sums are exact decimals, so the fit doesn't
depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.operators.joins import attach, broadcast_if_small
from tillbook.session import checkpoint_rows
from tillbook.sinks.table import Table

# The grouping columns that define the levels of each factor.
_FACTORS = {
    "region": ["delivery_region"],
    "time": ["is_weekend", "hour"],
    "site": ["department", "delivery_region"],
}
_FEATURES = list(
    dict.fromkeys(name for columns in _FACTORS.values() for name in columns)
)
# The order count at which an effect is shrunk by half.
_SHRINKAGE_ORDERS = 10
_DECIMAL_TYPE = "decimal(18,6)"
_MIN_SPREAD = 0.01
_DEFAULT_PARAMS = {"base": math.log(1800), "spread": 0.5}


@dataclass(frozen=True)
class DurationModel:
    """A model stored in ``table``. Orders must have department, delivery_region and open_time."""

    table: Table

    def fit(self, orders: DataFrame, seconds: Column) -> None:
        """Fit on the orders with positive ``seconds`` and save the model."""
        log_seconds = F.log(seconds).cast(_DECIMAL_TYPE)
        group_stats = checkpoint_rows(
            _with_features(orders.filter(seconds > 0))
            .groupBy(*_FEATURES)
            .agg(
                F.count("*").alias("orders"),
                F.sum(log_seconds).alias("sum"),
                F.sum((log_seconds * log_seconds).cast(_DECIMAL_TYPE)).alias("squares"),
            )
        )
        (intercept,) = group_stats.agg(
            (F.sum("sum") / F.sum("orders")).cast(_DECIMAL_TYPE)
        ).first()
        group_stats = group_stats.withColumn(
            "fitted", F.lit(intercept).cast(_DECIMAL_TYPE)
        )

        model_parts = []
        for factor, columns in _FACTORS.items():
            residual_sum = F.sum(F.col("sum") - F.col("orders") * F.col("fitted"))
            effect = (residual_sum / (F.sum("orders") + _SHRINKAGE_ORDERS)).cast(
                _DECIMAL_TYPE
            )
            effects = checkpoint_rows(
                group_stats.groupBy(*columns).agg(effect.alias("value"))
            )
            model_parts.append(effects.withColumn("part", F.lit(factor)))
            group_stats = _apply_effect(group_stats, effects, columns)

        squared_error = F.sum(
            F.expr("squares - 2 * fitted * sum + orders * fitted * fitted")
        )
        residual_stddev = F.sqrt(F.abs(squared_error) / F.sum("orders"))
        params = group_stats.agg(
            F.lit(intercept).cast(_DECIMAL_TYPE).alias("base"),
            residual_stddev.cast(_DECIMAL_TYPE).alias("spread"),
        )
        model_parts.append(
            params.unpivot([], list(_DEFAULT_PARAMS), "part", "value").dropna()
        )
        self.table.replace(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), model_parts)
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``median_seconds`` and ``spread`` (stddev of log duration) from the saved model."""
        model = self.table.read()
        saved_params = (
            model.filter(F.col("part").isin(*_DEFAULT_PARAMS))
            .select("part", "value")
            .collect()
        )
        params = _DEFAULT_PARAMS | {name: float(value) for name, value in saved_params}

        df = _with_features(orders).withColumn(
            "fitted", F.lit(params["base"]).cast(_DECIMAL_TYPE)
        )
        effects = broadcast_if_small(model)
        for factor, columns in _FACTORS.items():
            df = _apply_effect(df, effects.filter(F.col("part") == factor), columns)
        return df.select(
            *orders.columns,
            F.exp("fitted").alias("median_seconds"),
            F.lit(max(params["spread"], _MIN_SPREAD)).alias("spread"),
        )


def exceedance_probability(seconds: Column) -> Column:
    """Return the probability that the duration exceeds ``seconds``, given ``predict`` output."""
    z_score = F.log(seconds / F.col("median_seconds")) / F.col("spread")
    # Logistic approximation of the normal tail probability, accurate to within 0.01.
    return F.when(seconds > 0, 1 / (1 + F.exp(1.702 * z_score))).otherwise(1.0)


def _with_features(orders: DataFrame) -> DataFrame:
    # Friday counts as weekend because that is when peak demand starts.
    is_weekend = F.weekday("open_time") >= 4
    return orders.withColumns({"hour": F.hour("open_time"), "is_weekend": is_weekend})


def _apply_effect(df: DataFrame, effects: DataFrame, join_keys: list[str]) -> DataFrame:
    df = attach(df, effects.select(*join_keys, "value"), join_keys)
    fitted = (F.col("fitted") + zero_if_null("value")).cast(_DECIMAL_TYPE)
    return df.withColumn("fitted", fitted).drop("value")
