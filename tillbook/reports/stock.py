"""Stock movement and days-of-cover reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import sum_quantity, safe_ratio
from tillbook.operators.filters import DateRange
from tillbook.operators.joins import drop_null_keys
from tillbook.operators.pick import group_for_sort_aggregate
from tillbook.operators.report import Measure, Report
from tillbook.periods import ONE_DAY, Period
from tillbook.plans.stock import (
    PRODUCT_DETAILS,
    SITE_PRODUCT,
    STOCK_COLUMNS,
    STOCK_FIELDS,
    deduplicate_moves,
    with_reporting_day,
    normalize_turnover_column,
)
from tillbook.season import CLOSED_DAYS, TODAY
from tillbook.sources.source import Source

_TRANSACTIONS = Report(STOCK_FIELDS, [Measure("turnover", "total", "amount")])
_PREVIEW_COLUMNS = (
    "department",
    "oper_day",
    "product_num",
    "document",
    "transaction_type",
    "turnover",
)


def stock_movement_report(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Sum signed stock movements per site, day, product, document and transaction type."""
    moves = with_reporting_day(Source(spark, data_dir).read("stock_moves"))
    report = _TRANSACTIONS.narrowed(DateRange.of("accounting_day", period))
    return report.run(
        deduplicate_moves(moves, *STOCK_FIELDS, "accounting_day", "amount")
    )


def stock_day_key_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum turnover per site, day, product and type, taking attributes from the lowest move ID."""
    moves = with_reporting_day(Source(spark, data_dir).read("stock_moves"))
    moves = deduplicate_moves(moves, *STOCK_FIELDS, "amount")
    return (
        group_for_sort_aggregate(moves, [*SITE_PRODUCT, "oper_day", "transaction_type"])
        .agg(
            F.min_by(F.struct(*PRODUCT_DETAILS, "document"), "move_id").alias("first"),
            sum_quantity("amount").alias("turnover"),
        )
        .select("*", "first.*")
        .select(*STOCK_COLUMNS)
    )


def stock_period_preview(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS, limit: int = 10
) -> DataFrame:
    """Return a period's first ``limit`` stored stock rows, ordered by day, site and product."""
    table = normalize_turnover_column(Source(spark, data_dir).read("stock_tx_stored"))
    columns = [name for name in _PREVIEW_COLUMNS if name in table.columns]
    sort_keys = [
        F.asc_nulls_last(name) for name in dict.fromkeys(["oper_day", *columns])
    ]
    preview = (
        table.filter(period.holds("oper_day"))
        .select(columns)
        .orderBy(sort_keys)
        .limit(limit)
    )
    return preview.select(
        F.row_number().over(Window.orderBy(sort_keys)).alias("position"), "*"
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute days of cover per site and product from the trailing 7-day average outflow."""
    moves = (
        Source(spark, data_dir)
        .read("stock_moves")
        .filter(F.col("accounting_day") <= today)
    )
    moves = drop_null_keys(moves, [*SITE_PRODUCT, "amount"])
    lookback = Period.before(today + ONE_DAY, 7)
    amount = F.col("amount")
    recent_outflow = F.when(lookback.holds("accounting_day") & (amount < 0), -amount)
    balance = sum_quantity(amount)
    outflow = sum_quantity(recent_outflow)
    return (
        deduplicate_moves(moves, *SITE_PRODUCT, "accounting_day", "amount")
        .groupBy(*SITE_PRODUCT)
        .agg(
            balance.alias("balance"),
            outflow.alias("outflow_7d"),
            safe_ratio(F.greatest(balance, F.lit(0)) * lookback.days, outflow).alias(
                "days_of_cover"
            ),
            F.max(F.when(amount > 0, F.col("accounting_day"))).alias("last_inflow_day"),
        )
    )
