"""CLI commands for reports, queries and models."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from tillbook import queries
from tillbook.cli.commands import (
    JOB_OPTIONS,
    MODEL_OPTIONS,
    PERIOD_OPTIONS,
    CommandContext,
    command,
)
from tillbook.models import delivery_times, hourly_orders, segments, stock_usage
from tillbook.operators.report import Report
from tillbook.periods import PeriodRule
from tillbook.plans.customers import get_customer_activity
from tillbook.plans.sales import count_orders_per_hour
from tillbook.reports.estimates import store_order_sketches
from tillbook.session import checkpoint_rows


@command("report", "declaration", "--source", "--output")
def _report(ctx: CommandContext) -> DataFrame:
    """Run a report on the order lines from a JSON specification."""
    report = Report.from_dict(
        json.loads(ctx.options.declaration.read_text(encoding="utf-8"))
    )
    return queries.sales_report_by_spec(ctx.spark, ctx.options.source, report)


@command("query", "--source", "--output", query=queries.__all__)
def _query(ctx: CommandContext) -> DataFrame:
    """Run a predefined query."""
    return getattr(queries, ctx.options.query)(ctx.spark, ctx.options.source)


@command("sketches", *PERIOD_OPTIONS)
def _sketches(ctx: CommandContext) -> None:
    """Store daily order sketches that can be rolled up to any level. Defaults to yesterday."""
    lines_df = ctx.source.read("order_lines").filter(
        ctx.period(PeriodRule()).holds("open_date")
    )
    store_order_sketches(lines_df, ctx.warehouse)


@command("forecast-orders", *MODEL_OPTIONS, "--output")
def _forecast_orders(ctx: CommandContext) -> DataFrame:
    """Retrain the hourly orders model and forecast the week starting today."""
    hourly_df = checkpoint_rows(
        count_orders_per_hour(ctx.learning_rows("order_lines", "open_date"))
    )
    hourly_orders.fit_hourly_orders(hourly_df, ctx.learning_days, ctx.warehouse)
    return hourly_orders.predict_hourly_orders(ctx.warehouse, ctx.coming_week)


@command("forecast-usage", *MODEL_OPTIONS, "--output")
def _forecast_usage(ctx: CommandContext) -> DataFrame:
    """Retrain the stock usage model and forecast the week starting today."""
    usage_df = stock_usage.get_daily_usage(
        ctx.learning_rows("stock_moves", "accounting_day")
    )
    stock_usage.fit_stock_usage(usage_df, ctx.learning_days, ctx.warehouse)
    return stock_usage.predict_stock_usage(ctx.warehouse, ctx.coming_week)


@command("fit-delivery-times", *MODEL_OPTIONS)
def _fit_delivery_times(ctx: CommandContext) -> None:
    """Retrain the delivery duration and late delivery risk models."""
    orders_df = delivery_times.get_timed_orders(ctx.source.read("deliveries"))
    train_df = checkpoint_rows(
        orders_df.filter(ctx.learning_days.holds(orders_df.open_time.cast("date")))
    )
    delivery_times.fit_delivery_minutes(train_df, ctx.warehouse)
    delivery_times.fit_late_risk(train_df, ctx.warehouse)


@command("segments", *JOB_OPTIONS, "--today", "--output")
def _segments(ctx: CommandContext) -> DataFrame:
    """Retrain the segmentation model and assign each customer to a segment."""
    input_dfs = ctx.tables("deliveries", "order_lines")
    customers_df = checkpoint_rows(get_customer_activity(*input_dfs, ctx.today))
    segments.fit_segments(customers_df, ctx.warehouse)
    return segments.assign_segments(customers_df, ctx.warehouse)
