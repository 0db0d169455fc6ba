"""Delivery customers, identified by the phone number on their orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.identifiers import customer_number
from tillbook.functions.numbers import sum_money
from tillbook.plans.deliveries import get_latest_deliveries
from tillbook.plans.sales import live_lines, net_revenue


def get_customer_orders(deliveries_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest order revisions that have a valid phone number, exposed as ``customer``."""
    customer = customer_number("delivery_phone").alias("customer")
    return get_latest_deliveries(deliveries_df, customer, *columns).filter(
        "customer IS NOT NULL"
    )


def get_customer_activity(
    deliveries_df: DataFrame, lines_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``net_spend`` per customer before ``as_of``."""
    orders_df = get_customer_orders(deliveries_df, "open_date").filter(
        F.col("open_date") < as_of
    )
    spend_df = (
        live_lines(lines_df).groupBy("order_id").agg(net_revenue().alias("net_spend"))
    )
    return (
        orders_df.join(spend_df, "order_id")
        .groupBy("customer")
        .agg(
            F.datediff(F.lit(as_of), F.max("open_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_money("net_spend").alias("net_spend"),
        )
    )
