"""Delivery customer reports: RFM scoring, retention and identity resolution."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.identifiers import customer_number, email_address
from tillbook.functions.numbers import safe_ratio
from tillbook.functions.times import local_timestamp_lit, week_start
from tillbook.operators.components import connected_components
from tillbook.operators.intervals import with_event_count
from tillbook.operators.joins import attach
from tillbook.operators.ranks import exact_quantiles
from tillbook.plans.customers import get_customer_activity, get_customer_orders
from tillbook.plans.deliveries import BY_COURIER, get_latest_deliveries, is_late
from tillbook.season import TOMORROW
from tillbook.session import checkpoint_rows
from tillbook.sources.source import Source

# SQL expression that each score ranks customers by; higher is better.
_RFM_SCORE_INPUTS = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "net_spend",
}
_QUINTILES = {f"cut_{percent}": percent for percent in (20, 40, 60, 80)}


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = TOMORROW
) -> DataFrame:
    """Assign each customer a quintile score from 1 to 5 for recency, frequency and spend.

    A score is 1 plus the number of quintile boundaries that the customer's value exceeds. Comparing
    against twelve boundaries avoids three global rankings of all customers.
    """
    source = Source(spark, data_dir)
    customers = checkpoint_rows(
        get_customer_activity(
            source.read("deliveries"), source.read("order_lines"), as_of
        )
    )
    score_inputs = customers.selectExpr(
        *(f"{expr} AS {score}" for score, expr in _RFM_SCORE_INPUTS.items())
    ).unpivot([], list(_RFM_SCORE_INPUTS), "score", "value")
    boundaries = exact_quantiles(score_inputs, ["score"], "value", _QUINTILES)
    cuts = {score: thresholds for score, *thresholds in boundaries.collect()}
    return customers.withColumns(
        {
            score: sum(
                ((F.expr(expr) > cut).cast("int") for cut in cuts.get(score, ())),
                F.lit(1),
            )
            for score, expr in _RFM_SCORE_INPUTS.items()
        }
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first-order week and channel."""
    orders = get_customer_orders(
        Source(spark, data_dir).read("deliveries"),
        "open_date",
        "delivery_actual_time",
        "delivery_source_key",
    ).dropna(subset=["open_date", "delivery_actual_time"])
    # Both windows have one row per week in each partition, regardless of order or cohort volume.
    cohort_keys = ["cohort_week", "first_source"]
    return (
        orders.groupBy("customer", week_start("open_date").alias("week"))
        .agg(
            F.min(F.struct("open_date", "order_id", "delivery_source_key")).alias(
                "first"
            )
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("customer")))
        .withColumn("cohort_week", week_start("first.open_date"))
        .withColumn("first_source", F.col("first.delivery_source_key"))
        .groupBy(
            *cohort_keys,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(*cohort_keys)),
        )
        .withColumn("retention", safe_ratio("active_customers", "cohort_size"))
    )


def reorder_after_late_delivery(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TOMORROW,
    within: timedelta = timedelta(days=14),
) -> DataFrame:
    """Compute each site's reorder rate after late and on-time deliveries.

    Only deliveries whose follow-up window ends before ``as_of`` are included.
    """
    delivered_at = F.col("delivery_actual_time")
    is_eligible = BY_COURIER.predicate() & (
        delivered_at + within < local_timestamp_lit(as_of)
    )
    orders = checkpoint_rows(
        get_customer_orders(
            Source(spark, data_dir).read("deliveries"),
            "department",
            F.col("open_time").alias("moment"),
            delivered_at.alias("start"),
            F.when(is_eligible, is_late()).alias("was_late"),
        )
    )
    # Out-of-order timestamps can put an order in its own follow-up window; that is not a reorder.
    follow_up_windows = (
        orders.filter("was_late IS NOT NULL")
        .withColumn("end", F.col("start") + within)
        .withColumn("own_opening", F.expr("IF(moment > start AND moment <= end, 1, 0)"))
        .groupBy("customer", "start", "end", "own_opening", "department", "was_late")
        .count()
    )
    return (
        with_event_count(follow_up_windows, "openings", orders, ["customer"])
        .groupBy("department", "was_late")
        .agg(
            F.sum("count").alias("delivery_count"),
            F.sum(F.expr("IF(openings > own_opening, count, 0)")).alias(
                "followed_count"
            ),
        )
        .withColumn("reorder_share", safe_ratio("followed_count", "delivery_count"))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign orders to customer clusters, linked transitively by shared phone numbers and emails.

    Graph nodes are identifiers rather than orders, so a number on a million orders is one node.
    """
    identifiers = F.array(
        customer_number("delivery_phone"),
        customer_number("delivery_customer_phone"),
        email_address("delivery_email"),
    )
    deliveries = Source(spark, data_dir).read("deliveries")
    orders = checkpoint_rows(
        get_latest_deliveries(
            deliveries, F.array_compact(identifiers).alias("identifiers")
        )
    ).withColumn("node", F.get("identifiers", 0))

    edges = orders.select(F.col("node").alias("a"), F.explode("identifiers").alias("b"))
    order_nodes = orders.filter("node IS NOT NULL").select("order_id", "node")
    nodes = checkpoint_rows(
        order_nodes.groupBy("node")
        .agg(F.min("order_id").alias("first"), F.count("*").alias("size"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = nodes.groupBy("component").agg(
        F.min("first").alias("cluster_id"), F.sum("size").alias("cluster_orders")
    )
    node_clusters = attach(nodes.select("node", "component"), clusters, ["component"])
    identified_orders = attach(order_nodes, node_clusters, ["node"]).drop(
        "node", "component"
    )
    anonymous_orders = orders.filter("node IS NULL").selectExpr(
        "order_id", "order_id AS cluster_id", "1L AS cluster_orders"
    )
    return identified_orders.unionByName(anonymous_orders)
