"""Daily closing book quantities per production batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import sum_quantity
from tillbook.functions.text import is_non_empty
from tillbook.operators.fifo import compute_fifo_closing
from tillbook.operators.joins import (
    attach,
    broadcast_if_small,
    having_match,
    anti_join,
    drop_null_keys,
)
from tillbook.periods import ONE_DAY, Period
from tillbook.plans.stock import (
    SITE_DOCUMENT,
    SITE_PRODUCT,
    in_out_aggregates,
    deduplicate_stock,
)
from tillbook.session import written
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.source import Source

LIFECYCLE = TableSpec(
    "batch_lifecycle", partitioning=CalendarPartitioning("snapshot_day", "week")
)


def get_stocked_products(stock_df: DataFrame) -> DataFrame:
    """Return each site's products in the stock table, with their latest non-null name."""
    dated_name = F.when(
        F.isnotnull("product_name"), F.struct("oper_day", "product_name")
    )
    products = drop_null_keys(stock_df, SITE_PRODUCT).groupBy(*SITE_PRODUCT)
    return products.agg(F.max(dated_name)["product_name"].alias("product_name"))


def compute_batch_snapshots(
    stock_df: DataFrame,
    products: DataFrame,
    manual_counts: DataFrame,
    opening_snapshot: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute daily closing quantities per batch for the products from ``get_stocked_products``.

    ``opening_snapshot`` is the snapshot of the day before the period. Each day's inflow creates a
    batch, and outflows consume batches in FIFO order. A manual count replaces the book quantities
    from the next day on; the count date keeps its book quantity so the two can be reconciled.
    """
    daily_flows = (
        _get_deduplicated_turnover(drop_null_keys(stock_df, SITE_PRODUCT), period)
        .groupBy(*SITE_PRODUCT, F.col("oper_day").alias("day"))
        .agg(*in_out_aggregates("turnover"))
        .withColumns({"production_day": F.col("day"), "is_count": F.lit(False)})
    )
    count_period = Period(period.first - ONE_DAY, period.last - ONE_DAY)
    count_inflows = _batches_to_inflows(
        manual_counts.filter(count_period.holds("anchor_day")),
        "anchor_day",
        "qty_fact",
        True,
    )
    opening_inflows = _batches_to_inflows(
        opening_snapshot, "snapshot_day", "qty_closing", False
    )
    on_hand = having_match(
        count_inflows.unionByName(opening_inflows), products, SITE_PRODUCT, unique=True
    )
    flows = _assign_count_intervals(daily_flows.unionByName(on_hand), period)

    closing = compute_fifo_closing(
        flows, [*SITE_PRODUCT, "eve", "through"], F.col("through")
    )
    return attach(closing.filter("snapshot_day > eve"), products, SITE_PRODUCT).select(
        *SITE_PRODUCT, "product_name", "snapshot_day", "production_day", "qty_closing"
    )


def _get_deduplicated_turnover(stock_df: DataFrame, period: Period) -> DataFrame:
    """Return the period's deduplicated stock rows.

    Only rows with a document can have a newer duplicate on another day.
    """
    in_period = period.holds("oper_day")
    has_document = is_non_empty("document")
    period_rows = stock_df.filter(in_period)
    documents = broadcast_if_small(
        period_rows.filter(has_document).select(*SITE_DOCUMENT).distinct()
    )
    out_of_period_rows = stock_df.filter(
        has_document & (~in_period | F.isnull("oper_day"))
    )
    candidate_duplicates = having_match(
        out_of_period_rows, documents, SITE_DOCUMENT, unique=True
    )
    return deduplicate_stock(period_rows.union(candidate_duplicates)).filter(in_period)


def _batches_to_inflows(
    batches: DataFrame, day_col: str, quantity_col: str, is_count: bool
) -> DataFrame:
    """Convert end-of-day batch quantities to inflows on the same day."""
    return (
        drop_null_keys(batches, [*SITE_PRODUCT, day_col])
        .distinct()
        .groupBy(*SITE_PRODUCT, F.col(day_col).alias("day"), "production_day")
        .agg(F.greatest(sum_quantity(quantity_col), F.lit(0)).alias("qty_in"))
        .withColumns({"qty_out": F.lit(0), "is_count": F.lit(is_count)})
    )


def _assign_count_intervals(flows: DataFrame, period: Period) -> DataFrame:
    """Assign each flow to its count interval: ``eve`` (exclusive) to ``through`` (inclusive)."""
    count_day = F.when(F.col("is_count"), F.col("day"))
    # Sort a manual count after the movements of the same day.
    sort_key = F.unix_date("day") * 2 + F.col("is_count").cast("int")
    product_window = Window.partitionBy(*SITE_PRODUCT)
    lookahead_window = product_window.orderBy(sort_key.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    last_count_day = F.max(count_day).over(product_window.orderBy(sort_key))
    return flows.withColumns(
        {
            "eve": F.coalesce(last_count_day, F.lit(period.first - ONE_DAY)),
            "through": F.coalesce(
                F.min(count_day).over(lookahead_window), F.lit(period.last)
            ),
        }
    )


def refresh_lifecycle(
    stock_df: DataFrame, manual_counts: DataFrame, warehouse: Warehouse, period: Period
) -> None:
    """Recompute the period's snapshots, preserving those of products not in the stock table."""
    if not period.days:
        return
    table = warehouse.table(LIFECYCLE)
    table.create(SCHEMAS["batch_daily_lifecycle"])
    opening_snapshot = table.read_days(Period.before(period.first, 1))
    products = written(get_stocked_products(stock_df))
    untracked_snapshots = anti_join(
        table.read_days(period), products, SITE_PRODUCT, unique=True
    )
    snapshots = compute_batch_snapshots(
        stock_df, products, manual_counts, opening_snapshot, period
    )
    table.replace_days(snapshots.unionByName(untracked_snapshots), period)


def batch_lifecycle_refresh(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return a copy of the batch lifecycle table, recomputed for a period.

    The period defaults to the stock table's full date range.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(LIFECYCLE)
    table.replace(source.read("batch_daily_lifecycle"))
    stock_df = source.read("stock_tx_stored")
    period = period or Period(
        *stock_df.agg(F.min("oper_day"), F.max("oper_day")).first()
    )
    if period.first is not None:
        refresh_lifecycle(
            stock_df, source.read("batch_manual_anchor"), warehouse, period
        )
    return table.read()
