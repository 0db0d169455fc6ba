"""Reconcile the planned stock of production batches against manual counts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.identifiers import canonical_product_number
from tillbook.functions.numbers import QUANTITY_TYPE, zero_if_null
from tillbook.operators.joins import (
    broadcast_if_small,
    having_match,
    pair_up,
    drop_null_keys,
)
from tillbook.plans.stock import SITE_PRODUCT
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

log = logging.getLogger(__name__)

DIFFERENCES = TableSpec(
    "count_differences", partitioning=CalendarPartitioning("anchor_day", "month")
)

_DIFFERENCES_SCHEMA = f"""
    department string, product_num string, product_name string, anchor_day date,
    production_day date, plan_qty {QUANTITY_TYPE}, fact_qty {QUANTITY_TYPE}, diff_qty {QUANTITY_TYPE},
    created_at timestamp_ntz, updated_at timestamp_ntz
"""
_COUNT_KEY = (*SITE_PRODUCT, "anchor_day")
_BATCH_KEY = (*_COUNT_KEY, "production_day")

CanonicalRule = Callable[[Column], Column]


def count_differences(
    manual_counts: DataFrame,
    lifecycle: DataFrame,
    products: DataFrame,
    canonical: CanonicalRule = canonical_product_number,
) -> DataFrame:
    """Compare planned and actual quantities per batch on each day a product was counted.

    Batches present on only one side are included. Duplicate keys produce a many-to-many join, and
    a product number that appears twice in ``products`` duplicates its output rows; use
    ``product_number_conflicts`` to find such numbers.
    """
    actual = manual_counts.selectExpr(
        *_BATCH_KEY, "product_name AS fact_name", "qty_fact"
    )
    planned = lifecycle.withColumnRenamed("snapshot_day", "anchor_day").selectExpr(
        *_BATCH_KEY, "product_name AS plan_name", "qty_closing"
    )
    matched_plan = checkpoint_rows(
        having_match(drop_null_keys(planned, _COUNT_KEY), actual, _COUNT_KEY)
    )
    product_lookup = broadcast_if_small(products).select(
        canonical(F.col("product_num")).alias("listed_num"),
        F.col("product_name").alias("listed_name"),
    )
    planned_qty = zero_if_null("qty_closing")
    actual_qty = zero_if_null("qty_fact")
    return (
        pair_up(actual, matched_plan, _BATCH_KEY)
        .filter((planned_qty != 0) | (actual_qty != 0))
        .join(
            product_lookup,
            canonical(F.col("product_num")) == F.col("listed_num"),
            "left",
        )
        .select(
            *SITE_PRODUCT,
            F.coalesce("fact_name", "plan_name", "listed_name").alias("product_name"),
            "anchor_day",
            "production_day",
            planned_qty.alias("plan_qty"),
            actual_qty.alias("fact_qty"),
            (actual_qty - planned_qty).cast(QUANTITY_TYPE).alias("diff_qty"),
        )
    )


def create_difference_table(warehouse: Warehouse) -> None:
    """Create the differences table; count reconciliation is skipped in warehouses without it."""
    warehouse.table(DIFFERENCES).create(_DIFFERENCES_SCHEMA)


def rebuild_differences(
    source: Source,
    warehouse: Warehouse,
    canonical: CanonicalRule = canonical_product_number,
    lifecycle: DataFrame | None = None,
) -> bool:
    """Overwrite the whole differences table, so that deleted counts are removed.

    Planned quantities come from ``lifecycle`` if given, otherwise from the source. Return False if
    the counts, lifecycle or target table is missing.
    """
    table = warehouse.table(DIFFERENCES)
    manual_counts = source.read_if_present("batch_manual_anchor")
    if lifecycle is None:
        lifecycle = source.read_if_present("batch_daily_lifecycle")
    if manual_counts is None or lifecycle is None or not table.exists():
        log.info(
            "%s: skipped, since the counts, the plan or the target is missing",
            table.path,
        )
        return False
    differences = count_differences(
        manual_counts, lifecycle, source.read("prep_items_ref"), canonical
    )
    timestamped_df = warehouse.stamped(differences, "created_at")
    table.replace(timestamped_df.withColumn("updated_at", F.col("created_at")))
    return True


def anchor_diff_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the differences between planned batch stock and manual counts."""
    warehouse = Warehouse.scratch(spark)
    create_difference_table(warehouse)
    rebuild_differences(Source(spark, data_dir), warehouse)
    return warehouse.table(DIFFERENCES).read().drop("created_at", "updated_at")
