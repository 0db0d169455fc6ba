"""Data quality checks for product numbers, documents and balances that the stock job mishandles."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.identifiers import canonical_product_number
from tillbook.functions.numbers import QUANTITY_TYPE, sum_quantity
from tillbook.functions.text import is_non_empty
from tillbook.plans.stock import (
    DOCUMENT_KEY,
    SITE_PRODUCT,
    aggregate_daily_flows,
    deduplicate_moves,
    with_closing_stock,
)
from tillbook.sources.source import Source

_TABLES_WITH_PRODUCTS = {
    "move_rows": "stock_moves",
    "plan_rows": "batch_daily_lifecycle",
    "count_rows": "batch_manual_anchor",
    "ref_rows": "prep_items_ref",
}


def product_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spellings and rows per table for each canonical product number.

    ``status`` indicates whether the product appears exactly once in the reference table.
    """
    source = Source(spark, data_dir)
    product_dfs = (
        source.read(table).select("product_num", F.lit(count_col).alias("counts_as"))
        for count_col, table in _TABLES_WITH_PRODUCTS.items()
    )
    ref_count = F.col("ref_rows")
    status = (
        F.when(ref_count == 0, "unlisted")
        .when(ref_count == 1, "ok")
        .otherwise("ambiguous")
    )
    return (
        reduce(DataFrame.union, product_dfs)
        .filter("product_num IS NOT NULL")
        .groupBy(canonical_product_number(F.col("product_num")).alias("canonical_num"))
        .agg(
            F.count_distinct("product_num").alias("spellings"),
            *(
                F.count_if(F.col("counts_as") == name).alias(name)
                for name in _TABLES_WITH_PRODUCTS
            ),
        )
        .withColumn("status", status)
    )


def stock_cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-day documents that the last lookback window truncates to their final day."""
    moves_df = Source(spark, data_dir).read("stock_moves")
    document_moves_df = moves_df.filter(
        is_non_empty("document") & F.isnotnull("accounting_day")
    )
    full_turnover = sum_quantity("turnover")
    retained_turnover = F.max_by("turnover", "accounting_day")
    return (
        deduplicate_moves(document_moves_df, *DOCUMENT_KEY, "accounting_day", "amount")
        .groupBy(*DOCUMENT_KEY, "accounting_day")
        .agg(sum_quantity("amount").alias("turnover"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min("accounting_day").alias("first_day"),
            F.max("accounting_day").alias("last_day"),
            F.count("*").alias("day_count"),
            full_turnover.alias("full_turnover"),
            retained_turnover.alias("kept_turnover"),
            (full_turnover - retained_turnover)
            .cast(QUANTITY_TYPE)
            .alias("lost_turnover"),
        )
        .filter("day_count > 1")
    )


def stock_negative_spells(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Find date ranges in which a product's balance was negative, a sign of unrecorded receipts.

    Ongoing ranges end on ``through``, which defaults to the latest accounting day in the moves.
    """
    moves_df = Source(spark, data_dir).read("stock_moves")
    through = through or moves_df.agg(F.max("accounting_day")).first()[0]
    moves_df = moves_df.filter(F.col("accounting_day") <= through)
    product_window = Window.partitionBy(*SITE_PRODUCT).orderBy("day")
    return (
        with_closing_stock(aggregate_daily_flows(moves_df), through)
        .withColumn("spell", F.count_if(F.col("qty_closing") >= 0).over(product_window))
        .filter("qty_closing < 0")
        .groupBy(*SITE_PRODUCT, "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("holds_through").alias("last_day"),
            F.min("qty_closing").alias("lowest_qty"),
        )
        .drop("spell")
    )
