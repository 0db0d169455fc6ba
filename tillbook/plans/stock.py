"""Transformations for stock movements, the stock table's composite key and manual counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import QUANTITY_TYPE, sum_quantity
from tillbook.functions.text import null_if_empty
from tillbook.operators.columns import first_present_column
from tillbook.operators.joins import drop_null_keys
from tillbook.operators.pick import group_for_sort_aggregate, last_per_key

SITE_PRODUCT = ("department", "product_num")
SITE_DOCUMENT = ("department", "document")
DOCUMENT_KEY = (*SITE_PRODUCT, "document", "transaction_type")
# The key includes the day only for moves without a document, so a multi-day document is one row.
STOCK_KEY = (*DOCUMENT_KEY, "IF(document IS NULL, oper_day, NULL)")
PRODUCT_DETAILS = ("product_name", "product_type", "measure_unit")
STOCK_FIELDS = (
    "department",
    "oper_day",
    "product_num",
    *PRODUCT_DETAILS,
    "document",
    "transaction_type",
)
STOCK_COLUMNS = (*STOCK_FIELDS, "turnover")

# Accepted names for a stock table's turnover column, in order of preference.
TURNOVER_COLUMN_ALIASES = ("turnover", "store_in_out", "amount_store_in_out", "amount")


def deduplicate_moves(moves_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``move_id`` and ``columns``. Duplicate moves are always exact copies."""
    return moves_df.select("move_id", *columns).distinct()


def with_reporting_day(moves_df: DataFrame) -> DataFrame:
    """Add ``oper_day``, the date shown in reports. Period filters use ``accounting_day``."""
    return moves_df.withColumn("oper_day", F.col("moved_at").cast("date"))


def nullify_empty_documents(df: DataFrame) -> DataFrame:
    """Replace empty ``document`` values with null, as the stock key requires."""
    return df.withColumn("document", null_if_empty("document"))


def with_stock_key_columns(moves_df: DataFrame) -> DataFrame:
    """Add ``oper_day`` and normalize ``document`` for use in the stock key."""
    return nullify_empty_documents(with_reporting_day(moves_df))


def aggregate_by_stock_key(
    df: DataFrame, order_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``amount``, grouped by the stock key and any ``within`` columns.

    Each document gets its latest day. Product details come from the row with the lowest
    ``order_col``.
    """
    return (
        group_for_sort_aggregate(df, [*within, *STOCK_KEY])
        .agg(
            F.max("oper_day").alias("oper_day"),
            F.min_by(F.struct(*PRODUCT_DETAILS), order_col).alias("details"),
            sum_quantity("amount").alias("turnover"),
            F.min(order_col).alias(order_col),
        )
        .selectExpr("*", "details.*")
        .selectExpr(*STOCK_COLUMNS, order_col, *within)
    )


def aggregate_moves(keyed_moves_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate and aggregate the output of ``with_stock_key_columns`` into stock table rows."""
    deduplicated_df = deduplicate_moves(
        keyed_moves_df, *STOCK_FIELDS, "amount", *within
    )
    return aggregate_by_stock_key(deduplicated_df, "move_id", within).drop("move_id")


def aggregate_daily_flows(moves_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute ``qty_in`` and ``qty_out`` (unsigned) per site, product and accounting ``day``."""
    valid_df = drop_null_keys(moves_df, [*SITE_PRODUCT, "accounting_day"])
    day_col = F.col("accounting_day").alias("day")
    return (
        deduplicate_moves(valid_df, *SITE_PRODUCT, day_col, *within, "amount")
        .groupBy(*SITE_PRODUCT, "day", *within)
        .agg(*in_out_aggregates("amount"))
    )


def with_closing_stock(flows_df: DataFrame, last_day: date) -> DataFrame:
    """Add the running balance ``qty_closing`` to the output of ``aggregate_daily_flows``.

    ``holds_through`` is the last day on which that balance is valid.
    """
    product_window = Window.partitionBy(*SITE_PRODUCT).orderBy("day")
    day_before_next_flow = F.date_sub(F.lead("day").over(product_window), 1)
    return flows_df.withColumns(
        {
            "qty_closing": F.sum(F.col("qty_in") - F.col("qty_out"))
            .over(product_window)
            .cast(QUANTITY_TYPE),
            "holds_through": F.coalesce(day_before_next_flow, F.lit(last_day)),
        }
    )


def in_out_aggregates(quantity_col: str) -> list[Column]:
    """Return aggregate expressions that split a signed quantity into ``qty_in`` and ``qty_out``."""
    amount = F.col(quantity_col)
    return [
        sum_quantity(F.when(amount > 0, amount)).alias("qty_in"),
        sum_quantity(F.when(amount < 0, -amount)).alias("qty_out"),
    ]


def find_turnover_column(stock_df: DataFrame) -> str:
    return first_present_column(stock_df, TURNOVER_COLUMN_ALIASES)


def normalize_turnover_column(stock_df: DataFrame) -> DataFrame:
    """Rename the stock table's turnover column to ``turnover``."""
    return stock_df.withColumnRenamed(find_turnover_column(stock_df), "turnover")


def align_to_stock_table(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Rename the turnover column to match the target, which must have a ``document`` key column."""
    if "document" not in target_df.columns:
        raise ValueError("the stock table has no document column, which its key needs")
    return source_df.withColumnRenamed(
        find_turnover_column(source_df), find_turnover_column(target_df)
    )


def deduplicate_stock(stock_df: DataFrame) -> DataFrame:
    """Keep the latest row per stock key and count the dropped duplicates in ``rows_removed``."""
    normalized_df = nullify_empty_documents(normalize_turnover_column(stock_df))
    order_cols = ["updated_at", "turnover", "oper_day", *PRODUCT_DETAILS]
    return last_per_key(
        normalized_df, STOCK_KEY, order_cols, rows_removed=F.count("*") - 1
    )


def sum_daily_quantity(
    batches_df: DataFrame, day_col: str, quantity_col: str
) -> DataFrame:
    """Sum planned or counted batches per site, product and day, ignoring exact duplicates."""
    return (
        drop_null_keys(batches_df, [*SITE_PRODUCT, day_col])
        .distinct()
        .groupBy(*SITE_PRODUCT, F.col(day_col).alias("day"))
        .agg(sum_quantity(quantity_col).alias(quantity_col))
    )
