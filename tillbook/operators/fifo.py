"""FIFO inventory consumption, computed with running totals instead of a loop over days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import QUANTITY_TYPE
from tillbook.session import checkpoint_rows


def compute_fifo_closing(
    flows: DataFrame, stock_keys: Sequence[str], last_day: Column
) -> DataFrame:
    """Return each batch's daily closing quantity until it is depleted or ``last_day`` is reached.

    ``flows`` has one row per ``stock_keys`` (non-null columns), ``day`` and ``production_day``.
    Its ``qty_in`` creates a batch, then its ``qty_out`` is consumed from the oldest batches. Demand
    beyond the available stock is discarded. Window size thus depends on the number of days rather
    than the number of stock movements.

    The result has the ``stock_keys`` columns, ``production_day``, ``snapshot_day``,
    ``qty_produced`` and ``qty_closing``.
    """
    ledger = checkpoint_rows(_build_ledger(flows, stock_keys, last_day))
    cumulative_usage = ledger.filter("holds_through >= day").select(
        *stock_keys,
        F.explode(F.sequence("day", "holds_through")).alias("snapshot_day"),
        "used",
    )
    remaining_qty = F.greatest(
        F.least("qty_in", F.col("received") - F.col("used")), F.lit(0)
    )
    return (
        _expand_batch_days(ledger, stock_keys, last_day)
        .join(cumulative_usage, [*stock_keys, "snapshot_day"])
        .select(
            *stock_keys,
            "production_day",
            "snapshot_day",
            F.col("qty_in").alias("qty_produced"),
            remaining_qty.cast(QUANTITY_TYPE).alias("qty_closing"),
        )
    )


def _build_ledger(
    flows: DataFrame, stock_keys: Sequence[str], last_day: Column
) -> DataFrame:
    """Add the running totals ``received`` and ``used``, and the last day they are valid."""
    date_window = Window.partitionBy(*stock_keys).orderBy("day", "production_day")
    running_totals = flows.withColumns(
        {
            "received": F.sum("qty_in").over(date_window),
            "asked": F.sum("qty_out").over(date_window),
        }
    )
    # Cumulative unmet demand equals the running maximum of the shortfall.
    unmet_demand = F.greatest(
        F.max(F.col("asked") - F.col("received")).over(date_window), F.lit(0)
    )
    day_before_next_flow = F.coalesce(
        F.date_sub(F.lead("day").over(date_window), 1), last_day
    )
    in_stock = F.col("received") > F.col("used")
    return running_totals.withColumn("used", F.col("asked") - unmet_demand).withColumn(
        "holds_through", F.least(day_before_next_flow, F.when(~in_stock, F.col("day")))
    )


def _expand_batch_days(
    ledger: DataFrame, stock_keys: Sequence[str], last_day: Column
) -> DataFrame:
    """Expand each batch to one row per day, from receipt until depletion or ``last_day``.

    A batch is depleted on the first day cumulative usage reaches cumulative receipts up to and
    including that batch. Batches and days are therefore sorted together by that total, descending.
    """
    batches = ledger.filter("qty_in > 0").select(
        *stock_keys, "received", "day", "production_day", "qty_in"
    )
    cumulative_usage = ledger.selectExpr(
        *stock_keys, "used AS received", "day AS reached_on"
    )
    descending_window = Window.partitionBy(*stock_keys).orderBy(F.desc("received"))
    return (
        batches.unionByName(cumulative_usage, allowMissingColumns=True)
        .withColumn(
            "ends_on", F.coalesce(F.min("reached_on").over(descending_window), last_day)
        )
        .filter("qty_in IS NOT NULL")
        .withColumn("snapshot_day", F.explode(F.sequence("day", "ends_on")))
    )
