"""Running aggregates over groups too large for one window partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    group: Sequence[str],
    order: Column | str,
    slot: Column,
    before: bool = False,
) -> DataFrame:
    """Add column ``name`` with the running ``sum``, ``min`` or ``max`` of ``value`` per group.

    ``slot`` must be non-decreasing in ``order``. It splits each group into buckets that are
    processed in parallel, each seeded with an extra row holding the aggregate of all preceding
    buckets. Rows that tie on ``order`` share a window frame. With ``before``, the frame excludes
    the current row and ``order`` must have no ties. ``rows`` is read twice.
    """
    bucketed_df = rows.withColumns(
        {"_slot": slot, "_value": value, "_is_row": F.lit(True)}
    )

    preceding_buckets_window = (
        Window.partitionBy(*group)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        bucketed_df.groupBy(*group, "_slot")
        .agg(aggregate("_value").alias("_value"))
        .withColumns(
            {
                "_value": aggregate("_value").over(preceding_buckets_window),
                "_is_row": F.lit(False),
            }
        )
    )

    running_window = Window.partitionBy(*group, "_slot").orderBy("_is_row", order)
    if before:
        running_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(name, aggregate("_value").over(running_window))
        .filter("_is_row")
        .drop("_slot", "_value", "_is_row")
    )
