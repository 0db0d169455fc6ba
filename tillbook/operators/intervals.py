"""Time interval operators: merge nearby intervals and count the events within them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.functions.times import time_bucket
from tillbook.operators.running import with_running_aggregate
from tillbook.session import checkpoint_rows

_SLOT_HOURS = 3


def merge_spans(
    spans_df: DataFrame,
    group_cols: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge intervals (``start``, ``end``) within a group that are at most ``max_gap`` apart.

    ``aggregations`` maps additional columns to ``sum``, ``min`` or ``max``. Each merged interval
    also gets ``previous_end``, the end of the preceding one. Each window sort covers only a few
    hours of one group's distinct start times, regardless of group size or interval length.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {"end": F.max, **aggregations}.items()
    ]
    window_args = {
        "group": group_cols,
        "order": "start",
        "slot": time_bucket("start", _SLOT_HOURS),
    }

    starts_df = checkpoint_rows(spans_df.groupBy(*group_cols, "start").agg(*agg_exprs))
    max_end_df = checkpoint_rows(
        with_running_aggregate(
            starts_df, "_reach", F.max, F.col("end"), before=True, **window_args
        )
    )
    is_new_span = F.isnull("_reach") | (F.col("start") > F.col("_reach") + max_gap)
    labelled_df = with_running_aggregate(
        max_end_df, "_opened", F.max, F.when(is_new_span, F.col("start")), **window_args
    )
    return (
        labelled_df.groupBy(*group_cols, "_opened")
        .agg(
            *agg_exprs,
            F.max(F.when(is_new_span, F.col("_reach"))).alias("previous_end"),
        )
        .withColumnRenamed("_opened", "start")
    )


def with_event_count(
    spans_df: DataFrame,
    output_col: str,
    events_df: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add the count of the group's events in (``start``, ``end``] to each interval.

    The rows of ``spans_df`` must be distinct. To avoid a range join, this takes a running count
    of events by ``moment`` and subtracts its values at the two endpoints. Both inputs are read twice.
    """
    counts_df = (
        events_df.dropna(subset="moment")
        .groupBy(*group_cols, "moment")
        .agg(F.count("*").alias("_n"))
    )
    endpoints_df = spans_df.selectExpr(
        "*", "stack(2, start, -1, end, 1) AS (moment, _sign)"
    )
    timeline_df = with_running_aggregate(
        counts_df.unionByName(endpoints_df, allowMissingColumns=True),
        "_so_far",
        F.sum,
        F.col("_n"),
        group=group_cols,
        order="moment",
        slot=time_bucket("moment", _SLOT_HOURS),
    )
    event_count = zero_if_null(F.sum(F.col("_sign") * F.col("_so_far")))
    return (
        timeline_df.filter("_sign IS NOT NULL")
        .groupBy(spans_df.columns)
        .agg(event_count.alias(output_col))
    )
