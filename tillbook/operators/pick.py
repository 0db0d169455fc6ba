"""Deduplication by key and key skew detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_SKEW_CHECK_BUCKETS = 4096
_MIN_HOT_KEY_ROWS = 1000


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    *,
    from_first: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate by ``key`` (column names or SQL expressions), keeping the last row by ``order_cols``.

    The columns in ``from_first`` come from the first row instead, and ``extra_aggs`` are computed
    over all rows with the key. Partial aggregation runs before the shuffle, so a hot key shuffles
    only one row per task.
    """
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    from_last = [name for name in df.columns if name not in (*key, *from_first)]
    row_aggs = {"_last": F.max_by(F.struct(*from_last), sort_key)}
    if from_first:
        row_aggs["_first"] = F.min_by(F.struct(*from_first), sort_key)
    agg_exprs = [expr.alias(name) for name, expr in {**row_aggs, **extra_aggs}.items()]
    aggregated_df = group_for_sort_aggregate(df, key).agg(*agg_exprs)
    flattened_df = aggregated_df.selectExpr(
        "*", *(f"{struct_col}.*" for struct_col in row_aggs)
    )
    return flattened_df.selectExpr(*df.columns, *extra_aggs)


def group_for_sort_aggregate(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by ``key`` for string or struct aggregates, which use sort-based aggregation.

    A composite key is prefixed with its hash, so the sort rarely has to compare individual columns.
    """
    key_cols = [F.expr(key_expr) for key_expr in key]
    return (
        df.groupBy(*key_cols)
        if len(key_cols) == 1
        else df.groupBy(F.xxhash64(*key_cols), *key_cols)
    )


def has_hot_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether one key would double a partition's size in an unaggregated shuffle by ``key``.

    Without such skew, several steps can reuse a single shuffle. The check counts rows in a fixed
    number of hash buckets, so it reads only the key columns and shuffles very little data.
    """
    bucket_counts_df = df.groupBy(
        F.pmod(F.xxhash64(*map(F.expr, key)), _SKEW_CHECK_BUCKETS)
    ).count()
    max_bucket_rows, total_rows = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows:
        return False
    rows_per_partition = total_rows / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max_bucket_rows - total_rows / _SKEW_CHECK_BUCKETS > max(
        rows_per_partition, _MIN_HOT_KEY_ROWS
    )
