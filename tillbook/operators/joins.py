"""Null-safe joins that stay eligible for skew join optimization.

Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the
join itself. A side that was just grouped by the join key normally reuses its partitioning, which
disables the optimization. Null-safe equality hashes derived expressions, so both sides are always
reshuffled, unless one is small enough to broadcast.

Join keys are column names; semi and anti joins also accept SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.filters import Include

_MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_IN_FILTER_VALUES = 1000

Listed = Sequence[str] | DataFrame
"""Filter values, as a sequence or as a DataFrame column named after the filtered column."""


def attach(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to ``other`` on ``key``, keeping the key columns from ``rows``."""
    value_cols = [name for name in other.columns if name not in key]
    return _join_on_keys(rows, _select_join_keys(other, key, value_cols), key, how)


def having_match(
    rows: DataFrame, other: DataFrame, key: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Semi join ``rows`` to ``other``. Set ``unique`` if its keys are distinct to skip a shuffle."""
    keys_df = _select_join_keys(other, key)
    return _join_on_keys(
        rows, keys_df if unique else keys_df.distinct(), key, "left_semi"
    )


def anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``other``; the complement of ``having_match``."""
    keys_df = _select_join_keys(other, key)
    return _join_on_keys(
        rows, keys_df if unique else keys_df.distinct(), key, "left_anti"
    )


def drop_outranked(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    rank_col: str,
    drop_condition: str,
) -> DataFrame:
    """Drop the ``rows`` for which an ``other`` row with the same key satisfies ``drop_condition``.

    ``drop_condition`` is a SQL predicate that refers to the other row's ``rank_col`` as ``rival``.
    """
    return _join_on_keys(
        rows,
        _select_join_keys(other, key, [f"{rank_col} AS rival"]),
        key,
        "left_anti",
        drop_condition,
    )


def filter_by_values(rows: DataFrame, column: str, allowed_values: Listed) -> DataFrame:
    """Keep the ``rows`` whose ``column`` is in ``allowed_values``, or all rows if it is empty.

    A DataFrame of values becomes a pushdown filter if small and a semi join otherwise. Its nulls
    never match.
    """
    if not isinstance(allowed_values, DataFrame):
        return rows.filter(Include(column, allowed_values).predicate())
    values = allowed_values.select(column).take(_MAX_IN_FILTER_VALUES + 1)
    if len(values) > _MAX_IN_FILTER_VALUES:
        lookup_df = broadcast_if_small(allowed_values.select(column))
        return having_match(drop_null_keys(rows, [column]), lookup_df, [column])
    is_allowed = F.col(column).isin([value for (value,) in values if value is not None])
    return rows.filter(is_allowed) if values else rows


def fingerprint_values(column: str, values: Listed) -> str:
    """Return an order-independent fingerprint of ``values``, used to detect repeated requests."""
    if not isinstance(values, DataFrame):
        return str(sorted(values, key=str))
    return str(
        values.select(column).distinct().agg(F.bit_xor(F.xxhash64(column))).first()[0]
    )


def drop_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, so that nulls never match in a null-safe join."""
    return rows.filter(" AND ".join(f"({key_expr}) IS NOT NULL" for key_expr in key))


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the size of ``rows``, measured as JSON, is at most ``max_bytes``."""
    (size_bytes,) = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


def filter_to_range_of(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` to the min/max range of ``column`` in ``other``, ahead of a join.

    The bounds are collected first because only literals are pushed down to a file scan. If ids
    increase over time, a join against a few days of data can then skip the remaining history.
    """
    min_value, max_value = other.agg(F.min(column), F.max(column)).first()
    return rows.filter(F.col(column).between(min_value, max_value))


def pair_up(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join ``left`` and ``right`` on ``key``; null keys never match.

    Spark never splits skewed partitions in a full outer join, so this unions an inner join with
    the unmatched rows of each side. Both sides are read three times and should be cheap to read.
    """
    non_null_left = drop_null_keys(left, key)
    non_null_right = drop_null_keys(right, key)
    return (
        attach(non_null_left, non_null_right, key, "inner")
        .unionByName(anti_join(left, non_null_right, key), allowMissingColumns=True)
        .unionByName(anti_join(right, non_null_left, key), allowMissingColumns=True)
    )


def _select_join_keys(
    rows: DataFrame, key: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    return rows.selectExpr(
        *(f"{key_expr} AS _key_{i}" for i, key_expr in enumerate(key)), *value_cols
    )


def _join_on_keys(
    rows: DataFrame,
    keyed_df: DataFrame,
    key: Sequence[str],
    how: str,
    *extra_conditions: str,
) -> DataFrame:
    key_conditions = (f"({key_expr}) <=> _key_{i}" for i, key_expr in enumerate(key))
    join_condition = " AND ".join(
        [*key_conditions, *(f"({condition})" for condition in extra_conditions)]
    )
    return rows.join(keyed_df, F.expr(join_condition), how).drop(
        *(f"_key_{i}" for i in range(len(key)))
    )
