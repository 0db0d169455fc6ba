"""Ranks and exact quantiles in groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.operators.joins import attach, broadcast_if_small
from tillbook.operators.running import with_running_aggregate
from tillbook.session import checkpoint_rows

# Log-scale bands are 1.6% wide, so a few thousand cover the full range of an 18-digit decimal.
_BANDS_PER_E_FOLD = 64


def with_rank(
    df: DataFrame, output_col: str, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's rank in its group by descending ``value_col``; null values get a null rank."""
    df = checkpoint_rows(df)
    value_counts_df = (
        df.dropna(subset=value_col).groupBy(*group_cols, value_col).count()
    )
    window_args = {
        "group": group_cols,
        "order": -F.col(value_col),
        "slot": -_band(value_col),
    }
    cumulative_df = with_running_aggregate(
        value_counts_df, "higher", F.sum, F.col("count"), before=True, **window_args
    )
    ranks_df = cumulative_df.select(
        *group_cols,
        value_col,
        (zero_if_null("higher") + 1).cast("int").alias(output_col),
    )
    return attach(df, ranks_df, [*group_cols, value_col])


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column per entry in ``percentiles``.

    Percentile p is the ceil(n * p / 100)-th smallest value. A histogram locates the band containing
    each target rank, and only the distinct values in that band are sorted. Nulls are ignored.
    ``df`` is read twice.
    """
    banded_df = df.filter(F.isnotnull(value_col)).select(
        *group_cols, value_col, _band(value_col).alias("_band")
    )
    target_bands_df = checkpoint_rows(
        _find_target_bands(banded_df, group_cols, sorted(set(percentiles.values())))
    )

    band_window = Window.partitionBy(*group_cols, "_percent").orderBy(value_col)
    candidates_df = (
        attach(
            banded_df,
            broadcast_if_small(target_bands_df),
            [*group_cols, "_band"],
            "inner",
        )
        .groupBy(*group_cols, "_percent", "_rank_in_band", value_col)
        .count()
        .withColumn("_through", F.sum("count").over(band_window))
        .filter("_through >= _rank_in_band")
    )
    return candidates_df.groupBy(*group_cols).agg(
        *(
            F.min(F.when(F.col("_percent") == percentile, F.col(value_col))).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _band(value_col: str) -> Column:
    return F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_E_FOLD)


def _find_target_bands(
    banded_df: DataFrame, group_cols: Sequence[str], percentiles: list[int]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    histogram_df = banded_df.groupBy(*group_cols, "_band").count()
    return (
        histogram_df.withColumns(
            {
                "_total": F.sum("count").over(group_window),
                "_below": F.sum("count").over(group_window.orderBy("_band"))
                - F.col("count"),
            }
        )
        .withColumn("_percent", F.explode(F.lit(percentiles)))
        .withColumn(
            "_rank_in_band", F.expr("(_total * _percent + 99) DIV 100 - _below")
        )
        .filter("_rank_in_band BETWEEN 1 AND count")
        .select(*group_cols, "_band", "_percent", "_rank_in_band")
    )
