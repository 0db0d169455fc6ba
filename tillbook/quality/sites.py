"""Data quality check for inconsistent site names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import is_non_empty, stripped
from tillbook.operators.joins import attach
from tillbook.session import checkpoint_rows
from tillbook.sources.source import Source

_TABLES_WITH_SITES = ("order_lines", "deliveries", "stock_moves", "batch_manual_anchor")


def site_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and padding variants of each site's most common name, with their row counts.

    The loads match names exactly, so each variant is aggregated as a separate site.
    """
    source = Source(spark, data_dir)
    department_dfs = (
        source.read(table).select("department") for table in _TABLES_WITH_SITES
    )
    spellings_df = checkpoint_rows(
        reduce(DataFrame.union, department_dfs)
        .groupBy("department")
        .agg(F.count("*").alias("row_count"))
        .withColumn("site", F.lower(stripped("department")))
    ).filter(is_non_empty("site"))
    most_common_name = F.min_by(
        "department", F.struct(-F.col("row_count"), "department")
    )
    canonical_df = spellings_df.groupBy("site").agg(
        most_common_name.alias("usual_department")
    )
    return (
        attach(spellings_df, canonical_df, ["site"], "inner")
        .filter("department != usual_department")
        .select("department", "usual_department", "row_count")
    )
