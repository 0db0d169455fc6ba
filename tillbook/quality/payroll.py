"""Data quality checks that list rows and cells for the payroll sheet owners to fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import typed_number
from tillbook.functions.text import is_non_empty, stripped
from tillbook.operators.columns import with_computed_once
from tillbook.operators.joins import attach
from tillbook.plans.payroll import (
    AMOUNT_CELL_INDEXES,
    ROW_WIDTH,
    SHEET_ORDER,
    parse_sheet_rows,
)
from tillbook.plans.sales import SITE_DAY
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

QUARANTINE = TableSpec("payroll_quarantine", SHEET_ORDER)

_LANES = 32


def quarantine_rows(grid_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with the invalid and superseded rows and their raw cells."""
    warehouse.table(QUARANTINE).replace(get_rejected_rows(grid_df))


def get_rejected_rows(grid_df: DataFrame) -> DataFrame:
    """Return invalid and superseded rows. Invalid rows share null keys, so they bypass the join."""
    parsed_df = parse_sheet_rows(grid_df).select(
        *SHEET_ORDER, *SITE_DAY, "fault", "cells"
    )
    row_position = F.struct(*SHEET_ORDER)
    valid_df = parsed_df.filter("fault IS NULL")
    duplicate_keys_df = checkpoint_rows(
        valid_df.groupBy(*SITE_DAY)
        .agg(F.when(F.count("*") > 1, F.max(row_position)).alias("winner"))
        .filter("winner IS NOT NULL")
    )
    # Salt the join key by row position to avoid skew when the same day is pasted many times.
    replicated_keys_df = duplicate_keys_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1)))
    )
    salted_df = valid_df.withColumn("lane", F.pmod(F.hash(*SHEET_ORDER), F.lit(_LANES)))
    superseded_df = (
        attach(salted_df, replicated_keys_df, [*SITE_DAY, "lane"], "inner")
        .filter(row_position < F.col("winner"))
        .withColumn("fault", F.lit("superseded"))
    )
    rejected_df = superseded_df.unionByName(
        parsed_df.filter("fault IS NOT NULL"), allowMissingColumns=True
    )
    latest_row_exprs = (f"winner.{name} AS winner_{name}" for name in SHEET_ORDER)
    return rejected_df.selectExpr(
        *SHEET_ORDER, "fault AS reason", *latest_row_exprs, "cells"
    )


def payroll_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheet rows excluded from the payroll table, with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine_rows(Source(spark, data_dir).read("payroll_grid"), warehouse)
    return warehouse.table(QUARANTINE).read().drop("cells")


def payroll_unreadable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount cells that the load silently coerces to zero or parses as NaN or infinity."""
    cells_df = (
        parse_sheet_rows(Source(spark, data_dir).read("payroll_grid"))
        .filter(F.size("cells") >= ROW_WIDTH)
        .withColumn("cell_no", F.explode(F.lit(list(AMOUNT_CELL_INDEXES.values()))))
        .select(*SHEET_ORDER, "cell_no", F.get("cells", "cell_no").alias("raw_text"))
    )
    is_non_finite = F.isnan("amount") | (F.abs("amount") == float("inf"))
    problem = F.when(F.isnull("amount"), "unreadable").when(is_non_finite, "not_finite")
    return (
        with_computed_once(cells_df, "amount", typed_number("raw_text"))
        .select(*cells_df.columns, problem.alias("problem"))
        .filter(F.isnotnull("problem") & is_non_empty(stripped("raw_text")))
    )
