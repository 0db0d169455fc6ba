"""The daily payroll table, loaded from manually maintained spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.counting import RowCounts
from tillbook.plans.payroll import deduplicate_payroll_rows, parse_sheet_rows
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import PAYROLL


def load_payroll(grid: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Upsert sheets in full, since their owners may edit past days as well as add new ones."""
    counts = RowCounts(PAYROLL.name)
    parsed_df = counts.watch(parse_sheet_rows(grid), read=True, kept=F.isnull("fault"))
    deduplicated_df = counts.watch(deduplicate_payroll_rows(parsed_df), written=True)
    warehouse.table(PAYROLL).upsert(warehouse.stamped(deduplicated_df))
    return counts.report()


def payroll_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets and return the payroll table: pay and advertising per site and day."""
    warehouse = Warehouse.scratch(spark)
    load_payroll(Source(spark, data_dir).read("payroll_grid"), warehouse)
    return warehouse.table(PAYROLL).read().drop("updated_at")
