"""Parse the manually maintained payroll and advertising sheets by cell position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY_TYPE, zero_if_null, typed_number
from tillbook.functions.text import null_if_empty, stripped
from tillbook.functions.times import dotted_day
from tillbook.operators.pick import last_per_key
from tillbook.plans.sales import SITE_DAY

# Zero-based cell index of each value in a sheet row. The amounts are payroll for cooks, couriers,
# office staff and cleaners, followed by the advertising budget and advertising payroll.
DAY_CELL_INDEX = 0
DEPARTMENT_CELL_INDEX = 5
AMOUNT_CELL_INDEXES = {
    "fot_povar": 1,
    "fot_kur": 2,
    "fot_ofis": 3,
    "fot_uborsh": 4,
    "reklama_budget": 6,
    "fot_reklamy": 7,
}
ROW_WIDTH = 8

SHEET_ORDER = ("sheet_id", "row_no")


def parse_sheet_rows(grid_df: DataFrame) -> DataFrame:
    """Parse non-header rows into typed columns, with any validation error in ``fault``."""
    amount_cols = {
        name: zero_if_null(typed_number(F.get("cells", index)))
        for name, index in AMOUNT_CELL_INDEXES.items()
    }
    rejection_reason = (
        F.when(F.size("cells") < ROW_WIDTH, "short_row")
        .when(F.isnull("oper_day"), "bad_day")
        .when(F.isnull("department"), "no_department")
    )
    return (
        grid_df.filter("row_no != 0")
        .withColumn(
            "department", null_if_empty(stripped(F.get("cells", DEPARTMENT_CELL_INDEX)))
        )
        .withColumn("oper_day", stripped(F.get("cells", DAY_CELL_INDEX)))
        .withColumns({"oper_day": dotted_day(F.col("oper_day")), **amount_cols})
        .withColumn("fault", rejection_reason)
    )


def deduplicate_payroll_rows(parsed_df: DataFrame) -> DataFrame:
    """Keep the last valid row per site and day from the output of ``parse_sheet_rows``."""
    valid_df = parsed_df.filter("fault IS NULL").select(
        *SITE_DAY, *AMOUNT_CELL_INDEXES, *SHEET_ORDER
    )
    return last_per_key(valid_df, SITE_DAY, SHEET_ORDER).drop(*SHEET_ORDER)


def get_payroll_costs(grid_df: DataFrame) -> DataFrame:
    """Return daily payroll costs with ``labour`` and ``advertising`` totals.

    Amounts that cannot be cast to ``MONEY_TYPE`` default to 0.
    """
    money_cols = {
        name: zero_if_null(F.col(name).try_cast(MONEY_TYPE))
        for name in AMOUNT_CELL_INDEXES
    }
    total_cols = {
        "labour": F.expr("fot_povar + fot_kur + fot_ofis + fot_uborsh"),
        "advertising": F.expr("reklama_budget + fot_reklamy"),
    }
    return (
        deduplicate_payroll_rows(parse_sheet_rows(grid_df))
        .withColumns(money_cols)
        .withColumns(total_cols)
    )
