"""Helpers for defining compact query test cases with hand-calculated expected results."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from tests.helpers import TABLE_SCHEMAS, write_table
from tillbook import queries


@dataclass(frozen=True)
class QueryCase:
    """A query's input tables and expected output, one string per row matching ``where``."""

    tables: dict[str, Sequence[dict]]
    expected: Sequence[str]
    where: str = "true"

    def result(self, spark, tmp_path_factory, query_name: str) -> list[str]:
        source_dir = tmp_path_factory.mktemp(query_name)
        for table_name in TABLE_SCHEMAS:
            write_table(source_dir, table_name, self.tables.get(table_name, []))
        rows = (
            getattr(queries, query_name)(spark, str(source_dir))
            .filter(self.where)
            .collect()
        )
        return sorted(" ".join(map(_written, row)) for row in rows)


def case(*expected: str, where: str = "true", **tables: Sequence[dict]) -> QueryCase:
    return QueryCase(tables, sorted(expected), where)


def _written(value) -> str:
    """Format a value for comparison with the expected rows.

    Nulls become a dash, empty or whitespace-padded strings are quoted, numbers are rounded,
    and dates in 2024 omit the year.
    """
    if isinstance(value, Decimal | float):
        return f"{round(float(value), 4) + 0:.12g}"
    if isinstance(value, date):
        text = str(value).removeprefix("2024-")
        return text.removesuffix(":00") if isinstance(value, datetime) else text
    if isinstance(value, str) and (not value or value != value.strip()):
        return repr(value)
    return "-" if value is None else str(value)


def payroll_sheet(*rows: str, sheet_id: int = 1) -> list[dict]:
    """Build a payroll sheet from semicolon-delimited rows, prepending a header row."""
    indexed_rows = enumerate(["header", *rows])
    return [
        {"sheet_id": sheet_id, "row_no": n, "cells": row.split(";")}
        for n, row in indexed_rows
    ]


def planned_batch_row(quantity, **overrides) -> dict:
    defaults = {
        "department": "North",
        "product_num": "042",
        "snapshot_day": "2024-03-03",
    }
    return defaults | {"qty_closing": quantity} | overrides


def counted(quantity, **overrides) -> dict:
    defaults = {"department": "North", "product_num": "042", "anchor_day": "2024-03-03"}
    return defaults | {"qty_fact": quantity} | overrides
