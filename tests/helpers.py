"""Helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import SCHEMAS
from tillbook.statements import statement

TABLE_SCHEMAS = {
    **SCHEMAS,
    "stock_tx_stored": """
        department string, oper_day date, product_num string, product_name string,
        product_type string, measure_unit string, document string, transaction_type string,
        store_in_out decimal(18,3), updated_at timestamp_ntz
    """,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_column_types(table: str) -> dict[str, str]:
    tokens = TABLE_SCHEMAS[table].split()
    return {name: dtype.rstrip(",") for name, dtype in zip(tokens[::2], tokens[1::2])}


def create_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, parsing date, timestamp and decimal strings."""
    column_types = get_column_types(table)
    assert all(row.keys() <= column_types.keys() for row in rows)
    return pa.table(
        {
            name: pa.array(
                [_cast_value(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in column_types.items()
        }
    )


def _cast_value(value, dtype: str):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value


def write_table(data_dir: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append ``rows`` to the table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def create_dataframe(
    spark: SparkSession, table: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), TABLE_SCHEMAS[table])


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Register the tables in ``data_dir`` as DuckDB views and run ``sql`` against them."""
    for table in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            duckdb.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM '{files}'")
    return duckdb.sql(sql)


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, statement_name: str
) -> None:
    """Assert that the DataFrame's schema and rows match the result of the named SQL statement."""
    expected = run_sql(data_dir, statement(statement_name))
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert actual_df.dtypes == list(
        zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in duckdb_types))
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as sorted, space-separated strings to keep expected values concise."""
    selected_df = df.select(*columns) if columns else df
    return sorted(" ".join(map(str, row)) for row in selected_df.collect())
