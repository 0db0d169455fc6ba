"""Pass input columns through an operator without name collisions.

Every operator follows the same rule: an added column replaces any input column of the same name,
and all other input columns are returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and select ``working_cols`` alongside it."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_columns(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack_columns``, followed by ``added_cols``."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in field_names), *added_cols
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    temp_col = "fields" + "_" * max(map(len, rows.columns))
    with_struct = rows.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
