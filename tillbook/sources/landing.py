"""Readers for raw landing files: exported sheets and saved report responses.

Both return the schema of the corresponding input table, so every job can run on either source. Each
file is identified by the last number in its name, and duplicate numbers raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.text import null_if_empty


def read_sheet_files(
    spark: SparkSession, path: str, width: int = 8, delimiter: str = ","
) -> DataFrame:
    """Read delimited files, one per sheet, into ``sheet_id``, ``row_no`` and string ``cells``.

    The last number in a file's name is its ``sheet_id``. The header is row 0 and blank lines are
    skipped. Short rows are not padded, and cells beyond ``width`` are dropped.
    """
    _require_unique_file_numbers(spark.read.load(path, "binaryFile"))
    columns = [f"cell_{n}" for n in range(width)]
    schema = ", ".join(f"{name} string" for name in (*columns, "uneven_row"))
    raw_df = spark.read.schema(schema).csv(
        path,
        sep=delimiter,
        escape='"',
        multiLine=True,
        columnNameOfCorruptRecord="uneven_row",
    )
    # The CSV reader pads short rows with nulls, so count their cells from the raw text.
    unquoted = F.regexp_replace("uneven_row", '"[^"]*"', "")
    num_delimiters = F.length(unquoted) - F.length(
        F.replace(unquoted, F.lit(delimiter))
    )
    cells_df = raw_df.select(
        _extract_file_number().alias("sheet_id"),
        F.monotonically_increasing_id().alias("place"),
        F.slice(
            F.array(*columns), 1, F.coalesce(num_delimiters + 1, F.lit(width))
        ).alias("cells"),
    )
    # Cells may contain line breaks, so each file is read unsplit, which preserves row order.
    row_no = F.row_number().over(Window.partitionBy("sheet_id").orderBy("place")) - 1
    return cells_df.select("sheet_id", row_no.cast("bigint").alias("row_no"), "cells")


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under ``folder``, one per response body, as ``report_responses`` rows.

    The last number in a file's name is its ``response_id``, and its modification time is
    ``fetched_at``. The other columns come from Hive-style ``<column>=<value>`` folders, as in
    ``server_name=north/report=margin/delivery_type=ALL/17.json``; ``http_status`` defaults to 200.
    """
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    _require_unique_file_numbers(files)

    def get_path_value(name: str) -> Column:
        return null_if_empty(F.regexp_extract("path", f"/{name}=([^/]*)/", 1))

    return files.select(
        _extract_file_number().alias("response_id"),
        *(
            get_path_value(name).alias(name)
            for name in ("server_name", "report", "delivery_type")
        ),
        *(
            get_path_value(name).cast("date").alias(name)
            for name in ("date_from", "date_to")
        ),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.coalesce(get_path_value("http_status").cast("int"), F.lit(200)).alias(
            "http_status"
        ),
        F.col("content").cast("string").alias("body"),
    )


def _require_unique_file_numbers(files: DataFrame) -> None:
    by_number = files.groupBy(_extract_file_number().alias("number"))
    path_bounds_df = by_number.agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    duplicate = path_bounds_df.filter("one != other").first()
    if duplicate:
        raise ValueError(
            f"{duplicate.one} and {duplicate.other} share the number {duplicate.number}"
        )


def _extract_file_number() -> Column:
    file_name = F.url_decode(F.col("_metadata.file_name"))
    number = null_if_empty(F.regexp_extract(file_name, r"([0-9]+)[^0-9]*\z", 1)).cast(
        "bigint"
    )
    error_message = F.concat(
        F.lit("the name of a landed file must hold its number: "), file_name
    )
    return F.coalesce(number, F.raise_error(error_message))
