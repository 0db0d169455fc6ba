"""Parse landed report responses into typed rows and validate each response as a whole."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import is_non_empty
from tillbook.operators.columns import let, with_computed_once
from tillbook.operators.filters import all_of
from tillbook.plans.layouts import LAYOUTS, Layout
from tillbook.sources.bodies import ERROR_VERDICTS, with_elements

ARRIVAL_ORDER = ("response_id", "position")


def parse_responses(responses_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the responses for the layout's report, adding ``verdict`` and ``elements``."""
    return with_elements(responses_df.filter(F.col("report") == layout.report))


def explode_response_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Explode the output of ``parse_responses`` into typed rows, without filtering or rejecting any.

    ``position`` is 1-based, and ``unreadable_field`` names the first field that failed to parse.
    """
    element = F.col("element")
    return (
        parsed_df.select("*", F.posexplode("elements").alias("position", "element"))
        .withColumns(
            {"position": F.col("position") + 1, "row": _parse_element(layout, element)}
        )
        .select(
            "*",
            "row.*",
            _first_unparseable_field(layout, element, F.col("row")).alias(
                "unreadable_field"
            ),
        )
        .drop("verdict", "elements", "element", "row")
    )


def validate_responses(responses_df: DataFrame, layout: Layout) -> DataFrame:
    """Validate the report's responses, returning one row each with row counts and filtered ``rows``.

    ``refusal`` is the rejection reason, or null if the response is valid. Validation runs on the
    unexploded array to avoid a shuffle. A rejected response has no rows and zero counts.
    """
    typed_df = with_computed_once(
        parse_responses(responses_df, layout), "rows", _parse_rows_with_position(layout)
    )
    is_valid = F.isnull("refusal")
    return (
        with_computed_once(
            typed_df, "refusal", _rejection_reason(layout, F.col("rows"))
        )
        .withColumn(
            "rows", F.when(is_valid, F.array_compact("rows")).otherwise(F.array())
        )
        .select(
            "response_id",
            "delivery_type",
            "fetched_at",
            "refusal",
            F.when(is_valid, F.size("elements"))
            .otherwise(0)
            .cast("bigint")
            .alias("rows_read"),
            F.size("rows").cast("bigint").alias("rows_kept"),
            "rows",
        )
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Explode the accepted rows from ``validate_responses``, with response metadata and ``position``."""
    return validated_df.select(
        "response_id", "delivery_type", "fetched_at", F.inline("rows")
    )


def with_rejection_reason(responses_df: DataFrame) -> DataFrame:
    """Add ``refusal``, as in ``validate_responses``, to responses of all reports in a single scan."""
    reasons_by_report = (
        F.when(
            F.col("report") == layout.report,
            let(_parse_rows_with_position(layout), partial(_rejection_reason, layout)),
        )
        for layout in LAYOUTS
    )
    return with_computed_once(
        with_elements(responses_df), "refusal", F.coalesce(*reasons_by_report)
    )


def _parse_rows_with_position(layout: Layout) -> Column:
    """Parse ``elements`` into typed structs with a ``position``; filtered-out elements become null."""

    def parse_row(element: Column, index: Column) -> Column:
        typed_row = _parse_element(layout, element, (index + 1).alias("position"))
        return F.when(_passes_row_filters(layout, element), typed_row)

    return F.transform("elements", parse_row)


def _parse_element(layout: Layout, element: Column, *extra_cols: Column) -> Column:
    values = (
        (field.read(element[field.name]) if field.read else element[field.name]).alias(
            field.column
        )
        for field in layout.fields
    )
    return F.struct(*values, *extra_cols)


def _passes_row_filters(layout: Layout, element: Column) -> Column:
    return all_of(
        [
            *(element[name].isNotNull() for name in layout.not_null),
            *(is_non_empty(element[name]) for name in layout.not_blank),
            *(
                ~element[name].contains(substring)
                for name, substring in layout.not_holding
            ),
        ]
    )


def _first_unparseable_field(layout: Layout, element: Column, row: Column) -> Column:
    unparseable_fields = (
        F.when(row[field.column].isNull() & element[field.name].isNotNull(), field.name)
        for field in layout.fields
        if field.read
    )
    return F.when(row.isNotNull(), F.coalesce(*unparseable_fields))


def _rejection_reason(layout: Layout, rows: Column) -> Column:
    """Return the first rejection reason, or null, given ``rows`` from ``_parse_rows_with_position``."""
    parse_status = F.col("verdict")
    reasons = [F.when(parse_status.isin(*ERROR_VERDICTS), parse_status)]

    if layout.delivery_types:
        is_known_type = F.col("delivery_type").isin(*layout.delivery_types)
        reasons.append(F.when(is_known_type, None).otherwise("unknown_delivery_type"))

    if layout.all_fields:
        required_fields = F.lit([field.name for field in layout.fields])
        missing_fields = F.transform(
            "elements",
            lambda e: F.get(
                F.array_except(required_fields, F.nvl(F.map_keys(e), F.array())), 0
            ),
        )
        reasons.append(F.concat(F.lit("missing_field: "), F.array_min(missing_fields)))

    unparseable_fields = F.zip_with(
        "elements",
        rows,
        lambda element, row: _first_unparseable_field(layout, element, row),
    )
    reasons.append(
        F.concat(F.lit("unreadable_field: "), F.array_min(unparseable_fields))
    )

    if layout.unique:
        # Serialize keys to JSON: array_distinct hashes strings but compares structs pairwise.
        keys = F.transform(
            F.array_compact(rows),
            lambda row: F.to_json(
                F.struct(*(row[name].alias(name) for name in layout.unique))
            ),
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(F.array_compact(rows))
        reasons.append(F.when(has_duplicates, "duplicate_key"))
    return F.coalesce(*reasons)
