"""Parse the JSON bodies of report responses: ``{"data": [{field: value, ...}, ...]}``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.columns import let, with_computed_once

HTTP_OK = 200
ERROR_VERDICTS = ("http_error", "malformed")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# A random field name, so a response body cannot spoof the sentinel.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
# Capture the text from the previous match to the next number outside a string, then that number.
_UP_TO_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"


def with_elements(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a parse status, ``verdict``, and the ``elements`` of its data array.

    The status is ``http_error``, ``malformed``, ``no_data`` or ``ok``, and only ``ok`` rows have
    elements. Each element is a string map, which distinguishes missing fields from null ones, or
    null if it isn't a JSON object. Numbers keep their exact text.
    """
    # Quote numbers first, since the parser would lose precision by converting them to doubles.
    quoted = F.regexp_replace("body", _UP_TO_NUMBER_PATTERN + _NUMBER_PATTERN, '$1"$2"')
    return _parse_responses(
        responses.withColumn("body", quoted), "map<string,string>"
    ).drop("body")


def with_row_count(responses: DataFrame) -> DataFrame:
    """Add ``verdict`` (see ``with_elements``) and ``row_count`` without decoding any fields."""
    parsed_df = _parse_responses(responses, "struct<>")
    return parsed_df.withColumn("row_count", F.size("elements").cast("bigint")).drop(
        "elements"
    )


def _parse_responses(responses: DataFrame, element_type: str) -> DataFrame:
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    # The slower per-element fallback only runs for bodies that fail the first parse.
    as_objects = _parse_data_array(element_type)
    fallback = F.transform(
        _parse_data_array("string"), lambda text: F.from_json(text, element_type)
    )
    elements = F.when(is_http_ok, F.coalesce(as_objects, fallback))
    verdict = (
        F.when(~is_http_ok, "http_error")
        .when(F.isnull("elements"), "malformed")
        .when(F.size("elements") == 0, "no_data")
        .otherwise("ok")
    )
    df = with_computed_once(responses, "elements", elements)
    return df.withColumns(
        {"verdict": verdict, "elements": F.coalesce("elements", F.array())}
    )


def _parse_data_array(element_type: str) -> Column:
    """Parse the body's data array: empty if missing or null, null if the body is malformed."""
    # The parser ignores anything after the first JSON value. Wrap the body in an array between two
    # sentinels, which parse as the first and third elements only if it is exactly one value.
    sentinel = f'{{"{_SENTINEL}":true}}'
    wrapped = F.concat(
        F.lit(f'{{"parts":[{sentinel},'), "body", F.lit(f",{sentinel}]}}")
    )
    schema = f"parts array<struct<data: array<{element_type}>, {_SENTINEL}: boolean>>, error string"

    def extract_data(parsed: Column) -> Column:
        before, body, after = (F.get(parsed["parts"], n) for n in range(3))
        is_valid = before[_SENTINEL] & after[_SENTINEL] & parsed["error"].isNull()
        return F.when(is_valid & body.isNotNull(), F.coalesce(body["data"], F.array()))

    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_data)
