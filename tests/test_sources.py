"""Test the readers for CSV sheets and JSON responses."""

import json

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.helpers import TABLE_SCHEMAS, create_dataframe, format_rows
from tillbook import Source
from tillbook.sources.bodies import with_elements, with_row_count
from tillbook.sources.landing import read_response_files, read_sheet_files


@pytest.mark.parametrize("delimiter", [",", ";"])
def test_read_sheet_files_preserves_order_and_does_not_pad_short_rows(
    spark, tmp_path, delimiter
):
    rows = [
        "day|a|b",
        '1.3.24|"1|5"|"two\nlines"',
        '"x|""y"""|z',
        "1||",
        "1|2|3|4|5",
        "one",
    ]
    (tmp_path / "payroll 2024-7.csv").write_text(
        "\n".join(rows).replace("|", delimiter)
    )
    (tmp_path / "12.csv").write_text("Дата\n", encoding="utf-8")
    (tmp_path / "13.csv").write_text("")

    sheets_df = read_sheet_files(spark, str(tmp_path), width=3, delimiter=delimiter)

    assert sorted(sheets_df.collect()) == [
        (7, 0, ["day", "a", "b"]),
        (7, 1, ["1.3.24", f"1{delimiter}5", "two\nlines"]),
        (7, 2, [f'x{delimiter}"y"', "z"]),
        (7, 3, ["1", None, None]),
        (7, 4, ["1", "2", "3"]),
        (7, 5, ["one"]),
        (12, 0, ["Дата"]),
    ]


def test_read_response_files_returns_rows_in_response_table_schema(spark, tmp_path):
    margin_dir = "server_name=east/report=margin/delivery_type=ALL/date_from=2024-03-03"
    files = {
        f"{margin_dir}/17.json": '{\n"я": 1}',
        "report=crm/http_status=503/pull-18.json": "down",
        "report=crm/notes.txt": "not a response",
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body, encoding="utf-8")

    responses_df = read_response_files(spark, str(tmp_path))

    assert (
        responses_df.dtypes
        == spark.createDataFrame([], TABLE_SCHEMAS["report_responses"]).dtypes
    )
    assert format_rows(responses_df.drop("fetched_at")) == [
        '17 east margin ALL 2024-03-03 None 200 {\n"я": 1}',
        "18 None crm None None None 503 down",
    ]


def reference_verdict(body: str) -> tuple[str, int]:
    try:
        data = json.loads(body).get("data")
    except (AttributeError, ValueError):
        return "malformed", 0
    if not isinstance(data, list | None):
        return "malformed", 0
    return ("ok", len(data)) if data else ("no_data", 0)


def test_parsing_truncated_and_corrupt_bodies_matches_strict_json_parser(spark):
    # The body and its corrupted variants are synthetic test data.
    body = r'{"x":[{}],"data":[{"a.b":-1.5e1,"c":"\u044f\""},{"d":null,"e":[true]},7], "y":"z"}'
    offsets = range(len(body) + 1)
    bodies = {body[:n] for n in offsets} | {body[n:] for n in offsets}
    for char in ["", *'{}[]",:0.\\x\n']:
        bodies |= {
            body[:n] + char + body[n + skip :] for n in offsets for skip in (0, 1)
        }
    for injected_suffix in '],"x":[1', '],"parts":[{}', ",{}", ",{}]}", "]}", ',{"x":"':
        bodies.add(body + injected_suffix)
    bodies |= {'{"data":[{1:2}]}', '{"data":[{"a":01}]}'}
    bodies.add(json.dumps({"data": [{"a": "\n" * 10**5, "b": 1}]}))
    rows = [{"http_status": 200, "body": text, "report": text} for text in bodies]
    responses_df = create_dataframe(spark, "report_responses", rows)

    expected = {text: reference_verdict(text) for text in bodies}
    decoded_df = with_elements(responses_df).selectExpr(
        "*", "size(elements) AS row_count"
    )
    for parsed_df in (decoded_df, with_row_count(responses_df)):
        assert {
            row.report: (row.verdict, row.row_count) for row in parsed_df.collect()
        } == expected


def test_rejects_filename_without_numeric_id(spark, tmp_path):
    (tmp_path / "latest.json").write_text("{}")
    with pytest.raises(PySparkException, match="latest.json"):
        read_response_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("read", "names"),
    [
        (read_sheet_files, ["north-2024.csv", "south 2024.csv"]),
        (read_response_files, ["server_name=a/17.json", "server_name=b/017.json"]),
    ],
)
def test_rejects_duplicate_file_ids(spark, tmp_path, read, names):
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("{}")
    with pytest.raises(ValueError, match="share the number"):
        read(spark, str(tmp_path))


def test_streaming_missing_table_raises(spark, tmp_path):
    assert Source(spark, tmp_path).read_if_present("order_lines") is None
    with pytest.raises(AnalysisException):
        Source(spark, tmp_path).stream("order_lines")
