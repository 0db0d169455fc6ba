"""Test declarative reports and their filters."""

from datetime import date

import pytest

from tests.helpers import create_dataframe, format_rows
from tests.rows import line
from tillbook.operators.filters import DateRange, Exclude, Include
from tillbook.operators.report import Measure, Report


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        line(order_id=1, origin_name="App", open_date="2024-03-01", dish_sum_int=None),
        line(order_id=1, origin_name="Web", open_date="2024-03-02"),
        line(order_id=2, origin_name="Web", open_date="2024-03-02"),
        line(order_id=3, origin_name=None, open_date="2024-03-03"),
    ]
    return create_dataframe(spark, "order_lines", rows)


@pytest.mark.parametrize(
    ("condition", "kept"),
    [
        (Include("origin_name", ["App"]), ["App"]),
        (Include("origin_name", ["App", None]), ["App", "None"]),
        (Include("origin_name", [None]), ["None"]),
        (Include("origin_name", []), ["App", "None", "Web"]),
        (Exclude("origin_name", ["App"]), ["None", "Web"]),
        (Exclude("origin_name", ["App", None]), ["Web"]),
        (Exclude("origin_name", [None]), ["App", "Web"]),
        (Exclude("origin_name", []), ["App", "None", "Web"]),
        (
            DateRange("open_date", date(2024, 3, 1), date(2024, 3, 3)),
            ["App", "None", "Web"],
        ),
        (
            DateRange("open_date", date(2024, 3, 1), date(2024, 3, 3), True, False),
            ["App", "Web"],
        ),
        (
            DateRange("open_date", date(2024, 3, 1), date(2024, 3, 3), False, False),
            ["Web"],
        ),
    ],
    ids=str,
)
def test_report_without_measures_returns_distinct_filtered_rows(lines, condition, kept):
    assert format_rows(Report(["origin_name"], filters=[condition]).run(lines)) == kept


def test_builds_report_from_dict(lines):
    config = {
        "group_by": ["origin_name"],
        "measures": [
            {"name": "summed", "aggregate": "sum", "field": "dish_sum_int"},
            {"name": "total", "aggregate": "total", "field": "dish_sum_int"},
            {"name": "ids", "aggregate": "sum", "field": "order_id"},
        ],
        "filters": [
            {
                "kind": "date_range",
                "field": "open_date",
                "low": "2024-03-01",
                "high": "2024-03-09",
            },
            {"kind": "exclude", "field": "origin_name", "values": [None]},
            {"kind": "include", "field": "department", "values": ["North"]},
        ],
    }
    report = Report.from_dict(config)
    assert format_rows(report.run(lines)) == ["App None 0.00 1", "Web 200.00 200.00 3"]


def test_subtotals_count_distinct_orders_and_stay_separate_from_null_group(lines):
    order_count = Measure("orders", "count_distinct", "order_id")
    report = Report(["origin_name"], [order_count], subtotals=True)
    assert format_rows(report.run(lines)) == [
        "App 1 1",
        "None 1 1",
        "None 3 0",
        "Web 2 1",
    ]


@pytest.mark.parametrize(
    "part",
    [
        {"measures": [{"name": "x", "aggregate": "median", "field": "order_id"}]},
        {"filters": [{"kind": "like", "field": "department"}]},
    ],
)
def test_rejects_unknown_aggregate_or_filter_kind(part):
    with pytest.raises(ValueError, match="unknown"):
        Report.from_dict({"group_by": ["department"], **part})
