"""Tests for validation, rejection and incremental loading of landed responses."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    create_dataframe,
    run_sql,
    format_rows,
    read_stored_rows,
)
from tests.rows import response, stock_row
from tillbook import Source, Warehouse, queries
from tillbook.jobs.intake import QUARANTINE, RAW_TABLES, VERDICTS, ingest_responses
from tillbook.jobs.landed import LANDED_LOADS, build_crm_load, build_hourly_load
from tillbook.jobs.margin_history import HISTORY, extend_history
from tillbook.plans import layouts
from tillbook.plans.crm import CRM_COLUMNS
from tillbook.quality.landed_loads import HOURLY_AUDIT, audit_hourly_load
from tillbook.statements import statement

SALES = {"Department": "North", "OpenDate.Typed": "2024-03-03", "DishSumInt": 5}
TIMELINE_FIELDS = [field.name for field in layouts.TIMELINE.fields]


@pytest.fixture
def responses(spark):
    return lambda *rows: create_dataframe(spark, "report_responses", rows)


@pytest.fixture(scope="module")
def growing(spark, folders):
    """Return an earlier partial snapshot and a full snapshot of the edge-case responses."""
    full_df = Source(spark, folders["awkward"]).read("report_responses")
    return [full_df.filter("response_id <= 250"), full_df]


@pytest.fixture(scope="module")
def unordered(growing):
    """Return two snapshots in which about half the responses arrive late, out of ID order."""
    return [growing[1].filter("hash(response_id) > 0"), growing[1]]


@pytest.mark.parametrize("report", LANDED_LOADS)
@pytest.mark.parametrize("stop_at", ["target", "response_log"])
def test_incremental_load_with_retry_matches_full_load_in_any_order(
    spark, folders, growing, unordered, failing_write, overlapped, report, stop_at
):
    def load_incrementally(report, stop_at):
        load = LANDED_LOADS[report]
        warehouse = Warehouse.scratch(spark)
        partial_df, full_df = growing if stop_at == "target" else unordered
        load.run(partial_df, warehouse)
        failing_write(warehouse, getattr(load, stop_at).name)
        with pytest.raises(OSError):
            load.run(full_df.filter("response_id % 3 > 0"), warehouse)
        assert load.run(full_df, warehouse)["written"] > 0
        assert not any(load.run(full_df, warehouse).values())
        return load, warehouse

    load, warehouse = overlapped(load_incrementally)

    assert_matches_sql(
        load.read(warehouse), folders["awkward"], f"landed_{report}_load"
    )
    log_df = warehouse.table(load.response_log).read()
    responses_df = growing[1].filter(f"report = '{report}'")
    assert format_rows(log_df, "response_id") == format_rows(
        responses_df, "response_id"
    )


def test_null_key_rows_are_appended_once_per_response(
    folders, warehouse, unordered, failing_write
):
    load = build_crm_load(nulls_equal=False)
    load.run(unordered[0], warehouse)
    failing_write(warehouse, load.response_log.name)
    with pytest.raises(OSError):
        load.run(unordered[1], warehouse)
    for _ in range(2):
        load.run(unordered[1], warehouse)
    result_df = (
        warehouse.table(load.target)
        .read()
        .select("response_id", "position", *CRM_COLUMNS)
    )
    assert_matches_sql(result_df, folders["awkward"], "landed_crm_null_key_append")


def test_landed_stock_load_uses_existing_turnover_column(spark, responses, warehouse):
    load = LANDED_LOADS["stock"]
    table = warehouse.table(load.target)
    table.replace(create_dataframe(spark, "stock_tx_stored", [stock_row()]))
    load.run(responses(response(1, "stock", {"Amount.StoreInOutTyped": 2})), warehouse)
    assert format_rows(table.read(), "store_in_out") == ["1.000", "2.000"]


@pytest.mark.parametrize(
    ("drop_subtotals", "row"), [(False, "10 9.00"), (True, "10 5.00")]
)
def test_subtotal_overwrites_hourly_row_unless_dropped(responses, drop_subtotals, row):
    detail = SALES | {"HourOpen": "10"}
    subtotal = SALES | {"HourOpen": "10 всего", "DishSumInt": 9}
    result_df = build_hourly_load(drop_subtotals).rows(
        responses(response(1, "hourly", detail, subtotal))
    )
    assert format_rows(result_df, "hour", "revenue") == [row]


def test_rejected_responses_are_skipped_and_logged_with_reason(responses, warehouse):
    south_row = SALES | {"Department": "South"}
    # The truncated body is synthetic test data.
    responses_df = responses(
        response(
            1, "discount", SALES, {"Department": "", "DishSumInt": "dropped anyway"}
        ),
        response(2, "discount", south_row, http_status=503),
        response(3, "discount", body='{"data": [{"Department": "South"'),
        response(4, "discount", south_row, SALES | {"DiscountSum": "n/a"}),
        response(5, "discount", south_row, south_row | {"OrderDiscount.Type": " "}),
        response(6, "discount", body="{}"),
    )
    load = LANDED_LOADS["discount"]
    counts = load.run(responses_df, warehouse)
    assert counts == {"refused_responses": 4, "read": 2, "kept": 1, "written": 1}
    assert format_rows(warehouse.table(load.target).read(), "department") == ["North"]
    assert format_rows(
        warehouse.table(load.response_log).read(), "response_id", "refusal"
    ) == [
        "1 None",
        "2 http_error",
        "3 malformed",
        "4 unreadable_field: DiscountSum",
        "5 duplicate_key",
        "6 None",
    ]


@pytest.mark.parametrize(
    ("report", "element", "refusal"),
    [
        ("margin", SALES, "unknown_delivery_type"),
        ("timeline", dict.fromkeys(TIMELINE_FIELDS), "None"),
        (
            "timeline",
            dict.fromkeys(TIMELINE_FIELDS[:-1]),
            "missing_field: Delivery.Courier",
        ),
    ],
)
def test_report_specific_validation_rules(
    responses, warehouse, report, element, refusal
):
    load = LANDED_LOADS[report]
    load.run(responses(response(1, report, element)), warehouse)
    assert format_rows(warehouse.table(load.response_log).read(), "refusal") == [
        refusal
    ]


def test_ingestion_routes_responses_to_raw_tables_and_quarantine(responses, warehouse):
    first = response(
        1, "hourly", SALES | {"HourOpen": "10 всего"}, SALES | {"DishSumInt": "?"}
    )
    failed = response(3, "crm", http_status=None)
    remaining = [response(2, "stock", body="<html>"), failed, response(4, "crm")]
    ingest_responses(responses(first), warehouse)
    ingest_responses(responses(first, *remaining), warehouse)

    raw_df = warehouse.table(RAW_TABLES["hourly"]).read()
    assert format_rows(
        raw_df, "response_id", "position", "hour", "revenue", "unreadable_field"
    ) == [
        "1 1 10 5.00 None",
        "1 2 None None DishSumInt",
    ]
    assert format_rows(
        warehouse.table(QUARANTINE).read(), "response_id", "verdict", "body"
    ) == [
        "2 malformed <html>",
        '3 http_error {"data": []}',
    ]
    statuses = format_rows(warehouse.table(VERDICTS).read(), "verdict")
    assert statuses == ["http_error", "malformed", "no_data", "ok"]


def test_ingestion_accepts_out_of_order_response_ids(responses, warehouse):
    late = response(1, "hourly", SALES)
    early = response(2, "hourly", SALES)
    ingest_responses(responses(early), warehouse)
    ingest_responses(responses(late, early), warehouse)
    for spec in VERDICTS, RAW_TABLES["hourly"]:
        assert format_rows(warehouse.table(spec).read(), "response_id") == ["1", "2"]


def test_new_responses_extend_history_and_preserve_closed_versions(
    folders, warehouse, growing
):
    table = warehouse.table(HISTORY)
    extend_history(growing[0], warehouse)
    closed_versions = set(format_rows(table.read().filter("valid_to IS NOT NULL")))
    extend_history(growing[1], warehouse)
    extend_history(growing[1], warehouse)
    assert closed_versions and closed_versions <= set(format_rows(table.read()))
    assert_matches_sql(table.read(), folders["awkward"], "margin_restatement_history")


def test_history_ignores_unchanged_values_across_large_id_gaps(responses, warehouse):
    revenues = {1: 5, 200_002: 5, 400_003: 6, 600_004: 6, 600_005: 5}
    response_rows = (
        response(
            response_id, "margin", SALES | {"DishSumInt": revenue}, delivery_type="ALL"
        )
        for response_id, revenue in revenues.items()
    )
    extend_history(responses(*response_rows), warehouse)
    history_df = warehouse.table(HISTORY).read()
    assert format_rows(history_df, "version", "revenue") == [
        "1 5.00",
        "2 6.00",
        "3 5.00",
    ]


def test_late_arriving_responses_are_merged_into_history_in_order(
    folders, warehouse, unordered
):
    for responses_df in unordered:
        extend_history(responses_df, warehouse)
    history_df = warehouse.table(HISTORY).read()
    assert_matches_sql(history_df, folders["awkward"], "margin_restatement_history")


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_run_summary_reconciles_with_source_responses(spark, folders, overlapped, data):
    rows = overlapped(
        lambda data: queries.landed_reports_run(spark, folders[data]).collect()
    )
    metric_columns = {"crm": "dish_sum_int", "stock": "turnover"}
    expected = []
    all_responses = read_stored_rows(folders[data], "report_responses")
    for report in LANDED_LOADS:
        report_responses = [
            record for record in all_responses if record["report"] == report
        ]
        accepted = [
            record
            for record in report_responses
            if not reference_rejection_reason(record)
        ]
        rows_read = sum(
            len(json.loads(record["body"]).get("data") or []) for record in accepted
        )
        total_expr = f"coalesce(sum({metric_columns.get(report, 'revenue')}), 0)"
        table = run_sql(folders[data], statement(f"landed_{report}_load"))
        totals = table.aggregate(
            f"count(*), {'NULL' if report == 'timeline' else total_expr}"
        )
        expected.append(
            (
                report,
                len(accepted),
                len(report_responses) - len(accepted),
                rows_read,
                *totals.fetchall()[0],
            )
        )
    assert sorted(rows) == expected


def test_json_numbers_are_rounded_without_float_precision_loss(responses):
    numbers = [
        "99999999999999.99",
        "1.00499999999999999",
        "9999999999999999.99",
        "-1005e-3",
    ]
    bodies = [
        json.dumps({"data": [SALES | {"Department": department}]})
        for department in "abcd"
    ]
    response_rows = (
        response(
            n, "margin", delivery_type="ALL", body=body.replace(": 5", f": {number}")
        )
        for n, (body, number) in enumerate(zip(bodies, numbers))
    )
    assert format_rows(
        LANDED_LOADS["margin"].rows(responses(*response_rows)), "department", "revenue"
    ) == [
        "a 99999999999999.99",
        "b 1.00",
        "c 9999999999999999.99",
        "d -1.01",
    ]


def test_audit_parses_each_response_once_regardless_of_arrival_order(
    folders, warehouse, unordered, failing_write
):
    audit_hourly_load(unordered[0], warehouse)
    fail_on_reparse = F.expr(
        "IF(hash(response_id) > 0, raise_error('parsed again'), body)"
    )
    responses_df = unordered[1].withColumn("body", fail_on_reparse)
    failing_write(warehouse, HOURLY_AUDIT.name)
    with pytest.raises(OSError):
        audit_hourly_load(responses_df, warehouse)
    audit_hourly_load(responses_df, warehouse)
    audit_df = warehouse.table(HOURLY_AUDIT).read()
    assert_matches_sql(audit_df, folders["awkward"], "landed_load_audit")


def reference_rejection_reason(record: dict) -> str | None:
    """Validate a response in plain Python and return its rejection reason, or None if valid."""
    if record["http_status"] != 200:
        return "http_error"
    try:
        data = json.loads(record["body"]).get("data")
    except (AttributeError, TypeError, ValueError):
        return "malformed"
    if not isinstance(data, list | None):
        return "malformed"

    layout = LANDED_LOADS[record["report"]].layout
    rows = [row if isinstance(row, dict) else {} for row in data or []]
    if layout.report == "margin" and record["delivery_type"] not in (
        "ALL",
        "COURIER",
        "PICKUP",
    ):
        return "unknown_delivery_type"
    if layout.report == "timeline" and any(
        TIMELINE_FIELDS - row.keys() for row in rows
    ):
        return "missing_field"

    rows = [row for row in rows if None not in map(row.get, layout.not_null)]
    rows = [row for row in rows if all(map(row.get, layout.not_blank))]
    for name, value in (item for row in rows for item in row.items()):
        is_time = re.search("Time|Date", name)
        is_number = re.search("Sum|Cost|Count|Amount", name)
        must_be_nonempty = is_time or is_number and layout.report == "crm"
        if (
            value == "н/д"
            and (is_time or is_number)
            or value == ""
            and must_be_nonempty
        ):
            return "unreadable_field"

    if layout.report == "discount":
        labels = (
            (row.get("OrderDiscount.Type") or "").strip() or "Без скидки"
            for row in rows
        )
        keys = {
            (row["Department"], row["OpenDate.Typed"][:10], next(labels))
            for row in rows
        }
        return "duplicate_key" if len(keys) < len(rows) else None
    return None


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_rejections_match_reference_implementation(spark, folders, data):
    expected = {
        record["response_id"]: (record["report"], reason)
        for record in read_stored_rows(folders[data], "report_responses")
        if (reason := reference_rejection_reason(record))
    }
    rejected = queries.landed_refusals(spark, folders[data]).collect()
    assert {
        row[0]: (row.report, row.refusal.partition(":")[0]) for row in rejected
    } == expected
