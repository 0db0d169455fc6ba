"""Tests for how daily loads upsert into existing tables and the row counts they report."""

import logging
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import TABLE_SCHEMAS, create_dataframe, format_rows, write_table
from tests.rows import delivery, line, move
from tillbook import Period, Source, Warehouse, targets
from tillbook.jobs.catch_up import catch_up
from tillbook.jobs.crm import load_crm
from tillbook.jobs.discounts import load_discounts, upsert_discounts
from tillbook.jobs.hourly import load_hourly
from tillbook.jobs.margin import load_margin, refresh_late_days
from tillbook.jobs.nightly import build_daily_loads, run_nightly_loads
from tillbook.jobs.payroll import load_payroll
from tillbook.jobs.timeline import backfill_timeline, load_timeline
from tillbook.operators.merge import DuplicateKeyError
from tillbook.session import written

FIRST_RUN = "2024-03-04 04:00:00"
SECOND_RUN = "2024-03-04 09:00:00"


@pytest.fixture
def later(spark, warehouse):
    """Return the same warehouse with its clock advanced to ``SECOND_RUN``."""
    return Warehouse(spark, warehouse.root, now=datetime.fromisoformat(SECOND_RUN))


@pytest.fixture
def lines(spark):
    return lambda *rows: create_dataframe(spark, "order_lines", rows)


@pytest.fixture
def deliveries(spark):
    return lambda *rows: create_dataframe(spark, "deliveries", rows)


def create_payroll_df(spark, *rows: str):
    grid = ["header", *rows]
    records = [
        {"sheet_id": 1, "row_no": n, "cells": row.split(";")}
        for n, row in enumerate(grid)
    ]
    return create_dataframe(spark, "payroll_grid", records)


def test_payroll_upsert_updates_only_corrected_rows(spark, warehouse, later):
    initial_df = create_payroll_df(
        spark, "1.3.24;1;;;;North;;", "2.3.24;1;;;;North;;", "2.3.24;2;;;;North;;", "x"
    )
    assert load_payroll(initial_df, warehouse) == {"read": 4, "kept": 3, "written": 2}
    load_payroll(create_payroll_df(spark, "01.03.2024;1 000,5;;;; North ;;"), later)
    assert load_payroll(create_payroll_df(spark), later) == {
        "read": 0,
        "kept": 0,
        "written": 0,
    }
    result_df = warehouse.table(targets.PAYROLL).read()
    assert format_rows(result_df, "oper_day", "fot_povar", "updated_at") == [
        f"2024-03-01 1000.5 {SECOND_RUN}",
        f"2024-03-02 2.0 {FIRST_RUN}",
    ]


def test_crm_loads_two_days_for_selected_departments_without_logging_pii(
    lines, deliveries, warehouse, later, caplog
):
    lines_df = lines(
        *(
            line(order_num=str(day), open_date=f"2024-03-0{day}")
            for day in (2, 3, 4, 5)
        ),
        line(department="South"),
    )
    # The customer name is synthetic test data.
    named_delivery = delivery(delivery_customer_name="Ona Example")
    with caplog.at_level(logging.INFO, "tillbook"):
        counts = load_crm(
            lines_df, deliveries(named_delivery), warehouse, departments=["North"]
        )
    assert (
        counts == {"read": 2, "written": 2} and "Ona" not in caplog.text and caplog.text
    )

    today = Period(warehouse.today, warehouse.today)
    load_crm(lines_df, deliveries(named_delivery, delivery(revision=2)), later, today)
    result_df = warehouse.table(targets.CRM).read()
    assert format_rows(
        result_df, "order_num", "delivery_customer_name", "loaded_at"
    ) == [
        f"3 Ona Example {FIRST_RUN}",
        f"4 None {SECOND_RUN}",
    ]


def test_blank_discount_labels_are_normalized_before_counting_orders(lines, warehouse):
    blank_label_rows = [line(order_discount_type=label) for label in (None, "", " \t")]
    lines_df = lines(
        *blank_label_rows, line(department=""), line(open_date="2024-03-04")
    )
    counts = load_discounts(lines_df, warehouse)
    assert counts == {"read": 2, "kept": 1, "written": 1}
    assert format_rows(warehouse.table(targets.DISCOUNTS).read()) == [
        f"North 2024-03-03 Без скидки 1 300.00 30.00 {FIRST_RUN}"
    ]


def test_discount_upsert_rejects_duplicate_keys(spark, warehouse):
    report_df = spark.range(2).selectExpr(
        "'North' AS department",
        "DATE '2024-03-03' AS oper_day",
        "'Promo' AS discount_type",
    )
    with pytest.raises(DuplicateKeyError, match="North"):
        upsert_discounts(report_df, warehouse)
    assert not warehouse.table(targets.DISCOUNTS).exists()


def test_hourly_load_sets_updated_at_only_on_update(lines, warehouse, later):
    after_midnight_row = line(open_time="2024-03-04 00:30")
    counts = load_hourly(
        lines(line(), after_midnight_row, line(open_time=None)), warehouse
    )
    assert counts == {"read": 3, "kept": 2, "written": 2}
    load_hourly(
        lines(line(), line(order_id=2), line(open_time="2024-03-03 15:00")), later
    )
    assert format_rows(
        later.table(targets.HOURLY).read(), "hour", "orders_count", "updated_at"
    ) == [
        "0 1 None",
        f"12 2 {SECOND_RUN}",
        "15 1 None",
    ]


def margins(warehouse):
    revenue_columns = ("revenue", "revenue_courier", "revenue_pickup")
    return format_rows(
        warehouse.table(targets.MARGIN).read(),
        "department",
        *revenue_columns,
        "updated_at",
    )


def test_margin_updates_only_days_and_delivery_types_in_source(lines, warehouse, later):
    load_margin(lines(line(), line(department="South")), warehouse)
    counts = load_margin(
        lines(line(delivery_service_type="PICKUP", dish_sum_int=None)), later
    )
    assert counts == {"written": 1, "ALL": 1, "COURIER": 0, "PICKUP": 1}
    assert margins(warehouse) == [
        f"North 0.00 100.00 0.00 {SECOND_RUN}",
        f"South 100.00 100.00 None {FIRST_RUN}",
    ]


def test_single_type_margin_load_preserves_totals_and_defaults_new_ones_to_zero(
    lines, warehouse
):
    load_margin(lines(line(delivery_service_type=None)), warehouse)
    dine_in_row = line(department="West", delivery_service_type=None)
    lines_df = lines(line(), line(department="South"), dine_in_row)
    load_margin(lines_df, warehouse, delivery_types=["COURIER"])
    assert margins(warehouse) == [
        f"North 100.00 100.00 None {FIRST_RUN}",
        f"South 0.00 100.00 None {FIRST_RUN}",
    ]
    with pytest.raises(ValueError, match="HALL"):
        load_margin(lines_df, warehouse, delivery_types=["HALL"])


def test_late_arriving_lines_restate_only_affected_daily_totals(
    lines, warehouse, later
):
    on_time_rows = [line(), line(department="South", received_at="2024-03-04 03:59:59")]
    load_margin(lines(*on_time_rows), warehouse)
    refresh_late_days(lines(*on_time_rows, line(received_at="2024-03-04 04:00")), later)
    assert margins(warehouse) == [
        f"North 200.00 100.00 None {SECOND_RUN}",
        f"South 100.00 100.00 None {FIRST_RUN}",
    ]


def test_timeline_preserves_insert_only_columns_across_runs(
    lines, deliveries, warehouse, later
):
    load_timeline(deliveries(delivery(delivery_region=None)), lines(line()), warehouse)
    revised = delivery(
        revision=2, open_time="2024-03-03 11:00", delivery_send_time=None
    )
    counts = load_timeline(deliveries(revised, revised), lines(line()), later)
    assert counts == {"read": 2, "written": 1}
    columns = ("open_time", "delivery_region", "delivery_send_time", "updated_at")
    assert format_rows(later.table(targets.TIMELINE).read(), *columns) == [
        f"2024-03-03 12:00:00 None None {SECOND_RUN}"
    ]


@pytest.mark.parametrize("cause", ["a chunk fails", "the run is stopped"])
def test_interrupted_backfill_resumes_after_committed_chunks(
    lines, deliveries, warehouse, later, failing_write, cause
):
    def inject_read_error(day: str):
        comment_expr = (
            f"IF(open_date = '{day}', string(raise_error('unreadable')), NULL)"
        )
        return written(deliveries_df).withColumn(
            "delivery_comment", F.expr(comment_expr)
        )

    deliveries_df = deliveries(
        delivery(open_date="2024-03-01", revision=1, delivery_number="early"),
        delivery(open_date="2024-03-02", revision=3, delivery_number="moved"),
        delivery(open_date="2024-03-05", revision=2, delivery_number="moved"),
    )
    kwargs = {"period": Period(date(2024, 3, 1), date(2024, 3, 5)), "chunk_days": 2}
    table = warehouse.table(targets.CRM_TIMELINE)
    columns = ("delivery_number", "chunk_no", "updated_at")

    if cause == "a chunk fails":
        with pytest.raises(PySparkException, match="unreadable"):
            backfill_timeline(
                inject_read_error("2024-03-05"), lines(line()), warehouse, **kwargs
            )
    else:
        failing_write(warehouse, table.spec.name, nth=2)
        with pytest.raises(OSError):
            backfill_timeline(
                deliveries_df, lines(line()), warehouse, **kwargs, chunks_per_write=2
            )
    assert format_rows(table.read(), *columns) == [
        f"early 1 {FIRST_RUN}",
        f"moved 1 {FIRST_RUN}",
    ]

    assert backfill_timeline(
        inject_read_error("2024-03-01"), lines(line()), later, **kwargs
    ) == {3: 1}
    assert format_rows(table.read(), *columns) == [
        f"early 1 {FIRST_RUN}",
        f"moved 3 {SECOND_RUN}",
    ]
    assert backfill_timeline(deliveries_df, lines(line()), later, **kwargs) == {
        1: 2,
        2: 0,
        3: 1,
    }


def test_backfill_with_reversed_period_is_noop(lines, deliveries, warehouse):
    reversed_period = Period(date(2024, 3, 5), date(2024, 3, 1))
    assert (
        backfill_timeline(
            deliveries(delivery()), lines(line()), warehouse, reversed_period
        )
        == {}
    )


def test_nightly_loads_handle_failure_rerun_and_empty_source(
    spark, folders, warehouse, failing_write
):
    def snapshot_tables():
        target_dfs = (
            warehouse.table(load.target).read() for load in build_daily_loads().values()
        )
        return [format_rows(df.drop("updated_at")) for df in target_dfs]

    source = Source(spark, folders["awkward"])
    date_range = ("2024-02-01", "2024-03-05")
    failing_write(warehouse, targets.MARGIN.name)
    with pytest.raises(OSError):
        run_nightly_loads(source, warehouse, None, *date_range)
    assert (
        warehouse.table(targets.CRM).exists()
        and not warehouse.table(targets.MARGIN).exists()
    )

    summary = format_rows(run_nightly_loads(source, warehouse, None, *date_range))
    snapshot = snapshot_tables()
    assert all(snapshot)
    assert summary == format_rows(
        run_nightly_loads(source, Warehouse.scratch(spark), None, *date_range)
    )
    run_nightly_loads(Source(spark, folders["empty"]), warehouse, None, *date_range)
    assert snapshot_tables() == snapshot


def test_restarted_catch_up_preserves_date_range_and_filters(
    spark, lines, warehouse, tmp_path, failing_write
):
    order_lines = [
        line(open_date=f"2024-02-0{day}", order_num=str(day)) for day in (1, 2, 3)
    ]
    included_moves = [
        move(document="D", day="2024-01-05", amount=10),
        move(document="D"),
    ]
    excluded_moves = [move(department="South"), move(product_num="7")]
    inputs = {
        "order_lines": [*order_lines, line(department="South")],
        "stock_moves": included_moves + excluded_moves,
    }
    for name in TABLE_SCHEMAS:
        write_table(tmp_path, name, inputs.get(name, []))
    load_margin(
        lines(*order_lines), warehouse, Period(date(2024, 2, 1), date(2024, 2, 1))
    )
    args = Source(spark, tmp_path), warehouse, None, ["North"], ["042"]

    failing_write(warehouse, targets.CRM.name)
    with pytest.raises(OSError):
        catch_up(*args)

    for _ in range(2):
        assert format_rows(catch_up(*args)) == [
            "crm_orders_load North 2 200.000",
            "discount_types_daily_load North 2 200.000",
            "discount_types_daily_load South 1 100.000",
            "hourly_orders_load North 2 200.000",
            "margin_daily_load North 3 300.000",
            "stock_transactions_load North 1 11.000",
        ]
