"""Test that streaming results are independent of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import create_dataframe, format_rows, write_table
from tests.rows import delivery, line, move, response
from tillbook import Source, targets
from tillbook.cli import main
from tillbook.jobs.hourly import load_hourly
from tillbook.jobs.nightly import build_daily_loads
from tillbook.sinks.table import OwnedTableError
from tillbook.streaming import crm, deliveries, sales, stock

LINES = ["order_lines"]
REVISIONS = ["deliveries"]
RESPONSES = ["report_responses"]
STREAMS = {
    "stream_margin_daily": (sales.start_margin_stream, LINES, targets.MARGIN),
    "stream_hourly_orders": (sales.start_hourly_stream, LINES, targets.HOURLY),
    "stream_stock_transactions": (
        stock.start_stock_stream,
        ["stock_moves"],
        targets.STOCK,
    ),
    "stream_delivery_status": (
        deliveries.start_status_stream,
        REVISIONS,
        deliveries.DELIVERY_STATUS,
    ),
    "stream_courier_shifts": (
        deliveries.start_shift_stream,
        REVISIONS,
        deliveries.SHIFTS,
    ),
    "stream_crm_order_match": (crm.start_order_stream, LINES + REVISIONS, crm.ORDERS),
    "stream_landed_timeline": (
        crm.start_timeline_stream,
        RESPONSES,
        targets.CRM_TIMELINE,
    ),
}
# (stream, table) pairs for injecting write failures: each target table, plus auxiliary tables.
FAILURE_POINTS = [(name, target.name) for name, (_, _, target) in STREAMS.items()] + [
    ("stream_hourly_orders", "orders_hourly_counted"),
    ("stream_stock_transactions", "stock_moves_seen"),
    ("stream_courier_shifts", "courier_departures"),
]


@pytest.fixture
def source(spark, tmp_path):
    return Source(spark, tmp_path / "source")


def catch_up(stream_name, source, warehouse):
    start_stream, input_tables, _ = STREAMS[stream_name]
    input_streams = (source.stream(table, files_per_batch=1) for table in input_tables)
    start_stream(*input_streams, warehouse).awaitTermination()


def result(stream_name, warehouse):
    if stream_name == "stream_crm_order_match":
        return crm.read_matched_orders(warehouse)
    return warehouse.table(STREAMS[stream_name][2]).read().drop("updated_at", "move_id")


def test_late_arriving_departure_merges_two_shifts(source, warehouse):
    def ingest_departures(*timestamps):
        write_table(
            source.folder,
            "deliveries",
            [delivery(delivery_send_time=ts) for ts in timestamps],
        )
        catch_up("stream_courier_shifts", source, warehouse)
        return format_rows(
            result("stream_courier_shifts", warehouse), "shift_start", "departure_count"
        )

    separate_shifts = [
        "2024-01-01 09:00:00 1",
        "2024-03-03 22:00:00 1",
        "2024-03-04 02:00:00 1",
    ]
    assert (
        ingest_departures("2024-01-01 09:00", "2024-03-03 22:00", "2024-03-04 02:00")
        == separate_shifts
    )
    assert ingest_departures("2024-03-03 22:00") == separate_shifts
    assert ingest_departures("2024-03-04 00:00") == [
        "2024-01-01 09:00:00 1",
        "2024-03-03 22:00:00 3",
    ]


def test_lines_over_a_week_late_are_routed_to_late_data_table(source, warehouse):
    order_lines = [
        line(received_at="2024-03-10 23:59"),
        line(line_id=0, received_at="2024-03-11"),
    ]
    write_table(source.folder, "order_lines", order_lines)
    catch_up("stream_hourly_orders", source, warehouse)
    assert format_rows(result("stream_hourly_orders", warehouse), "revenue") == [
        "100.00"
    ]
    assert format_rows(warehouse.table(sales.TOO_LATE_LINES).read(), "line_id") == ["0"]


def test_invalid_responses_are_quarantined_without_failing_stream(source, warehouse):
    write_table(
        source.folder, "report_responses", [response(1, "timeline", body="<html>")]
    )
    write_table(
        source.folder, "report_responses", [response(2, "timeline", http_status=500)]
    )
    catch_up("stream_landed_timeline", source, warehouse)
    rejected_df = warehouse.table(crm.REJECTED_TIMELINES).read()
    assert format_rows(rejected_df, "response_id", "refusal") == [
        "1 malformed",
        "2 http_error",
    ]


def test_additive_stream_rejects_table_populated_by_nightly_load(
    spark, source, warehouse
):
    load_hourly(create_dataframe(spark, "order_lines", [line()]), warehouse)
    write_table(source.folder, "order_lines", [line()])
    with pytest.raises(StreamingQueryException, match="count its rows twice"):
        catch_up("stream_hourly_orders", source, warehouse)


@pytest.mark.parametrize(
    ("name", "job", "made", "figures"),
    [
        ("stream_hourly_orders", "hourly_orders_load", line, {"revenue": "200.00"}),
        (
            "stream_stock_transactions",
            "stock_transactions_load",
            move,
            {"turnover": "2.000"},
        ),
    ],
)
def test_nightly_load_between_micro_batches_does_not_double_count(
    source, warehouse, name, job, made, figures
):
    load, (input_table,) = build_daily_loads()[job], STREAMS[name][1]
    table = warehouse.table(load.target)
    load_args = (source, warehouse, None, (), ())
    write_table(source.folder, input_table, [made()])
    catch_up(name, source, warehouse)
    write_table(source.folder, input_table, [made()])

    assert load.run(*load_args) == {}
    with pytest.raises(OwnedTableError):
        table.upsert(table.read())
    catch_up(name, source, warehouse)
    assert format_rows(table.read(), *figures) == [*figures.values()]

    main(["release", load.target.name, "--warehouse", warehouse.root])
    assert load.run(*load_args) and format_rows(table.read(), *figures) == [
        *figures.values()
    ]
    write_table(source.folder, input_table, [made()])
    with pytest.raises(StreamingQueryException, match="count its rows twice"):
        catch_up(name, source, warehouse)


def test_late_arriving_departure_rewrites_only_affected_week_partition(
    source, warehouse
):
    def ingest_and_list_files(*timestamps):
        write_table(
            source.folder,
            "deliveries",
            [delivery(delivery_send_time=ts) for ts in timestamps],
        )
        catch_up("stream_courier_shifts", source, warehouse)
        return set(result("stream_courier_shifts", warehouse).inputFiles())

    files_before = ingest_and_list_files(
        "2024-01-01 09:00", "2024-02-01 09:00", "2024-03-01 09:00"
    )
    (rewritten_file,) = files_before - ingest_and_list_files("2024-01-01 10:00")
    assert "=2024-01-01" in rewritten_file
