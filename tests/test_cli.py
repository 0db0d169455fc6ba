"""Smoke tests that each CLI command runs and writes its target table."""

import json
from functools import partial

import pytest

from tests.helpers import format_rows
from tillbook import Warehouse
from tillbook.cli import main
from tillbook.sinks.layout import TableSpec

WEEK = "--date-from 2024-02-26 --date-to 2024-03-03"
COMMANDS = {
    f"night {WEEK}": "crm_orders",
    "catch-up --today 2024-03-04 --first-day 2024-02-26 --products 0815": "stock_transactions",
    f"stock {WEEK} --fresh-plan --departments North": "batch_lifecycle",
    f"stage {WEEK}": "staging_stock_day",
    "landed-all": "margin_daily",
    "adopt": "stock_transactions",
    "payroll": "payroll_quarantine",
    "crm --today 2024-03-04": "crm_orders",
    f"discounts {WEEK}": "discounts_daily",
    f"hourly {WEEK} --departments North South": "orders_hourly",
    f"margin {WEEK} --delivery-types PICKUP": "margin_daily",
    "margin-late-days": "margin_daily",
    "margin-stage": "margin_staging",
    "margin-history": "margin_history",
    f"timeline {WEEK}": "delivery_timeline",
    f"backfill {WEEK} --chunk-days 4": "crm_delivery_timeline",
    "stock-catch-up --since 2024-02-27 --today 2024-03-04": "stock_transactions",
    "stock-reload --since 2024-03-01": "stock_transactions",
    "balances --today 2024-03-04 --lookback-days 2": "stock_balances",
    "differences --create": "count_differences",
    "intake": "raw_stock",
    "landed crm --append-null-keys": "crm_orders",
    "landed-audit": "orders_hourly_audit",
    "sketches --today 2024-03-04": "order_sketches",
    "forecast-orders --today 2024-03-04": "model_hourly_orders",
    "forecast-usage --today 2024-03-04 --learning-weeks 4": "model_stock_usage",
    "fit-delivery-times --today 2024-03-04": "model_time_after_cooking",
    "segments --today 2024-03-04": "model_customer_segments",
    "stream delivery-status": "delivery_status",
}


def run_on(source: str, warehouse: Warehouse, command: str) -> Warehouse:
    main([*command.split(), "--source", source, "--warehouse", warehouse.root])
    return warehouse


@pytest.fixture
def run(folders, warehouse):
    return partial(run_on, folders["awkward"], warehouse)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_populates_target_table(spark, folders, overlapped, command):
    def run_isolated(command):
        return run_on(folders["awkward"], Warehouse.scratch(spark), command)

    assert (
        not overlapped(run_isolated)
        .table(TableSpec(COMMANDS[command]))
        .read()
        .isEmpty()
    )


def test_downstream_commands_run_after_stock_load(run, warehouse):
    run(f"stock {WEEK}")
    main(["stock-repair", "--warehouse", warehouse.root])
    run(f"lifecycle {WEEK}")
    run("differences --create --own-plan")
    planned_df = (
        warehouse.table(TableSpec("count_differences")).read().filter("plan_qty != 0")
    )
    assert min(format_rows(planned_df, "anchor_day")) >= "2024-02-26"


def test_payroll_from_files_prints_row_counts(run, tmp_path, capsys):
    (tmp_path / "1.csv").write_text('header\n1.3.24,"1,5",2,3,4,North,5,6\nshort\n')
    run(f"payroll --files {tmp_path}/1.csv")
    assert json.loads(capsys.readouterr().out) == {"read": 2, "kept": 1, "written": 1}


def test_report_writes_output_and_query_prints_results(
    spark, folders, tmp_path, capsys
):
    spec_path = tmp_path / "report.json"
    output_path = str(tmp_path / "out")
    spec_path.write_text(json.dumps({"group_by": ["banquet"]}))
    main(
        [
            "report",
            str(spec_path),
            "--source",
            folders["awkward"],
            "--output",
            output_path,
        ]
    )
    assert format_rows(spark.read.parquet(output_path)) == ["FALSE", "None", "TRUE"]

    main(["query", "late_arrival_profile", "--source", folders["awkward"]])
    assert "share_arrived" in capsys.readouterr().out
