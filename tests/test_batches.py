"""Check batch quantities against a day-by-day FIFO inventory simulation."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.helpers import (
    assert_same_rows,
    create_dataframe,
    run_sql,
    format_rows,
    read_stored_rows,
    write_table,
)
from tests.rows import stock_row
from tillbook import Period, queries
from tillbook.jobs.batch_lifecycle import LIFECYCLE, refresh_lifecycle
from tillbook.statements import statement


def days(first_day, last_day):
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


def simulate_inventory_day(inventory, day, amounts):
    """Apply a day's stock movements using FIFO and return batches as [production day, produced, remaining]."""
    inventory = [list(batch) for batch in inventory if batch[2] > 0]
    if produced := sum(amount for amount in amounts if amount > 0):
        inventory.append([day, produced, produced])
    demand = -sum(amount for amount in amounts if amount < 0)
    for batch in inventory:
        consumed = min(batch[2], demand)
        batch[2] -= consumed
        demand -= consumed
    return inventory


def amounts_by_product_and_day(rows):
    amounts = defaultdict(lambda: defaultdict(list))
    for department, product, day, amount in rows:
        if None not in (department, product, day, amount):
            amounts[department, product][day].append(amount)
    return amounts


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_fifo_batches(spark, folders, data):
    moves = run_sql(folders[data], statement("distinct_moves"))
    move_rows = moves.select(
        "department, product_num, accounting_day, amount"
    ).fetchall()
    expected = []
    for product_key, amounts_by_day in amounts_by_product_and_day(move_rows).items():
        inventory = []
        for day in days(min(amounts_by_day), date(2024, 3, 4)):
            inventory = simulate_inventory_day(inventory, day, amounts_by_day[day])
            expected += [
                (*product_key, production_day, day, produced, remaining)
                for production_day, produced, remaining in inventory
            ]

    assert_same_rows(
        queries.stock_fifo_batches(spark, folders[data]).collect(), expected
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_lifecycle_resets_at_each_manual_stock_count(spark, folders, data):
    turnover_sql = f"""
        SELECT department, product_num, oper_day, turnover FROM ({statement("stock_stored_repair")})
    """
    turnover = run_sql(folders[data], turnover_sql).fetchall()
    amounts = amounts_by_product_and_day(turnover)
    product_keys = {row[:2] for row in turnover if None not in row[:2]}
    stored_rows = read_stored_rows(folders[data], "stock_tx_stored")
    stored_days = [row["oper_day"] for row in stored_rows if row["oper_day"]]
    period = days(min(stored_days), max(stored_days))
    day_before_period = period[0] - timedelta(days=1)

    def load_inventory_snapshots(table, day_column, quantity_column):
        batches_sql = f"""
            SELECT department, product_num, {day_column}, production_day, coalesce(sum({quantity_column}), 0)
            FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL ORDER BY production_day NULLS FIRST
        """
        snapshots = defaultdict(list)
        for *key, production_day, remaining in run_sql(
            folders[data], batches_sql
        ).fetchall():
            snapshots[tuple(key)].append([production_day, remaining, remaining])
        return snapshots

    manual_counts = load_inventory_snapshots(
        "batch_manual_anchor", "anchor_day", "qty_fact"
    )
    closing_balances = load_inventory_snapshots(
        "batch_daily_lifecycle", "snapshot_day", "qty_closing"
    )
    existing_lifecycle = run_sql(
        folders[data], "SELECT * EXCLUDE (product_name) FROM batch_daily_lifecycle"
    )
    expected = [
        row
        for row in existing_lifecycle.fetchall()
        if row[:2] not in product_keys or row[2] not in period
    ]
    for product_key in product_keys:
        inventory = closing_balances.get((*product_key, day_before_period), [])
        for day in period:
            inventory = manual_counts.get(
                (*product_key, day - timedelta(days=1)), inventory
            )
            inventory = simulate_inventory_day(
                inventory, day, amounts[product_key][day]
            )
            expected += [
                (*product_key, day, production_day, remaining)
                for production_day, _, remaining in inventory
            ]

    refreshed_df = queries.batch_lifecycle_refresh(spark, folders[data]).drop(
        "product_name"
    )
    assert_same_rows(refreshed_df.collect(), expected)


def test_lifecycle_covers_full_loaded_date_range(spark, tmp_path):
    inflows = {"2023-03-03": 100, "2024-03-03": 5, "2024-03-04": 7}
    stored_rows = [
        stock_row(oper_day=day, store_in_out=amount) for day, amount in inflows.items()
    ]
    write_table(tmp_path, "stock_tx_stored", stored_rows)
    for table in "batch_daily_lifecycle", "batch_manual_anchor":
        write_table(tmp_path, table, [])
    last_day_df = queries.batch_lifecycle_refresh(spark, tmp_path).filter(
        "snapshot_day = '2024-03-04'"
    )
    assert format_rows(last_day_df, "qty_closing") == ["100.000", "5.000", "7.000"]


def test_newer_document_version_outside_period_supersedes_version_inside(
    spark, warehouse
):
    newer_version = {"oper_day": "2023-06-01", "updated_at": "2024-02-01"}
    rows = [
        stock_row(document="D"),
        stock_row(document="D", **newer_version),
        stock_row(store_in_out=4),
    ]
    inputs = create_dataframe(spark, "stock_tx_stored", rows), create_dataframe(
        spark, "batch_manual_anchor", []
    )
    refresh_lifecycle(*inputs, warehouse, Period.before(warehouse.today, 1))
    assert format_rows(warehouse.table(LIFECYCLE).read(), "qty_closing") == ["4.000"]


def test_lifecycle_is_unchanged_when_stock_table_is_empty(spark, folders):
    assert queries.batch_lifecycle_refresh(spark, folders["empty"]).isEmpty()


@pytest.mark.parametrize("chunk_days", [2, 4])
def test_incremental_refresh_resumes_from_previous_day(spark, warehouse, chunk_days):
    turnover = {"2024-03-01": 5, "2024-03-02": 3, "2024-03-03": -6, "2024-03-04": -1}
    stock_df = create_dataframe(
        spark,
        "stock_tx_stored",
        [
            stock_row(oper_day=day, store_in_out=amount)
            for day, amount in turnover.items()
        ],
    )
    manual_count = {"department": "North", "product_num": "042", "qty_fact": 9}
    anchors_df = create_dataframe(
        spark,
        "batch_manual_anchor",
        [manual_count | {"anchor_day": "2024-03-03", "production_day": "2024-03-02"}],
    )

    for chunk in Period(date(2024, 3, 1), date(2024, 3, 4)).chunks(chunk_days):
        refresh_lifecycle(stock_df, anchors_df, warehouse, chunk)

    assert format_rows(warehouse.table(LIFECYCLE).read()) == [
        "North 042 Dough 2024-03-01 2024-03-01 5.000",
        "North 042 Dough 2024-03-02 2024-03-01 5.000",
        "North 042 Dough 2024-03-02 2024-03-02 3.000",
        "North 042 Dough 2024-03-03 2024-03-01 0.000",
        "North 042 Dough 2024-03-03 2024-03-02 2.000",
        "North 042 Dough 2024-03-04 2024-03-02 8.000",
    ]
