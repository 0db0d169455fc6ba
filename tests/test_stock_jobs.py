"""Test the stock table, balance snapshots and stock count differences across multiple runs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, create_dataframe, format_rows, write_table
from tests.rows import move, stock_row
from tillbook import Period, Source, Warehouse, queries
from tillbook.jobs.balances import BALANCES, refresh_balances
from tillbook.jobs.batch_lifecycle import LIFECYCLE
from tillbook.jobs.count_differences import (
    DIFFERENCES,
    create_difference_table,
    rebuild_differences,
)
from tillbook.jobs.stock import (
    catch_up_nights,
    load_stock,
    read_stock,
    reload_changed_keys,
    deduplicate_stock_table,
    create_scratch_stock_warehouse,
)
from tillbook.jobs.stock_chain import run_stock_pipeline
from tillbook.season import CLOSED_DAYS
from tillbook.targets import STOCK

BATCH = {"department": "North", "product_num": "042", "production_day": "2024-03-01"}


@pytest.fixture
def moves(spark):
    return lambda *rows: create_dataframe(spark, "stock_moves", rows)


@pytest.fixture
def any_product(spark):
    return create_dataframe(spark, "prep_items_ref", [])


@pytest.mark.parametrize(
    "name", ["turnover", "store_in_out", "amount_store_in_out", "amount"]
)
def test_load_updates_document_date_for_any_turnover_column_name(
    spark, warehouse, moves, any_product, name
):
    existing_rows = [
        stock_row(document="D-1", oper_day="2024-01-10"),
        stock_row(),
        stock_row(),
    ]
    existing_rows += [stock_row(oper_day="2024-01-10")] * 2
    table = warehouse.table(STOCK)
    table.replace(
        create_dataframe(spark, "stock_tx_stored", existing_rows).withColumnRenamed(
            "store_in_out", name
        )
    )
    incoming_df = moves(
        move(document="D-1", day="2024-02-26", amount=5),
        move(document="D-1", day="2024-03-02", amount=-2),
        move(document="D-1", day="2024-03-04", amount=100),
        move(document="", amount=7),
    )

    counts = load_stock(incoming_df, any_product, warehouse)

    assert counts == {"with_document": 1, "without_document": 1}
    assert format_rows(
        table.read(), "document", "oper_day", name, F.month("updated_at")
    ) == [
        "D-1 2024-03-02 3.000 3",
        "None 2024-01-10 1.000 1",
        "None 2024-01-10 1.000 1",
        "None 2024-03-03 7.000 3",
    ]


@pytest.mark.parametrize("column", ["document", "store_in_out"])
def test_rejects_table_missing_required_column(
    spark, warehouse, moves, any_product, column
):
    warehouse.table(STOCK).replace(
        create_dataframe(spark, "stock_tx_stored", [stock_row()]).drop(column)
    )
    with pytest.raises(ValueError, match=column):
        load_stock(moves(move()), any_product, warehouse)


@pytest.mark.parametrize(
    ("listed", "loaded"),
    [
        ([], ["042", "42", "None"]),
        ([None], []),
        (["042", "042", None], ["042"]),
        ([*(f"other-{n}" for n in range(1500)), "042", "042", None], ["042"]),
    ],
)
def test_only_listed_products_are_loaded(spark, warehouse, moves, listed, loaded):
    products_df = create_dataframe(
        spark,
        "prep_items_ref",
        [{"product_num": product_num} for product_num in listed],
    )
    load_stock(
        moves(*(move(product_num=n) for n in ("042", "42", None))),
        products_df,
        warehouse,
    )
    assert format_rows(read_stock(warehouse), "product_num") == loaded


@pytest.mark.parametrize(
    "query", ["stock_lookback_reload", "stock_touched_documents_reload"]
)
def test_reloads_filter_by_department_and_product(spark, tmp_path, query):
    write_table(
        tmp_path,
        "stock_moves",
        [move(), move(department="South"), move(product_num="7")],
    )
    reloaded_df = getattr(queries, query)(
        spark, tmp_path, departments=["North"], products=["042"]
    )
    assert format_rows(reloaded_df, "department", "product_num") == ["North 042"]


def test_preview_does_not_require_document_column(spark, tmp_path):
    stock_df = create_dataframe(
        spark, "stock_tx_stored", [stock_row(department=None), stock_row()]
    )
    stock_df = stock_df.drop("document").withColumnRenamed("store_in_out", "amount")
    stock_df.write.parquet(str(tmp_path / "stock_tx_stored.parquet"))
    preview_df = queries.stock_period_preview(spark, tmp_path)
    assert format_rows(preview_df, "position", "department", "turnover") == [
        "1 North 1.000",
        "2 None 1.000",
    ]


def test_changed_document_is_recomputed_from_full_history(
    warehouse, moves, any_product
):
    history = [move(document="D-1", day="2024-01-01", amount=10), move(document="D-1")]
    load_stock(
        moves(*history, move(document="D-2", day="2024-03-01")), any_product, warehouse
    )
    reload_changed_keys(moves(*history), warehouse, since=date(2024, 3, 3))
    assert format_rows(read_stock(warehouse), "document", "turnover") == [
        "D-1 11.000",
        "D-2 1.000",
    ]


def test_catch_up_resumes_after_last_committed_night(
    spark, folders, warehouse, failing_write
):
    history_df = Source(spark, folders["awkward"]).read("stock_moves")
    period = Period(date(2024, 1, 2), date(2024, 3, 5))
    failing_write(warehouse, STOCK.name, nth=3)
    with pytest.raises(OSError):
        catch_up_nights(history_df, warehouse, period, nights_per_write=4)
    assert warehouse.table(STOCK).progress("last_night") == "2024-01-09"

    catch_up_nights(history_df, warehouse, period, nights_per_write=25)
    catch_up_nights(history_df, warehouse, Period(period.first, period.first))

    stock_df = read_stock(warehouse).drop("updated_at")
    assert_matches_sql(stock_df, folders["awkward"], "stock_lookback_reload")


@pytest.mark.parametrize(("lookback_days", "found"), [(3, []), (4, ["2024-03-05"])])
def test_late_arriving_move_is_loaded_only_within_lookback_window(
    warehouse, moves, lookback_days, found
):
    late_df = moves(move(day="2024-03-01", received_at="2024-03-04 00:00"))
    catch_up_nights(
        late_df, warehouse, Period(date(2024, 3, 1), date(2024, 3, 9)), lookback_days
    )
    assert format_rows(read_stock(warehouse), "run_day") == found


def test_stock_deduplication_is_idempotent(spark, folders):
    warehouse = create_scratch_stock_warehouse(Source(spark, folders["awkward"]))
    deduplicated_rows = format_rows(
        deduplicate_stock_table(warehouse).drop("rows_removed")
    )
    assert set(format_rows(deduplicate_stock_table(warehouse), "rows_removed")) == {"0"}
    assert format_rows(read_stock(warehouse)) == deduplicated_rows
    assert "store_in_out" in warehouse.table(STOCK).read().columns


def test_balance_refresh_overwrites_only_requested_days(warehouse, moves):
    opening_move = move(day="2024-01-01", amount=10)
    refresh_balances(moves(opening_move, move(product_num="gone")), warehouse, days=3)
    refresh_balances(
        moves(opening_move, move(day="2024-03-01", amount=-4)), warehouse, days=2
    )
    assert not refresh_balances(moves(), warehouse, days=0)
    snapshots_df = warehouse.table(BALANCES).read()
    assert format_rows(snapshots_df, "product_num", "snapshot_day", "qty_closing") == [
        "042 2024-03-01 10.000",
        "042 2024-03-02 6.000",
        "042 2024-03-03 6.000",
    ]


def source_with_counts(spark, folder, stock_counts):
    write_table(folder, "batch_manual_anchor", stock_counts)
    planned_row = BATCH | {"snapshot_day": "2024-03-03", "qty_closing": 5}
    write_table(folder, "batch_daily_lifecycle", [planned_row])
    write_table(
        folder, "prep_items_ref", [{"product_num": "42", "product_name": "Dough"}]
    )
    return Source(spark, folder)


def test_differences_are_fully_rebuilt_with_given_product_number_normalizer(
    spark, warehouse, tmp_path
):
    stock_count = BATCH | {"anchor_day": "2024-03-03", "qty_fact": 3}
    source = source_with_counts(spark, tmp_path / "counted", [stock_count])
    table = warehouse.table(DIFFERENCES)
    create_difference_table(warehouse)

    assert rebuild_differences(source, warehouse)
    assert format_rows(table.read()) == [
        "North 042 Dough 2024-03-03 2024-03-01 5.000 3.000 -2.000 "
        "2024-03-04 04:00:00 2024-03-04 04:00:00"
    ]

    rebuild_differences(source, warehouse, canonical=lambda product_num: product_num)
    assert format_rows(table.read(), "product_name") == ["None"]

    rebuild_differences(
        source_with_counts(spark, tmp_path / "withdrawn", []), warehouse
    )
    assert table.read().isEmpty()


def test_differences_rebuild_is_skipped_when_required_table_is_missing(
    spark, folders, warehouse, tmp_path
):
    assert not rebuild_differences(Source(spark, folders["awkward"]), warehouse)
    create_difference_table(warehouse)
    for table_name in ("batch_manual_anchor", "batch_daily_lifecycle"):
        write_table(tmp_path / table_name, table_name, [])
        assert not rebuild_differences(Source(spark, tmp_path / table_name), warehouse)


def test_stock_pipeline_resumes_from_failed_stage(spark, folders, failing_write):
    source = Source(spark, folders["awkward"])
    warehouse = create_scratch_stock_warehouse(source)
    create_difference_table(warehouse)
    failing_write(warehouse, BALANCES.name)
    with pytest.raises(OSError):
        run_stock_pipeline(source, warehouse, CLOSED_DAYS)
    assert warehouse.table(DIFFERENCES).read().isEmpty()
    stock_files = read_stock(warehouse).inputFiles()

    run_stock_pipeline(source, warehouse, CLOSED_DAYS)

    assert read_stock(warehouse).inputFiles() == stock_files
    for df, name in [
        (read_stock(warehouse), "stock_transactions_load"),
        (warehouse.table(BALANCES).read(), "stock_balance_refresh"),
        (warehouse.table(DIFFERENCES).read(), "anchor_diff_rebuild"),
    ]:
        assert_matches_sql(df.drop("created_at", "updated_at"), source.folder, name)


def test_downstream_stages_run_for_period_without_moves(spark, folders, warehouse):
    create_difference_table(warehouse)
    inactive_period = Period(date(2024, 6, 1), date(2024, 6, 2))
    run_stock_pipeline(Source(spark, folders["awkward"]), warehouse, inactive_period)
    assert read_stock(warehouse).isEmpty()
    assert not any(
        warehouse.table(spec).read().isEmpty() for spec in (BALANCES, DIFFERENCES)
    )


def spoil(files) -> None:
    """Corrupt the given Parquet files so that any job reading them fails."""
    assert files
    for file in files:
        Path(file.removeprefix("file://")).write_bytes(b"spoilt by the test")


def test_nightly_load_skips_old_partitions_without_matching_documents(
    spark, warehouse, moves
):
    existing_rows = [
        stock_row(document=f"D-{month}", oper_day=f"2023-0{month}-01")
        for month in (5, 8)
    ]
    table = warehouse.table(STOCK)
    table.replace(
        create_dataframe(
            spark, "stock_tx_stored", [*existing_rows, stock_row(oper_day="2023-05-01")]
        )
    )
    load_stock(moves(move()), [], warehouse)
    spoil([file for file in table.read().inputFiles() if "=2023-05-01" in file])

    load_stock(moves(move(), move(document="D-8", amount=8)), [], warehouse)

    since_june_df = table.read_days(Period(date(2023, 6, 1), warehouse.today))
    assert format_rows(since_june_df, "document", "oper_day") == [
        "D-8 2024-03-03",
        "None 2024-03-03",
    ]


def test_incremental_balances_skip_settled_moves_and_match_full_recompute(
    spark, warehouse, moves
):
    old_moves = [
        move(day="2023-06-01", amount=10),
        move(day="2023-06-02", product_num="idle"),
    ] * 2
    recent_moves = [
        move(day="2024-03-01", amount=-1),
        move(day="2024-02-10", received_at="2024-03-01"),
    ]
    refresh_balances(
        moves(*old_moves, *recent_moves), warehouse, Period.before(date(2024, 3, 2), 2)
    )

    late_move = move(day="2024-01-15", received_at="2024-03-03 08:00", amount=5)
    recent_moves += [late_move, late_move, move(day="2024-03-03", amount=-2)]
    reference_warehouse = Warehouse.scratch(spark)
    refresh_balances(
        moves(*old_moves, *recent_moves),
        reference_warehouse,
        Period.before(warehouse.today, 2),
    )
    for days in 2, 1:
        refresh_balances(moves(*recent_moves), warehouse, days)

    last_days_df = warehouse.table(BALANCES).read_days(
        Period.before(warehouse.today, 2)
    )
    assert format_rows(last_days_df) == format_rows(
        reference_warehouse.table(BALANCES).read()
    )
    assert format_rows(last_days_df, "qty_closing") == [
        "1.000",
        "1.000",
        "13.000",
        "15.000",
    ]

    refresh_balances(
        moves(*old_moves, *recent_moves),
        warehouse,
        Period(date(2023, 6, 1), date(2023, 6, 1)),
    )
    assert (
        format_rows(warehouse.table(BALANCES).read())[0]
        == "North 042 2023-06-01 10.000 0.000 10.000"
    )


def test_balances_include_backdated_move(warehouse, moves):
    existing_moves = [
        move(day="2023-06-01", amount=10),
        move(day="2024-03-03", amount=-1),
    ]
    refresh_balances(moves(*existing_moves), warehouse, days=3)

    backdated_move = move(day="2023-07-01", received_at="2023-07-01 12:00", amount=5)
    for days in 3, 2, 1:
        refresh_balances(moves(*existing_moves, backdated_move), warehouse, days)
        last_day_df = warehouse.table(BALANCES).read_days(
            Period.before(warehouse.today, 1)
        )
        assert format_rows(last_day_df, "qty_closing") == ["14.000"]


def test_counts_are_reconciled_with_recomputed_plan_even_after_restart(
    spark, tmp_path, failing_write
):
    old_batch, new_batch = (
        BATCH | {"production_day": day} for day in ("2024-01-06", "2024-01-09")
    )
    inputs = {
        "stock_tx_stored": [stock_row(oper_day="2024-01-08", store_in_out=-1)] * 2
        + [stock_row(oper_day="2024-01-09", store_in_out=99)],
        "stock_moves": [
            move(day="2024-01-09", amount=6),
            move(day="2024-01-10", amount=-2),
        ],
        "batch_daily_lifecycle": [
            old_batch | {"snapshot_day": "2024-01-06", "qty_closing": 8},
            old_batch | {"snapshot_day": "2024-01-07", "qty_closing": 5},
            old_batch | {"snapshot_day": "2024-01-09", "qty_closing": 77},
        ],
        "batch_manual_anchor": [
            old_batch | {"anchor_day": "2024-01-06", "qty_fact": 7},
            new_batch | {"anchor_day": "2024-01-09", "qty_fact": 3},
            new_batch | {"anchor_day": "2024-01-10", "qty_fact": 1},
        ],
        "prep_items_ref": [],
    }
    for name, rows in inputs.items():
        write_table(tmp_path, name, rows)
    columns = "anchor_day", "production_day", "plan_qty", "fact_qty"
    expected = [
        "2024-01-06 2024-01-06 8.000 7.000",
        "2024-01-09 2024-01-06 4.000 0.000",
        "2024-01-09 2024-01-09 6.000 3.000",
        "2024-01-10 2024-01-09 1.000 1.000",
    ]
    assert (
        format_rows(queries.stock_job_fresh_plan(spark, tmp_path), *columns) == expected
    )

    source = Source(spark, tmp_path)
    period = Period(date(2024, 1, 8), date(2024, 1, 10))
    warehouse = create_scratch_stock_warehouse(source)
    warehouse.table(LIFECYCLE).replace(source.read("batch_daily_lifecycle"))
    create_difference_table(warehouse)
    for failing_table in LIFECYCLE, DIFFERENCES:
        failing_write(warehouse, failing_table.name)
        with pytest.raises(OSError):
            run_stock_pipeline(source, warehouse, period, fresh_plan=True)
    run_stock_pipeline(source, warehouse, period, fresh_plan=True)
    assert format_rows(warehouse.table(DIFFERENCES).read(), *columns) == expected
