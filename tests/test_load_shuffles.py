"""Tests that long-period loads minimize full-row shuffles without sending a hot key to one task."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import format_rows, write_table
from tests.rows import delivery, line, move
from tillbook import Period, Source
from tillbook.jobs.nightly import build_daily_loads
from tillbook.targets import CRM, CRM_TIMELINE, STOCK, TIMELINE

ORDERS, TASKS, WEEKS = 1400, 8, 4
FOUR_WEEKS = Period(date(2024, 1, 1), date(2024, 1, 28))


@pytest.fixture
def load(spark, warehouse, tmp_path, settings, monkeypatch, capsys):
    """Provide a function that loads a table and returns row counts and write-plan shuffles."""
    settings(
        {
            "spark.sql.shuffle.partitions": TASKS,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def run_load(target, tables, departments=()):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        (job,) = (job for job in build_daily_loads().values() if job.target == target)
        counts = job.run(
            Source(spark, str(tmp_path)), warehouse, FOUR_WEEKS, departments, ()
        )
        plan = capsys.readouterr().out
        return counts, re.findall(r"Exchange (?:hash|range)partitioning.*", plan)

    return run_load


def generate_tables(key_values) -> dict[str, list[dict]]:
    """Generate order, delivery and stock rows per value; repeated values produce duplicate keys."""
    tables = {"order_lines": [], "deliveries": [], "stock_moves": []}
    for order_id, key in enumerate(key_values):
        day = f"2024-01-{key % 28 + 1:02d}"
        order = {"order_id": order_id, "open_date": day}
        noon = f"{day} 12:00"
        tables["order_lines"].append(line(**order, close_time=noon, order_num=str(key)))
        order |= {"delivery_cooking_finish_time": noon, "delivery_number": str(key)}
        for revision in 1, 2:
            name = f"Guest {order_id}.{revision}"
            tables["deliveries"].append(
                delivery(**order, revision=revision, delivery_customer_name=name)
            )
        tables["stock_moves"] += [move(day=day, document=f"D-{key}")] * 2
    return tables


@pytest.mark.parametrize(
    ("target", "needed", "expected"),
    [
        (CRM, 5, {"read": ORDERS, "written": ORDERS}),
        (TIMELINE, 1, {"read": 2 * ORDERS, "written": ORDERS}),
        (CRM_TIMELINE, 1, dict.fromkeys([1, 2, 3, 4], ORDERS // WEEKS)),
        (STOCK, 2, {"with_document": ORDERS, "without_document": 0}),
    ],
    ids=["crm", "timeline", "backfill", "stock"],
)
def test_load_avoids_redundant_shuffles(load, warehouse, target, needed, expected):
    counts, shuffles = load(target, generate_tables(range(ORDERS)))
    result_df = warehouse.table(target).read()
    assert counts == expected and result_df.count() == ORDERS
    assert len(result_df.inputFiles()) < TASKS + WEEKS
    assert len(shuffles) == needed


@pytest.mark.parametrize(
    ("target", "column", "expected"),
    [
        (CRM, "delivery_customer_name", "Guest 1399.2"),
        (TIMELINE, "delivery_customer_name", "Guest 1399.2"),
        (CRM_TIMELINE, "delivery_customer_name", "Guest 1399.2"),
        (STOCK, "turnover", "1400.000"),
    ],
    ids=["crm", "timeline", "backfill", "stock"],
)
def test_hot_key_is_pre_aggregated_before_shuffle(
    load, warehouse, target, column, expected
):
    _, shuffles = load(target, generate_tables([7] * ORDERS))
    assert format_rows(warehouse.table(target).read(), column) == [expected]
    assert shuffles and not any("REPARTITION" in shuffle for shuffle in shuffles)
    assert "REBALANCE" in shuffles[0]


def test_large_department_filter_does_not_shuffle_source_rows(spark, load):
    departments_df = spark.range(2000).selectExpr(
        "IF(id = 0, 'North', string(id)) AS department"
    )
    tables = generate_tables(range(3))
    tables["deliveries"].append(tables["deliveries"][0] | {"department": "South"})
    counts, shuffles = load(TIMELINE, tables, departments_df)
    assert counts == {"read": 6, "written": 3}
    assert not any(
        "hashpartitioning(coalesce(department" in shuffle for shuffle in shuffles
    )
