"""Tests for keyed tables: merge rules, partition handling and atomic writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.helpers import format_rows
from tillbook import Period
from tillbook.operators.merge import ReplaceRows, UpdateColumns
from tillbook.sinks.journal import ConcurrentWriteError, Journal
from tillbook.sinks.layout import CalendarPartitioning, IdRangePartitioning, TableSpec

BY_DAY_AND_NAME = TableSpec(
    "things", ["day", "name"], CalendarPartitioning("day", "month")
)
BY_NAME = TableSpec("things", ["name"], CalendarPartitioning("day", "month"))


@pytest.fixture
def things(spark):
    def make_df(*rows: str):
        values = ", ".join(str(tuple(row.split())) for row in rows).replace(
            "'None'", "NULL"
        )
        columns = "date(col1) AS day, string(col2) AS name, int(col3) AS n"
        return spark.sql(f"SELECT {columns} FROM VALUES {values}")

    return make_df


def test_upsert_rewrites_only_affected_partitions(warehouse, things):
    table = warehouse.table(BY_DAY_AND_NAME)
    table.upsert(
        things("2024-01-05 a 1", "2024-02-05 a 2", "2024-02-06 b 3", "None a 4")
    )
    files_before = set(table.read().inputFiles())

    table.upsert(things("2024-02-05 a None", "2024-03-01 c 5"))

    assert format_rows(table.read(), "n") == ["1", "3", "4", "5", "None"]
    (rewritten_file,) = files_before - set(table.read().inputFiles())
    (unused_folder,) = table.unused_folders()
    assert unused_folder.endswith("=2024-02-01") and unused_folder in rewritten_file


@pytest.mark.parametrize("rule", [ReplaceRows(), UpdateColumns()])
def test_upsert_removes_old_row_when_key_changes_partition(warehouse, things, rule):
    table = warehouse.table(BY_NAME)
    table.upsert(things("2024-01-05 a 1", "None None 2", "2024-04-01 b 3"), rule)
    table.upsert(things("2024-02-05 a 4", "2024-02-05 None 5"), rule)
    assert format_rows(table.read()) == [
        "2024-02-05 None 5",
        "2024-02-05 a 4",
        "2024-04-01 b 3",
    ]


@pytest.mark.parametrize(
    ("nulls_equal", "values"), [(True, ["3", "4"]), (False, ["2", "3", "4"])]
)
def test_null_keys_match_only_with_null_safe_equality(
    warehouse, things, nulls_equal, values
):
    table = warehouse.table(BY_DAY_AND_NAME)
    table.upsert(things("2024-01-05 a 1", "2024-01-05 None 2"))
    table.upsert(
        things("2024-01-05 a 3", "2024-01-05 None 4"), ReplaceRows(nulls_equal)
    )
    assert format_rows(table.read(), "n") == values


def test_upsert_applies_per_column_merge_rules(warehouse, things):
    table = warehouse.table(BY_DAY_AND_NAME)
    table.upsert(
        things("2024-01-05 a 1", "2024-01-05 b 9").selectExpr("*", "'kept' AS note")
    )
    rule = UpdateColumns(
        {"n": "old.n + new.n"}, {"n": "new._start"}, update_if="old.n < new.n"
    )
    updates_df = things("2024-01-05 a 2", "2024-01-05 b 2", "2024-01-05 c 2")

    table.upsert(updates_df.selectExpr("*", "100 AS _start", "'new' AS added"), rule)

    assert format_rows(table.read().drop("day")) == [
        "a 3 kept new",
        "b 9 kept None",
        "c 100 None new",
    ]


@pytest.mark.parametrize("rule", [ReplaceRows(), UpdateColumns()])
def test_upsert_preserves_target_column_type(warehouse, things, rule):
    table = warehouse.table(BY_DAY_AND_NAME)
    table.upsert(things("2024-01-05 a 1"))
    table.upsert(
        things("2024-02-05 a 2").selectExpr("day", "name", "double(n) AS n"), rule
    )
    assert format_rows(table.read(), "n") == ["1", "2"]


def test_empty_upsert_updates_only_progress(warehouse, things):
    table = warehouse.table(BY_DAY_AND_NAME)
    df = things("2024-01-05 a 1")
    table.upsert(df, progress={"first": 1})
    files_before = set(Path(table.path).rglob("*"))

    table.upsert(df.limit(0))
    assert set(Path(table.path).rglob("*")) == files_before

    table.upsert(df.limit(0), progress={"second": 2})
    assert (table.progress("first"), table.progress("second")) == (1, 2)
    assert format_rows(table.read()) == ["2024-01-05 a 1"]


@pytest.mark.parametrize("unit", ["day", "week", "month", "year"])
def test_replace_days_overwrites_only_rows_in_period(warehouse, things, unit):
    table = warehouse.table(
        TableSpec("things", partitioning=CalendarPartitioning("day", unit))
    )
    days = ["2024-01-30", "2024-01-31", "2024-02-06", "2024-02-07", None]
    table.replace(things(*(f"{day} old 0" for day in days)))
    period = Period(date(2024, 1, 31), date(2024, 2, 6))

    table.replace_days(things("2024-02-01 new 1"), period)

    assert format_rows(table.read(), "day") == [
        "2024-01-30",
        "2024-02-01",
        "2024-02-07",
        "None",
    ]
    assert format_rows(table.read_days(period)) == ["2024-02-01 new 1"]


def test_failed_write_leaves_table_unchanged(warehouse, things, failing_write):
    table = warehouse.table(BY_NAME)
    table.replace(things("2024-01-05 a 1"))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("day", "name", "int(raise_error(name)) AS n")
        )
    failing_write(warehouse, "things")
    with pytest.raises(OSError):
        table.upsert(things("2024-01-05 a 2"), progress={"loaded": True})
    assert (
        format_rows(table.read()) == ["2024-01-05 a 1"]
        and table.progress("loaded") is None
    )


def test_reads_use_snapshot_isolation(warehouse, things):
    table = warehouse.table(BY_NAME)
    table.replace(things("2024-01-05 a 1"))
    snapshot_df = table.read()
    table.replace(things("2024-01-05 a 2"))
    assert format_rows(snapshot_df, "n") == ["1"]


def test_repeated_appends_trigger_compaction(spark, warehouse):
    table = warehouse.table(TableSpec("ids", ["id"], IdRangePartitioning("id")))
    for row_id in range(18):
        table.append(spark.range(row_id, row_id + 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(18))
    assert len(table.read().inputFiles()) == 2
    assert format_rows(table.not_stored(spark.range(16, 20))) == ["18", "19"]


def test_changing_partitioning_requires_full_rewrite(warehouse, things):
    warehouse.table(BY_DAY_AND_NAME).replace(things("2024-01-05 a 1"))
    daily_table = warehouse.table(
        TableSpec("things", ["day", "name"], CalendarPartitioning("day", "day"))
    )
    with pytest.raises(ValueError, match="cut by month"):
        daily_table.upsert(things("2024-01-05 a 2"))
    daily_table.replace(daily_table.read())
    daily_table.upsert(things("2024-01-05 a 2"))
    assert format_rows(daily_table.read()) == ["2024-01-05 a 2"]


def test_config_overrides_partition_granularity(warehouse, things, settings):
    settings({"spark.tillbook.partition.things": "day"})
    table = warehouse.table(BY_DAY_AND_NAME)
    table.upsert(things("2024-01-05 a 1", "2024-01-06 a 2"))
    table.upsert(things("2024-01-06 a 3"))
    assert [folder[-11:] for folder in table.unused_folders()] == ["=2024-01-06"]


def test_upsert_matches_key_after_repeated_partition_changes(warehouse, things):
    table = warehouse.table(BY_NAME)
    table.upsert(things("2024-01-05 b 0", "2024-02-05 c 0", "2024-03-05 a 0"))
    for month in 1, 2, 4, 1:
        table.upsert(things(f"2024-0{month}-09 a {month}"))
    assert format_rows(table.read()) == [
        "2024-01-05 b 0",
        "2024-01-09 a 1",
        "2024-02-05 c 0",
    ]


def test_reading_missing_table_raises_file_not_found(warehouse):
    table = warehouse.table(BY_NAME)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_journal_returns_latest_record_and_rejects_concurrent_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() == (0, {})
    for version in range(1, 19):
        journal.add({"n": version}, after=version - 1)
        assert journal.latest() == (version, {"n": version})
    with pytest.raises(ConcurrentWriteError):
        journal.add({}, after=17)
