"""Test optimizations for large, skewed data by checking query plans and partition sizes."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tillbook import Period, Source, queries
from tillbook.operators.joins import (
    attach,
    broadcast_if_small,
    having_match,
    anti_join,
    pair_up,
)
from tillbook.operators.pick import last_per_key
from tillbook.operators.running import with_running_aggregate
from tillbook.plans.crm import build_crm_report
from tillbook.plans.landed import get_accepted_rows, validate_responses
from tillbook.plans.layouts import LAYOUTS
from tillbook.quality.payroll import get_rejected_rows
from tillbook.sinks.layout import IdRangePartitioning, TableSpec

ROW_COUNT = 90_000


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 5000})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def lopsided(spark, settings):
    """Return skewed data (a third of rows share one key) and configure Spark to treat it as large."""
    settings(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(0, ROW_COUNT, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS value"
    )


def max_partition_size(df) -> int:
    return df.rdd.glom().map(len).max()


@pytest.mark.parametrize("join", [attach, having_match, pair_up])
def test_join_to_aggregate_splits_skewed_key(lopsided, join):
    totals_df = lopsided.groupBy("key").agg(F.sum("value").alias("total"))
    joined_df = join(lopsided, totals_df, ["key"])
    assert (
        joined_df.count() == ROW_COUNT
        and max_partition_size(joined_df) < ROW_COUNT / 10
    )


def test_plain_join_to_aggregate_does_not_split_skewed_key(lopsided):
    totals_df = lopsided.groupBy("key").agg(F.sum("value").alias("total"))
    assert max_partition_size(lopsided.join(totals_df, "key", "left")) >= ROW_COUNT / 3


def test_anti_join_splits_unmatched_skewed_key(lopsided):
    assert (
        max_partition_size(anti_join(lopsided, lopsided.filter("key > 0"), ["key"]))
        < ROW_COUNT / 10
    )


def test_running_aggregate_splits_skewed_group(lopsided):
    window_kwargs = {
        "group": ["key"],
        "order": "value",
        "slot": F.floor(F.col("value") / 1000),
    }
    running_df = with_running_aggregate(
        lopsided, "so_far", F.sum, F.col("value"), **window_kwargs
    )
    assert max_partition_size(running_df) < ROW_COUNT / 10


def test_invalid_and_superseded_payroll_rows_do_not_skew_partitions(lopsided):
    day_expr = "CASE value % 3 WHEN 0 THEN 'no day' ELSE '1.3.24' END"
    site_expr = "IF(value % 3 = 2, string(value), 'North')"
    cells_expr = (
        f"array({day_expr}, '1', '1', '1', '1', {site_expr}, '1', '1') AS cells"
    )
    rejected_df = get_rejected_rows(
        lopsided.selectExpr("1L AS sheet_id", "value + 1 AS row_no", cells_expr)
    )
    assert (
        rejected_df.count() == 2 * ROW_COUNT / 3 - 1
        and max_partition_size(rejected_df) < ROW_COUNT / 10
    )


def test_skewed_partition_is_written_by_multiple_tasks(lopsided, warehouse):
    table = warehouse.table(
        TableSpec("things", ["value"], IdRangePartitioning("value"))
    )
    table.replace(lopsided)
    assert len(table.read().inputFiles()) >= 10


@pytest.mark.parametrize(("most_bytes", "broadcast"), [(100, False), (10_000, True)])
def test_lookup_is_broadcast_only_within_size_limit(
    lopsided, plan, most_bytes, broadcast
):
    lookup_df = broadcast_if_small(
        lopsided.filter("value < 50").select("key"), most_bytes
    )
    assert (
        "BroadcastHashJoin" in plan(attach(lopsided, lookup_df, ["key"]))
    ) == broadcast


def test_last_per_key_partially_aggregates_before_shuffle(lopsided, plan):
    pre_shuffle_plan = plan(last_per_key(lopsided, ["key"], ["value"])).partition(
        "Exchange"
    )[2]
    assert "partial_max_by" in pre_shuffle_plan


def test_load_pushes_filters_down_to_scan(spark, folders, plan):
    source = Source(spark, folders["awkward"])
    day = date(2024, 3, 3)
    inputs = source.read("order_lines"), source.read("deliveries")
    physical_plan = plan(
        build_crm_report(*inputs, Period(day, day), ["North", "South"])
    )
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", physical_plan)[1]
    for condition in (
        "GreaterThanOrEqual(open_date,2024-03-03)",
        "EqualTo(storned,FALSE)",
        "In(department, [North,South])",
    ):
        assert condition in pushed_filters
    assert (
        "GreaterThanOrEqual(order_id," in physical_plan
        and "delivery_comment" not in physical_plan
    )


def test_preview_and_ranking_use_top_k_operators(spark, folders, plan):
    assert "TakeOrderedAndProject" in plan(
        queries.stock_period_preview(spark, folders["sf0.001"])
    )
    assert "WindowGroupLimit" in plan(
        queries.stock_shrinkage_ranking(spark, folders["sf0.001"])
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.report)
def test_response_validation_parses_once_without_shuffle(spark, folders, plan, layout):
    responses_df = Source(spark, folders["sf0.001"]).read("report_responses")
    physical_plan = plan(
        get_accepted_rows(validate_responses(responses_df, layout)).filter(
            "position > 1"
        )
    )
    assert (
        "Exchange" not in physical_plan
        and f"EqualTo(report,{layout.report})" in physical_plan
    )
    assert sum("from_json" in line for line in physical_plan.splitlines()) == 1
