"""Test that operators which split large groups match a single pass over each group."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, format_rows
from tillbook.operators.components import connected_components
from tillbook.operators.counting import RowCounts
from tillbook.operators.intervals import merge_spans, with_event_count
from tillbook.operators.joins import pair_up
from tillbook.operators.pick import last_per_key
from tillbook.operators.ranks import exact_quantiles, with_rank
from tillbook.operators.running import with_running_aggregate


def test_last_per_key_preserves_nulls_in_last_row_and_first_values(spark):
    df = spark.createDataFrame(
        [(None, 1, "old", None), (None, 2, None, "late"), ("k", 1, "only", "only")],
        "key string, place int, value string, origin string",
    )
    latest_df = last_per_key(
        df, ["key"], ["place"], from_first=["origin"], seen=F.count("*")
    )
    assert format_rows(latest_df) == ["None 2 None None 2", "k 1 only only 1"]


def test_pair_up_matches_full_outer_join(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, l string"
    )
    right = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key int, r string"
    )
    assert format_rows(pair_up(left, right, ["key"])) == format_rows(
        left.join(right, "key", "full_outer")
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
@pytest.mark.parametrize("before", [False, True])
def test_running_aggregate_matches_window_function(spark, aggregate, before):
    df = spark.range(-200, 200).selectExpr(
        "nullif(pmod(hash(id), 3), 0) AS team",
        "id AS moment" if before else "id DIV 4 AS moment",
        "nullif(hash(id, 1) % 5, 0) * id AS value",
    )
    window = Window.partitionBy("team").orderBy("moment")
    if before:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_kwargs = {
        "group": ["team"],
        "order": "moment",
        "slot": F.floor(F.col("moment") / 7),
    }
    running_df = with_running_aggregate(
        df, "so_far", aggregate, F.col("value"), before=before, **window_kwargs
    )
    assert format_rows(running_df) == format_rows(
        df.withColumn("so_far", aggregate("value").over(window))
    )


@pytest.mark.parametrize("max_gap", [timedelta(0), timedelta(hours=2)])
def test_merge_spans_matches_sweep_line_algorithm(spark, max_gap):
    rng = Random(2)
    starts = [
        datetime(2024, 1, 1) + timedelta(hours=rng.randrange(900)) for _ in range(200)
    ]
    durations = [timedelta(hours=hours) for hours in [0, 1, 1, 2] * 9 + [50]]
    intervals = [(start, start + rng.choice(durations)) for start in starts]
    expected = []
    for start, end in sorted(intervals):
        if expected and start <= expected[-1][1] + max_gap:
            expected[-1][1:3] = max(expected[-1][1], end), expected[-1][2] + 1
        else:
            expected.append([start, end, 1, expected[-1][1] if expected else None])

    df = spark.createDataFrame(intervals, "start timestamp_ntz, end timestamp_ntz")
    df = df.selectExpr("*", "string(NULL) AS team", "1 AS n")
    merged_df = merge_spans(df, ["team"], {"n": F.sum}, max_gap)
    assert_same_rows(merged_df.drop("team").collect(), expected)


def test_event_counts_match_brute_force(spark):
    rng = Random(4)
    hours = [datetime(2024, 1, 1) + timedelta(hours=n) for n in range(60)]
    events = [(rng.choice("ab"), rng.choice([*hours, None])) for _ in range(80)]
    intervals = {
        (rng.choice("abc"), *sorted(rng.choices(hours, k=2))) for _ in range(80)
    }
    expected = [
        (
            team,
            start,
            end,
            sum(
                start < ts <= end
                for event_team, ts in events
                if ts and event_team == team
            ),
        )
        for team, start, end in intervals
    ]
    counts_df = with_event_count(
        spark.createDataFrame(
            intervals, "team string, start timestamp_ntz, end timestamp_ntz"
        ),
        "events",
        spark.createDataFrame(events, "team string, moment timestamp_ntz"),
        ["team"],
    )
    assert_same_rows(counts_df.collect(), expected)


def test_rank_matches_window_function(spark):
    df = spark.range(400).selectExpr(
        "nullif(id % 3, 0) AS team",
        "nullif(hash(id) % 9, 3) * pow(1.001, id % 5) AS value",
    )
    rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("value")))
    expected_df = df.withColumn("rank", F.when(F.isnotnull("value"), rank))
    assert format_rows(with_rank(df, "rank", ["team"], "value")) == format_rows(
        expected_df
    )


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = Random(3)
    groups = {
        "one": [7],
        "ties": [5] * 90 + [6] * 10,
        "close": [10**9 + n for n in range(333)],
        None: [rng.choice([-1, 0, 1]) * 10 ** rng.randrange(17) for _ in range(200)],
    }
    groups = {
        name: sorted(Decimal(n).scaleb(-2) for n in cents)
        for name, cents in groups.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = {f"p{percent}": percent for percent in (1, 50, 90, 91, 100)}

    df = spark.createDataFrame(rows, "name string, value decimal(20,2)")
    expected = [
        (
            name,
            *(
                values[(len(values) * percent - 1) // 100]
                for percent in percentiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["name"], "value", percentiles).collect(), expected
    )


def test_connected_components_handles_chains_and_star_across_arrow_batches(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 8})
    chain_edges = (
        spark.range(6000)
        .filter("id % 2000 != 1999")
        .selectExpr("id AS a", "id + 1 AS b")
    )
    star_edges = spark.range(6001, 8000).selectExpr("id AS a", "6000L AS b")
    self_loop = spark.sql("SELECT 9000L AS a, 9000L AS b")

    labels = dict(
        connected_components(
            chain_edges.union(star_edges).union(star_edges).union(self_loop)
        ).collect()
    )

    assert labels == {node: labels[node - node % 2000] for node in range(8000)}
    assert len(set(labels.values())) == 4


def test_row_counts_are_correct_when_spark_prunes_empty_stage(spark):
    counts = RowCounts("test")
    df = counts.watch(spark.range(10), read=True, odd=F.col("id") % 2 == 1).filter(
        "id < 0"
    )
    counts.watch(df.groupBy(F.col("id") % 2).count(), written=True).collect()
    assert counts.report() == {"read": 10, "odd": 5, "written": 0}
