"""Test that models beat their baselines on holdout data, avoid leakage and are deterministic."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.helpers import run_sql, read_stored_rows, write_table
from tests.rows import delivery, line
from tillbook import Source, queries
from tillbook.models.evaluation import report_errors, report_roc_auc
from tillbook.models.segments import assign_segments, fit_segments
from tillbook.plans.customers import get_customer_activity
from tillbook.statements import statement

MODELS = [
    "hourly_orders_forecast",
    "stock_usage_forecast",
    "delivery_minutes_model",
    "late_delivery_risk",
    "customer_segments",
]
HOLDOUT_WEEK = [date(2024, 2, 26) + timedelta(days=n) for n in range(7)]
SCORING_START = datetime(2024, 2, 19)


def collect_predictions(spark, name, folder, key_length):
    return {
        row[:key_length]: row[-1]
        for row in getattr(queries, name)(spark, folder).collect()
    }


def test_hourly_forecast_beats_site_mean_baseline(spark, folders):
    hourly_orders_sql = f"""
        SELECT department, oper_day, hour, count(DISTINCT order_id) FROM ({statement("live_lines")})
        WHERE department IS NOT NULL AND oper_day IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
    """
    ground_truth = {
        row[:3]: row[3]
        for row in run_sql(folders["sf0.01"], hourly_orders_sql).fetchall()
    }
    site_mean = {}
    for (site, day, _), orders in ground_truth.items():
        if day < HOLDOUT_WEEK[0]:
            site_mean[site] = site_mean.get(site, 0) + orders / 1344

    rows = queries.hourly_orders_forecast(spark, folders["sf0.01"]).collect()

    expected_keys = [
        (site, day, hour)
        for site in site_mean
        for day in HOLDOUT_WEEK
        for hour in range(24)
    ]
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, ground_truth.get(key, 0)) for key in expected_keys
    )
    assert all(0 <= row.predicted_orders < 100 for row in rows)
    squared_error = sum((row.actual_orders - row.predicted_orders) ** 2 for row in rows)
    assert squared_error <= 0.95 * sum(
        (row.actual_orders - site_mean[row.department]) ** 2 for row in rows
    )


def test_usage_forecast_beats_seasonal_naive_and_zero_baselines(spark, folders):
    usage_sql = f"""
        SELECT department, product_num, accounting_day, -sum(amount)::DOUBLE
        FROM ({statement("distinct_moves")}) WHERE amount < 0 GROUP BY ALL
    """
    daily_usage = run_sql(folders["sf0.01"], usage_sql).fetchall()
    ground_truth = {row[:3]: row[3] for row in daily_usage if None not in row}
    training_products = {key[:2] for key in ground_truth if key[2] < HOLDOUT_WEEK[0]}

    rows = queries.stock_usage_forecast(spark, folders["sf0.01"]).collect()

    expected_keys = [
        (*product, day) for product in training_products for day in HOLDOUT_WEEK
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    actual, predicted = np.array([row[3:] for row in rows], dtype=float).T
    week_ago = np.array(
        [ground_truth.get((*row[:2], row.oper_day - timedelta(7)), 0) for row in rows]
    )
    assert list(actual) == pytest.approx([ground_truth.get(row[:3], 0) for row in rows])
    assert (predicted >= 0).all()
    assert ((actual - predicted) ** 2).sum() <= 0.8 * ((actual - week_ago) ** 2).sum()
    assert ((actual - predicted) ** 2).sum() < (actual**2).sum()


def test_delivery_minutes_model_beats_median_baseline(spark, folders):
    orders_sql = f"""
        SELECT order_id, open_time, epoch(delivery_actual_time - open_time) / 60 AS minutes
        FROM ({statement("courier_deliveries")}) WHERE minutes > 0
    """
    ground_truth = run_sql(folders["sf0.01"], orders_sql).fetchall()
    median = np.median(
        [minutes for _, opened_at, minutes in ground_truth if opened_at < SCORING_START]
    )

    rows = queries.delivery_minutes_model(spark, folders["sf0.01"]).collect()

    holdout = {
        order_id: minutes
        for order_id, opened_at, minutes in ground_truth
        if opened_at >= SCORING_START
    }
    assert {row.order_id: row.actual_minutes for row in rows} == pytest.approx(holdout)
    actual, predicted = np.array([row[1:] for row in rows]).T
    assert (predicted > 0).all()
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - median).mean()


def test_late_orders_get_higher_risk_scores(spark, folders):
    orders_sql = f"""
        SELECT order_id, delivery_actual_time > delivery_expected_time AS late
        FROM ({statement("courier_deliveries")})
        WHERE open_time >= '2024-02-19' AND late IS NOT NULL
            AND delivery_cooking_finish_time IS NOT NULL
    """
    rows = queries.late_delivery_risk(spark, folders["sf0.1"]).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        run_sql(folders["sf0.1"], orders_sql).fetchall()
    )
    is_late = np.array([row.was_late for row in rows])
    risk = np.array([row.late_risk for row in rows])
    assert ((risk >= 0) & (risk <= 1)).all()
    assert (np.sign(risk[is_late, None] - risk[~is_late]).mean() + 1) / 2 >= 0.8
    assert risk.mean() == pytest.approx(is_late.mean(), abs=0.03)


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
def test_segments_are_compact(spark, folders, data):
    rows = queries.customer_segments(spark, folders[data]).collect()

    customers = run_sql(folders[data], statement("customer_rfm_scores")).fetchall()
    assert sorted(row[:4] for row in rows) == sorted(row[:4] for row in customers)
    assert_compact_clusters(rows)


def test_segments_are_compact_and_deterministic_on_large_input(spark, warehouse):
    customers_df = spark.range(15_000).selectExpr(
        "string(id) AS customer",
        "int(pmod(hash(id), 64)) + 1 AS recency_days",
        "1 + 20 DIV (pmod(hash(id, 1), 40) + 1) AS order_count",
        "CAST(order_count * (500 + id / 10) AS decimal(18,2)) AS net_spend",
    )
    runs = []
    for df in customers_df, customers_df.repartition(3):
        fit_segments(df, warehouse)
        runs.append(sorted(assign_segments(df, warehouse).collect()))
    assert runs[0] == runs[1]
    assert_compact_clusters(runs[0])


def assert_compact_clusters(rows):
    features = np.array([row[1:4] for row in rows], dtype=float)
    features[:, 1:] = np.log1p(features[:, 1:].clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment - 1 for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95


def test_saved_model_assigns_segments_to_new_customers(spark, folders, warehouse):
    source = Source(spark, folders["sf0.001"])
    inputs = source.read("deliveries"), source.read("order_lines")
    train_df = get_customer_activity(*inputs, as_of=date(2024, 3, 5))
    fit_segments(train_df, warehouse)
    new_customers_df = train_df.selectExpr(
        "'new-' || customer AS customer", *train_df.columns[1:]
    )
    assignments = assign_segments(train_df.union(new_customers_df), warehouse).collect()
    segments = {row.customer: row.segment for row in assignments}
    assert all(
        segments[name] == segments[name.removeprefix("new-")] for name in segments
    )


@pytest.mark.parametrize(
    ("name", "table", "day"),
    [
        ("hourly_orders_forecast", "order_lines", "open_date"),
        ("stock_usage_forecast", "stock_moves", "accounting_day"),
    ],
)
def test_forecasts_do_not_use_holdout_data(spark, folders, tmp_path, name, table, day):
    rows = read_stored_rows(folders["sf0.001"], table)
    write_table(
        tmp_path,
        table,
        [row for row in rows if row[day] and row[day] < HOLDOUT_WEEK[0]],
    )
    assert collect_predictions(spark, name, tmp_path, 3) == collect_predictions(
        spark, name, folders["sf0.001"], 3
    )


@pytest.mark.parametrize("name", ["delivery_minutes_model", "late_delivery_risk"])
def test_delivery_models_have_no_target_leakage(spark, folders, tmp_path, name):
    rows = read_stored_rows(folders["sf0.001"], "deliveries")
    for row in rows:
        delivered_at = row["delivery_actual_time"]
        opened_at = row["open_time"]
        if delivered_at and opened_at and delivered_at > opened_at >= SCORING_START:
            row["delivery_actual_time"] += timedelta(minutes=row["order_id"] % 90)
            row["delivery_send_time"] = row["delivery_close_time"] = None
    write_table(tmp_path, "deliveries", rows)
    assert collect_predictions(spark, name, tmp_path, 1) == collect_predictions(
        spark, name, folders["sf0.001"], 1
    )


@pytest.fixture(scope="module")
def reordered(folders, tmp_path_factory):
    """Return a folder of the edge-case tables, each reversed and split across three files."""
    folder = tmp_path_factory.mktemp("reordered")
    for table in ("order_lines", "deliveries", "stock_moves"):
        reversed_rows = read_stored_rows(folders["awkward"], table)[::-1]
        for part in range(3):
            write_table(folder, table, reversed_rows[part::3])
    return folder


@pytest.mark.parametrize("name", MODELS)
def test_output_is_finite_and_independent_of_row_order(
    spark, folders, reordered, overlapped, name
):
    def collect_outputs(name):
        model = getattr(queries, name)
        return [
            sorted(model(spark, folder).collect())
            for folder in (folders["awkward"], reordered)
        ]

    rows, reordered_rows = overlapped(collect_outputs)
    assert rows and np.isfinite([row[-1] for row in rows]).all()
    assert rows == reordered_rows


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_empty_output(spark, folders, overlapped, name):
    assert overlapped(
        lambda name: getattr(queries, name)(spark, folders["empty"])
    ).isEmpty()


@pytest.mark.parametrize("name", [name for name in MODELS if "forecast" not in name])
def test_scores_single_order_without_history(spark, tmp_path, name):
    # The phone number is synthetic test data.
    write_table(
        tmp_path,
        "deliveries",
        [delivery(department=None, delivery_phone="+70000000001")],
    )
    write_table(tmp_path, "order_lines", [line()])
    (row,) = getattr(queries, name)(spark, tmp_path).collect()
    assert 0 < row[-1] < 100


def test_reports_error_and_roc_auc_metrics(spark):
    df = spark.sql(
        "VALUES (1d, 0.9d), (1d, 0.5d), (0d, 0.5d), (0d, 0.1d) AS rows (truth, score)"
    )
    predictions = {"guess": df.score, "opposite": 1 - df.truth}
    assert report_errors("test", df, "truth", 1, **predictions) == pytest.approx(
        {"guess": 0.3, "opposite": 1}
    )
    assert report_roc_auc("test", df, "truth", "score") == pytest.approx(0.875)
