"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.customers import get_customer_activity
from tillbook.season import TOMORROW
from tillbook.session import checkpoint_rows, run_concurrently
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

MODEL = TableSpec("model_customer_segments")
NUM_SEGMENTS = 5

_NUM_INITS = 4
_MIN_TASKS = 8
_POINTS_PER_TASK = 100_000
# Floating-point sums vary slightly between runs, so saved values are rounded for reproducibility.
_ROUNDING_DIGITS = 8

Point = list[float]


def fit_segments(customers: DataFrame, warehouse: Warehouse) -> None:
    """Fit and save the RFM scaling parameters and centroids, most recently active segment first."""
    stat_exprs = (
        F.array(*map(agg_func, _rfm_features())) for agg_func in (F.avg, F.stddev_pop)
    )
    means, stddevs = map(_round_point, customers.agg(*stat_exprs).first())
    features = _standardize_features(means, stddevs)
    centroids = _fit_centroids(
        customers.groupBy(F.array(*features).alias("point")).count()
    )
    warehouse.table(MODEL).replace(
        warehouse.spark.range(1).select(
            F.lit(means).alias("means"),
            F.lit(stddevs).alias("deviations"),
            F.lit(centroids).alias("centres"),
        )
    )


def assign_segments(customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid, for both existing and new customers."""
    model = warehouse.table(MODEL).read().first()
    features = _standardize_features(model.means, model.deviations)
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in model.centres
        )
    )
    nearest_segment = F.array_position(distances, F.array_min(distances))
    return customers.withColumn("segment", nearest_segment.cast("int"))


def _rfm_features() -> list[Column]:
    spend = F.greatest("net_spend", F.lit(0))
    return [
        F.col("recency_days").cast("double"),
        F.log1p("order_count"),
        F.log1p(spend),
    ]


def _standardize_features(means: Point, stddevs: Point) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_rfm_features(), means, stddevs)
    ]


def _fit_centroids(points: DataFrame) -> list[Point]:
    """Return the lowest-cost centroids of several runs, as one may waste clusters on outliers."""
    points = checkpoint_rows(points)
    num_points = points.count()
    if num_points <= NUM_SEGMENTS:
        return sorted(row.point for row in points.collect()) or [
            [0.0] * len(_rfm_features())
        ]
    # Initial centroids are sampled per partition, so partitioning and order must be deterministic.
    features = checkpoint_rows(
        points.repartition(num_points // _POINTS_PER_TASK + _MIN_TASKS, "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector("point"))
    )

    def fit_kmeans(seed: int) -> tuple[Point, list[Point]]:
        kmeans = KMeans(
            k=NUM_SEGMENTS, weightCol="count", solver="row", maxIter=100, tol=0.005
        )
        model = kmeans.setSeed(seed).fit(features)
        return _round_point([model.summary.trainingCost]), sorted(
            map(_round_point, model.clusterCenters())
        )

    runs = run_concurrently(
        points.sparkSession,
        {seed: partial(fit_kmeans, seed) for seed in range(_NUM_INITS)},
    )
    return min(runs.values())[1]


def _round_point(values: Point) -> Point:
    return [round(float(value or 0), _ROUNDING_DIGITS) for value in values]


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = TOMORROW
) -> DataFrame:
    """Return each delivery customer's recency, frequency, spend and segment (one of five)."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customers = checkpoint_rows(
        get_customer_activity(
            source.read("deliveries"), source.read("order_lines"), as_of
        )
    )
    fit_segments(customers, warehouse)
    return assign_segments(customers, warehouse)
