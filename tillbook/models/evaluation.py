"""Evaluation metrics for predictions on held-out data."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def report_errors(
    model_name: str, rows: DataFrame, actual: str, power: int, **predictions: Column
) -> dict[str, float | None]:
    """Log and return each prediction's MAE (``power=1``) or MSE (``power=2``)."""
    error_exprs = (
        F.avg(F.pow(F.abs(F.col(actual) - predicted), power)).alias(name)
        for name, predicted in predictions.items()
    )
    metrics = rows.agg(*error_exprs).first().asDict()
    log.info(
        "%s: mean %s error %s",
        model_name,
        "squared" if power == 2 else "absolute",
        metrics,
    )
    return metrics


def report_roc_auc(
    model_name: str, rows: DataFrame, label_col: str, score_col: str
) -> float:
    """Log and return the ROC AUC of ``score_col`` against the binary ``label_col``."""
    labelled = rows.select(score_col, F.col(label_col).cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled)
    log.info("%s: area under the ROC curve %.3f", model_name, auc)
    return auc
