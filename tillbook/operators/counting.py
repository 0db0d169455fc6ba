"""Row count metrics collected during a job's write, without another pass over its input."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null

log = logging.getLogger(__name__)


class RowCounts:
    """Row count metrics for a single job run. They never include row contents."""

    def __init__(self, job_name: str):
        self._job = job_name
        self._watched: list[tuple[Observation, DataFrame, list[Column]]] = []

    def watch(self, rows: DataFrame, **counters: Column | bool) -> DataFrame:
        """Return ``rows`` with observed counters, each summing a number or counting true values."""
        metric_exprs = [
            zero_if_null(F.sum(F.lit(increment).cast("bigint"))).alias(name)
            for name, increment in counters.items()
        ]
        observation = Observation()
        self._watched.append((observation, rows, metric_exprs))
        return rows.observe(observation, *metric_exprs)

    def report(self) -> dict[str, int]:
        """Log and return the counts. Call this after the observed DataFrames have been written."""
        counts: dict[str, int] = {}
        for observation, rows, metric_exprs in self._watched:
            counts |= (
                _get_observed_counts(observation)
                or rows.agg(*metric_exprs).first().asDict()
            )
        log.info("%s: %s", self._job, counts)
        return counts


def _get_observed_counts(observation: Observation) -> dict[str, int]:
    try:
        return observation.get
    except Py4JJavaError:
        # Spark prunes empty stages from the plan, along with their observations.
        return {}
