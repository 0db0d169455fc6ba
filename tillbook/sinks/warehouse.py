"""The folder of target tables that a run writes to."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import local_timestamp_lit
from tillbook.session import new_scratch_path
from tillbook.sinks.journal import Journal
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.table import Table

PARTITION_SETTING = "spark.tillbook.partition"

Step = TypeVar("Step")


class Warehouse:
    """Target tables under one root folder, and the clock that jobs use for dates and timestamps.

    Pass ``now`` to freeze the clock when replaying a past nightly run.
    """

    def __init__(self, spark: SparkSession, root: str, now: datetime | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._pinned = now

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared storage for runs that must not modify real tables."""
        return cls(spark, new_scratch_path(spark))

    @property
    def now(self) -> datetime:
        return self._pinned or datetime.now()

    @property
    def today(self) -> date:
        return self.now.date()

    def table(self, spec: TableSpec) -> Table:
        """Return the table, applying any session-level override of its partition granularity."""
        unit = self.spark.conf.get(f"{PARTITION_SETTING}.{spec.name}", None)
        if unit:
            spec = replace(spec, partitioning=replace(spec.partitioning, unit=unit))
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def stamped(self, df: DataFrame, column: str = "updated_at") -> DataFrame:
        """Add a write timestamp column that is constant across tasks and retries."""
        return df.withColumn(column, local_timestamp_lit(self.now))

    def stream_checkpoint(self, stream: str) -> str:
        return f"{self.root}/_streams/{stream}"

    def run_journal(self, job: str) -> Journal:
        return Journal(self.spark, f"{self.root}/_runs/{job}")

    def remaining_steps(
        self, job: str, request: str, steps: Sequence[Step]
    ) -> Iterator[Step]:
        """Yield a job's pending steps, marking each complete when the caller requests the next.

        If the job's last run had the same ``request`` and was interrupted, its completed steps are
        skipped. After a complete run, or for a different request, all steps run again.
        """
        journal = self.run_journal(job)
        version, last_run = journal.latest()
        should_resume = last_run.get("request") == request and last_run["done"] < len(
            steps
        )
        for index in range(last_run["done"] if should_resume else 0, len(steps)):
            yield steps[index]
            version = journal.add(
                {"request": request, "done": index + 1}, after=version
            )
