"""Courier delivery timeline jobs: the daily load and the backfill of the CRM's copy."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.counting import RowCounts
from tillbook.operators.joins import Listed, fingerprint_values
from tillbook.operators.pick import has_hot_key, last_per_key
from tillbook.periods import DEFAULT_CHUNK_DAYS, Period, PeriodRule
from tillbook.plans.deliveries import (
    APPLY_ORDER,
    FIRST_SEEN_COLUMNS,
    KEEP_FIRST_SEEN,
    TIMELINE_COLUMNS,
    TIMELINE_KEY,
    get_timeline_revisions,
)
from tillbook.season import ALL_DAYS
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import CRM_TIMELINE, TIMELINE

log = logging.getLogger(__name__)

TIMELINE_PERIOD_RULE = PeriodRule(includes_date_to=True)

_BACKFILL = "backfill"


def load_timeline(
    deliveries: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    period: Period | None = None,
    departments: Listed = (),
) -> dict[str, int]:
    """Upsert a period (default: yesterday), keeping the first-seen opening time, day and region."""
    period = period or TIMELINE_PERIOD_RULE.default(warehouse.today)
    counts = RowCounts(TIMELINE.name)
    revisions = get_timeline_revisions(deliveries, lines, period, departments)
    revisions, is_repartitioned = _repartition_unless_skewed(revisions, TIMELINE)
    revisions = counts.watch(revisions, read=True)
    latest_df = last_per_key(
        revisions, TIMELINE_KEY, APPLY_ORDER, from_first=FIRST_SEEN_COLUMNS
    )
    latest_df = counts.watch(latest_df.drop(*APPLY_ORDER), written=True)
    warehouse.table(TIMELINE).upsert(
        warehouse.stamped(latest_df), KEEP_FIRST_SEEN, arranged=is_repartitioned
    )
    return counts.report()


def _repartition_unless_skewed(
    revisions: DataFrame, target: TableSpec
) -> tuple[DataFrame, bool]:
    """Return the revisions and whether they were repartitioned for ``target``.

    Skewed input is returned unchanged, because a hot key must be aggregated before a shuffle.
    """
    if has_hot_key(revisions, target.key):
        return revisions, False
    return target.arrange(revisions), True


def backfill_timeline(
    deliveries: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    period: Period | None = None,
    departments: Listed = (),
    chunk_days: int = DEFAULT_CHUNK_DAYS,
    chunks_per_write: int = 13,
) -> dict[int, int]:
    """Upsert a period (default: yesterday) in chunks and return written row counts per chunk.

    Consecutive chunks are batched into one write, with the same result as writing them in order.
    A failed batch is retried one chunk at a time, so all chunks before the failing one are
    committed. Each write records its last chunk, and an interrupted run resumes after it.
    """
    period = period or TIMELINE_PERIOD_RULE.default(warehouse.today)
    chunks = [*enumerate(period.chunks(chunk_days), 1)]
    table = warehouse.table(CRM_TIMELINE)
    run_key = f"{period} by {chunk_days} days for {fingerprint_values('department', departments)}"
    last_run_key, num_completed = table.progress(_BACKFILL) or (None, 0)
    pending_chunks = (
        chunks[num_completed:]
        if last_run_key == run_key and num_completed < len(chunks)
        else chunks
    )
    rows_written = {}

    def write_batch(batch: list[tuple[int, Period]]) -> None:
        (first_no, first_chunk), (last_no, last_chunk) = batch[0], batch[-1]
        batch_period = Period(first_chunk.first, last_chunk.last)
        revisions = get_timeline_revisions(deliveries, lines, batch_period, departments)
        revisions, is_repartitioned = _repartition_unless_skewed(
            revisions, CRM_TIMELINE
        )
        day_offset = F.datediff("open_date", F.lit(batch_period.first))
        latest_df = last_per_key(
            revisions.withColumn(
                "chunk_no",
                F.floor(day_offset / first_chunk.days).cast("int") + first_no,
            ),
            TIMELINE_KEY,
            ["chunk_no", *APPLY_ORDER],
            chunks=F.collect_set("chunk_no"),
        )
        counts = RowCounts(CRM_TIMELINE.name)
        chunk_conditions = {
            f"chunk_{chunk_no}": F.array_contains("chunks", chunk_no)
            for chunk_no, _ in batch
        }
        latest_df = counts.watch(latest_df, **chunk_conditions).drop(
            "chunks", *APPLY_ORDER
        )
        progress = {_BACKFILL: [run_key, last_no]}
        table.upsert(
            warehouse.stamped(latest_df), progress=progress, arranged=is_repartitioned
        )
        chunk_counts = counts.report()
        rows_written.update(
            {chunk_no: chunk_counts[f"chunk_{chunk_no}"] for chunk_no, _ in batch}
        )

    for offset in range(0, len(pending_chunks), chunks_per_write):
        batch = pending_chunks[offset : offset + chunks_per_write]
        try:
            write_batch(batch)
        except (PySparkException, Py4JJavaError):
            if len(batch) == 1:
                raise
            log.warning(
                "%s: a write failed, so its chunks are saved singly", CRM_TIMELINE.name
            )
            for chunk in batch:
                write_batch([chunk])
    if not table.exists():
        schema_df = deliveries.select(*TIMELINE_COLUMNS, F.lit(1).alias("chunk_no"))
        table.replace(warehouse.stamped(schema_df).limit(0))
    return rows_written


def delivery_timeline_load(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Load a period and return the timeline table with each courier delivery's milestones."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_timeline(
        source.read("deliveries"), source.read("order_lines"), warehouse, period
    )
    return warehouse.table(TIMELINE).read().drop("updated_at")


def delivery_timeline_backfill(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Backfill a period in weekly chunks and return the CRM timeline table."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_timeline(
        source.read("deliveries"), source.read("order_lines"), warehouse, period
    )
    return warehouse.table(CRM_TIMELINE).read().drop("updated_at")
