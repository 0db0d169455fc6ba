"""Write streaming micro-batches to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.merge import MergeRule
from tillbook.session import checkpoint_rows
from tillbook.sinks.table import OWNER_KEY, Progress, Table
from tillbook.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. On restart, Spark replays an unfinished batch with the same ID.

    Overwrites are idempotent and safe to retry. Additive writes commit the batch ID with the table
    and are skipped if it is already recorded. They also take ownership of the table, since rows
    written by an intervening batch load would be double-counted when the stream reaches them.
    """

    stream: str
    number: int
    rows: DataFrame

    @property
    def progress(self) -> Progress:
        return {self.stream: self.number, OWNER_KEY: self.stream}

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.progress(self.stream)
        if table.exists() and (last_batch_id is None or last_batch_id > self.number):
            raise RuntimeError(
                f"{table.path} doesn't belong to the checkpoint of stream {self.stream!r}, "
                "which would count its rows twice"
            )
        return last_batch_id != self.number

    def add_to(self, table: Table, df: DataFrame, rule: MergeRule) -> None:
        """Upsert ``df`` with a non-idempotent merge rule, unless this batch was already applied."""
        if self.is_new_to(table):
            table.upsert(df, rule, self.progress)

    @contextmanager
    def first_sights(self, df: DataFrame, seen_keys: Table) -> Iterator[DataFrame]:
        """Yield the distinct rows whose keys appeared in no earlier batch, then record those keys.

        Keys are recorded last, so an interrupted batch yields the same rows when replayed.
        """
        new_df = checkpoint_rows(seen_keys.not_stored(df.distinct()))
        yield new_df
        if self.is_new_to(seen_keys):
            seen_keys.append(new_df.select(*seen_keys.spec.key), self.progress)


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[MicroBatch, Warehouse], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream. With a ``trigger_interval``, such as "1 minute", it keeps running.

    Otherwise it processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .foreachBatch(
            lambda df, batch_id: write_batch(MicroBatch(name, batch_id, df), warehouse)
        )
        .trigger(**trigger)
        .start()
    )
