"""A sort-merge range join of keys to their matching prefixes, using only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import materialize_narrow

_PUSH, _PROBE, _POP = 1, 0, -1
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the ``prefixes`` rows whose ``key`` prefixes the probe's key, shortest first.

    Keys must be non-null strings, and unique within ``prefixes``. In sort order, each prefix covers
    an interval, and any two intervals are nested or disjoint. A sweep line pushes each prefix at
    the start of its interval and pops it at the end, and each probe copies the current stack.
    The sweep runs in parallel over equally sized range partitions, even if probe keys are skewed.
    Nothing is broadcast, so both sides may be of any size.
    """
    row_struct = F.struct("*")
    key = F.col("key").cast("binary")
    events = (
        prefixes.select(*_event_columns(key, _PUSH), row_struct.alias("prefix"))
        .union(
            prefixes.select(
                *_event_columns(F.concat(key, F.lit(_MAX_KEY_SENTINEL)), _POP),
                row_struct,
            )
        )
        .unionByName(
            probes.select(*_event_columns(key, _PROBE), row_struct.alias("probe")),
            allowMissingColumns=True,
        )
    )
    events = _range_partition_events(events)

    running_window = (
        Window.partitionBy("range")
        .orderBy("position", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window).cast("int")
    boundary_events = events.filter(F.col("step") != _PROBE)
    (max_depth,) = (
        boundary_events.select(depth.alias("depth")).agg(F.max("depth")).first()
    )

    def get_last_pushed(level: int) -> Column:
        is_push_at_level = (F.col("step") == _PUSH) & (F.col("depth") == level)
        return F.last(F.when(is_push_at_level, F.col("prefix")), ignorenulls=True).over(
            running_window
        )

    prefixes_by_level = F.array(
        *(get_last_pushed(level) for level in range(1, (max_depth or 1) + 1))
    )
    return (
        events.withColumn("depth", depth)
        .withColumn("stack", F.slice(prefixes_by_level, 1, F.col("depth")))
        .filter(F.col("step") == _PROBE)
        .select("probe.*", "stack")
    )


def _event_columns(position: Column, step: int) -> list[Column]:
    return [position.alias("position"), F.lit(step).alias("step")]


def _range_partition_events(events: DataFrame) -> DataFrame:
    """Add a ``range`` partition id and replicate each prefix's push to later ranges it spans."""
    partitioned = events.repartitionByRange(
        "position", F.desc("step"), F.xxhash64("probe")
    )
    with_range_ids = materialize_narrow(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    replicated_pushes = (
        with_range_ids.filter(F.col("step") != _PROBE)
        .groupBy("prefix")
        .agg(F.min("range").alias("opens"), F.max("range").alias("closes"))
        .filter("opens < closes")
        .select(
            *_event_columns(F.col("prefix.key").cast("binary"), _PUSH),
            "prefix",
            F.explode(F.sequence(F.col("opens") + 1, "closes")).alias("range"),
        )
    )
    return with_range_ids.unionByName(replicated_pushes, allowMissingColumns=True)
