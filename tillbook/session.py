"""Spark session setup and shared storage for checkpoints and scratch data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_PARTITIONS_PER_NARROW_FILE = 16

Name = TypeVar("Name")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for the jobs, overridden by ``settings``."""
    conf = SparkConf().setAppName("tillbook")
    conf.setAll(list({**_DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (``local`` or ``local[n]``)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/tillbook-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, giving the planner accurate size statistics.

    By contrast, ``checkpoint_rows`` inherits the plan's size estimate. Iterative joins multiply
    these estimates until computing them takes longer than the joins themselves.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize narrow rows (mostly IDs and counts) like ``written``, but in fewer files."""
    return written(_reduce_partitions(df))


def materialize_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize ``df`` like ``materialize_narrow``, adding a unique row ID in ``id_column``.

    IDs are nondeterministic across task retries, so they are assigned after the last shuffle,
    in the write task, where only one attempt is committed.
    """
    return written(
        _reduce_partitions(df).withColumn(id_column, F.monotonically_increasing_id())
    )


def _reduce_partitions(df: DataFrame) -> DataFrame:
    """Reduce the partition count of a narrow DataFrame to avoid writing small files.

    The shuffle partition count is tuned for full-width records, so each partition would produce
    a tiny file unless adaptive query execution (AQE) coalesces them.
    """
    spark = df.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_NARROW_FILE
    )
    aqe_coalesce_enabled = spark.conf.get("spark.sql.adaptive.enabled") == "true" and (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    return df if aqe_coalesce_enabled else df.repartition(num_files + 1)


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent steps concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
