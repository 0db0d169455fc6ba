"""Test that clusters checkpoint to the configured shared directory, never to a node-local one."""

from unittest.mock import Mock

import pytest

from tillbook.session import (
    CHECKPOINT_DIR_SETTING,
    get_checkpoint_dir,
    written,
    materialize_with_row_ids,
)


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session(None))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in written(spark.range(3)).inputFiles())


def test_row_ids_are_assigned_by_write_task(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = materialize_with_row_ids(
        spark.range(0, 20, numPartitions=5), "number"
    )
    assert sorted(row.number for row in numbered_df.collect()) == [*range(20)]
