"""Test checkpoint and work directory selection, and concurrent execution of Spark actions."""

import tempfile
from unittest.mock import Mock

import pytest

from fareweather.session import new_work_folder, run_concurrently, ensure_shared_folder


def fake_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_shared_dir_for_checkpoints_and_intermediate_data():
    session = fake_session("yarn", "hdfs:///shared")
    assert new_work_folder(session, "export").startswith("hdfs:///shared/export-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(fake_session("yarn", None))


def test_local_session_falls_back_to_temp_dir():
    assert ensure_shared_folder(fake_session("local[2]", None)).startswith(
        tempfile.gettempdir()
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in range(3)]) == [
        0,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
