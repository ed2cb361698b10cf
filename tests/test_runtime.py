"""Tests for checkpoint storage, scratch table cleanup and error handling in concurrent steps."""

import os
import time
from unittest.mock import Mock

import pytest

from casemill.runtime import (
    get_checkpoint_folder,
    releasing_scratch,
    run_concurrently,
    stored,
)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session({}))


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark):
    outer_df = stored(spark.range(1))
    with releasing_scratch():
        scoped_dfs = [
            stored(outer_df),
            *run_concurrently(spark, lambda: stored(outer_df)),
        ]
    paths = [
        df.inputFiles()[0].removeprefix("file://") for df in (outer_df, *scoped_dfs)
    ]
    assert list(map(os.path.exists, paths)) == [True, False, False]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_steps = []

    def run_slow_step() -> None:
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed_steps == ["slow"]
