"""Tests for the shared working directory and Spark session helpers."""

import time
from unittest.mock import MagicMock

import pytest

from pagetide.session import (
    checkpoint_with_metrics,
    new_folder,
    run_concurrently,
    shared_folder,
)


def make_unconfigured_session(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_new_folders_are_unique_and_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder(spark, "work").startswith(checkpoint_dir)
    assert new_folder(spark, "work") != new_folder(spark, "work")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_unconfigured_session(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_unconfigured_session("local[2]")
    checkpoint_dir = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("size", [0, 5])
def test_checkpoint_metrics_include_row_count(spark, size):
    df, metrics = checkpoint_with_metrics(spark.range(size).distinct())
    assert metrics["count"] == df.count() == size


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed
