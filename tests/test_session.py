"""Tests for shared directory resolution and concurrent job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from marginwise import session


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert session.new_scratch_path(spark, "x").startswith("hdfs:///shared/x-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(make_session(master))


def test_local_session_falls_back_to_temp_dir():
    assert Path(session.get_shared_dir(make_session("local[2]"))).is_dir()


def test_concurrent_jobs_preserve_result_order_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        results = session.run_concurrently(
            spark,
            [
                spark.range(5).count,
                lambda: sc.getLocalProperty("spark.job.description"),
            ],
        )
    finally:
        sc.setJobDescription(None)
    assert results == [5, "nightly"]
