"""Verify that intermediate results use the session's checkpoint directory, never node-local disk on a cluster."""

from unittest.mock import Mock

import pytest

from holdfast.sources import scratch
from holdfast.sources.workspace import Workspace


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.checkpoint_df(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir in scratch.materialize_parquet(spark.range(3)).inputFiles()[0]
    assert checkpoint_dir in Workspace(spark).root


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)
