"""Tests for resolving the checkpoint directory used for intermediate results."""

from unittest.mock import Mock

import pytest

from snapharbor.session import shared_folder


def make_session(master, checkpoint_dir):
    spark = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    assert shared_folder(make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    spark = make_session("local[8]", None)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_folder(spark))
