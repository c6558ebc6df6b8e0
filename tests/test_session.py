"""The folder for intermediate tables: the cluster's own, or a local one for local sessions only."""

from types import SimpleNamespace

import pytest

from visitlens.session import ensure_checkpoint_dir


def session(master: str, folder: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: folder), sparkContext=context)


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session("spark://host:7077", None))


def test_named_folder_is_used():
    assert ensure_checkpoint_dir(session("yarn", "hdfs:///checkpoints")) == "hdfs:///checkpoints"


def test_local_session_has_a_folder(spark):
    assert ensure_checkpoint_dir(spark)
