"""Shared folders come from the session's checkpoint setting."""

from __future__ import annotations

import pytest

from cartwheel.session import fresh_folder, shared_root


def test_fresh_folders_live_under_the_checkpoint_root(spark):
    root = shared_root(spark)
    assert root
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master="local[2]"):
        self.dir, self.master = None, master

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in session with no checkpoint folder configured."""

    def __init__(self, *master):
        self.conf = _Conf()
        self.sparkContext = _Context(*master)


def test_unset_checkpoint_folder_gets_a_fresh_one_once():
    session = _Session()
    root = shared_root(session)
    assert root and session.sparkContext.getCheckpointDir() == root
    session.sparkContext.dir = root + "/abc"
    assert shared_root(session) == (root + "/abc").rstrip("/")


def test_a_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("spark://host:7077"))
