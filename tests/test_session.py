"""Where jobs put their scratch output."""

from __future__ import annotations

import os

import pytest

from roadflow import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_shared_dir_comes_from_the_session(monkeypatch):
    monkeypatch.setattr(session, "_LOCAL_BASE", None)
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    assert session.shared_dir(s) == "hdfs://cluster/shared"
    assert session.run_dir(s, "etl").startswith("hdfs://cluster/shared/runs/etl-")


def test_cluster_without_a_shared_dir_is_refused(monkeypatch):
    monkeypatch.setattr(session, "_LOCAL_BASE", None)
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session("yarn"))


def test_local_session_without_a_shared_dir_gets_its_own(monkeypatch):
    monkeypatch.setattr(session, "_LOCAL_BASE", None)
    s = _Session("local[2]")
    base = session.shared_dir(s)
    assert os.path.isdir(base)
    assert s.sparkContext.getCheckpointDir() == os.path.join(base, "checkpoints")
    assert session.shared_dir(s) == base
