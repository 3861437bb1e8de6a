"""The shared work folder: taken from the session, never invented on a cluster."""

import pytest

from crashlens import session


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._checkpoint = checkpoint

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    def __init__(self, master, checkpoint=None, conf=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_existing_checkpoint_folder_is_used():
    assert session.checkpoint_root(_Session("yarn", "hdfs:///shared/ck/")) == "hdfs:///shared/ck"


def test_configured_folder_is_used():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/other-ck"})
    assert session.checkpoint_root(s) == "hdfs:///shared/other-ck"


def test_cluster_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn"))


def test_local_session_gets_a_temporary_folder():
    root = session.checkpoint_root(_Session("local[4]"))
    assert "crashlens-checkpoints-" in root


def test_work_dirs_are_fresh_per_call():
    s = _Session("yarn", "hdfs:///shared/ck")
    assert session.new_work_dir(s, "x") != session.new_work_dir(s, "x")
