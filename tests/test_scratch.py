from types import SimpleNamespace

import pytest

from scrubline.scratch import scratch_root


def session(master, folder=None):
    """A stand-in with the few settings that the choice of a folder looks at."""
    settings = {"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": "/warehouse"}
    made = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: made[-1] if made else None, setCheckpointDir=made.append)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings[key] or default), sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_root(session(master))
        assert scratch_root(session(master, "hdfs://shared/")) == "hdfs://shared"
    assert scratch_root(session("local[4]")).startswith("/warehouse/")
