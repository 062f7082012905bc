from types import SimpleNamespace

import pytest

from corazon.jobs import models
from corazon.session import WORK_DIR_CONF, shared_dir


def _session(master, **settings):
    """A stand-in with only what the folder choice reads."""
    made = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: made[-1] if made else None, setCheckpointDir=made.append)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="share"):
        shared_dir(_session("yarn"))
    assert shared_dir(_session("local[2]"))


def test_checkpoints_follow_the_work_folder():
    session = _session("yarn", **{WORK_DIR_CONF: "hdfs://store/work/"})
    assert shared_dir(session) == "hdfs://store/work"
    assert session.sparkContext.getCheckpointDir() == "hdfs://store/work/checkpoints"
    both = _session("yarn", **{WORK_DIR_CONF: "hdfs://store/work", "spark.checkpoint.dir": "hdfs://store/saved"})
    assert shared_dir(both) == "hdfs://store/work" and both.sparkContext.getCheckpointDir() == "hdfs://store/saved"


def test_a_model_job_runs_with_only_a_session(spark, small_dir):
    assert models.population_raking(spark, small_dir).count() > 0
