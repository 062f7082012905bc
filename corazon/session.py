"""Where jobs keep the tables they write.

Jobs write into a shared folder that every executor can reach: the one named by
``spark.corazon.work.dir``, else the session's checkpoint folder. A private folder is made only for a
local session, where driver and executors are one machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.corazon.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder; also makes sure that checkpoints have a folder to go to."""
    context = spark.sparkContext
    checkpoints = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    folder = spark.conf.get(WORK_DIR_CONF, None) or checkpoints
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corazon-work-")
    folder = folder.rstrip("/")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoints or f"{folder}/checkpoints")
    return folder


def work_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A folder for the tables one job writes from one input folder.

    The folder name is stable for the same input, so a rerun replaces the earlier tables.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{shared_dir(spark)}/corazon/{name}-{tag}/{job}"
