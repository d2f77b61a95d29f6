"""Session-level helpers: where jobs keep their output and checkpoints.

Jobs that write tables or cut lineage use the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  Only when a session in one process has none
(a laptop, a test) is a fresh local folder made and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; in local mode set to a fresh local one if unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="tidelog-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tidelog/{name}-{uuid.uuid4().hex}"
