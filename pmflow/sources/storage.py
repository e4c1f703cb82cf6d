"""Shared working space for jobs that persist intermediate or final tables.

Jobs write their layers, exports and stream checkpoints below the folder the
cluster names in ``spark.checkpoint.dir``, so that they live on shared,
reliable storage and survive the loss of an executor. Only when the session has
no checkpoint folder at all (a local session) does the library create one.
"""

from __future__ import annotations

import tempfile
import uuid
from zlib import crc32

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local session without one gets a fresh local folder; on a cluster the
    folder must be configured, because executors cannot share a folder that
    exists only on the machine running the application.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage before running pmflow jobs")
        configured = tempfile.mkdtemp(prefix="pmflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run below the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def fixed_dir(spark: SparkSession, name: str, source: str) -> str:
    """The same folder below the checkpoint folder for each run over one source in this session."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{crc32(source.encode()):08x}"
