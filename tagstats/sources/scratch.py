"""Shared scratch space for intermediate tables and checkpoints.

Intermediates go under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system visible to every executor), so lineage can be cut and
lost executors do not lose finished work. Only a local-mode session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="tagstats-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tagstats-{uuid.uuid4().hex}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (never a local one)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
