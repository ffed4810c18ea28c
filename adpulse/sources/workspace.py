"""Folders for job outputs and lineage cuts, on the cluster's shared storage.

Jobs never write to a machine-local temporary folder: on a cluster each
executor would see a different one.  The shared folder is the one the cluster
names in ``spark.checkpoint.dir``; when a session has none, callers set one
first (tests and local runs do).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run's output."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/adpulse/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's RDD checkpoints at the shared folder when not yet set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/adpulse/checkpoints")
