"""Snapshots written from ``foreachBatch``: versions numbered by their batch.

A replayed batch (after a restart) keeps a snapshot that an earlier attempt
completed, since the same inputs give the same result; otherwise it writes a
fresh attempt.  See ``adpulse.sources.versions`` for the layout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.files import is_committed
from adpulse.sources.versions import complete_versions, version_path, versions


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a complete snapshot, in order."""
    return sorted({batch for batch, _ in complete_versions(spark, root)})


def latest_snapshot(spark: SparkSession, root: str, up_to: int | None = None) -> str | None:
    """Folder of the newest complete snapshot, of batch ``up_to`` at most, or None."""
    for batch, path in versions(spark, root):
        if (up_to is None or batch <= up_to) and is_committed(spark, path):
            return path
    return None


def batch_snapshot(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder of the complete snapshot of one batch, or None."""
    for batch, path in versions(spark, root):
        if batch == batch_id and is_committed(spark, path):
            return path
    return None


def publish_snapshot(df: DataFrame, root: str, batch_id: int) -> str:
    """Write a batch's complete result unless an earlier attempt completed it; return its folder."""
    done = batch_snapshot(df.sparkSession, root, batch_id)
    if done:
        return done
    path = f"{version_path(root, batch_id)}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_running_sums(sums: DataFrame, keys: list[str], root: str, batch_id: int) -> str:
    """Add a batch's sums per ``keys`` to the snapshot of the batch before; return the new one's folder.

    Every column that is not a key is added up.
    """
    if batch_id > 0:
        before = batch_snapshot(sums.sparkSession, root, batch_id - 1)
        if before is None:
            raise RuntimeError(f"no sums of batch {batch_id - 1} under {root}: start with a new folder and checkpoint")
        both = sums.sparkSession.read.schema(sums.schema).parquet(before).unionByName(sums)
        sums = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in keys])
    return publish_snapshot(sums, root, batch_id)


def read_latest_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete snapshot, or an empty table before the first one."""
    path = latest_snapshot(spark, root)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)
