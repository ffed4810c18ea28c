"""Versioned tables: each write is a new numbered folder, readers take the newest complete one.

Nothing is ever deleted or written over.  A version counts once Spark's
``_SUCCESS`` marker is in place, so a write that failed midway is invisible
and the next write takes the following number.  A single writer is assumed.

A folder is named ``version=<number>``, or ``version=<number>.<attempt>`` where
the number is given and a write of it may be tried again.  A version may hold
several tables; it then counts once the one written last, its ``marker``, is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.files import exists, is_committed, list_dirs

PREFIX = "version="


def version_path(root: str, version: int) -> str:
    """Folder of one version."""
    return f"{root.rstrip('/')}/{PREFIX}{version:012d}"


def versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder of every version under ``root``, finished or not, newest first."""
    out = []
    for name in list_dirs(spark, root):
        number = name.removeprefix(PREFIX).partition(".")[0]
        if name.startswith(PREFIX) and number.isdigit():
            out.append((int(number), f"{root.rstrip('/')}/{name}"))
    return sorted(out, key=lambda found: (-found[0], found[1]))


def complete_versions(spark: SparkSession, root: str, marker: str = "") -> Iterator[tuple[int, str]]:
    """The complete versions, newest first; a marker is looked for only when its version is reached."""
    return (found for found in versions(spark, root) if is_committed(spark, f"{found[1]}/{marker}"))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version, or None when there is none."""
    return next((number for number, _ in complete_versions(spark, root)), None)


def next_path(spark: SparkSession, root: str) -> str:
    """Folder for the next version, after every one present."""
    present = versions(spark, root)
    return version_path(root, present[0][0] + 1 if present else 1)


def is_versioned(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds versions rather than plain Parquet files."""
    return exists(spark, root) and bool(versions(spark, root))


def write_version(df: DataFrame, root: str, compression: str = "snappy") -> str:
    """Write ``df`` as the next version under ``root``; return its folder."""
    path = next_path(df.sparkSession, root)
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest complete version under ``root``."""
    path = next((path for _, path in complete_versions(spark, root)), None)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
