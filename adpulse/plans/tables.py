"""Locating input tables and the report database."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.versions import is_versioned, read_latest
from adpulse.sources.workspace import new_run_dir


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``; of a versioned table, the newest complete version."""
    path = table_path(data_dir, name)
    return read_latest(spark, path) if is_versioned(spark, path) else spark.read.parquet(path)


# Settings naming the report database; user and password are optional.
JDBC_URL_KEY = "spark.adpulse.jdbc.url"
JDBC_USER_KEY = "spark.adpulse.jdbc.user"
JDBC_PASSWORD_KEY = "spark.adpulse.jdbc.password"
JDBC_DRIVER_KEY = "spark.adpulse.jdbc.driver"


def report_database(spark: SparkSession) -> tuple[str, dict]:
    """URL and connection properties of the database that reports are written to.

    Taken from the ``spark.adpulse.jdbc.*`` settings.  Without them, reports
    go to a fresh in-memory Derby database inside the Spark JVM, which only
    a single-JVM (local) session can share between its tasks.
    """
    url = spark.conf.get(JDBC_URL_KEY, None)
    props: dict = {}
    if url:
        for key, prop in ((JDBC_USER_KEY, "user"), (JDBC_PASSWORD_KEY, "password"), (JDBC_DRIVER_KEY, "driver")):
            value = spark.conf.get(key, None)
            if value:
                props[prop] = value
        return url, props
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(f"no report database: set {JDBC_URL_KEY}; an in-memory one is not shared by a cluster's executors")
    name = "adpulse_" + uuid.uuid4().hex[:12]
    return f"jdbc:derby:memory:{name};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def deliver(df: DataFrame, *writers, name: str = "report") -> DataFrame:
    """Compute ``df`` once into a table in the shared folder, feed each writer from it, return it.

    Every output then holds the same rows, the lineage back to the log is cut,
    and neither the writers nor the caller's read of the result run the plan
    over the log again.  Nothing is left cached in executor memory.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    for write in writers:
        write(stored)
    return stored
