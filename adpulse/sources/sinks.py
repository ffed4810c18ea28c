"""Writers for log tables and reports: Parquet, JSON lines and JDBC.

Save modes follow what each job promises: a new flat log replaces earlier
output for readers (as a new version; nothing is deleted), the partitioned log
and the JSON report refuse to write where output exists, and the database
writers create, replace or append.  Spark's JDBC writer inserts in batches, one
transaction per partition, so a failed partition rolls back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.sources.versions import write_version


def write_log_table(df: DataFrame, path: str) -> str:
    """Write Snappy Parquet as the new version of the table at ``path``; return its folder.

    Readers of the table (``read_log_table``) see the newest complete version,
    so earlier output is replaced without being deleted.
    """
    return write_version(df, path, compression="snappy")


def write_log_partitioned(
    df: DataFrame, path: str, keys: tuple[str, ...] = ("provincename", "cityname")
) -> None:
    """Write Snappy Parquet in one folder per key value; fail if ``path`` exists.

    Rows are first rebalanced by the keys, so each area lands in few files,
    while adaptive execution splits areas too large for one task.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_json_single(df: DataFrame, path: str) -> None:
    """Write the rows as one JSON-lines file; fail if ``path`` exists.

    The single file is made by a final one-partition exchange, so the work
    before it stays parallel.  Null fields are written, not dropped.
    """
    (
        df.repartition(1)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def write_json_parts(df: DataFrame, path: str) -> None:
    """Write the rows as JSON lines, one file per partition; fail if ``path`` exists."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def _jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict | None) -> None:
    # Databases have no NaN or infinity; such sums arrive as null.
    finite = [
        F.when(F.abs(F.col(name)) < float("inf"), F.col(name)).alias(name) if kind == "double" else F.col(name)
        for name, kind in df.dtypes
    ]
    df.select(*finite).write.jdbc(url=url, table=table, mode=mode, properties=dict(properties or {}))


def write_jdbc_create(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create a database table and fill it; fail if the table exists."""
    _jdbc(df, url, table, "errorifexists", properties)


def write_jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with the rows."""
    _jdbc(df, url, table, "overwrite", properties)


def write_jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Insert the rows into a table, one transaction per partition; a rerun inserts them again."""
    _jdbc(df, url, table, "append", properties)
