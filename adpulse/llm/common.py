"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.sources.workspace import new_run_dir

# Words are runs of anything but space, tab, line feed, vertical tab, form feed
# and carriage return: exactly what bytes.split() gives for UTF-8 bytes.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; a null text has none."""
    return text.encode().split() if text else []


def split_words(column: Column) -> Column:
    """The words of a text column as an array; null and empty texts give an empty array."""
    return F.filter(F.split(F.coalesce(column, F.lit("")), WORD_GAP), lambda w: w != "")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    Later steps then start from these files, also after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, max_rows: int) -> DataFrame:
    """``stored``, marked for broadcasting when it has no more than ``max_rows`` narrow rows.

    Larger tables are left to Spark, which shuffles both sides of the join.
    """
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def bounded_sample(ids: DataFrame, column: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` distinct values of ``column``, the same ones on every run.

    Values are taken by their hash, so the choice depends neither on the order
    nor on the partitioning of the rows.
    """
    distinct = ids.where(F.col(column).isNotNull()).select(column).distinct()
    total = distinct.count()
    if total <= max_rows:
        return distinct
    return distinct.where(F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int((1 << 30) * max_rows / total))
