"""Repeated and conflicting log records.

Rows compare over all 85 columns with nulls equal to nulls and NaN equal to
NaN (Spark's grouping semantics).  Each operator is one or two hash
aggregations: copies of a row are combined map-side, so a row repeated many
times never gathers in one task.

Reports that only count copies group by a SHA-256 digest of the row instead of
the row itself, so the shuffle carries about 40 bytes per row rather than the
whole record (titles alone can be kilobytes).  The digest is taken over the
row's JSON form, which writes every value, null included, unambiguously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.schema import DOUBLE_COLUMNS, LOG_COLUMNS


def distinct_rows(log: DataFrame) -> DataFrame:
    """One row per distinct full row."""
    return log.select(*LOG_COLUMNS).distinct()


def row_copies(log: DataFrame) -> DataFrame:
    """Each distinct full row with ``copies``, its number of occurrences."""
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def row_digest(columns: list[str] = LOG_COLUMNS) -> F.Column:
    """SHA-256 of a row's values; equal rows give equal digests.

    Doubles are normalised first as grouping does: every NaN is one value and
    -0.0 equals 0.0.
    """
    doubles = set(DOUBLE_COLUMNS)
    values = [
        F.when(F.col(c) == F.lit(0.0), F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in doubles else F.col(c)
        for c in columns
    ]
    text = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(text, 256))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows occurring at least twice: sessionid, requestdate and copies."""
    return (
        log.groupBy(row_digest().alias("_row"))
        .agg(F.count(F.lit(1)).alias("copies"), F.first("sessionid").alias("sessionid"),
             F.first("requestdate", ignorenulls=False).alias("requestdate"))
        .where(F.col("copies") >= 2)
        .select("sessionid", "requestdate", "copies")
    )


def session_conflicts(log: DataFrame) -> DataFrame:
    """Session ids carrying differing rows: their row count and number of distinct rows."""
    per_row = log.groupBy("sessionid", row_digest().alias("_row")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("sessionid")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows for a person to look at, in no defined order."""
    return df.limit(n)
