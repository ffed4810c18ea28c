"""Request-time text: hour and day buckets, and event timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request time written exactly as yyyy-MM-dd HH:mm:ss with ASCII digits.
CANONICAL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def time_prefix(c: Column, length: int) -> Column:
    """The first ``length`` characters of a canonical time, '' for other text, null for null."""
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.rlike(CANONICAL_TIME), F.substring(c, 1, length)
    ).otherwise(F.lit(""))


def request_hour(c: Column) -> Column:
    """``yyyy-MM-dd HH`` of a canonical request time."""
    return time_prefix(c, 13)


def request_day(c: Column) -> Column:
    """``yyyy-MM-dd`` of a canonical request time."""
    return time_prefix(c, 10)


def event_time(c: Column) -> Column:
    """A timestamp from the forms log servers write: dashes, slashes or epoch milliseconds.

    Unreadable text gives null.  No time zone conversion is applied beyond the
    session's.
    """
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyy/MM/dd HH:mm:ss")),
        F.when(c.rlike(r"\A[0-9]{12,13}\z"), F.timestamp_millis(c.try_cast("long"))),
    )
