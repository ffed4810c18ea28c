"""Device identifiers and device keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import DEVICE_ID_COLUMNS, DEVICE_KEY_COLUMNS


def tagged_id(column: str) -> Column:
    """``column:value`` for a set identifier, else null; the tag keeps types apart."""
    c = F.col(column)
    return F.when(c.isNotNull() & (c != F.lit("")), F.concat(F.lit(column + ":"), c))


def device_key() -> Column:
    """The first set identifier in preference order, tagged with its column name."""
    return F.coalesce(*[tagged_id(c) for c in DEVICE_KEY_COLUMNS])


def row_identifiers() -> Column:
    """Array of the row's set identifiers, each tagged with its column name."""
    return F.filter(F.array(*[tagged_id(c) for c in DEVICE_ID_COLUMNS]), lambda x: x.isNotNull())
