"""Erasure: delete from the stored log what belongs to users who asked for it.

A device shows other identifiers from row to row, so deleting the rows that name
a user is not enough.  Rows belong together if they share any identifier, also
through other rows; all rows that belong together with a user's row go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import tagged_id
from adpulse.operators.identity import connected_components
from adpulse.schema import LOG_COLUMNS
from adpulse.sources.versions import read_latest, write_version

# The user id, the device's identifiers, and their hashes.
_PLAIN = ["imei", "mac", "idfa", "openudid", "androidid"]
LINKING_COLUMNS = ["userid", *_PLAIN, *[c + kind for kind in ("md5", "sha1") for c in _PLAIN]]


def without_users(log: DataFrame, requests: DataFrame) -> DataFrame:
    """``log`` without the rows that belong together with those of a user in ``requests (userid)``.

    Rows without any identifier stay.  Each row is judged by its smallest
    identifier, so the log itself is joined once, on one narrow key.
    """
    ids = F.filter(F.array(*[tagged_id(c) for c in LINKING_COLUMNS]), lambda i: i.isNotNull())
    linked = log.select(ids.alias("ids")).where(F.size("ids") > 0)
    groups = connected_components(linked.select(F.explode("ids").alias("u"), F.array_min("ids").alias("v")).distinct())
    asked = requests.where("userid != ''").select(F.concat(F.lit("userid:"), "userid").alias("node")).distinct()
    gone = groups.join(asked, "node", "left_semi").select("component").distinct()
    gone = groups.join(gone, "component", "left_semi").select(F.col("node").alias("_key"))
    # Rows without an identifier get one of many keys that no row has, so that a shuffled join spreads them.
    other = F.concat(F.lit("\0"), F.pmod(F.xxhash64("sessionid"), F.lit(10_000)).cast("string"))
    return log.withColumn("_key", F.coalesce(F.array_min(ids), other)).join(gone, "_key", "left_anti").drop("_key")


def run_erasure(log: DataFrame, requests: DataFrame, table: str) -> DataFrame:
    """Write what remains of ``log`` as the next version of ``table`` and return it.

    Readers see the version before until the new one is complete.  Older versions
    still hold the erased rows: delete them once no reader needs them.
    """
    write_version(without_users(log, requests).select(*LOG_COLUMNS), table)
    return read_latest(log.sparkSession, table)
