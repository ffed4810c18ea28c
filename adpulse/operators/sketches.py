"""Approximate statistics with bounded error, computed with mergeable sketches.

Sketches are built per partition and merged, so a hot group is summarised
map-side instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import kpi
from adpulse.functions.devices import device_key

# Relative standard deviation of the HyperLogLog++ distinct counts: about 16k
# registers, so errors above 5% are five standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summaries: the rank error is at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_devices_by(log: DataFrame, keys: list[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row counts and estimated distinct device keys per group (0 when none)."""
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(device_key(), rsd).alias("devices_est"),
    )


def devices_by(log: DataFrame, keys: list[str]) -> DataFrame:
    """Exact row counts and distinct device keys per group, for keys with many values.

    Rows are first counted per group and device, which takes less memory than a
    sketch for each of very many small groups.
    """
    per_device = log.groupBy(*keys, device_key().alias("_device")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_device.groupBy(*keys).agg(F.sum("_rows").alias("rows"), F.count("_device").alias("devices_est"))


def approx_win_price_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of winning prices per province.

    Win rows with a null or NaN price are left out.  Each estimate is one of
    the group's prices, within ``n / accuracy`` ranks of the exact one.
    """
    wins = log.where(kpi.is_win() & F.col("winprice").isNotNull() & ~F.isnan("winprice"))
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    return wins.groupBy("provincename").agg(F.count(F.lit(1)).alias("wins"), q.alias("_q")).select(
        "provincename", "wins",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(log: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Values of ``key`` holding at least ``share`` of all rows, with their row counts.

    Counts are exact: a partial-then-final aggregation per value, compared
    with the total row count, which Spark computes once as a scalar subquery.
    """
    counts = log.groupBy(key).agg(F.count(F.lit(1)).alias("rows_est"))
    total = log.select(F.count(F.lit(1)).alias("n")).scalar()
    return counts.where(F.col("rows_est") >= F.lit(share) * total)
