"""Device-level jobs: identity groups, daily actives and distinct-device estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.devices import device_key
from adpulse.functions.times import request_day
from adpulse.operators import identity, sketches
from adpulse.plans.tables import load


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device identifier with the group of identifiers it is linked to."""
    return identity.device_groups(load(spark, data_dir, "adlog"))


def device_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked device group: its identifiers and the log rows holding them."""
    return identity.device_group_summary(load(spark, data_dir, "adlog"))


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and records per request day.

    Two aggregations: rows per (day, device) first, then per day, so neither a
    busy day nor a busy device gathers in one task.
    """
    log = load(spark, data_dir, "adlog")
    per_device = log.groupBy(
        request_day(F.col("requestdate")).alias("day"), device_key().alias("device")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("day").agg(
        F.count("device").alias("devices"), F.sum("n").alias("rows")
    )


def approx_distinct_devices_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct devices per province and city."""
    return sketches.approx_devices_by(load(spark, data_dir, "adlog"), ["provincename", "cityname"])


def approx_distinct_devices_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct devices per app id."""
    return sketches.devices_by(load(spark, data_dir, "adlog"), ["appid"])


def approx_win_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile winning price per province."""
    return sketches.approx_win_price_quantiles(load(spark, data_dir, "adlog"))


def approx_top_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids carrying at least one percent of all log rows, with their counts."""
    return sketches.heavy_hitters(load(spark, data_dir, "adlog"), "appid", 0.01)


# DuckDB statement giving the same rows as ``daily_active_devices``.
DAILY_ACTIVE_DEVICES_SQL = """
WITH k AS (
  SELECT CASE WHEN requestdate IS NULL THEN NULL
              WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN substr(requestdate, 1, 10) ELSE '' END AS day,
         coalesce(CASE WHEN imei <> '' THEN 'imei:' || imei END,
                  CASE WHEN idfa <> '' THEN 'idfa:' || idfa END,
                  CASE WHEN androidid <> '' THEN 'androidid:' || androidid END,
                  CASE WHEN openudid <> '' THEN 'openudid:' || openudid END,
                  CASE WHEN mac <> '' THEN 'mac:' || mac END) AS device
  FROM adlog)
SELECT day, count(DISTINCT device) AS devices, count(*) AS rows FROM k GROUP BY day
"""
