"""Per-row KPI flags: what each log row contributes under each rule set.

These keep one output row per log row (repeats included), so they are narrow
projections: no shuffle, filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import kpis
from adpulse.plans.tables import load


def request_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative raw, valid and ad-request flags (exclusive rules) per log row."""
    log = load(spark, data_dir, "adlog")
    return kpis.with_request_funnel(log).select("sessionid", "raw_req", "eff_req", "ad_req")


def auction_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and win flags, cost and expense (exclusive rules) per log row."""
    log = load(spark, data_dir, "adlog")
    return kpis.with_auction_outcome(log).select("sessionid", "bid", "win", "cost", "expense")


def engagement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression and click flags for valid traffic per log row."""
    log = load(spark, data_dir, "adlog")
    return kpis.with_engagement(log).select("sessionid", "show", "click")


def independent_kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent-rule measures per log row."""
    log = load(spark, data_dir, "adlog")
    return kpis.with_independent_kpis(log).select(
        "sessionid", "raw_req", "eff_req", "ad_req", "rtb_req", "win_req", "show", "click",
        "winprice", "adpayment",
    )


# DuckDB statement giving the same rows as ``request_funnel_flags``.
REQUEST_FUNNEL_FLAGS_SQL = """
SELECT sessionid,
       CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3) THEN 1 ELSE 0 END AS raw_req,
       CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3) THEN 1 ELSE 0 END AS eff_req,
       CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3 THEN 1 ELSE 0 END AS ad_req
FROM adlog
"""

# DuckDB statement giving the same rows as ``engagement_flags``.
ENGAGEMENT_FLAGS_SQL = """
SELECT sessionid,
       CASE WHEN coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1 THEN 1 ELSE 0 END AS show,
       CASE WHEN coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 THEN 1 ELSE 0 END AS click
FROM adlog
"""

# DuckDB statement giving the same rows as ``auction_outcome_flags``.
AUCTION_OUTCOME_FLAGS_SQL = """
WITH m AS (
  SELECT sessionid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
           AND coalesce(adorderid, 0) <> 0 AS bid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS win,
         coalesce(winprice, 0.0) / 1000.0 AS wp, coalesce(adpayment, 0.0) / 1000.0 AS pay
  FROM adlog)
SELECT sessionid,
       CASE WHEN bid THEN 1 ELSE 0 END AS bid,
       CASE WHEN win AND NOT bid THEN 1 ELSE 0 END AS win,
       CASE WHEN win AND NOT bid THEN pay ELSE 0.0 END AS cost,
       CASE WHEN win AND NOT bid THEN wp ELSE 0.0 END AS expense
FROM m
"""

# DuckDB statement giving the same rows as ``independent_kpi_measures``.
INDEPENDENT_KPI_MEASURES_SQL = """
WITH m AS (
  SELECT sessionid, coalesce(requestmode, 0) AS mode, coalesce(processnode, 0) AS node,
         coalesce(iseffective, 0) = 1 AS eff,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
           AND coalesce(adorderid, 0) <> 0 AS bid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS win,
         coalesce(winprice, 0.0) / 1000.0 AS wp, coalesce(adpayment, 0.0) / 1000.0 AS pay
  FROM adlog)
SELECT sessionid,
       CASE WHEN mode = 1 AND node >= 1 THEN 1 ELSE 0 END AS raw_req,
       CASE WHEN mode = 1 AND node >= 2 THEN 1 ELSE 0 END AS eff_req,
       CASE WHEN mode = 1 AND node = 3 THEN 1 ELSE 0 END AS ad_req,
       CASE WHEN bid THEN 1 ELSE 0 END AS rtb_req,
       CASE WHEN win THEN 1 ELSE 0 END AS win_req,
       CASE WHEN mode = 2 AND eff THEN 1 ELSE 0 END AS show,
       CASE WHEN mode = 3 AND eff THEN 1 ELSE 0 END AS click,
       CASE WHEN win THEN wp ELSE 0.0 END AS winprice,
       CASE WHEN win THEN pay ELSE 0.0 END AS adpayment
FROM m
"""
