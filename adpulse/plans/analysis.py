"""KPI reports by other dimensions, rollups, rates and rankings.

All are partial-then-final hash aggregations of the log.  Rankings first
aggregate to one row per ranked item, so any window runs over the small
aggregated table, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions import kpi
from adpulse.functions.times import request_hour
from adpulse.operators import kpis
from adpulse.operators.dictionary import app_kpis, app_kpis_stored, kpis_by_app_name, partial_by_name, name_partials
from adpulse.plans.reports import load_latest_dictionary
from adpulse.plans.tables import load


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "adlog")


def device_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per device client and device type."""
    return kpis.independent_report_by(_log(spark, data_dir), ["client", "devicetype"])


def os_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per device client and operating system version."""
    return kpis.independent_report_by(_log(spark, data_dir), ["client", "osversion"])


def isp_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per network operator."""
    return kpis.independent_report_by(_log(spark, data_dir), ["ispname"])


def network_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per network type."""
    return kpis.independent_report_by(_log(spark, data_dir), ["networkmannername"])


def ad_space_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per ad space type."""
    return kpis.independent_report_by(_log(spark, data_dir), ["adspacetypename"])


def hourly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per request hour (``yyyy-MM-dd HH``; '' for unreadable times)."""
    log = _log(spark, data_dir).withColumn("hour", request_hour(F.col("requestdate")))
    return kpis.independent_report_by(log, ["hour"])


def app_area_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per province, city and app name, names from the published store.

    The log is summed per (area, own name, id to look up) before the store
    lookup, so the join sees the aggregated rows only.
    """
    log = _log(spark, data_dir)
    store = load(spark, data_dir, "app_store")
    sums = kpis_by_app_name(log, store, "store", kpi.INDEPENDENT, ["provincename", "cityname"])
    return kpis.shape_report(
        sums,
        [("provincename", "provincename"), ("cityname", "cityname"), ("appName", "appName")],
        kpis.INDEPENDENT_LAYOUT,
    )


def area_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent KPIs per city, per province and overall, in one result."""
    return kpis.area_rollup(_log(spark, data_dir))


def area_kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through and bid win rates per province and city."""
    return kpis.area_rates(_log(spark, data_dir))


def kpi_rule_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, how much more the independent rules count than the exclusive ones."""
    return kpis.rule_set_diff(_log(spark, data_dir))


def advertiser_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids, wins and spend per advertiser."""
    return kpis.advertiser_kpis(_log(spark, data_dir))


def top_cities_by_spend(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` cities with the highest ad payment in each province.

    Spend is summed per city first; the ranking window then runs over one row
    per city.  NaN ranks above every number, ties go to the smaller city name.
    """
    log = _log(spark, data_dir)
    win = kpi.is_win()
    spend = log.groupBy("provincename", "cityname").agg(
        F.coalesce(F.sum(F.when(win, kpi.price("adpayment")).otherwise(F.lit(0.0))), F.lit(0.0)).alias("spend")
    )
    order = Window.partitionBy("provincename").orderBy(
        F.col("spend").desc(), F.col("cityname").asc_nulls_last()
    )
    ranked = spend.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("provincename", "rank", "cityname", "spend")


def top_apps_by_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` app names with the most raw requests, names from the published store.

    Requests are summed per naming pair, named, and summed per name; the top
    ``k`` is then taken with a per-partition top-k and one small merge.
    """
    log = _log(spark, data_dir)
    store = load(spark, data_dir, "app_store")
    raw = kpi.is_request() & (kpi.num("processnode") >= 1)
    partials = partial_by_name(log, [], {"requests": F.count_if(raw)})
    per_name = name_partials(partials, store, "store").groupBy("appName").agg(
        F.sum("requests").alias("requests")
    )
    top = per_name.orderBy(F.col("requests").desc(), F.col("appName").asc()).limit(k)
    order = Window.orderBy(F.col("requests").desc(), F.col("appName").asc())
    return top.select(F.row_number().over(order).alias("rank"), "appName", "requests")


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column totals of the exclusive area report and both app reports (three equal rows)."""
    log = _log(spark, data_dir)
    area = kpis.area_kpis_exclusive(log)
    by_dict = app_kpis(log, load_latest_dictionary(spark, data_dir)).withColumnRenamed("adRtpReq", "adRtbReq")
    by_store = app_kpis_stored(log, load(spark, data_dir, "app_store"))
    names = [("adRawReq", "raw"), ("adEffReq", "eff"), ("adReq", "req"), ("adRtbReq", "bids"),
             ("adSuccReq", "wins"), ("adCost", "cost"), ("adExpense", "expense"), ("adShow", "show"),
             ("adClick", "click")]
    area = area.withColumnRenamed("adRTBReq", "adRtbReq").withColumnRenamed("adRTBSuccReq", "adSuccReq")

    def totals(df: DataFrame, label: str) -> DataFrame:
        return df.agg(
            F.lit(label).alias("report"),
            *[F.coalesce(F.sum(src), F.lit(0.0)).alias(dst) for src, dst in names],
        )

    return totals(area, "area").unionByName(totals(by_dict, "app_dictionary")).unionByName(
        totals(by_store, "app_store")
    )


# DuckDB statement template for the independent-rule report grouped by ``{keys}``.
INDEPENDENT_REPORT_SQL_TEMPLATE = """
SELECT {keys},
       CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1) AS BIGINT) AS adRawReq,
       CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2) AS BIGINT) AS adEffReq,
       CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS adReq,
       CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
                     AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS adRtbReq,
       CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1) AS BIGINT) AS adWinReq,
       CAST(count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS adShow,
       CAST(count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS adClick,
       sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                THEN coalesce(winprice, 0.0) / 1000.0 ELSE 0.0 END) AS winprice,
       sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                THEN coalesce(adpayment, 0.0) / 1000.0 ELSE 0.0 END) AS adpayment
FROM {source}
GROUP BY {keys}
"""

# DuckDB statements giving the same rows as the per-dimension reports.
DEVICE_KPI_REPORT_SQL = INDEPENDENT_REPORT_SQL_TEMPLATE.format(keys="client, devicetype", source="adlog")
OS_KPI_REPORT_SQL = INDEPENDENT_REPORT_SQL_TEMPLATE.format(keys="client, osversion", source="adlog")
ISP_KPI_REPORT_SQL = INDEPENDENT_REPORT_SQL_TEMPLATE.format(keys="ispname", source="adlog")
NETWORK_KPI_REPORT_SQL = INDEPENDENT_REPORT_SQL_TEMPLATE.format(keys="networkmannername", source="adlog")
AD_SPACE_KPI_REPORT_SQL = INDEPENDENT_REPORT_SQL_TEMPLATE.format(keys="adspacetypename", source="adlog")
HOURLY_KPI_REPORT_SQL = INDEPENDENT_REPORT_SQL_TEMPLATE.format(
    keys="hour",
    source="""(SELECT *, CASE WHEN requestdate IS NULL THEN NULL
                   WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN substr(requestdate, 1, 13) ELSE '' END AS hour FROM adlog)""",
)
APP_AREA_KPI_REPORT_SQL = INDEPENDENT_REPORT_SQL_TEMPLATE.format(
    keys="provincename, cityname, appName",
    source="""(SELECT l.provincename, l.cityname, l.requestmode, l.processnode, l.iseffective, l.isbilling,
                      l.isbid, l.iswin, l.adorderid, l.winprice, l.adpayment,
                      CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
                   WHEN l.appid IS NOT NULL AND l.appid <> '' THEN coalesce(nullif(s.appname, ''), l.appid)
                   ELSE '未知' END AS appName
               FROM adlog l LEFT JOIN app_store s ON l.appid = s.appid)""",
)

# DuckDB statement giving the same rows as ``area_kpi_rollup``.
AREA_KPI_ROLLUP_SQL = """
SELECT CASE grouping(provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS level,
       provincename, cityname,
       CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1) AS BIGINT) AS adRawReq,
       CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2) AS BIGINT) AS adEffReq,
       CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS adReq,
       CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
                     AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS adRtbReq,
       CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1) AS BIGINT) AS adWinReq,
       CAST(count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS adShow,
       CAST(count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS adClick,
       sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                THEN coalesce(winprice, 0.0) / 1000.0 ELSE 0.0 END) AS winprice,
       sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                THEN coalesce(adpayment, 0.0) / 1000.0 ELSE 0.0 END) AS adpayment
FROM adlog
GROUP BY ROLLUP (provincename, cityname)
"""

# DuckDB statement giving the same rows as ``area_kpi_rates``.
AREA_KPI_RATES_SQL = """
WITH a AS (
  SELECT provincename, cityname,
         CAST(count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS adShow,
         CAST(count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS adClick,
         CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
                       AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS adRtbReq,
         CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                       AND coalesce(iswin, 0) = 1) AS BIGINT) AS adWinReq
  FROM adlog GROUP BY provincename, cityname)
SELECT provincename, cityname, adShow, adClick,
       CASE WHEN adShow = 0 THEN NULL ELSE adClick / adShow END AS ctr,
       adRtbReq, adWinReq,
       CASE WHEN adRtbReq = 0 THEN NULL ELSE adWinReq / adRtbReq END AS win_rate
FROM a
"""

# DuckDB statement giving the same rows as ``kpi_rule_set_diff``.
KPI_RULE_SET_DIFF_SQL = """
WITH m AS (
  SELECT provincename, cityname,
         coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 4 AS gap,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
           AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0 AS both_,
         coalesce(winprice, 0.0) / 1000.0 AS wp, coalesce(adpayment, 0.0) / 1000.0 AS pay
  FROM adlog)
SELECT provincename, cityname,
       CAST(count_if(gap) AS BIGINT) AS raw_diff, CAST(count_if(gap) AS BIGINT) AS eff_diff,
       CAST(count_if(both_) AS BIGINT) AS win_diff,
       sum(CASE WHEN both_ THEN pay ELSE 0.0 END) AS payment_diff,
       sum(CASE WHEN both_ THEN wp ELSE 0.0 END) AS winprice_diff
FROM m GROUP BY provincename, cityname
"""

# DuckDB statement giving the same rows as ``advertiser_kpi_report``.
ADVERTISER_KPI_REPORT_SQL = """
SELECT advertisersid,
       CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
                     AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS bids,
       CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1) AS BIGINT) AS wins,
       sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                THEN coalesce(winprice, 0.0) / 1000.0 ELSE 0.0 END) AS winprice,
       sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                THEN coalesce(adpayment, 0.0) / 1000.0 ELSE 0.0 END) AS adpayment
FROM adlog GROUP BY advertisersid
"""

# DuckDB statement giving the same rows as ``top_cities_by_spend``.
TOP_CITIES_BY_SPEND_SQL = """
WITH s AS (
  SELECT provincename, cityname,
         sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                  THEN coalesce(adpayment, 0.0) / 1000.0 ELSE 0.0 END) AS spend
  FROM adlog GROUP BY provincename, cityname),
r AS (
  SELECT provincename, CAST(row_number() OVER (PARTITION BY provincename
                                               ORDER BY spend DESC, cityname ASC NULLS LAST) AS INTEGER) AS rank,
         cityname, spend
  FROM s)
SELECT * FROM r WHERE rank <= 3
"""

# DuckDB statement giving the same rows as ``top_apps_by_requests``.
TOP_APPS_BY_REQUESTS_SQL = """
WITH named AS (
  SELECT CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
              WHEN l.appid IS NOT NULL AND l.appid <> '' THEN coalesce(nullif(s.appname, ''), l.appid)
              ELSE '未知' END AS appName,
         coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1 AS raw
  FROM adlog l LEFT JOIN app_store s ON l.appid = s.appid),
t AS (SELECT appName, CAST(count_if(raw) AS BIGINT) AS requests FROM named GROUP BY appName)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, appName ASC) AS INTEGER) AS rank, appName, requests
FROM t ORDER BY requests DESC, appName ASC LIMIT 10
"""

# DuckDB statement giving the same rows as ``report_totals_check``.
REPORT_TOTALS_CHECK_SQL = """
WITH m AS (
  SELECT coalesce(requestmode, 0) = 1 AS req, coalesce(processnode, 0) AS node,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
           AND coalesce(adorderid, 0) <> 0 AS bid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS win,
         coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1 AS shw,
         coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 AS clk,
         coalesce(winprice, 0.0) / 1000.0 AS wp, coalesce(adpayment, 0.0) / 1000.0 AS pay
  FROM adlog),
t AS (
  SELECT CAST(count_if(req AND node IN (1, 2, 3)) AS DOUBLE) AS raw,
         CAST(count_if(req AND node IN (2, 3)) AS DOUBLE) AS eff,
         CAST(count_if(req AND node = 3) AS DOUBLE) AS req,
         CAST(count_if(bid) AS DOUBLE) AS bids,
         CAST(count_if(win AND NOT bid) AS DOUBLE) AS wins,
         coalesce(sum(CASE WHEN win AND NOT bid THEN pay ELSE 0.0 END), 0.0) AS cost,
         coalesce(sum(CASE WHEN win AND NOT bid THEN wp ELSE 0.0 END), 0.0) AS expense,
         CAST(count_if(shw) AS DOUBLE) AS show,
         CAST(count_if(clk) AS DOUBLE) AS click
  FROM m)
SELECT r.report, t.* FROM t, (VALUES ('area'), ('app_dictionary'), ('app_store')) AS r(report)
"""


def app_kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through and bid win rates per app name, names filled from the published store.

    Counts are summed per naming pair before the store lookup, then per name;
    a rate is null where its denominator is 0.
    """
    log = _log(spark, data_dir)
    store = load(spark, data_dir, "app_store")
    aggs = {
        "adShow": F.count_if(kpi.is_show()), "adClick": F.count_if(kpi.is_click()),
        "adRtbReq": F.count_if(kpi.is_bid()), "adWinReq": F.count_if(kpi.is_win()),
    }
    named = name_partials(partial_by_name(log, [], aggs), store, "store")
    sums = named.groupBy("appName").agg(*[F.sum(c).alias(c) for c in aggs])
    return sums.select(
        "appName", "adShow", "adClick",
        F.try_divide(F.col("adClick").cast("double"), F.nullif(F.col("adShow"), F.lit(0))).alias("ctr"),
        "adRtbReq", "adWinReq",
        F.try_divide(F.col("adWinReq").cast("double"), F.nullif(F.col("adRtbReq"), F.lit(0))).alias("win_rate"),
    )


def bid_price_landscape(spark: SparkSession, data_dir: str, bucket: float = 1.0) -> DataFrame:
    """Bids, wins and win rate per bid-price bucket (``floor(bidprice / bucket) * bucket``).

    A bid is BID; it counts as won when it is also a WIN.  Bids with a null or
    NaN price fall in the null bucket.  ``avg_winprice`` averages the winning
    price per thousand over won bids with a usable price.
    """
    log = _log(spark, data_dir)
    bids = log.where(kpi.is_bid())
    price = F.col("bidprice")
    level = F.when(price.isNull() | F.isnan(price), F.lit(None).cast("double")).otherwise(
        F.floor(price / F.lit(bucket)) * F.lit(bucket)
    )
    won = kpi.is_win()
    usable = won & F.col("winprice").isNotNull() & ~F.isnan("winprice")
    agg = bids.groupBy(level.alias("price_bucket")).agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if(won).alias("wins"),
        F.avg(F.when(usable, F.col("winprice"))).alias("avg_winprice"),
    )
    return agg.select("price_bucket", "bids", "wins",
                      (F.col("wins") / F.col("bids")).alias("win_rate"), "avg_winprice")


# DuckDB statement giving the same rows as ``app_kpi_rates``.
APP_KPI_RATES_SQL = """
WITH named AS (
  SELECT CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
              WHEN l.appid IS NOT NULL AND l.appid <> '' THEN coalesce(nullif(s.appname, ''), l.appid)
              ELSE '未知' END AS name_,
         coalesce(requestmode, 0) AS mode, coalesce(iseffective, 0) = 1 AS eff,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
           AND coalesce(adorderid, 0) <> 0 AS bid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS win
  FROM adlog l LEFT JOIN app_store s ON l.appid = s.appid),
a AS (
  SELECT name_, CAST(count_if(mode = 2 AND eff) AS BIGINT) AS adShow, CAST(count_if(mode = 3 AND eff) AS BIGINT) AS adClick,
         CAST(count_if(bid) AS BIGINT) AS adRtbReq, CAST(count_if(win) AS BIGINT) AS adWinReq
  FROM named GROUP BY name_)
SELECT name_ AS appName, adShow, adClick, CASE WHEN adShow = 0 THEN NULL ELSE adClick / adShow END AS ctr,
       adRtbReq, adWinReq, CASE WHEN adRtbReq = 0 THEN NULL ELSE adWinReq / adRtbReq END AS win_rate
FROM a
"""

# DuckDB statement giving the same rows as ``bid_price_landscape`` (bucket 1.0).
BID_PRICE_LANDSCAPE_SQL = """
WITH b AS (
  SELECT CASE WHEN bidprice IS NULL OR isnan(bidprice) THEN NULL ELSE floor(bidprice) END AS price_bucket,
         coalesce(iswin, 0) = 1 AS win, winprice
  FROM adlog
  WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
    AND coalesce(adorderid, 0) <> 0)
SELECT price_bucket, count(*) AS bids, CAST(count_if(win) AS BIGINT) AS wins,
       count_if(win) / count(*) AS win_rate,
       avg(CASE WHEN win AND winprice IS NOT NULL AND NOT isnan(winprice) THEN winprice END) AS avg_winprice
FROM b GROUP BY price_bucket
"""
