"""Report jobs over the stored log: area counts and KPIs, to JSON and a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import kpis
from adpulse.operators.dictionary import app_kpis, app_kpis_stored, latest_dictionary, parse_dictionary
from adpulse.plans.tables import JDBC_URL_KEY, deliver, load, report_database
from adpulse.sources import sinks
from adpulse.sources.workspace import new_run_dir

# DuckDB statement giving the same rows as ``area_kpi_report`` (independent rules).
AREA_KPI_REPORT_SQL = """
SELECT provincename, cityname,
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
GROUP BY provincename, cityname
"""

# DuckDB statement giving the same rows as ``area_count_report``.
AREA_COUNTS_SQL = """
SELECT provincename, cityname, count(*) AS cnt FROM adlog GROUP BY provincename, cityname
"""

# DuckDB statement giving the same rows as ``area_kpi_exclusive_report``.
AREA_KPI_EXCLUSIVE_SQL = """
WITH m AS (
  SELECT provincename, cityname,
         coalesce(requestmode, 0) = 1 AS req, coalesce(processnode, 0) AS node,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
           AND coalesce(adorderid, 0) <> 0 AS bid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS win,
         coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1 AS shw,
         coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 AS clk,
         coalesce(winprice, 0.0) / 1000.0 AS wp, coalesce(adpayment, 0.0) / 1000.0 AS pay
  FROM adlog)
SELECT provincename AS pname, cityname AS cname,
       CAST(count_if(req AND node IN (1, 2, 3)) AS DOUBLE) AS adRawReq,
       CAST(count_if(req AND node IN (2, 3)) AS DOUBLE) AS adEffReq,
       CAST(count_if(req AND node = 3) AS DOUBLE) AS adReq,
       CAST(count_if(bid) AS DOUBLE) AS adRTBReq,
       CAST(count_if(win AND NOT bid) AS DOUBLE) AS adRTBSuccReq,
       sum(CASE WHEN win AND NOT bid THEN pay ELSE 0.0 END) AS adCost,
       sum(CASE WHEN win AND NOT bid THEN wp ELSE 0.0 END) AS adExpense,
       CAST(count_if(shw) AS DOUBLE) AS adShow,
       CAST(count_if(clk) AS DOUBLE) AS adClick
FROM m GROUP BY provincename, cityname
"""

LOG_TABLE = "adlog"


# --- jobs over explicit locations ---

def run_area_count_report(log: DataFrame, json_path: str, url: str, table: str,
                          properties: dict | None = None) -> DataFrame:
    """Count records per area; write one JSON-lines file and a new database table."""
    return deliver(
        kpis.area_counts(log),
        lambda df: sinks.write_json_single(df, json_path),
        lambda df: sinks.write_jdbc_create(df, url, table, properties),
    )


def run_area_count_append(log: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Count records per area in compact form and append them to a database table."""
    return deliver(
        kpis.area_counts_compact(log),
        lambda df: sinks.write_jdbc_append(df, url, table, properties),
    )


def run_area_count_json_parts(log: DataFrame, path: str) -> DataFrame:
    """Write compact area counts as JSON lines, one file per partition; return them read back."""
    sinks.write_json_parts(kpis.area_counts_parts(log), path)
    spark = log.sparkSession
    return spark.read.schema("pname string, cname string, cnt bigint").json(path)


def run_area_kpi_exclusive_report(log: DataFrame, url: str, table: str,
                                  properties: dict | None = None) -> DataFrame:
    """Exclusive-rule area KPIs into a new database table."""
    return deliver(
        kpis.area_kpis_exclusive(log),
        lambda df: sinks.write_jdbc_create(df, url, table, properties),
    )


def run_area_kpi_report(log: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Independent-rule area KPIs, replacing the database report table."""
    return deliver(
        kpis.area_kpis_independent(log),
        lambda df: sinks.write_jdbc_overwrite(df, url, table, properties),
    )


# --- the same jobs over a folder of input tables ---

def area_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per province and city, delivered as one JSON file and a new database table."""
    url, props = report_database(spark)
    log = load(spark, data_dir, LOG_TABLE)
    return run_area_count_report(log, new_run_dir(spark, "area_count_report"), url, "area_count", props)


def area_count_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact area counts appended to the ``area_count_compact`` table."""
    url, props = report_database(spark)
    log = load(spark, data_dir, LOG_TABLE)
    if not spark.conf.get(JDBC_URL_KEY, None):
        # The in-memory database starts without tables; the report appends to one that exists.
        sinks.write_jdbc_create(kpis.area_counts_compact(log.limit(0)), url, "area_count_compact", props)
    return run_area_count_append(log, url, "area_count_compact", props)


def area_count_json_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact area counts written as JSON parts, read back."""
    log = load(spark, data_dir, LOG_TABLE)
    return run_area_count_json_parts(log, new_run_dir(spark, "area_count_json_parts"))


def area_kpi_exclusive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule area KPIs in a new ``area_kpi_exclusive`` table."""
    url, props = report_database(spark)
    log = load(spark, data_dir, LOG_TABLE)
    return run_area_kpi_exclusive_report(log, url, "area_kpi_exclusive", props)


def area_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-rule area KPIs replacing the ``area_kpi`` table; the flagship report."""
    url, props = report_database(spark)
    log = load(spark, data_dir, LOG_TABLE)
    return run_area_kpi_report(log, url, "area_kpi", props)


# --- app reports ---

def load_latest_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary file's latest name per id, from the ``app_dict_lines`` table."""
    return latest_dictionary(parse_dictionary(load(spark, data_dir, "app_dict_lines")))


def run_app_kpi_report(log: DataFrame, latest: DataFrame, url: str, table: str,
                       properties: dict | None = None) -> DataFrame:
    """Exclusive-rule KPIs per app name (dictionary file) into a new database table."""
    return deliver(app_kpis(log, latest), lambda df: sinks.write_jdbc_create(df, url, table, properties))


def run_app_kpi_stored_report(log: DataFrame, store: DataFrame, url: str, table: str,
                              properties: dict | None = None) -> DataFrame:
    """Exclusive-rule KPIs per app name (published store) into a new database table."""
    return deliver(app_kpis_stored(log, store), lambda df: sinks.write_jdbc_create(df, url, table, properties))


def app_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule KPIs per app, names filled from the dictionary file, in ``app_kpi``."""
    url, props = report_database(spark)
    log = load(spark, data_dir, LOG_TABLE)
    return run_app_kpi_report(log, load_latest_dictionary(spark, data_dir), url, "app_kpi", props)


def app_kpi_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive-rule KPIs per app, names filled from the published store, in ``app_kpi_stored``."""
    url, props = report_database(spark)
    log = load(spark, data_dir, LOG_TABLE)
    store = load(spark, data_dir, "app_store")
    return run_app_kpi_stored_report(log, store, url, "app_kpi_stored", props)


# DuckDB statement giving the same rows as ``app_kpi_report``.
APP_KPI_REPORT_SQL = """
WITH parts AS (
  SELECT string_split(value, chr(9)) AS f, line_no FROM app_dict_lines
), pairs AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no FROM parts WHERE len(f) >= 5
), latest AS (
  SELECT appid, arg_max(appname, line_no) AS dname FROM pairs GROUP BY appid
), named AS (
  SELECT l.*,
         CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
              WHEN l.appid IS NOT NULL AND l.appid <> '' THEN coalesce(d.dname, l.appid)
              ELSE '未知' END AS appName_,
         coalesce(requestmode, 0) = 1 AS req, coalesce(processnode, 0) AS node,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
           AND coalesce(adorderid, 0) <> 0 AS bid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS win
  FROM adlog l LEFT JOIN latest d ON l.appid = d.appid
)
SELECT appName_ AS appName,
       CAST(count_if(req AND node IN (1, 2, 3)) AS DOUBLE) AS adRawReq,
       CAST(count_if(req AND node IN (2, 3)) AS DOUBLE) AS adEffReq,
       CAST(count_if(req AND node = 3) AS DOUBLE) AS adReq,
       CAST(count_if(bid) AS DOUBLE) AS adRtpReq,
       CAST(count_if(win AND NOT bid) AS DOUBLE) AS adSuccReq,
       sum(CASE WHEN win AND NOT bid THEN coalesce(adpayment, 0.0) / 1000.0 ELSE 0.0 END) AS adCost,
       sum(CASE WHEN win AND NOT bid THEN coalesce(winprice, 0.0) / 1000.0 ELSE 0.0 END) AS adExpense,
       CAST(count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1) AS DOUBLE) AS adShow,
       CAST(count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1) AS DOUBLE) AS adClick
FROM named GROUP BY appName_
"""

# DuckDB statement giving the same rows as ``app_kpi_stored_report``.
APP_KPI_STORED_REPORT_SQL = """
WITH named AS (
  SELECT l.*,
         CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
              WHEN l.appid IS NOT NULL AND l.appid <> '' THEN coalesce(nullif(s.appname, ''), l.appid)
              ELSE '未知' END AS appName_,
         coalesce(requestmode, 0) = 1 AS req, coalesce(processnode, 0) AS node,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
           AND coalesce(adorderid, 0) <> 0 AS bid,
         coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AS win
  FROM adlog l LEFT JOIN app_store s ON l.appid = s.appid
)
SELECT appName_ AS appName,
       CAST(count_if(req AND node IN (1, 2, 3)) AS DOUBLE) AS adRawReq,
       CAST(count_if(req AND node IN (2, 3)) AS DOUBLE) AS adEffReq,
       CAST(count_if(req AND node = 3) AS DOUBLE) AS adReq,
       CAST(count_if(bid) AS DOUBLE) AS adRtbReq,
       CAST(count_if(win AND NOT bid) AS DOUBLE) AS adSuccReq,
       sum(CASE WHEN win AND NOT bid THEN coalesce(adpayment, 0.0) / 1000.0 ELSE 0.0 END) AS adCost,
       sum(CASE WHEN win AND NOT bid THEN coalesce(winprice, 0.0) / 1000.0 ELSE 0.0 END) AS adExpense,
       CAST(count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1) AS DOUBLE) AS adShow,
       CAST(count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1) AS DOUBLE) AS adClick
FROM named GROUP BY appName_
"""

# DuckDB statement giving the same rows as ``area_count_json_parts``.
AREA_COUNTS_PARTS_SQL = """
SELECT provincename AS pname, cityname AS cname, count(*) AS cnt FROM adlog GROUP BY provincename, cityname
"""

# DuckDB statement giving the same rows as ``area_count_append``.
AREA_COUNTS_COMPACT_SQL = """
SELECT provincename AS pname, cityname AS cname, CAST(count(*) AS INTEGER) AS cnt
FROM adlog GROUP BY provincename, cityname
"""
