"""The SQL surface: the log as a view, and an indicator function for counting in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.tables import load

LOG_VIEW = "log"

# SQL counting records per province and city over the ``log`` view.
AREA_COUNTS_STATEMENT = """
SELECT provincename, cityname, count(*) AS cnt
FROM log
GROUP BY provincename, cityname
"""

# SQL for the independent-rule area report, counting through ``myif``.  Null
# flags and prices are read as 0, as in the DataFrame rules.
INDICATOR_AREA_KPIS_STATEMENT = """
SELECT provincename, cityname,
       CAST(sum(myif(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1)) AS BIGINT) AS adRawReq,
       CAST(sum(myif(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2)) AS BIGINT) AS adEffReq,
       CAST(sum(myif(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3)) AS BIGINT) AS adReq,
       CAST(sum(myif(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
                     AND coalesce(adorderid, 0) <> 0)) AS BIGINT) AS adRtbReq,
       CAST(sum(myif(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                     AND coalesce(iswin, 0) = 1)) AS BIGINT) AS adWinReq,
       CAST(sum(myif(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS adShow,
       CAST(sum(myif(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS adClick,
       coalesce(sum(CASE WHEN myif(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1) = 1
                         THEN coalesce(winprice, 0.0) / 1000.0 ELSE 0.0 END), 0.0) AS winprice,
       coalesce(sum(CASE WHEN myif(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1) = 1
                         THEN coalesce(adpayment, 0.0) / 1000.0 ELSE 0.0 END), 0.0) AS adpayment
FROM log
GROUP BY provincename, cityname
"""


def register_indicator(spark: SparkSession) -> None:
    """Register ``myif(condition)``: 1 when the condition is true, else 0 (false or null).

    It is a SQL function, so Spark inlines it into generated code; no Python
    worker is involved.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION myif(b BOOLEAN) RETURNS INT RETURN if(b, 1, 0)")


def query_log(log: DataFrame, statement: str) -> DataFrame:
    """Expose ``log`` as the view ``log`` and run a SQL statement over it."""
    log.createOrReplaceTempView(LOG_VIEW)
    return log.sparkSession.sql(statement)


def sql_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per province and city, counted in SQL over the ``log`` view."""
    return query_log(load(spark, data_dir, "adlog"), AREA_COUNTS_STATEMENT)


def sql_indicator_area_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The independent area report written in SQL with the ``myif`` indicator."""
    register_indicator(spark)
    return query_log(load(spark, data_dir, "adlog"), INDICATOR_AREA_KPIS_STATEMENT)
