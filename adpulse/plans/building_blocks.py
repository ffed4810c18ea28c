"""Each building block of the ingest and report jobs, run on its own over a data folder.

These take ``(spark, data_dir)`` like the report jobs and apply one step to
the whole input table, so every step can be inspected and timed by itself.
Writers write to a new folder under the shared folder (or a new table in the
report database) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import kpi
from adpulse.operators import dictionary as dic
from adpulse.operators import ingest as ops
from adpulse.operators import kpis
from adpulse.plans.reports import load_latest_dictionary
from adpulse.plans.tables import load, report_database
from adpulse.schema import DOUBLE_COLUMNS, INT_COLUMNS, LOG_COLUMNS
from adpulse.sources import readers, sinks
from adpulse.sources.workspace import new_run_dir

_COUNTS_SCHEMA = "provincename string, cityname string, cnt bigint"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "adlog")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "adlog_lines")


# --- scans and sinks ---

def read_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, typed log with all 85 columns."""
    return readers.read_log_table(spark, f"{data_dir.rstrip('/')}/adlog.parquet")


def write_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log written as Snappy Parquet to a new table, read back."""
    path = new_run_dir(spark, "write_log_table")
    sinks.write_log_table(_log(spark, data_dir), path)
    return readers.read_log_table(spark, path)


def write_log_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log written in province/city folders, read back in flat form.

    A stored null key and an empty one share a folder name, so both read back
    as ''.
    """
    path = new_run_dir(spark, "write_log_partitioned")
    sinks.write_log_partitioned(_log(spark, data_dir), path)
    return readers.read_log_table_partitioned(spark, path)


def write_json_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area counts written as one JSON-lines file, read back."""
    path = new_run_dir(spark, "write_json_single")
    sinks.write_json_single(kpis.area_counts(_log(spark, data_dir)), path)
    return spark.read.schema(_COUNTS_SCHEMA).json(path)


def write_json_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area counts written as JSON lines, one file per partition, read back."""
    path = new_run_dir(spark, "write_json_parts")
    sinks.write_json_parts(kpis.area_counts(_log(spark, data_dir)), path)
    return spark.read.schema(_COUNTS_SCHEMA).json(path)


def _jdbc_round_trip(spark: SparkSession, data_dir: str, write, times: int = 1) -> DataFrame:
    url, props = report_database(spark)
    counts = kpis.area_counts(_log(spark, data_dir))
    for _ in range(times):
        write(counts, url, "area_count", props)
    back = spark.read.jdbc(url, "area_count", properties={**props, "pushDownPredicate": "false"})
    return back.select(
        F.col("provincename").cast("string"), F.col("cityname").cast("string"), F.col("cnt").cast("bigint")
    )


def write_jdbc_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area counts in a newly created database table, read back."""
    return _jdbc_round_trip(spark, data_dir, sinks.write_jdbc_create)


def write_jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area counts written twice with replacement, read back (one copy)."""
    return _jdbc_round_trip(spark, data_dir, sinks.write_jdbc_overwrite, times=2)


def write_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area counts appended twice, read back (every row twice)."""
    return _jdbc_round_trip(spark, data_dir, sinks.write_jdbc_append, times=2)


# --- projections and filters over delivered lines ---

def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line with its comma-separated fields, trailing empty fields kept."""
    return ops.split_records(_lines(spark, data_dir)).select("file_name", "line_no", "fields")


def drop_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines with at least 85 fields."""
    return ops.drop_short_records(_lines(spark, data_dir)).select("file_name", "line_no", "value")


def _kept_fields(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    kept = ops.drop_short_records(_lines(spark, data_dir))
    f = F.split("value", ",", -1)
    return kept.select(
        "file_name", "line_no", *[F.get(f, LOG_COLUMNS.index(c)).alias(c) for c in columns]
    )


def coerce_int_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 int fields of every kept line, coerced with the JDK's int rules."""
    return ops.coerce_int_columns(_kept_fields(spark, data_dir, INT_COLUMNS), INT_COLUMNS)


def coerce_double_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 double fields of every kept line, coerced with the JDK's double rules."""
    return ops.coerce_double_columns(_kept_fields(spark, data_dir, DOUBLE_COLUMNS), DOUBLE_COLUMNS)


def parse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines as the typed 85-column log."""
    return ops.parse_log(_lines(spark, data_dir))


def parse_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary lines as ``appid, appname, line_no`` (short lines dropped)."""
    return dic.parse_dictionary(load(spark, data_dir, "app_dict_lines"))


# --- per-row measures and report steps over the stored log ---

def with_request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with exclusive-rule raw, valid and ad-request flags."""
    return kpis.with_request_funnel(_log(spark, data_dir))


def with_auction_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with exclusive-rule bid, win, cost and expense."""
    return kpis.with_auction_outcome(_log(spark, data_dir))


def with_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with impression and click flags."""
    return kpis.with_engagement(_log(spark, data_dir))


def with_independent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with the nine independent-rule measures."""
    return kpis.with_independent_kpis(_log(spark, data_dir))


def kpis_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent measures summed per province and city, unshaped."""
    return kpis.kpis_by(_log(spark, data_dir), ["provincename", "cityname"], kpi.INDEPENDENT)


def shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive sums per area shaped to the report's names, order and double type."""
    sums = kpis.kpis_by(_log(spark, data_dir), ["provincename", "cityname"], kpi.EXCLUSIVE)
    return kpis.shape_report(sums, [("provincename", "pname"), ("cityname", "cname")],
                             kpis.AREA_EXCLUSIVE_LAYOUT, "double")


def area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per province and city."""
    return kpis.area_counts(_log(spark, data_dir))


def area_counts_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per province and city as ``pname, cname`` and an int count."""
    return kpis.area_counts_compact(_log(spark, data_dir))


def area_kpis_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusive-rule area report, without delivering it."""
    return kpis.area_kpis_exclusive(_log(spark, data_dir))


def area_kpis_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The independent-rule area report, without delivering it."""
    return kpis.area_kpis_independent(_log(spark, data_dir))


def app_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusive-rule app report named from the dictionary file, without delivering it."""
    return dic.app_kpis(_log(spark, data_dir), load_latest_dictionary(spark, data_dir))


def app_kpis_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusive-rule app report named from the published store, without delivering it."""
    return dic.app_kpis_stored(_log(spark, data_dir), load(spark, data_dir, "app_store"))


def resolve_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with ``resolved_name`` from the dictionary file."""
    return dic.resolve_app_names(_log(spark, data_dir), load_latest_dictionary(spark, data_dir))


def resolve_app_names_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with ``resolved_name`` from the published store."""
    return dic.resolve_app_names_stored(_log(spark, data_dir), load(spark, data_dir, "app_store"))


def latest_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app id with the name from its latest dictionary line."""
    return dic.latest_dictionary(dic.parse_dictionary(load(spark, data_dir, "app_dict_lines")))


# DuckDB statements giving the same rows as some of the blocks above.
READ_LOG_TABLE_SQL = "SELECT * FROM adlog"

DROP_SHORT_RECORDS_SQL = """
SELECT file_name, line_no, value FROM adlog_lines
WHERE length(value) - length(replace(value, ',', '')) + 1 >= 85
"""

PARSE_DICTIONARY_SQL = """
WITH parts AS (SELECT string_split(value, chr(9)) AS f, line_no FROM app_dict_lines)
SELECT f[5] AS appid, f[2] AS appname, line_no FROM parts WHERE len(f) >= 5
"""

WRITE_JDBC_APPEND_SQL = """
SELECT provincename, cityname, count(*) AS cnt FROM adlog GROUP BY provincename, cityname
UNION ALL
SELECT provincename, cityname, count(*) AS cnt FROM adlog GROUP BY provincename, cityname
"""
