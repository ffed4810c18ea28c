"""Log-quality jobs: exact repeats, conflicting sessions, samples for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import quality, sampling
from adpulse.plans.tables import load
from adpulse.schema import LOG_COLUMNS, SUMMARY_COLUMNS
from adpulse.sources.sinks import write_log_table
from adpulse.sources.workspace import new_run_dir


def run_dedupe(log: DataFrame, target: str) -> DataFrame:
    """Write the log without exact repeats (all 85 columns) as a new version at ``target``; return it."""
    path = write_log_table(quality.distinct_rows(log), target)
    return log.sparkSession.read.parquet(path)


def dedupe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log without exactly repeated records, written in full and summarised."""
    out = run_dedupe(load(spark, data_dir, "adlog"), new_run_dir(spark, "dedupe_log"))
    return out.select(*SUMMARY_COLUMNS)


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that occur more than once, with their number of copies."""
    return quality.duplicate_rows(load(spark, data_dir, "adlog"))


def session_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids whose records differ in content."""
    return quality.session_conflicts(load(spark, data_dir, "adlog"))


def preview_log(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few stored rows for a person to look at, in no particular order."""
    return quality.preview(load(spark, data_dir, "adlog").select(*SUMMARY_COLUMNS), n)


def sample_log(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """A uniform random sample of the stored log."""
    return sampling.uniform_sample(load(spark, data_dir, "adlog"), fraction).select(*SUMMARY_COLUMNS)


def stratified_sample_by_area(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Up to ``k`` random rows from every province and city."""
    log = load(spark, data_dir, "adlog").select(*SUMMARY_COLUMNS)
    return sampling.stratified_sample(log, ["provincename", "cityname"], k).select(*SUMMARY_COLUMNS)


# DuckDB statements over all 85 columns, giving the same rows as
# ``duplicate_log_rows`` and ``session_conflicts``.
_ALL_COLUMNS = ", ".join(LOG_COLUMNS)
DUPLICATE_LOG_ROWS_SQL = f"""
SELECT sessionid, requestdate, count(*) AS copies
FROM adlog GROUP BY {_ALL_COLUMNS} HAVING count(*) >= 2
"""
DEDUPE_LOG_SQL = f"""
SELECT {", ".join(SUMMARY_COLUMNS)} FROM (SELECT DISTINCT {_ALL_COLUMNS} FROM adlog)
"""
SESSION_CONFLICTS_SQL = f"""
WITH d AS (SELECT sessionid, count(*) AS copies FROM adlog GROUP BY {_ALL_COLUMNS})
SELECT sessionid, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS variants
FROM d GROUP BY sessionid HAVING count(*) >= 2
"""
