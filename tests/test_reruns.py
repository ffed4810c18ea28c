"""Ingesting and publishing again does not change what reports read."""

from __future__ import annotations

import os
import time

from adpulse.plans import reports, sql
from adpulse.plans.tables import load
from adpulse.streaming import jobs
from tests.helpers import rows, same_rows


def test_sql_report_equals_area_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    assert same_rows(rows(sql.sql_indicator_area_kpis(spark, folder)), rows(reports.area_kpi_report(spark, folder))) is None


def test_stream_reads_files_dated_long_ago(spark, tmp_path):
    # Made-up log lines: 85 fields each.
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, age_days in (("new.log", 0), ("old.log", 10)):
        path = landing / name
        path.write_text((name + "," * 84 + "x\n") * 3)
        stamp = time.time() - 86400 * age_days
        os.utime(path, (stamp, stamp))
        lines = jobs.log_lines_stream(spark, str(landing))
        jobs.start_ingest(lines, str(tmp_path / "table"), str(tmp_path / "cp")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "table")).count() == 6
