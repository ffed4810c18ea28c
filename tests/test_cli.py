"""The command line runs a report job and writes its result."""

from __future__ import annotations

from adpulse.__main__ import main
from adpulse.plans import analysis
from adpulse.session import recommended_conf
from tests.helpers import rows, same_rows


def test_report_to_parquet(spark, sf001, scratch):
    # The command line applies its settings to the running session; put them back afterwards.
    saved = {key: spark.conf.get(key, None) for key in recommended_conf()}
    out = f"{scratch}/isp"
    try:
        assert main(["report", "isp_kpi_report", sf001, "--output", out]) == 0
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert same_rows(rows(spark.read.parquet(out)), rows(analysis.isp_kpi_report(spark, sf001))) is None
