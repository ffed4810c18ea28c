"""Reports over the hand-made golden log, worked out by hand."""

from __future__ import annotations

import pytest

from adpulse.operators import dictionary as dic
from adpulse.operators import ingest, kpis
from tests.golden import (
    EXPECTED_APP_DICTIONARY,
    EXPECTED_AREA_EXCLUSIVE,
    EXPECTED_AREA_INDEPENDENT,
    EXPECTED_COUNTS,
    GOLDEN_DICTIONARY,
    golden_lines,
)
from tests.helpers import rows, same_rows


@pytest.fixture(scope="module")
def log(spark):
    lines = spark.createDataFrame([(v,) for v in golden_lines()], "value string")
    return ingest.parse_log(lines).cache()


@pytest.fixture(scope="module")
def latest(spark):
    lines = spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(GOLDEN_DICTIONARY)], "line_no bigint, value string"
    )
    return dic.latest_dictionary(dic.parse_dictionary(lines))


def test_golden_log_parses(log):
    assert log.count() == 8
    assert len(log.columns) == 85


def test_area_counts(log):
    assert same_rows(rows(kpis.area_counts(log)), EXPECTED_COUNTS) is None
    compact = kpis.area_counts_compact(log)
    assert compact.columns == ["pname", "cname", "cnt"]
    assert dict(compact.dtypes)["cnt"] == "int"
    assert same_rows(rows(compact), EXPECTED_COUNTS) is None


def test_area_exclusive(log):
    out = kpis.area_kpis_exclusive(log)
    assert out.columns == ["pname", "cname", "adRawReq", "adEffReq", "adReq", "adRTBReq",
                           "adRTBSuccReq", "adCost", "adExpense", "adShow", "adClick"]
    assert all(t == "double" for _, t in out.dtypes[2:])
    assert same_rows(rows(out), EXPECTED_AREA_EXCLUSIVE) is None


def test_area_independent(log):
    out = kpis.area_kpis_independent(log)
    assert out.columns == ["provincename", "cityname", "adRawReq", "adEffReq", "adReq", "adRtbReq",
                           "adWinReq", "adShow", "adClick", "winprice", "adpayment"]
    assert [t for _, t in out.dtypes[2:9]] == ["bigint"] * 7
    assert same_rows(rows(out), EXPECTED_AREA_INDEPENDENT) is None


def test_latest_dictionary(latest):
    got = {r.appid: r.appname for r in latest.collect()}
    assert got == {"a1": "Alpha", "a2": "Beta", "a3": ""}


def test_app_report_dictionary(log, latest):
    out = dic.app_kpis(log, latest)
    assert out.columns[4] == "adRtpReq"
    assert same_rows(rows(out), EXPECTED_APP_DICTIONARY) is None


def test_app_report_store(spark, log, latest):
    # The store holds the same names; an empty stored name falls back to the id.
    out = dic.app_kpis_stored(log, latest.select("appid", "appname"))
    assert out.columns[4] == "adRtbReq"
    expected = [("a3",) + r[1:] if r[0] == "" else r for r in EXPECTED_APP_DICTIONARY]
    assert same_rows(rows(out), expected) is None


def test_row_lookups(log, latest):
    by_dict = {r.sessionid: r.resolved_name for r in dic.resolve_app_names(log, latest).collect()}
    by_store = {r.sessionid: r.resolved_name for r in dic.resolve_app_names_stored(log, latest).collect()}
    assert by_dict == {"r1": "Direct", "r2": "Alpha", "r3": "Beta", "r4": "", "r5": "a9",
                       "r6": "未知", "r7": " ", "r8": "a4"}
    assert by_store == {**by_dict, "r4": "a3"}
