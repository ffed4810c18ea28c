"""Approximate statistics stay within their promised error bounds."""

from __future__ import annotations

import math

import pytest

from adpulse.plans import devices
from tests.helpers import duck

DEVICE_KEY = """coalesce(CASE WHEN imei <> '' THEN 'imei:' || imei END,
                  CASE WHEN idfa <> '' THEN 'idfa:' || idfa END,
                  CASE WHEN androidid <> '' THEN 'androidid:' || androidid END,
                  CASE WHEN openudid <> '' THEN 'openudid:' || openudid END,
                  CASE WHEN mac <> '' THEN 'mac:' || mac END)"""


def _key(*vals):
    return tuple(vals)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_devices_by_area(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {
        _key(p, c): (n, k)
        for p, c, n, k in duck(d).execute(
            f"SELECT provincename, cityname, count(*), count(DISTINCT {DEVICE_KEY}) FROM adlog GROUP BY 1, 2"
        ).fetchall()
    }
    got = devices.approx_distinct_devices_by_area(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[_key(r.provincename, r.cityname)]
        assert r.rows == n
        assert abs(r.devices_est - k) <= (1 if k < 20 else 0.05 * k), (r, k)


def test_distinct_devices_by_app(spark, sf01):
    exact = {
        a: (n, k)
        for a, n, k in duck(sf01).execute(
            f"SELECT appid, count(*), count(DISTINCT {DEVICE_KEY}) FROM adlog GROUP BY 1"
        ).fetchall()
    }
    got = devices.approx_distinct_devices_by_app(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[r.appid]
        assert r.rows == n and abs(r.devices_est - k) <= (1 if k < 20 else 0.05 * k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_win_price_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    prices = {}
    for p, w in duck(d).execute(
        "SELECT provincename, winprice FROM adlog WHERE coalesce(iseffective,0)=1 AND coalesce(isbilling,0)=1 "
        "AND coalesce(iswin,0)=1 AND winprice IS NOT NULL AND NOT isnan(winprice)"
    ).fetchall():
        prices.setdefault(p, []).append(w)
    got = devices.approx_win_price_quantiles(spark, d).collect()
    assert {r.provincename for r in got} == set(prices)
    for r in got:
        xs = sorted(prices[r.provincename])
        n = len(xs)
        assert r.wins == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= slack, (r.provincename, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_apps(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = duck(d)
    n = con.execute("SELECT count(*) FROM adlog").fetchone()[0]
    exact = dict(con.execute("SELECT appid, count(*) FROM adlog GROUP BY 1").fetchall())
    got = {r.appid: r.rows_est for r in devices.approx_top_apps(spark, d).collect()}
    for appid, c in exact.items():
        if c >= 0.01 * n:
            assert appid in got
        if c < 0.009 * n:
            assert appid not in got
    for appid, est in got.items():
        assert abs(est - exact[appid]) <= 0.001 * n
