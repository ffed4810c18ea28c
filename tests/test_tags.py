"""Interest tags checked against a brute-force computation in Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from adpulse.operators.tags import DEFAULT_DECAY, interest_tags
from adpulse.schema import LOG_SCHEMA

COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def _row(**values):
    r = dict.fromkeys(COLUMNS)
    r.update(values)
    return tuple(r[c] for c in COLUMNS)


def test_tags_brute_force(spark):
    # Made-up log rows and store entries for the test.
    rows = [
        _row(imei="i1", appname="Chat", keywords="sale|new", provincename="P", cityname="C",
             device="D1", requestdate="2026-05-14 10:00:00"),
        _row(imei="i1", appid="A2", appname="", keywords="", provincename="P", cityname="C",
             device="D1", requestdate="2026-05-15 11:00:00"),
        _row(imei="", idfa="f9", appid="A3", appname=None, keywords="sale", provincename=" ",
             cityname="C", requestdate="2026/05/16 09:00:00"),
        _row(imei="", mac="", appname="Lost", requestdate="2026-05-16 09:00:00"),  # no device key
        _row(imei="i1", appid="A9", appname="", requestdate="garbage"),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    store = spark.createDataFrame([("A2", "Maps"), ("A3", "")], "appid string, appname string")
    got = {(r.device_key, r.tag): (round(r.weight, 9), r.rows, r.days) for r in interest_tags(log, store).collect()}

    newest = date(2026, 5, 16)
    expected_rows = defaultdict(lambda: [0.0, 0, set()])

    def add(key, tag, day):
        age = (newest - day).days if day else 0
        e = expected_rows[(key, tag)]
        e[0] += DEFAULT_DECAY ** age
        e[1] += 1
        if day:
            e[2].add(day)

    d14, d15, d16 = date(2026, 5, 14), date(2026, 5, 15), date(2026, 5, 16)
    for tag in ["app:Chat", "kw:sale", "kw:new", "province:P", "city:C", "device:D1"]:
        add("imei:i1", tag, d14)
    for tag in ["app:Maps", "province:P", "city:C", "device:D1"]:
        add("imei:i1", tag, d15)
    for tag in ["app:A3", "kw:sale", "city:C"]:
        add("idfa:f9", tag, d16)
    add("imei:i1", "app:A9", None)
    expected = {k: (round(v[0], 9), v[1], len(v[2])) for k, v in expected_rows.items()}
    assert got == expected
