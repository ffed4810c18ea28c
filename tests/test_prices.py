"""Price and attribution jobs against DuckDB, and against plain Python on made-up rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from adpulse.plans import prices
from tests.helpers import rows, same_rows

CASES = [
    (prices.floor_price_replay, prices.FLOOR_PRICE_REPLAY_SQL),
    (prices.last_bid_before_impression, prices.LAST_BID_BEFORE_IMPRESSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, query, statement):
    con = duckdb.connect()
    for table in ("impressions", "bids"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
    want = con.execute(statement)
    names = [d[0] for d in want.description]
    got = query(spark, f"{data_root}/{folder}")
    assert got.columns == names
    assert same_rows(rows(got), want.fetchall()) is None


def test_last_bid_from_earlier_slices_and_ties(spark):
    place = {"appid": "a", "provincename": "p", "cityname": "c"}
    bids = spark.createDataFrame([{**place, "bid_id": i, "bidtime": t, "bidprice": float(i)} for i, t in ((1, 0), (3, 5), (2, 5), (4, 90))])
    shown = [(1, 5), (2, 4), (3, 70), (4, -1), (5, 90), (6, 1000)]
    shown = spark.createDataFrame([{**place, "impression_id": i, "showntime": t} for i, t in shown])
    got = {r.impression_id: (r.bid_id, r.age_ms) for r in prices.last_bids(shown, bids, slice_ms=10).collect()}
    assert got == {1: (3, 0), 2: (1, 4), 3: (3, 65), 4: (None, None), 5: (4, 0), 6: (4, 910)}


def test_bids_and_impressions_without_a_place_or_time_match_nothing(spark):
    places = [("a", "p", "c"), ("", "p", "c"), ("a", None, "c"), ("a", "p", "")]
    bids = spark.createDataFrame([(i, 5, None, *p) for i, p in enumerate(places)] + [(9, None, 1.0, *places[0])], "bid_id long, bidtime long, bidprice double, appid string, provincename string, cityname string")
    shown = spark.createDataFrame([(i, 8, *p) for i, p in enumerate(places)] + [(9, None, *places[0])], "impression_id long, showntime long, appid string, provincename string, cityname string")
    assert sorted(rows(prices.last_bids(shown, bids))) == [(0, 0, None, 3), *[(i, None, None, None) for i in (1, 2, 3, 9)]]
    assert sorted(rows(prices.last_bids(shown, bids.limit(0)))) == [(i, None, None, None) for i in (0, 1, 2, 3, 9)]


def _shown(spark, seen, clicked):
    impressions = spark.createDataFrame(
        [(i, o, u, t) for i, (u, o, t) in enumerate(seen)], "impression_id long, order_id long, userid string, showntime long"
    )
    return impressions, spark.createDataFrame([(i,) for i in clicked], "impression_id long")
