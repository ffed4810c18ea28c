"""Price jobs: what floor prices would earn, and what ad space cost when an ad was shown."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.ordered import running_sum, with_last_before
from adpulse.plans.tables import load


def floor_prices(bids: DataFrame) -> DataFrame:
    """Per app and price among its winning bids: bids that reach it, and what they would have paid at least.

    Prices are per thousand.  Lost bids stay lost at any floor.  Bids with the
    same price are counted first; an app with very many prices is spread over tasks.
    """
    won = bids.where("iswin = 1 AND appid != '' AND bidprice IS NOT NULL AND NOT isnan(bidprice)")
    counts = won.groupBy("appid", F.col("bidprice").alias("floor_price")).agg(F.count(F.lit(1)).alias("n"))
    sold = running_sum(counts, ["appid"], "floor_price", "n")
    return sold.select("appid", "floor_price", F.col("running").alias("sold"), (F.col("floor_price") * F.col("running") / 1000).alias("revenue"))


PLACE = ["appid", "provincename", "cityname"]


def last_bids(impressions: DataFrame, bids: DataFrame, slice_ms: int = 600_000) -> DataFrame:
    """Every impression with the latest bid for the same app and place that was not later; nulls where there is none.

    Unknown apps, places and times match nothing.  Of bids at the same time the largest ``bid_id`` counts.
    """
    known = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) != "", F.lit(False)) for c in PLACE])
    found = F.struct("bid_id", "bidprice", "bidtime")
    # A bid comes before an impression of the same millisecond.
    at = lambda time, side, tie: F.struct(F.col(time).alias("time"), F.lit(side).alias("side"), F.col(tie).alias("tie"))
    history = bids.where(known & F.col("bidtime").isNotNull()).select(*PLACE, at("bidtime", 0, "bid_id").alias("at"), found.alias("value"))
    timed = known & F.col("showntime").isNotNull()
    shown = impressions.where(timed).select(*PLACE, at("showntime", 1, "impression_id").alias("at"))
    matched = with_last_before(history.unionByName(shown, allowMissingColumns=True), PLACE, slice_ms).where("at.side = 1").select(
        F.col("at.tie").alias("impression_id"), "before.bid_id", "before.bidprice", (F.col("at.time") - F.col("before.bidtime")).alias("age_ms")
    )
    return matched.unionByName(impressions.where(~timed).select("impression_id"), allowMissingColumns=True)


def floor_price_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every possible floor price would have earned each app, to set its floor."""
    return floor_prices(load(spark, data_dir, "bids"))


def last_bid_before_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the ad space of every impression was worth at that moment, by the latest bid for it."""
    return last_bids(load(spark, data_dir, "impressions"), load(spark, data_dir, "bids"))


# DuckDB statement giving the same rows as ``floor_price_replay``.
FLOOR_PRICE_REPLAY_SQL = """
SELECT appid, bidprice AS floor_price, CAST(sum(count(*)) OVER higher AS BIGINT) AS sold,
       bidprice * CAST(sum(count(*)) OVER higher AS BIGINT) / 1000 AS revenue
FROM bids
WHERE iswin = 1 AND appid <> '' AND bidprice IS NOT NULL AND NOT isnan(bidprice)
GROUP BY appid, bidprice
WINDOW higher AS (PARTITION BY appid ORDER BY bidprice DESC)
"""

# DuckDB statement giving the same rows as ``last_bid_before_impression``.
LAST_BID_BEFORE_IMPRESSION_SQL = """
WITH m AS (SELECT impression_id, any_value(showntime) AS showntime,
                  arg_max({'id': bid_id, 'price': bidprice, 'time': bidtime}, (bidtime, bid_id)) AS b
           FROM impressions JOIN bids USING (appid, provincename, cityname)
           WHERE appid <> '' AND provincename <> '' AND cityname <> '' AND bidtime <= showntime
           GROUP BY impression_id)
SELECT i.impression_id, m.b.id AS bid_id, m.b.price AS bidprice, m.showntime - m.b.time AS age_ms
FROM impressions i LEFT JOIN m USING (impression_id)
"""
