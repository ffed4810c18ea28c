"""Per-row KPI measures and their sums per key.

The per-row operators add flags; the report operators sum them with one
partial-then-final hash aggregation, so a hot key (one app or province can
hold a large share of the log) is combined map-side before any shuffle.  KPI
tests stay inside the sums rather than in a filter, so groups whose measures
are all zero still appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import kpi
from adpulse.functions.kpi import EXCLUSIVE, INDEPENDENT

# Report layouts: output name of each measure, in output order.
# Independent reports: seven bigint counts, then the two money sums.
INDEPENDENT_LAYOUT = [
    ("adRawReq", "raw_req"), ("adEffReq", "eff_req"), ("adReq", "ad_req"),
    ("adRtbReq", "rtb_req"), ("adWinReq", "win_req"), ("adShow", "show"),
    ("adClick", "click"), ("winprice", "winprice"), ("adpayment", "adpayment"),
]
# Exclusive area report: all nine as doubles, cost before expense.
AREA_EXCLUSIVE_LAYOUT = [
    ("adRawReq", "raw_req"), ("adEffReq", "eff_req"), ("adReq", "ad_req"),
    ("adRTBReq", "rtb_req"), ("adRTBSuccReq", "win_req"), ("adCost", "adpayment"),
    ("adExpense", "winprice"), ("adShow", "show"), ("adClick", "click"),
]
# App report named from the dictionary file (its bid column is spelled adRtpReq).
APP_DICTIONARY_LAYOUT = [
    ("adRawReq", "raw_req"), ("adEffReq", "eff_req"), ("adReq", "ad_req"),
    ("adRtpReq", "rtb_req"), ("adSuccReq", "win_req"), ("adCost", "adpayment"),
    ("adExpense", "winprice"), ("adShow", "show"), ("adClick", "click"),
]
# App report named from the published store.
APP_STORE_LAYOUT = [
    ("adRawReq", "raw_req"), ("adEffReq", "eff_req"), ("adReq", "ad_req"),
    ("adRtbReq", "rtb_req"), ("adSuccReq", "win_req"), ("adCost", "adpayment"),
    ("adExpense", "winprice"), ("adShow", "show"), ("adClick", "click"),
]


def with_request_funnel(log: DataFrame) -> DataFrame:
    """Add cumulative raw, valid and ad-request flags (exclusive rules: nodes 1-3 only)."""
    p = kpi.predicates(EXCLUSIVE)
    return log.withColumns({n: kpi.flag(p[n]) for n in ("raw_req", "eff_req", "ad_req")})


def with_auction_outcome(log: DataFrame) -> DataFrame:
    """Add bid, win, cost and expense; a row counted as a bid is never a win."""
    win = kpi.exclusive_win()
    return log.withColumns(
        {
            "bid": kpi.flag(kpi.is_bid()),
            "win": kpi.flag(win),
            "cost": F.when(win, kpi.price("adpayment")).otherwise(F.lit(0.0)),
            "expense": F.when(win, kpi.price("winprice")).otherwise(F.lit(0.0)),
        }
    )


def with_engagement(log: DataFrame) -> DataFrame:
    """Add impression and click flags for valid traffic."""
    return log.withColumns({"show": kpi.flag(kpi.is_show()), "click": kpi.flag(kpi.is_click())})


def with_independent_kpis(log: DataFrame) -> DataFrame:
    """Add the nine measures, each tested on its own (a row can be bid and win)."""
    return log.withColumns(kpi.measure_columns(INDEPENDENT))


def kpis_by(log: DataFrame, keys: list[str | Column], rules: str = INDEPENDENT) -> DataFrame:
    """Sum the nine measures per key: counts as bigint, money as double, never null."""
    sums = kpi.measure_sums(rules)
    return log.groupBy(*keys).agg(*[expr.alias(name) for name, expr in sums.items()])


def shape_report(df: DataFrame, keys: list[tuple[str, str]], layout: list[tuple[str, str]],
                 measure_type: str | None = None) -> DataFrame:
    """Rename keys and measures to a report's names and order, casting measures if asked."""
    cols = [F.col(src).alias(dst) for src, dst in keys]
    for out_name, measure in layout:
        c = F.col(measure)
        cols.append((c.cast(measure_type) if measure_type else c).alias(out_name))
    return df.select(*cols)


AREA_KEYS = ["provincename", "cityname"]


def area_kpis_independent(log: DataFrame) -> DataFrame:
    """Independent-rule KPIs per province and city."""
    sums = kpis_by(log, AREA_KEYS, INDEPENDENT)
    return shape_report(sums, [(k, k) for k in AREA_KEYS], INDEPENDENT_LAYOUT)


def area_kpis_exclusive(log: DataFrame) -> DataFrame:
    """Exclusive-rule KPIs per province and city, as ``pname, cname`` and doubles."""
    sums = kpis_by(log, AREA_KEYS, EXCLUSIVE)
    return shape_report(
        sums, [("provincename", "pname"), ("cityname", "cname")], AREA_EXCLUSIVE_LAYOUT, "double"
    )


def independent_report_by(log: DataFrame, keys: list[str]) -> DataFrame:
    """Independent-rule KPIs for any grouping columns, in the standard layout."""
    sums = kpis_by(log, keys, INDEPENDENT)
    return shape_report(sums, [(k, k) for k in keys], INDEPENDENT_LAYOUT)


def area_counts(log: DataFrame) -> DataFrame:
    """Records per province and city, as a bigint ``cnt``."""
    return log.groupBy(*AREA_KEYS).agg(F.count(F.lit(1)).alias("cnt"))


def area_counts_compact(log: DataFrame) -> DataFrame:
    """Records per province and city as ``pname, cname, cnt`` with a 32-bit count.

    A count beyond the int range fails the job instead of wrapping.
    """
    counts = area_counts(log)
    return counts.select(
        F.col("provincename").alias("pname"), F.col("cityname").alias("cname"),
        checked_int(F.col("cnt")).alias("cnt"),
    )


def checked_int(c: Column) -> Column:
    """A bigint count as a 32-bit int; fails the job instead of wrapping when out of range."""
    return F.when(
        (c > F.lit(2147483647)) | (c < F.lit(-2147483648)),
        F.raise_error(F.lit("count exceeds the 32-bit range")),
    ).otherwise(c).cast("int")


def area_counts_parts(log: DataFrame) -> DataFrame:
    """Records per province and city as ``pname, cname, cnt`` with a bigint count."""
    return area_counts(log).select(
        F.col("provincename").alias("pname"), F.col("cityname").alias("cname"), "cnt"
    )


def rule_set_diff(log: DataFrame) -> DataFrame:
    """Per area, independent minus exclusive: the rows and money only one rule set counts."""
    node = kpi.num("processnode")
    both = kpi.is_win() & kpi.is_bid()
    funnel_gap = kpi.is_request() & (node >= 4)
    return log.groupBy(*AREA_KEYS).agg(
        F.count_if(funnel_gap).alias("raw_diff"),
        F.count_if(funnel_gap).alias("eff_diff"),
        F.count_if(both).alias("win_diff"),
        F.sum(F.when(both, kpi.price("adpayment")).otherwise(F.lit(0.0))).alias("payment_diff"),
        F.sum(F.when(both, kpi.price("winprice")).otherwise(F.lit(0.0))).alias("winprice_diff"),
    )


def area_rates(log: DataFrame) -> DataFrame:
    """Click-through and bid win rates per area; null where the denominator is 0."""
    agg = log.groupBy(*AREA_KEYS).agg(
        F.count_if(kpi.is_show()).alias("adShow"),
        F.count_if(kpi.is_click()).alias("adClick"),
        F.count_if(kpi.is_bid()).alias("adRtbReq"),
        F.count_if(kpi.is_win()).alias("adWinReq"),
    )
    return agg.select(
        *AREA_KEYS,
        "adShow",
        "adClick",
        F.try_divide(F.col("adClick").cast("double"), F.nullif(F.col("adShow"), F.lit(0))).alias("ctr"),
        "adRtbReq",
        "adWinReq",
        F.try_divide(F.col("adWinReq").cast("double"), F.nullif(F.col("adRtbReq"), F.lit(0))).alias("win_rate"),
    )


def area_rollup(log: DataFrame) -> DataFrame:
    """Independent KPIs per city, per province and overall, labelled by ``level``.

    Rows are summed per city first, and those sums rolled up.  The level comes from ``grouping_id`` so that a
    null province or city in the data stays distinct from a rolled-up one.
    """
    sums = kpi.measure_sums(INDEPENDENT)
    cities = log.groupBy(*AREA_KEYS).agg(*[e.alias(n) for n, e in sums.items()])
    rolled = cities.rollup(*AREA_KEYS).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in sums], F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, F.lit("city")).when(F.col("_gid") == 1, F.lit("province")).otherwise(F.lit("all"))
    shaped = shape_report(rolled.withColumn("level", level),
                          [("level", "level"), ("provincename", "provincename"), ("cityname", "cityname")],
                          INDEPENDENT_LAYOUT)
    return shaped


def advertiser_kpis(log: DataFrame) -> DataFrame:
    """Bids, wins and spend per advertiser."""
    win = kpi.is_win()
    return log.groupBy("advertisersid").agg(
        F.count_if(kpi.is_bid()).alias("bids"),
        F.count_if(win).alias("wins"),
        F.sum(F.when(win, kpi.price("winprice")).otherwise(F.lit(0.0))).alias("winprice"),
        F.sum(F.when(win, kpi.price("adpayment")).otherwise(F.lit(0.0))).alias("adpayment"),
    )


def exclusive_totals(log: DataFrame) -> DataFrame:
    """The nine exclusive measures summed over the whole log, as doubles (one row)."""
    sums = kpi.measure_sums(EXCLUSIVE)
    names = {"raw_req": "raw", "eff_req": "eff", "ad_req": "req", "rtb_req": "bids", "win_req": "wins",
             "adpayment": "cost", "winprice": "expense", "show": "show", "click": "click"}
    order = ["raw_req", "eff_req", "ad_req", "rtb_req", "win_req", "adpayment", "winprice", "show", "click"]
    return log.agg(*[sums[m].cast("double").alias(names[m]) for m in order])
