"""Laws of the KPI rules over generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions import kpi
from adpulse.operators import dictionary as dic
from adpulse.operators import kpis

small = st.one_of(st.none(), st.integers(min_value=-1, max_value=5))
price = st.one_of(st.none(), st.floats(min_value=0, max_value=1e5, allow_nan=False))
row = st.tuples(
    st.sampled_from(["P1", "P2", "", None]), st.sampled_from(["a1", "a2", "", None]),
    st.sampled_from(["N1", "", " ", None]),
    small, small, small, small, small, small, small, price, price,
)
SCHEMA = ("provincename string, appid string, appname string, requestmode int, processnode int, "
          "iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double")


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_kpi_laws(spark, data):
    log = spark.createDataFrame(data, SCHEMA).withColumn("cityname", F.lit("C"))
    ind = kpis.kpis_by(log, ["provincename"], kpi.INDEPENDENT).collect()
    exc = kpis.kpis_by(log, ["provincename"], kpi.EXCLUSIVE).collect()
    for r in ind + exc:
        assert r.raw_req >= r.eff_req >= r.ad_req
    ind_by = {r.provincename: r for r in ind}
    for r in exc:
        i = ind_by[r.provincename]
        assert r.raw_req <= i.raw_req and r.win_req <= i.win_req and r.adpayment <= i.adpayment + 1e-9
    flags = kpis.with_auction_outcome(kpis.with_engagement(log)).collect()
    assert all(not (f.bid == 1 and f.win == 1) and f.show + f.click <= 1 for f in flags)
    # Both app reports and the area report add up to the same exclusive totals.
    store = spark.createDataFrame([("a1", "Name"), ("a2", "")], "appid string, appname string")
    totals = kpis.exclusive_totals(log).first()
    by_app = dic.app_kpis_stored(log, store).agg(F.sum("adRawReq"), F.sum("adSuccReq")).first()
    assert (totals.raw, totals.wins) == (by_app[0], by_app[1])
    resolved = dic.resolve_app_names_stored(log, store)
    assert resolved.count() == log.count()
