"""The learned probabilities beat chance on held-out rows of made-up logs with a signal."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adpulse.operators import models
from adpulse.schema import LOG_SCHEMA


def _log(spark, n=6000, seed=7):
    # Made-up log rows: app "hot" wins and gets clicked far more often than "cold".
    rnd = random.Random(seed)
    recs = []
    names = [f.name for f in LOG_SCHEMA.fields]
    for i in range(n):
        hot = rnd.random() < 0.5
        app = "hot" if hot else "cold"
        r = dict.fromkeys(names)
        r.update(sessionid=f"s{i}", appid=app, provincename=rnd.choice(["P1", "P2"]), cityname="C",
                 device="D", client=1, devicetype=1, networkmannername="WIFI", ispname="I",
                 adspacetype=1, apptype=1, advertisersid=1, osversion="1", adspacetypename="banner",
                 iseffective=1, isbilling=1, adorderid=5, bidprice=1.0, bidfloor=0.5, adprice=0.0,
                 requestdate=f"2026-05-14 10:{i % 60:02d}:00")
        kind = rnd.random()
        if kind < 0.5:
            r.update(requestmode=1, isbid=1, iswin=int(rnd.random() < (0.8 if hot else 0.1)))
        elif kind < 0.9:
            r.update(requestmode=2, isbid=0, iswin=0)
        else:
            r.update(requestmode=3 if rnd.random() < (0.9 if hot else 0.1) else 2, isbid=0, iswin=0)
        recs.append(tuple(r[c] for c in names))
    return spark.createDataFrame(recs, LOG_SCHEMA)


def test_win_model_held_out_auc(spark):
    bids = models.bid_rows(_log(spark))
    model = models.fit_win_model(bids)
    scored = models.score_bids(model, bids).where("holdout")
    assert scored.count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="won").evaluate(
        scored.withColumn("won", F.col("won").cast("double"))
    )
    assert auc > 0.8


def test_click_model_ranks_hot_app_higher(spark):
    groups = models.impression_groups(_log(spark))
    model = models.fit_click_model(groups)
    scored = {r.appid: r.click_probability for r in models.score_groups(model, groups).collect()}
    assert scored["hot"] > scored["cold"]
    assert 0.0 < scored["cold"] < scored["hot"] < 1.0
