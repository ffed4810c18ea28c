"""Learned probabilities: bid wins and impression clicks.

Both use Spark ML's logistic regression over hashed features.  Feature
hashing needs no dictionary of category values, so nothing is collected to
the driver however many apps, cities or devices there are; training runs as
distributed tree aggregations over the cached training rows.

* Win model: one row per bid (BID), label 1 when it is also a win (WIN).
* Click model: clicks are logged as their own rows and cannot be tied to an
  impression, so impressions and clicks are first counted per combination of
  features; each combination then trains as two weighted rows, clicks with
  label 1 and impressions with label 0.  All of both are used, and the odds of
  the label are the clicks per impression.

Rows are split into training and held-out parts by a hash of a stable key, so
the split is the same in every run and on every retry.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import kpi

NUM_FEATURES = 1 << 18

# Categorical request, app, place and device fields used by the win model.
WIN_CATEGORICAL = [
    "appid", "provincename", "cityname", "device", "client", "devicetype", "networkmannername",
    "ispname", "adspacetype", "apptype", "advertisersid", "osversion",
]
WIN_NUMERIC = ["bidprice", "bidfloor", "adprice"]

# App, place and device fields used by the click model.
CLICK_CATEGORICAL = [
    "appid", "provincename", "cityname", "device", "client", "devicetype", "networkmannername",
    "adspacetypename",
]

# Strong enough that combinations seen a few times do not get extreme odds.
CLICK_SHRINK = 0.3


def holdout_flag(key: Column, percent: int = 20) -> Column:
    """True for about ``percent``% of keys, chosen by a stable hash."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < F.lit(percent)


def _pipeline(categorical: list[str], numeric: list[str], weight: str | None = None, shrink: float = 0.001) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=categorical + numeric, outputCol="features", numFeatures=NUM_FEATURES,
        categoricalCols=categorical,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=shrink)
    if weight:
        lr.setWeightCol(weight)
    return Pipeline(stages=[hasher, lr])


def _clean(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    # Hashing treats each categorical value as text; nulls become their own value.
    # Missing, NaN or infinite numbers become 0.0.
    cols = {c: F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in categorical}
    for c in numeric:
        x = F.col(c).cast("double")
        cols[c] = F.when(x.isNull() | F.isnan(x) | x.isin(float("inf"), float("-inf")), F.lit(0.0)).otherwise(x)
    return df.withColumns(cols)


def _probability(pred: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def bid_rows(log: DataFrame) -> DataFrame:
    """Bids with a ``label`` (1 when won) and a ``holdout`` flag."""
    bids = log.where(kpi.is_bid()).withColumn("label", kpi.flag(kpi.is_win()).cast("double"))
    bids = _clean(bids, WIN_CATEGORICAL, WIN_NUMERIC)
    key = F.concat_ws("|", F.col("sessionid"), F.col("requestdate"), F.col("appid"))
    return bids.select("sessionid", "label", *WIN_CATEGORICAL, *WIN_NUMERIC, holdout_flag(key).alias("holdout"))


def fit_win_model(bids: DataFrame) -> PipelineModel:
    """Fit the win model on the non-held-out bids."""
    train = bids.where(~F.col("holdout")).persist()
    model = _pipeline(WIN_CATEGORICAL, WIN_NUMERIC).fit(train)
    train.unpersist()
    return model


def score_bids(model: PipelineModel, bids: DataFrame) -> DataFrame:
    """``sessionid, holdout, label, win_probability`` for each bid."""
    pred = model.transform(bids)
    return pred.select("sessionid", "holdout", F.col("label").cast("int").alias("won"),
                       _probability(pred).alias("win_probability"))


def impression_groups(log: DataFrame) -> DataFrame:
    """Impressions and clicks per feature combination, with a ``holdout`` flag."""
    shaped = _clean(log, CLICK_CATEGORICAL, [])
    groups = shaped.groupBy(*CLICK_CATEGORICAL).agg(
        F.count_if(kpi.is_show()).alias("impressions"), F.count_if(kpi.is_click()).alias("clicks")
    )
    return groups.where("impressions + clicks > 0").withColumn(
        "holdout", holdout_flag(F.concat_ws("|", *CLICK_CATEGORICAL))
    )


def _weighted_rows(groups: DataFrame) -> DataFrame:
    # Every click and every impression is a row, so the odds of the label are clicks per impression.
    pos = groups.withColumn("label", F.lit(1.0)).withColumn("weight", F.col("clicks").cast("double"))
    neg = groups.withColumn("label", F.lit(0.0)).withColumn("weight", F.col("impressions").cast("double"))
    return pos.unionByName(neg).where(F.col("weight") > 0)


def fit_click_model(groups: DataFrame) -> PipelineModel:
    """Fit the click model on the non-held-out feature combinations."""
    train = _weighted_rows(groups.where(~F.col("holdout"))).persist()
    model = _pipeline(CLICK_CATEGORICAL, [], weight="weight", shrink=CLICK_SHRINK).fit(train)
    train.unpersist()
    return model


def score_groups(model: PipelineModel, groups: DataFrame) -> DataFrame:
    """Each feature combination with its counts, predicted clicks per impression and click probability.

    The two differ only where clicks outnumber impressions: a probability ends at 1.
    """
    pred = model.transform(groups)
    pred = pred.withColumn("_p", _probability(pred))
    rate = F.col("_p") / (1 - F.col("_p"))
    return pred.select(*CLICK_CATEGORICAL, "impressions", "clicks", "holdout",
                       rate.alias("clicks_per_impression"), F.least(rate, F.lit(1.0)).alias("click_probability"))
