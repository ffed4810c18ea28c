"""Model jobs: learn win and click probabilities from the log and score it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import models
from adpulse.plans.tables import load
from adpulse.sources.workspace import new_run_dir


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on most bids, then score every bid (held-out ones marked) with its win probability."""
    bids = models.bid_rows(load(spark, data_dir, "adlog"))
    model = models.fit_win_model(bids)
    return models.score_bids(model, bids)


def click_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on impression and click counts per feature combination; score every combination.

    The counts are written once to the shared folder, so training and scoring
    read that table instead of scanning the log twice.
    """
    path = new_run_dir(spark, "impression_groups")
    models.impression_groups(load(spark, data_dir, "adlog")).write.parquet(path)
    groups = spark.read.parquet(path)
    model = models.fit_click_model(groups)
    return models.score_groups(model, groups)
