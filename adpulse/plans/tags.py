"""Interest-tag job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.tags import interest_tags
from adpulse.plans.tables import load


def user_interest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device tags from apps (named from the store), keywords, places and device fields."""
    return interest_tags(load(spark, data_dir, "adlog"), load(spark, data_dir, "app_store"))
