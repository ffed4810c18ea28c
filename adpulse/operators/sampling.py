"""Random samples of the log: uniform, and a fixed number per group.

Random numbers come from seeded generators over a deterministic scan, so a
task run again after an executor loss draws the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 20260514


def uniform_sample(log: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling)."""
    return log.sample(withReplacement=False, fraction=fraction, seed=seed)


def stratified_sample(log: DataFrame, keys: list[str], k: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(k, size)`` rows of each group, chosen uniformly without replacement.

    Each row draws a number and a group keeps its ``k`` smallest.  Spark applies
    the limit on the rank before the shuffle too, so each task sends at most
    ``k`` rows per group, however large the group is.
    """
    by_draw = Window.partitionBy(*keys).orderBy("_draw")
    ranked = log.withColumn("_draw", F.rand(seed)).withColumn("_rank", F.row_number().over(by_draw))
    return ranked.where(F.col("_rank") <= k).drop("_draw", "_rank")
