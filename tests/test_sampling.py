"""Samples are sub-multisets of the log with the promised sizes."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from adpulse.plans import quality
from adpulse.schema import SUMMARY_COLUMNS


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _nan_safe(c):
    return Counter({tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in k): v for k, v in c.items()})


def test_uniform_sample(spark, sf01):
    log = spark.read.parquet(f"{sf01}/adlog.parquet").select(*SUMMARY_COLUMNS)
    n = log.count()
    got = quality.sample_log(spark, sf01, 0.05)
    f = 0.05
    size = got.count()
    assert abs(size - f * n) <= 5 * math.sqrt(f * (1 - f) * n) + 1
    sample, full = _nan_safe(_multiset(got)), _nan_safe(_multiset(log))
    assert all(full[k] >= v for k, v in sample.items())


@pytest.mark.parametrize("folder,k", [("sf0.01", 100), ("odd", 3), ("odd", 1)])
def test_stratified_sample(spark, data_root, folder, k):
    d = f"{data_root}/{folder}"
    log = spark.read.parquet(f"{d}/adlog.parquet").select(*SUMMARY_COLUMNS)
    got = quality.stratified_sample_by_area(spark, d, k)
    assert got.columns == SUMMARY_COLUMNS
    sample, full = _nan_safe(_multiset(got)), _nan_safe(_multiset(log))
    assert all(full[key] >= v for key, v in sample.items())
    sizes = Counter((r.provincename, r.cityname) for r in log.select("provincename", "cityname").collect())
    drawn = Counter((r.provincename, r.cityname) for r in got.select("provincename", "cityname").collect())
    assert set(drawn) == set(sizes)
    for key, size in sizes.items():
        assert drawn[key] == min(k, size), key


def test_preview(spark, odd):
    got = quality.preview_log(spark, odd)
    assert got.columns == SUMMARY_COLUMNS
    assert got.count() == min(20, spark.read.parquet(f"{odd}/adlog.parquet").count())
