"""Recommended session settings."""

from __future__ import annotations

from adpulse.session import recommended_conf


def test_recommended_settings():
    conf = recommended_conf(64)
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.codegen.hugeMethodLimit"] == "8000"
