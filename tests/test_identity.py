"""Device groups checked against a brute-force union-find."""

from __future__ import annotations

import pytest

from adpulse.operators import identity
from adpulse.schema import DEVICE_ID_COLUMNS
from tests.helpers import rows, same_rows


def _union_find(id_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in id_rows:
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    label = {}
    for members in groups.values():
        m = min(members, key=lambda s: s.encode("utf-8"))
        for x in members:
            label[x] = m
    return label


def _id_rows(log_rows):
    out = []
    for r in log_rows:
        ids = [f"{c}:{r[c]}" for c in DEVICE_ID_COLUMNS if r[c] is not None and r[c] != ""]
        if ids:
            out.append(ids)
    return out


def _expected(log):
    label = _union_find(_id_rows(log.select(*DEVICE_ID_COLUMNS).collect()))
    groups = [(k.split(":", 1)[0], k.split(":", 1)[1], v) for k, v in label.items()]
    return label, groups


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_match_union_find(spark, data_root, folder):
    log = spark.read.parquet(f"{data_root}/{folder}/adlog.parquet")
    _, expected = _expected(log)
    got = identity.device_groups(log)
    assert got.columns == ["id_type", "id_value", "group_id"]
    assert same_rows(rows(got), expected) is None


def test_summary_matches_union_find(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/adlog.parquet")
    label, _ = _expected(log)
    ids_per_group, rows_per_group = {}, {}
    for g in label.values():
        ids_per_group[g] = ids_per_group.get(g, 0) + 1
    for ids in _id_rows(log.select(*DEVICE_ID_COLUMNS).collect()):
        g = label[ids[0]]
        rows_per_group[g] = rows_per_group.get(g, 0) + 1
    expected = [(g, ids_per_group[g], rows_per_group.get(g, 0)) for g in ids_per_group]
    assert same_rows(rows(identity.device_group_summary(log)), expected) is None


def test_long_chain_and_hub(spark):
    """A path of 40 identifiers (many rounds) and a hub shared by most rows (skew)."""
    # Made-up identifiers for the test.
    recs = []
    for i in range(40):
        recs.append((f"imei{i:03d}", f"mac{i:03d}", "", "", ""))
        recs.append(("", f"mac{i:03d}", "", "", f"aid{i + 1:03d}"))
        recs.append((f"imei{i + 1:03d}", "", "", "", f"aid{i + 1:03d}"))
    for i in range(300):
        recs.append(("", "", "HUB", f"ou{i}", ""))
    recs.append(("", "", "", "", "lonely"))
    schema = ", ".join(f"{c} string" for c in ["imei", "mac", "idfa", "openudid", "androidid"])
    log = spark.createDataFrame(recs, schema)
    label, expected = _expected(log)
    got = {(r.id_type, r.id_value): r.group_id for r in identity.device_groups(log).collect()}
    assert got == {(t, v): g for t, v, g in expected}
    assert len({g for g in got.values()}) == 3
