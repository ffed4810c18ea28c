"""Erasing users, with everything that identifiers link to them."""

from __future__ import annotations

from collections import Counter

import pytest

from adpulse.plans import erasure
from adpulse.plans.tables import load
from adpulse.schema import LOG_COLUMNS, SUMMARY_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_rows_go(spark, data_root, scratch, folder):
    log = load(spark, f"{data_root}/{folder}", "adlog")
    asked = log.where("userid LIKE '%7'").select("userid")
    left = erasure.run_erasure(log, asked, scratch)
    assert left.columns == LOG_COLUMNS
    rows = [r.asDict() for r in log.select(*dict.fromkeys([*SUMMARY_COLUMNS, *erasure.LINKING_COLUMNS])).collect()]
    parent = {}

    def find(i):
        while parent.setdefault(i, i) != i:
            i = parent[i]
        return i

    ids = [[(c, r[c]) for c in erasure.LINKING_COLUMNS if r[c]] for r in rows]
    for own in ids:
        for i in own[1:]:
            parent[find(i)] = find(own[0])
    gone = {find(i) for own in ids for i in own if i[0] == "userid" and i[1].endswith("7")}
    expected = Counter(repr([r[c] for c in SUMMARY_COLUMNS]) for r, own in zip(rows, ids) if not own or find(own[0]) not in gone)
    assert Counter(repr(list(r)) for r in left.select(*SUMMARY_COLUMNS).collect()) == expected
    assert 0 < expected.total() < len(rows)
    again = erasure.without_users(left, left.where("userid LIKE '%7'").select("userid"))
    assert again.count() == expected.total()
