"""The published app store: upserts, snapshots and repeat publishes."""

from __future__ import annotations
from tests.helpers import rows


def test_replayed_batch_keeps_its_snapshot(spark, scratch):
    from adpulse.streaming.snapshots import committed_batches, publish_snapshot, read_latest_snapshot

    root = f"{scratch}/snaps"
    a = spark.createDataFrame([("x", 1)], "k string, n bigint")
    b = spark.createDataFrame([("y", 2)], "k string, n bigint")
    p0 = publish_snapshot(a, root, 0)
    assert publish_snapshot(b, root, 0) == p0  # replay of batch 0 keeps the committed result
    publish_snapshot(b, root, 1)
    assert committed_batches(spark, root) == [0, 1]
    assert [tuple(r) for r in read_latest_snapshot(spark, root, "k string, n bigint").collect()] == [("y", 2)]


def test_newest_of_many_snapshots_is_found_quickly(spark, tmp_path):
    import time

    from adpulse.sources.versions import version_path
    from adpulse.streaming.snapshots import latest_snapshot

    for batch in range(2000):
        folder = tmp_path / version_path("", batch)[1:]
        folder.mkdir()
        if batch < 1999:
            (folder / "_SUCCESS").touch()
    start = time.perf_counter()
    assert latest_snapshot(spark, str(tmp_path)).endswith("1998")
    assert time.perf_counter() - start < 5
