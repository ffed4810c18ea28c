"""Groups of ids that are linked, directly or through others.

Every task first joins the links that it holds, so that what leaves it is one
short link from each id to the smallest one in reach.  A round then ties the few
answers for an id together and follows the answers' own links.  Rounds end when
every link points to the smallest id of its group, mostly after one or two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import store


def smallest_in_reach(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the links ``u - v``, ascending, and the smallest id that each one reaches."""
    ids, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = place[: len(u)], place[len(u) :]
    first = np.arange(len(ids))
    while (apart := first[u] != first[v]).any():
        u, v = u[apart], v[apart]
        one, other = first[u], first[v]
        np.minimum.at(first, np.maximum(one, other), np.minimum(one, other))
        while (first != first[first]).any():
            first = first[first]
    return ids, ids[first]


def joined_in_tasks(links: DataFrame, at_once: int = 1 << 18) -> DataFrame:
    """Links ``(u, v)`` that join the same ids, each from an id to a smaller one.

    A task takes about ``at_once`` of the stored ``links``, enough to leave little between tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined() -> pa.RecordBatch:
            ids, first = smallest_in_reach(*(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1)))
            return pa.RecordBatch.from_arrays([ids[ids != first], first[ids != first]], ["u", "v"])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= at_once:
                yield joined()
                held, rows = [], 0
        if rows:
            yield joined()

    rows = links.select(F.col("u").cast("long"), F.col("v").cast("long"))
    return rows.coalesce(links.count() // at_once + 1).mapInArrow(run, "u long, v long")


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id linked to it, for all ids of ``links (u, v)`` but the smallest of each group."""
    while True:
        # An id has at most one answer from each task.
        answers = joined_in_tasks(links).groupBy("u").agg(F.min("v").alias("v"), F.collect_set("v").alias("all"))
        others = answers.where(F.size("all") > 1).select(F.explode("all").alias("u"), "v").where("u != v")
        tied = answers.select("u", "v", F.lit(False).alias("open")).unionByName(others.withColumn("open", F.lit(True)))
        onward = answers.select(F.col("u").alias("v"), F.col("v").alias("next"))
        links = store(tied.join(onward, "v", "left").select("u", F.coalesce("next", "v").alias("v"), (F.col("open") | F.col("next").isNotNull()).alias("open")), "linked-groups")
        if links.where("open").isEmpty():
            return links.select(F.col("u").alias("id"), F.col("v").alias("group_id"))
