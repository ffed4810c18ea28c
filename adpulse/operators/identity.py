"""Linking device identifiers into device groups (connected components).

Identifiers seen in one log row belong to one device; groups are the
connected components of that relation over the whole log.  A row with ``k``
identifiers adds ``k`` edges, each from an identifier to the row's smallest
one (a star), never all pairs.

Components are found with the alternating Large-Star / Small-Star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converge in O(log^2 n) rounds.  Each round is a few aggregations and
joins on the edge table; the per-node minimum is a partial aggregation, so a
hub identifier shared by a large share of rows is combined map-side, and its
many edges are split by adaptive skew-join handling.  The edge table is
checkpointed to the shared folder every round, which cuts the lineage and
lets a lost executor's work restart from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import row_identifiers
from adpulse.sources.workspace import ensure_checkpoint_dir


def identifier_edges(log: DataFrame) -> DataFrame:
    """Distinct star edges ``(u, v)``: each identifier of a row to the row's smallest.

    An identifier alone in its row gives the self-edge ``(u, u)``, which keeps
    it as a node of its own.
    """
    ids = log.select(row_identifiers().alias("ids")).where(F.size("ids") > 0)
    star = ids.select(F.explode("ids").alias("u"), F.array_min("ids").alias("v"))
    return star.distinct()


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    # Every neighbour above u is linked to the smallest of u's closed neighbourhood.
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    out = e.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v")
    )
    return _symmetric(out).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # u and its neighbours below it are linked to the smallest of them.
    down = e.where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(low, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    own = low.select("u", F.col("m").alias("v"))
    return _symmetric(moved.unionByName(own)).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    # Converged when every node has at most one smaller neighbour and that
    # neighbour has none: each component is then a star around its minimum.
    down = e.where(F.col("v") < F.col("u"))
    not_root = down.select(F.col("u").alias("v")).distinct()
    if not down.join(not_root, "v", "left_semi").isEmpty():
        return False
    return down.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)``; component = smallest node."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    e = _symmetric(edges.where(F.col("u") != F.col("v"))).distinct().checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.join(labels.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def device_groups(log: DataFrame) -> DataFrame:
    """One row per identifier: ``id_type``, ``id_value`` and ``group_id``."""
    comps = connected_components(identifier_edges(log))
    return comps.select(
        F.substring_index("node", ":", 1).alias("id_type"),
        F.expr("substr(node, instr(node, ':') + 1)").alias("id_value"),
        F.col("component").alias("group_id"),
    )


def device_group_summary(log: DataFrame) -> DataFrame:
    """Per group: distinct identifiers and log rows holding any of them (repeats counted).

    Rows are counted per smallest identifier first, so the join with the
    group labels sees one row per identifier rather than one per log row.
    """
    comps = connected_components(identifier_edges(log))
    ids = log.select(row_identifiers().alias("ids")).where(F.size("ids") > 0)
    rows_by_min = ids.groupBy(F.array_min("ids").alias("node")).agg(F.count(F.lit(1)).alias("rows"))
    rows = rows_by_min.join(comps, "node").groupBy("component").agg(F.sum("rows").alias("rows"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    return sizes.join(rows, "component", "left").select(
        F.col("component").alias("group_id"), "ids", F.coalesce("rows", F.lit(0)).alias("rows")
    )
