"""Mixing sources to target weights: token budgets down a tree, then seeded prefixes.

The tree's levels are columns of the documents, such as domain, language and
source.  A node's budget is split among its children by weight.  A child that
cannot use its share (its documents, repeated at most ``max_epochs`` times, hold
fewer tokens) takes what it can, and the rest goes to its siblings; only what a
whole subtree cannot use passes to the node's own siblings.

Each leaf reads its documents in a seeded order per epoch: whole epochs first,
then the prefix of one more epoch that reaches the budget, so a leaf gets at
most one document more than its share.  The order is a hash, and the prefix a
limit on that hash, so choosing documents needs no sort and no shuffle of
texts, however large a leaf is.

Null level values form a node of their own.  Null and empty texts hold no
tokens and are never chosen.  Rows equal in id and text are chosen together.
An empty table gives an empty mixture.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.llm.common import broadcast_if_small, store
from adpulse.plans.tables import load

# Places in the seeded order have 48 bits; the first 16 are the coarse step.
ORDER_BITS, STEP_BITS = 48, 16
SEPARATOR, MISSING = "\x1f", "\x1e"


def estimated_tokens(text: Column) -> Column:
    """A text's tokens, taken as one for every four bytes; none for null and empty texts."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)


def seeded_order(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch, as a number below 2**48."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("doc_id"), F.col("text_hash")), 64 - ORDER_BITS)


def node_path(values: Sequence[Column]) -> Column:
    """One text that names a node by its level values from the top; null values have a name of their own."""
    return F.concat_ws(SEPARATOR, *[F.coalesce(v.cast("string"), F.lit(MISSING)) for v in values])


def share_budget(nodes: DataFrame) -> DataFrame:
    """``node`` and ``budget`` of ``nodes (parent, node, weight, capacity, available)``.

    Siblings share what is available to their parent by weight, none above its
    capacity; a weight of zero leaves a node out.  In order of capacity per weight, siblings are full as long as
    their capacity is below their share of what the full ones before them
    leave; the others divide the rest by weight.
    """
    nodes = nodes.withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
    nodes = nodes.withColumn("weight", F.greatest("weight", F.lit(1e-100)))
    siblings = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = nodes.withColumn("rate", (F.col("available") - before) / onward)
    open_rate = F.when(F.col("capacity") > F.col("weight") * F.col("rate"), F.col("rate"))
    rated = rated.withColumn("open_rate", F.max(open_rate).over(Window.partitionBy("parent")))
    share = F.least(F.col("capacity"), F.coalesce(F.col("weight") * F.col("open_rate"), F.col("capacity")))
    return rated.select("node", share.alias("budget"))


def leaf_budgets(leaves: DataFrame, depth: int, total: float, max_epochs: int, weights: Mapping[tuple, float]) -> DataFrame:
    """``leaf`` and its ``budget`` in tokens, for ``leaves (leaf, tokens)`` of a tree with ``depth`` levels.

    ``weights`` maps a path of level values to the node's weight among its
    siblings; nodes without an entry weigh 1.
    """
    weight = F.lit(1.0)
    for path, value in weights.items():
        weight = F.when(F.col("node") == SEPARATOR.join(map(str, path)), float(value)).otherwise(weight)
    budgets = None
    for level in range(1, depth + 1):
        nodes = leaves.groupBy(
            F.substring_index("leaf", SEPARATOR, level - 1).alias("parent"), F.substring_index("leaf", SEPARATOR, level).alias("node")
        ).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        if budgets is None:
            nodes = nodes.withColumn("available", F.lit(float(total)))
        else:
            nodes = nodes.join(budgets.select(F.col("node").alias("parent"), F.col("budget").alias("available")), "parent")
        budgets = share_budget(nodes.withColumn("weight", weight))
    return budgets.withColumnRenamed("node", "leaf")


def last_epoch_limits(sizes: DataFrame, plan: DataFrame, seed: int, max_broadcast_leaves: int) -> DataFrame:
    """``leaf`` and the ``limit`` on the seeded order up to which its last epoch is read.

    Tokens are first summed by coarse steps of the order.  Only documents of the
    one step in which a leaf's prefix ends are then put in order.
    """
    placed = sizes.join(plan, "leaf").select("leaf", "rest", "tokens", seeded_order(F.col("epochs"), seed).alias("place"))
    placed = placed.withColumn("step", F.shiftright("place", ORDER_BITS - STEP_BITS))
    steps = placed.groupBy("leaf", "rest", "step").agg(F.sum("tokens").alias("held"))
    before = F.sum("held").over(Window.partitionBy("leaf").orderBy("step")) - F.col("held")
    ends = steps.withColumn("before", before).where("before < rest AND before + held >= rest").select("leaf", "step", "before")
    ends = broadcast_if_small(store(ends, "mixture"), max_broadcast_leaves)
    ahead = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place")) - F.col("tokens")
    inside = placed.join(ends, ["leaf", "step"]).withColumn("ahead", ahead)
    return inside.where("ahead < rest").groupBy("leaf").agg(F.max("place").alias("limit"))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    fraction: float = 0.5,
    max_epochs: int = 4,
    weights: Mapping[tuple, float] = {},
    seed: int = 20,
    keep: Sequence[str] = ("doc_id", "text"),
    max_broadcast_leaves: int = 100_000,
) -> DataFrame:
    """The chosen documents, one row per document and epoch.

    ``levels`` names the tree's levels, from the top, and says how to get their
    values.  The budget is ``fraction`` of all tokens.  The result has
    the columns ``keep``, then the levels, ``n_tokens`` and ``epoch`` (from 0).
    """
    rows = docs.select(
        *[F.col(c).alias(f"keep_{c}") for c in keep],
        *[value.cast("string").alias(f"level_{name}") for name, value in levels.items()],
        node_path(list(levels.values())).alias("leaf"),
        estimated_tokens(F.col("text")).alias("tokens"),
        "doc_id",
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    ).where("tokens > 0")
    sizes = store(rows.select("leaf", "tokens", "doc_id", "text_hash"), "mixture")
    leaves = store(sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")), "mixture")
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * fraction
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    plan = leaves.join(leaf_budgets(leaves, len(levels), total, max_epochs, weights), "leaf").select(
        "leaf", epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest")
    )
    plan = broadcast_if_small(store(plan, "mixture"), max_broadcast_leaves)
    limits = last_epoch_limits(sizes, plan, seed, max_broadcast_leaves)
    limit = F.when(F.col("rest") < 1e-3, F.lit(-1)).otherwise(F.coalesce("limit", F.lit(1 << ORDER_BITS)))
    plan = store(plan.join(limits, "leaf", "left").select("leaf", "epochs", limit.alias("limit")), "mixture")

    times = F.col("epochs") + F.when(seeded_order(F.col("epochs"), seed) <= F.col("limit"), 1).otherwise(0)
    chosen = rows.join(broadcast_if_small(plan, max_broadcast_leaves), "leaf").withColumn("times", times.cast("int"))
    return chosen.where("times > 0").select(
        *[F.col(f"keep_{c}").alias(c) for c in keep],
        *[F.col(f"level_{name}").alias(name) for name in levels],
        F.col("tokens").alias("n_tokens"),
        F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"),
    )


def corpus_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the domain is long-form or short-form text."""
    long_form = F.length(F.coalesce("text", F.lit(""))) >= 2000
    return {"domain": F.when(long_form, "long-form").otherwise("short-form"), "language": F.col("lang"), "origin": F.col("source")}


# Long-form text and English weigh twice their siblings.
CORPUS_WEIGHTS = {("long-form",): 2.0, ("long-form", "en"): 2.0, ("short-form", "en"): 2.0}


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents, and how often, make up half as many tokens as the corpus has, at the target weights."""
    return mix(load(spark, data_dir, "documents"), corpus_levels(), weights=CORPUS_WEIGHTS, keep=("doc_id",))
