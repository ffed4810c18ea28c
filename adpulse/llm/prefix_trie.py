"""Conversation prefix trie: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns.  Nodes are named by a running digest,
so equal openings get equal names wherever they occur, and a count per name gives
each node's members.

Totals over whole subtrees come from parallel tree contraction.  Each round rakes the
leaves, adding their totals to their parents, and then compresses chains: nodes with a
single child left are taken out and their sums put on the child's way up.  The nodes
taken out in a round are never neighbours, as they differ from their parents in one bit
of the depth, and a chain loses about half of its nodes.  When only the root is left,
the rounds are undone in reverse order, and every node taken out gets its total from the
child that had taken its place.  The number of rounds grows with the logarithm of the
tree's size, also where conversations are very long.

Turns are ordered by ``turn``, null first, and by their digest where that is equal.  A null
role or text is an empty one.  Rows with a null ``conv_id`` are left out.  Without
conversations there are no nodes, not even the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import store

ROOT = bytes(16)


def openings(turns: DataFrame) -> DataFrame:
    """A row for every turn of ``turns (conv_id, turn, role, text)``: the node it leads to, its parent, and whether it is the last.

    Texts are replaced by digests before rows are shuffled.  Tasks read the sorted
    turns as a stream, so a conversation of any length fits.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    names = ["conv_id", "depth", "node", "parent", "bytes", "last"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for conv_id, said, size in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                same = held is not None and held[0] == conv_id
                if held is not None:
                    out.append((*held, not same))
                depth, parent = (held[1] + 1, held[2]) if same else (1, ROOT)
                held = (conv_id, depth, blake2b(parent + said, digest_size=16).digest(), parent, size)
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema)
        if held is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*held, True)))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), ("bytes", pa.int64()), ("last", pa.bool_())])
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "said")
    return ordered.mapInArrow(follow, "conv_id long, depth int, node binary, parent binary, bytes long, last boolean")


def ends_digest(ends: DataFrame, chunk: int = 4096) -> DataFrame:
    """SHA-256 of the ids in ``ends (node, conv_id)`` for each node, in ascending order and joined by commas.

    Ids are joined in chunks first.  The hash is then fed chunk by chunk, so no node's ids are held at once.
    """
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / chunk).alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if name == node:
                    running.update(b",")
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = name, sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()], pa.string())], ["node", "ends_sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "chunk").mapInArrow(digest, "node binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``measures`` over its subtree.

    ``nodes`` has ``node``, ``parent`` (null for the root), ``depth``, ``n_children`` and the measures.
    """
    bits = int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length()
    on_way = [f"{m}_on_way" for m in measures]  # of nodes taken out between this one and its present parent
    gone = [f"{m}_gone" for m in measures]
    left = nodes.select(
        "node", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"), F.col("n_children").alias("open"),
        *measures, *[F.lit(0).cast("long").alias(c) for c in on_way],
    )
    rounds = [left]
    while not left.where("parent IS NOT NULL").isEmpty():
        bit = len(rounds) % max(1, bits)
        differs = lambda c: F.shiftright(F.col(c), bit).bitwiseAND(F.lit(1))
        raked = left.where("open = 0 AND parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("closed"), *[F.sum(F.col(m) + F.col(w)).alias(f"{m}_raked") for m, w in zip(measures, on_way)]
        )
        rest = left.where("open > 0").join(raked, "node", "left").select(
            "node", "parent", "depth", "parent_depth", (F.col("open") - F.coalesce("closed", F.lit(0))).alias("open"),
            *[(F.col(m) + F.coalesce(f"{m}_raked", F.lit(0))).alias(m) for m in measures], *on_way,
        ).withColumn("out", F.coalesce((F.col("open") == 1) & F.col("parent").isNotNull() & (differs("depth") == 1) & (differs("parent_depth") == 0), F.lit(False)))
        out = rest.where("out").select(
            F.col("node").alias("gone"), F.col("parent").alias("up"), F.col("parent_depth").alias("up_depth"),
            *[F.col(m).alias(f"{m}_own") for m in measures], *[F.col(w).alias(f"{w}_own") for w in on_way],
        )
        left = rest.where("NOT out").join(out, F.col("parent") == F.col("gone"), "left").select(
            "node", F.coalesce("up", "parent").alias("parent"), "depth", F.coalesce("up_depth", "parent_depth").alias("parent_depth"), "open", *measures,
            *[(F.col(w) + F.coalesce(F.col(f"{m}_own") + F.col(f"{w}_own"), F.lit(0))).alias(w) for m, w in zip(measures, on_way)],
            "gone", *[(F.col(w) + F.col(f"{m}_own")).alias(g) for m, w, g in zip(measures, on_way, gone)],
        )
        left = store(left, "prefix-trie")
        rounds.append(left)
    known = rounds[-1].select("node", *measures)
    for before, after in zip(rounds[-2::-1], rounds[:0:-1]):
        back = after.where("gone IS NOT NULL").select("node", "gone", *gone).join(known, "node")
        back = back.select(F.col("gone").alias("node"), *[(F.col(m) + F.col(g)).alias(m) for m, g in zip(measures, gone)])
        known = known.unionByName(store(back, "prefix-trie")).unionByName(before.where("open = 0 AND parent IS NOT NULL").select("node", *measures))
    return known


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all openings in ``turns (conv_id, turn, role, text)``.

    ``conv_ids`` adds conversations that may have no turns.  A node is named by its
    depth and ``conv_id``, its smallest member.  ``n_leaves`` counts the nodes without
    children in its subtree and ``saved_bytes`` what storing each text once there saves.
    """
    steps = store(openings(turns), "prefix-trie")
    members = steps.select("conv_id").distinct()
    if conv_ids is not None:
        members = members.union(conv_ids.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")).distinct()
        silent = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(steps.where("depth = 1"), "conv_id", "left_anti")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))
    nodes = steps.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("bytes").alias("bytes")
    ).unionByName(root)
    nodes = store(nodes, "prefix-trie")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    none: Column = F.lit(0).cast("long")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", none))
    nodes = store(nodes.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes")), "prefix-trie")
    ends = steps.where("last").select("node", "conv_id")
    if conv_ids is not None:
        ends = ends.union(silent.select(F.lit(ROOT), "conv_id"))
    sums = subtree_sums(nodes, ["n_leaves", "saved_bytes"])
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_bytes", "bytes").join(sums, "node").join(ends_digest(ends), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
