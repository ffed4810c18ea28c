"""N-gram Jaccard join: groups of texts that share at least 80 % of their shingles.

Texts are sets of five-word shingles; those with equal sets are joined first
and go on as one.  The join then follows chosen paths: each run samples one
shingle of every set, by MinHash, and sets that share it fall into one bucket.
Buckets with few sets are compared by brute force; larger ones are split again
on the next sampled shingle.  Two sets at the threshold share a sample with a
chance of 80 %, so runs are repeated until the target recall is reached.

What is still large after the last split is nearly always one group of near
copies.  Sets that meet in such buckets, in any run and also through others, form
a crowd, and every set of a crowd is compared with every other one.  A crowd is
cut into blocks, and a task counts the shingles that two blocks share by matrix
products.  It returns the number of links of each set and one link that ties it
to its group, so the rows written do not grow with the number of pairs.  Pairs
from small buckets are verified one by one on their exact shingle sets.  Groups
are the connected components.

A text of fewer than five words is one shingle; null texts and texts without
words resemble nothing and are groups of their own.  A null id takes part, but
is never the name of a group that has an id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adpulse.llm.common import broadcast_if_small, store, words_of
from adpulse.llm.linked_groups import linked_groups
from adpulse.plans.tables import load

SHINGLE = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = words_of(text)
    names = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(names))
    if not width:
        return names
    count = len(names) - width + 1
    out = names[:count].copy()
    for i in range(1, width):
        out = (out ^ (out >> np.uint64(29))) * MULTIPLIER + names[i : i + count]
    return np.unique(out ^ (out >> np.uint64(32)))


def runs_needed(threshold: float, depth: int, recall: float) -> int:
    """Runs until a pair at the threshold has met at the given depth with the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def samples(shingles: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """One shingle per turn, the smallest under that turn's hash."""
    mixed = (shingles[:, None] ^ turns[None, :]) * MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed.min(0)


def sampled_paths(docs: DataFrame, runs: int, depth: int) -> DataFrame:
    """``doc_id``, ``set_id`` and ``paths``: for each run the bucket names from the first split to the last."""
    turns = np.random.default_rng(11).integers(0, 1 << 63, runs * depth, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_ids, paths = [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py())
                set_ids.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if not len(found):
                    paths.append(None)
                    continue
                chosen = np.concatenate([samples(part, turns)[None] for part in np.array_split(found, len(found) // 4096 + 1)]).min(0)
                names = chosen.reshape(runs, depth)
                names[:, 0] += np.arange(runs, dtype=np.uint64)
                for level in range(1, depth):
                    names[:, level] = (names[:, level] ^ (names[:, level - 1] * MULTIPLIER)) * MULTIPLIER
                paths.append(names.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(set_ids, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                ["doc_id", "set_id", "paths"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, set_id binary, paths array<long>")


def candidate_pairs(sets: DataFrame, runs: int, depth: int, bucket_size: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a < b`` of ``sets (id, paths)`` that meet in a small bucket, and edges ``(u, v)`` of crowds.

    The edges tie each set in a bucket that stays large to the smallest id there.
    """
    levels = [F.element_at("paths", F.col("run") * depth + level + 1).alias(f"path_{level}") for level in range(depth)]
    open_rows = sets.select("id", "paths", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select("id", *levels)
    pairs = []
    for level in range(depth):
        path = f"path_{level}"
        sizes = open_rows.groupBy(path).agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("pivot")).where("size > 1")
        shared = store(open_rows.join(sizes, path), "similar-texts")
        small = shared.where(F.col("size") <= bucket_size).groupBy(path).agg(F.array_sort(F.collect_list("id")).alias("ids"))
        small = small.select("ids", F.posexplode("ids").alias("at", "a"))
        pairs.append(small.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.lit(bucket_size))).alias("b")))
        open_rows = shared.where(F.col("size") > bucket_size)
        if level == depth - 1:
            crowded = open_rows.select(F.col("id").alias("u"), F.col("pivot").alias("v")).distinct()
        open_rows = open_rows.drop("size", "pivot")
    found = pairs[0]
    for more in pairs[1:]:
        found = found.unionByName(more)
    return found.distinct(), crowded


def shingles_of(docs: DataFrame, ids: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``ids (id)``."""
    needed = broadcast_if_small(store(ids.distinct(), "similar-texts"), max_broadcast_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(needed, "id", "left_semi")
    return texts.mapInArrow(extract, "id long, shingles binary").dropDuplicates(["id"])


def verified_links(sets: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs (a, b)`` of ``sets (id, shingles, crowd)`` with at least the Jaccard similarity ``threshold``.

    Pairs within a crowd are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, two in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                least, most = sorted((len(x), len(y)))
                if least < threshold * most:
                    similar.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(shared >= threshold * (least + most - shared) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"), F.col("crowd").alias("crowd_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"), F.col("crowd").alias("crowd_b"))
    both = pairs.join(one, "a").join(two, "b").where("crowd_a IS NULL OR crowd_b IS NULL OR crowd_a != crowd_b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def similar_sets(sets: list[np.ndarray], first: int, threshold: float) -> np.ndarray:
    """Which sets are similar, as a symmetric matrix.

    The ``first`` sets are compared with the others, or all with each other if there are no others.
    """
    sizes = np.array([len(s) for s in sets])
    names, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(names, kind="stable")
    _, column, holders = np.unique(names[order], return_inverse=True, return_counts=True)
    # A shingle of one set alone is shared with none.
    common = holders > 1
    used = common[column]
    owner, column = owner[order][used], (np.cumsum(common) - 1)[column[used]]
    rows, others = slice(0, first), slice(first if first < len(sets) else 0, len(sets))
    shared = np.zeros((first, others.stop - others.start), np.float32)
    for at in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[low:high], column[low:high] - at] = 1
        shared += part[rows] @ part[others].T
    either = sizes[rows, None] + sizes[None, others] - shared
    similar = np.zeros((len(sets), len(sets)), bool)
    similar[rows, others] = shared >= threshold * either - 1e-9
    np.fill_diagonal(similar, False)
    return similar | similar.T


def first_in_reach(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links the first node of its component."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start]) if first[start] < 0 else np.array([], int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(0) & (first < 0))
    return first


def crowd_links(sets: DataFrame, threshold: float, max_broadcast_rows: int, max_block: int = 2048) -> DataFrame:
    """``id``, ``tied_to`` and ``n_links`` for the similar ones among ``sets (id, shingles, crowd)`` of each crowd.

    A set has one row for each pair of blocks in which it has links; their
    ``n_links`` add up to all of its links in the crowd.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("second", "ascending"), ("id", "ascending")])
        found = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        ids, first = table.column("id").to_numpy(), len(found) - int(table.column("second").to_numpy().sum())
        if not 0 < first or len(found) < 2 or first == len(found) and table.column("low")[0] != table.column("high")[0]:
            return pa.table([pa.array([], pa.int64())] * 3, ["id", "tied_to", "n_links"])
        linked = similar_sets(found, first, threshold)
        count, tied_to = linked.sum(1), ids[first_in_reach(linked)]
        return pa.table([ids[count > 0], tied_to[count > 0], count[count > 0]], ["id", "tied_to", "n_links"])

    # More blocks for larger crowds, so that both the tasks and the copies of each set stay few.
    blocks = F.ceil(F.greatest(F.sqrt("size") / 8, F.col("size") / max_block)).cast("int")
    sizes = sets.where("crowd IS NOT NULL").groupBy("crowd").agg(F.count(F.lit(1)).alias("size")).select("crowd", blocks.alias("blocks"))
    sizes = broadcast_if_small(store(sizes, "similar-texts"), max_broadcast_rows)
    placed = sets.join(sizes, "crowd").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select(
        "id", "shingles", "crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("second"),
    )
    # Dealt by all three, as rows dealt by crowd alone would leave a whole crowd to one task.
    return placed.repartition("crowd", "low", "high").groupBy("crowd", "low", "high").applyInArrow(compare, "id long, tied_to long, n_links long")


def similar_text_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.999,
    depth: int = 3,
    bucket_size: int = 24,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """``doc_id``, ``group_id`` and ``n_links`` for every row of ``docs (doc_id, text)``.

    ``group_id`` is the smallest id in the document's group; a text that
    resembles no other is its own group.  ``n_links`` counts the different texts
    that the document's text was found similar to.
    """
    runs = runs_needed(threshold, depth, recall)
    paths = store(sampled_paths(docs, runs, depth), "similar-texts")
    sets = paths.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths")
    )
    sets = store(sets, "similar-texts")
    # A text whose id is null has no smallest id and resembles its copies only.
    pairs, crowded = candidate_pairs(sets.where("id IS NOT NULL"), runs, depth, bucket_size)
    pairs, crowded = store(pairs, "similar-texts"), store(crowded, "similar-texts")
    crowds = crowded.select(F.col("u").alias("id")).distinct().join(linked_groups(crowded), "id", "left")
    crowds = store(crowds.select("id", F.coalesce("group_id", "id").alias("crowd")), "similar-texts")
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(crowds.select("id"))
    shingles = store(shingles_of(docs, needed, max_broadcast_rows).join(crowds, "id", "left"), "similar-texts")
    links = verified_links(shingles, pairs, threshold).select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("tied_to"), F.lit(1).alias("n_links"))
    links = store(links.unionByName(crowd_links(shingles, threshold, max_broadcast_rows)), "similar-texts")
    groups = linked_groups(links.select(F.col("id").alias("u"), F.col("tied_to").alias("v")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = sets.drop("paths").join(counts, "id", "left").where("copies > 1 OR n_links > 0").join(groups, "id", "left")
    linked = store(linked.select("set_id", F.coalesce("group_id", "id").alias("group_id"), "n_links"), "similar-texts")
    return paths.select("doc_id", "set_id").join(broadcast_if_small(linked, max_broadcast_rows // 4), "set_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_per_group(docs: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with the smallest id.

    Rows whose id is null or not their own are told apart by id and text, and
    rank after all others; those equal in both are one document.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 OR doc_id IS NULL")
    unclear = store(unclear.select(F.col("doc_id").alias("unclear_id")), "similar-texts")
    rows = docs.select("*", F.col("doc_id").cast("long").alias("_row_id"))
    if not unclear.isEmpty():
        unclear = broadcast_if_small(unclear, max_broadcast_rows)
        # Half the range of the hash, so that it is positive and nearly always above the ids.
        told_apart = docs.select("*", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("_row_id"))
        told_apart = told_apart.join(unclear, F.col("doc_id").eqNullSafe(F.col("unclear_id")), "left_semi")
        rows = rows.join(unclear, F.col("doc_id").eqNullSafe(F.col("unclear_id")), "left_anti")
        rows = rows.unionByName(told_apart.dropDuplicates(["_row_id"]))
    groups = similar_text_groups(rows.select(F.col("_row_id").alias("doc_id"), "text"))
    dropped = store(groups.where("doc_id != group_id").select(F.col("doc_id").alias("dropped_id")), "similar-texts")
    dropped = broadcast_if_small(dropped, max_broadcast_rows)
    return rows.join(dropped, F.col("_row_id") == F.col("dropped_id"), "left_anti").drop("_row_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of similar texts."""
    return similar_text_groups(load(spark, data_dir, "documents"))
