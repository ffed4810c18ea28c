"""Sharding: a uniform shuffle of whole rows into shards whose sizes are exact.

Every order of all rows is equally likely, and the shards' row counts differ by
at most one.  Rows are first stored with their place: the part they were written
in and their position there.  How many rows of each part go to each shard is then
drawn from the hypergeometric distribution that a uniform shuffle has.  A part
deals its rows out by a random permutation, rows are exchanged once, and each
shard permutes what it received.

The matrix of these counts is never built.  It is drawn by halving the list of
parts: a node of that tree says how many rows of each shard lie in its left half.
Draws are seeded by the node, so every task finds the counts of its own part on the
way down from the root, and finds the same ones when it runs again.

A shard with many rows consists of cells of bounded size, each permuted by itself,
so that no task has to hold or sort a whole shard.

Rows that repeat are dealt like any others, rows with nulls too.  Without rows the
result is empty.  Columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.common import store
from adpulse.plans.tables import load

# NumPy draws from populations below this one.
LARGEST_POPULATION = 10**9


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` balls are good, for populations of any size."""
    if good + bad < LARGEST_POPULATION:
        return int(rng.hypergeometric(good, bad, drawn))
    low, high = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    middle = min(high, max(low, round(drawn * good / total)))
    spread = int(12 * np.sqrt(drawn / total * good / total * bad * (1 - drawn / total)) + 50)
    k = np.arange(max(low, middle - spread), min(high, middle + spread) + 1, dtype=np.float64)
    # Each outcome's chance from that of the one before.
    steps = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(bad - drawn + k[1:])
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(chances - chances.max()))
    return int(k[np.searchsorted(chances, rng.random() * chances[-1], side="right")])


def draw_from(sizes: np.ndarray, drawn: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``drawn`` rows lie in each cell, all choices of rows being equally likely."""
    total = int(sizes.sum())
    if total < LARGEST_POPULATION:
        return rng.multivariate_hypergeometric(sizes, drawn, method="marginals")
    if len(sizes) == 1:
        return np.array([drawn])
    half = len(sizes) // 2
    first = int(sizes[:half].sum())
    left = hypergeometric(first, total - first, drawn, rng)
    return np.concatenate([draw_from(sizes[:half], left, rng), draw_from(sizes[half:], drawn - left, rng)])


def part_row(part: int, ends: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """One row of the matrix: how many rows of ``part`` go to each cell.

    ``ends`` holds the number of rows up to and with each part, ``sizes`` that of each cell.
    """
    low, high = 0, len(ends)
    while high - low > 1:
        middle = (low + high) // 2
        rows = int(ends[middle - 1] - (ends[low - 1] if low else 0))
        left = draw_from(sizes, rows, np.random.default_rng([seed, low, high]))
        low, high, sizes = (low, middle, left) if part < middle else (middle, high, sizes - left)
    return sizes


def cells(rows: int, shards: int, max_cell_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, first slot and size of every cell; shard sizes differ by at most one."""
    shard_of, first, sizes = [], [], []
    for shard in range(shards):
        size = rows // shards + (shard < rows % shards)
        count = -(-size // max_cell_rows)
        cuts = [size * i // count for i in range(count + 1)] if count else [0]
        shard_of += [shard] * count
        first += cuts[:-1]
        sizes += np.diff(cuts).tolist()
    return np.array(shard_of, np.int32), np.array(first, np.int64), np.array(sizes, np.int64)


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 1, max_cell_rows: int = 100_000) -> DataFrame:
    """``rows`` in random order: all columns, ``shard`` from 0 and ``slot``, the place in the shard, gapless from 0."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = store(rows.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), place.alias("at")), "shards")
    # One short row for each task that wrote rows.
    counts = sorted((r["part"], r["n"]) for r in placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    parts, ends = np.array([p for p, _ in counts], np.int64), np.cumsum([n for _, n in counts], dtype=np.int64)
    shard_of, first, sizes = cells(int(ends[-1]) if counts else 0, shards, max_cell_rows)

    def deal(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, dealt = None, np.array([], np.int64)
        for part, at in batches:
            part, at = part.to_numpy(), at.to_numpy()
            cell = np.empty(len(part), np.int64)
            for one in np.unique(part):
                if one != last:
                    index = int(np.searchsorted(parts, one))
                    dealt = np.repeat(np.arange(len(sizes)), part_row(index, ends, sizes, seed))
                    np.random.default_rng([seed, int(one)]).shuffle(dealt)
                    last = one
                cell[part == one] = dealt[at[part == one]]
            yield pa.StructArray.from_arrays([pa.array(cell), pa.array(shard_of[cell]), pa.array(first[cell])], ["cell", "shard", "first"])

    to_cell = F.arrow_udf(deal, "cell long, shard int, first long")
    dealt = placed.select("row", "part", "at", to_cell("part", "at").alias("to"))
    in_cell = Window.partitionBy("to.cell").orderBy(F.xxhash64(F.lit(seed), "part", "at"), "part", "at")
    slot = F.col("to.first") + F.row_number().over(in_cell) - 1
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return dealt.select("row", F.col("to.shard").alias("shard"), slot.alias("slot")).select(*kept, "shard", "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(load(spark, data_dir, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
