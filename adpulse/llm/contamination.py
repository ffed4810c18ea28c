"""Benchmark decontamination: short test items found inside long documents.

Items and documents are compared by their five-word shingles, lower-case and
without punctuation.  A document contains an item if it holds at least 80 % of
the item's distinct shingles.

Comparing MinHash signatures of a short item and a long document says little:
their Jaccard similarity is tiny even if one holds the other.  So items are
partitioned by size, and each keeps the smallest of its shingle hashes, as many
as its size class needs to be found with near certainty.  A document's side of
the signature is every shingle of its own below the highest such hash.  The two
meet in a join on the hash, and each pair found is then verified by exactly
counting shared shingles.

Null and empty texts and items of fewer than five words hold no shingles and
are never reported.  Items equal in text are each reported; rows that repeat an
id count as one document holding the shingles of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import broadcast_if_small, store
from adpulse.plans.tables import load

SHINGLE = 5


def with_shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``shingles``, the hashes of all five-word shingles of ``text`` in order."""
    # Each step is a column of its own, so that the lambdas below read it instead of computing it again.
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    rows = rows.select(*keep, F.filter(words, lambda w: w != "").alias("words"))
    rows = rows.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("names"))
    shingle = F.transform("names", lambda n, i: F.xxhash64(n, *[F.get("names", i + k) for k in range(1, SHINGLE)]))
    return rows.select(*keep, F.slice(shingle, F.lit(1), F.greatest(F.size("names") - SHINGLE + 1, F.lit(0))).alias("shingles"))


def item_signatures(items: DataFrame, min_containment: float, max_hashes: int) -> DataFrame:
    """``hash`` for each smallest shingle hash that an item's size class calls for.

    A class holds the items with up to twice as many shingles as the class
    below.  A document may lack a fifth of an item's shingles, so one hash more
    than that always leaves a match; large classes stop at ``max_hashes``, which
    leaves a miss a chance of ``(1 - min_containment) ** max_hashes``.
    """
    largest = F.pow(2.0, F.ceil(F.log2(F.size("shingles"))))
    needed = F.least(F.floor((1 - min_containment) * largest + 1e-9) + 1, F.lit(max_hashes))
    return items.select(F.explode(F.slice(F.array_sort("shingles"), F.lit(1), needed.cast("int"))).alias("hash")).distinct()


def find_items(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = 0.8,
    max_hashes: int = 12,
    max_broadcast_rows: int = 500_000,
) -> DataFrame:
    """Pairs of ``docs (doc_id, text)`` and ``items (item_id, text)`` where the document contains the item.

    Returns ``doc_id``, ``item_id``, the item's distinct shingles ``n_shingles``,
    those found in the document ``n_found``, and their ratio ``containment``.
    """
    items = with_shingles(items, "item_id").select("item_id", F.array_distinct("shingles").alias("shingles"))
    items = store(items, "contamination").where(F.size("shingles") > 0)
    signatures = store(item_signatures(items, min_containment, max_hashes), "contamination")
    highest = signatures.agg(F.max("hash")).first()[0]
    highest = -(1 << 63) if highest is None else highest

    # explode() would add a filter on the array's size, which Spark moves below the projections that build the
    # array, so that it is computed anew for every word; explode_outer() does not.
    found = with_shingles(docs, "doc_id").select("doc_id", F.explode_outer("shingles").alias("hash")).where(F.col("hash") <= highest)
    found = found.join(broadcast_if_small(signatures, max_broadcast_rows), "hash").select(F.col("doc_id").alias("id")).distinct()
    candidates = broadcast_if_small(store(found, "contamination"), max_broadcast_rows)

    whole = items.select("item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("hash"))
    suspects = docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    held = with_shingles(suspects, "doc_id").select("doc_id", F.explode_outer(F.array_distinct("shingles")).alias("hash"))
    shared = held.join(broadcast_if_small(store(whole, "contamination"), max_broadcast_rows), "hash")
    counted = shared.groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("hash").alias("n_found"))
    return counted.withColumn("containment", F.col("n_found") / F.col("n_shingles")).where(
        F.col("n_found") >= F.ceil(min_containment * F.col("n_shingles") - 1e-9)
    )


def without_contaminated(docs: DataFrame, items: DataFrame, max_broadcast_rows: int = 500_000) -> DataFrame:
    """``docs`` without the documents that contain an item; columns stay as they are.

    Each text is judged on its own, also where ids are null or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = store(find_items(texts, items).select(F.col("doc_id").alias("found_text")).distinct(), "contamination")
    found = broadcast_if_small(found, max_broadcast_rows)
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_text"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
