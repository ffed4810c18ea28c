"""Quality rules: how much a text resembles trusted text more than the raw corpus.

Hashed one- and two-token n-grams are counted once over trusted documents and
once over every document.  A text's score is the mean log ratio of the two
multinomials over its n-grams, so long and short texts share one threshold.
Simple counts of structure reject texts that are too short or repeat
themselves before the ratio is asked.

A null text counts as empty.  A text without words scores 0 and fails the base
rules.  Without trusted documents both multinomials are the same and every
score is 0.  Repeated rows are each scored; only the id and text columns are
read, so other columns do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import broadcast_if_small, store, words_of
from adpulse.plans.tables import load

# Words and runs of signs are separate tokens, so "word***" shares its word
# with clean text and shows its signs.
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


def ngram_buckets(text: str) -> np.ndarray:
    """The hash bucket of every token and every pair of neighbouring tokens."""
    tokens = TOKEN.findall(text.encode())
    one = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:] + np.uint64(1)
    mixed = np.concatenate([one, two]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words covered by windows of ``size`` words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    distinct = set(windows)
    if len(distinct) == len(windows):
        return 0
    once, twice = set(), set()
    for w in windows:
        (twice if w in once else once).add(w)
    covered, total = 0, 0
    for i, w in enumerate(windows):
        if w in twice:
            total += i + size - max(covered, i)
            covered = i + size
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def ngram_counts(docs: DataFrame, trusted_ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """n-grams per bucket in the trusted documents and in all documents.

    Each task sums its own documents first, so at most one row per task and
    bucket is shuffled and one row per bucket reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trusted, every = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, chosen in zip(batch.column(0), batch.column(1)):
                found = np.bincount(ngram_buckets(text.as_py() or ""), minlength=BUCKETS)
                every += found
                if chosen.as_py():
                    trusted += found
        used = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(trusted[used]), pa.array(every[used])], ["bucket", "trusted", "every"]
        )

    marked = docs.select("doc_id", "text").join(trusted_ids.select("doc_id", F.lit(True).alias("trusted")), "doc_id", "left")
    rows = (
        marked.select("text", "trusted")
        .mapInArrow(count, "bucket long, trusted long, every long")
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("trusted"), F.sum("every").alias("every"))
        .toArrow()
    )
    trusted, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
    at = rows["bucket"].to_numpy()
    trusted[at], every[at] = rows["trusted"].to_numpy(), rows["every"].to_numpy()
    return trusted, every


def log_ratios(trusted: np.ndarray, every: np.ndarray, prior: float = 10.0) -> np.ndarray:
    """Log ratio of the trusted to the raw multinomial per bucket.

    Each bucket's trusted count is compared with the count expected from the raw
    corpus, both raised by ``prior``.  A bucket with little evidence thus counts
    little either way, however few documents are trusted.
    """
    expected = every * (trusted.sum() / max(every.sum(), 1.0))
    return np.log((trusted + prior) / (expected + prior)).astype(np.float32)


def held_out_limit(
    docs: DataFrame, trusted_ids: DataFrame, trusted: np.ndarray, every: np.ndarray, share: float = 0.01, prior: float = 10.0
) -> float | None:
    """The score that all but ``share`` of the trusted documents reach when their own n-grams are not counted as trusted."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column(0):
                at, own = np.unique(ngram_buckets(text.as_py() or ""), return_counts=True)
                if len(at):
                    expected = every[at] * ((trusted.sum() - own.sum()) / every.sum())
                    ratio = np.log((trusted[at] - own + prior) / (expected + prior))
                    scores.append(float((own * ratio).sum() / own.sum()))
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64())], ["score"])

    chosen = docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left_semi")
    # Counted in steps of a thousandth, so that the result is the same whatever order tasks finish in.
    steps = chosen.select("text").mapInArrow(score, "score double").groupBy(F.floor(F.col("score") * 1000).alias("step")).count().orderBy("step").collect()
    reached, total = 0, sum(r["count"] for r in steps)
    for r in steps:
        reached += r["count"]
        if reached > share * total:
            return r["step"] / 1000
    return None


def target_ratio_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_log_ratio: float = -0.1,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """One row per document with its structure counts, score and verdict.

    A document is kept when it passes the base rules and its score is at least
    ``min_log_ratio``, or the lower score that nearly all trusted documents reach
    when held out of the counts.  The trusted multinomial counts all trusted documents,
    the raw one all documents.
    """
    trusted_ids = store(trusted_ids.where("doc_id IS NOT NULL").select("doc_id").distinct(), "target-ratio")
    trusted_ids = broadcast_if_small(trusted_ids, max_broadcast_rows)
    trusted, every = ngram_counts(docs, trusted_ids)
    ratio = log_ratios(trusted, every)
    held_out = held_out_limit(docs, trusted_ids, trusted, every)
    limit = min_log_ratio if held_out is None else min(min_log_ratio, held_out)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                words = words_of(text)
                repeats = repeated_words(words)
                buckets = ngram_buckets(text)
                score = float(ratio[buckets].mean()) if len(buckets) else 0.0
                failed = len(words) < min_words or 100 * repeats > max_repeat_percent * len(words)
                rows.append((
                    doc_id.as_py(), len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")),
                    sum(map(text.count, SYMBOLS)), repeated_lines(text), repeats,
                    failed, not failed and score >= limit, score,
                ))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)

    return docs.select("doc_id", "text").mapInArrow(judge, RESULT)


NAMES = [c.split()[0] for c in RESULT.split(", ")]
TYPES = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()]


def trusted_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged against the documents labelled good and not toxic."""
    labels = load(spark, data_dir, "labels")
    return target_ratio_rules(load(spark, data_dir, "documents"), labels.where("quality = 1 AND toxic = 0"))
