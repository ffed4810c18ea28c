"""Quality classifier: a factorisation machine over words, structure and metadata.

Each text becomes a sparse row: its distinct words (hashed), the bins its
structure statistics fall in, and the bins of numeric metadata columns.  The
score is linear weights plus all pairwise interactions of the features in a
low-rank form, summed in linear time as half of (square of sums minus sum of
squares).

A null text counts as empty and gets a score like any other; null metadata has
a bin of its own.  With no labelled rows every score is 0.5.  Rows that repeat
get equal scores.  A document labelled both ways is not learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import bounded_sample, words_of
from adpulse.plans.tables import load

WORD_BUCKETS = 1 << 16
BINS = 32
STATISTICS = 9


def _share_bin(part: float, whole: float) -> int:
    # Fine steps near zero, where most texts lie: 0, then from 1/512 up by half powers of two.
    if not part or not whole:
        return 0
    return max(1, min(BINS - 1, 19 + round(2 * math.log2(part / whole))))


def _size_bin(n: float) -> int:
    return min(BINS - 2, int(2 * math.log2(1 + max(0, n))))


def structure_bins(text: str, words: list[bytes], distinct: int) -> list[int]:
    """The bin of each structure statistic of a text."""
    n, chars = len(words), len(text)
    lines = text.split("\n")
    letters_upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [
        _size_bin(n),
        min(BINS - 1, chars // max(1, n)),
        _share_bin(letters_upper, chars),
        _share_bin(sum(map(text.count, "#*$%&|<>{}=~^_\\")), n),
        _share_bin(sum(map(text.count, "!?")), n),
        _share_bin(sum(map(text.count, ".,;:")), n),
        _share_bin(sum(map(text.count, "0123456789")), chars),
        _share_bin(distinct, n),
        _share_bin(len(lines) - len(set(lines)), len(lines)),
    ]


def features(text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature indices and values of one row; words share a total weight of one."""
    text = text or ""
    words = words_of(text)
    distinct = set(words)
    bins = structure_bins(text, words, len(distinct))
    bins += [BINS - 1 if m is None or m != m else _size_bin(m) for m in metadata]
    hashed = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS
    index = np.concatenate([hashed, [WORD_BUCKETS + BINS * i + b for i, b in enumerate(bins)]]).astype(np.int32)
    value = np.ones(len(index), np.float32)
    value[: len(hashed)] = 1 / math.sqrt(max(1, len(hashed)))
    return index, value


@dataclass
class FactorisationMachine:
    """Bias, linear weights and factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds per row and the factor sums; ``starts`` holds each row's first position."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs, sums

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each row."""
        if not rows:
            return np.zeros(0)
        starts = np.cumsum([0] + [len(i) for i, _ in rows[:-1]])
        margin, _ = self.margins(np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows]), starts)
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    size: int,
    rank: int = 8,
    epochs: int = 8,
    batch: int = 256,
    rate: float = 0.1,
    shrink: float = 1e-5,
    seed: int = 7,
) -> FactorisationMachine:
    """Fit by mini-batch gradient steps with a step size per weight (AdaGrad)."""
    rng = np.random.default_rng(seed)
    # Without rows to learn from, every score stays at one half.
    spread = 0.02 if len(rows) else 0.0
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), rng.normal(0, spread, (size, rank)).astype(np.float32))
    # Both labels carry the same total weight, however rare one of them is.
    ones = float(labels.mean()) if len(rows) else 0.5
    weight = np.where(labels == 1, 0.5 / max(ones, 1e-6), 0.5 / max(1 - ones, 1e-6)) if 0 < ones < 1 else np.ones(len(rows))
    seen_w, seen_f, seen_b = np.full(size, 1e-6), np.full((size, rank), 1e-6), 1e-6
    for _ in range(epochs if len(rows) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            lengths = np.asarray([len(rows[i][0]) for i in chosen])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            margin, sums = model.margins(index, value, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
            pull = np.repeat(error, lengths) * value
            used, slot = np.unique(index, return_inverse=True)
            own = model.factors[index] * value[:, None]
            step_f = pull[:, None] * (np.repeat(sums, lengths, axis=0) - own)
            grad_w = np.bincount(slot, pull, len(used)) + shrink * model.weights[used]
            grad_f = np.stack([np.bincount(slot, step_f[:, k], len(used)) for k in range(rank)], 1)
            grad_f += shrink * model.factors[used]
            seen_w[used] += grad_w**2
            seen_f[used] += grad_f**2
            seen_b += error.sum() ** 2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.3 * rate * grad_f / np.sqrt(seen_f[used])
            model.bias -= rate * error.sum() / math.sqrt(seen_b)
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("n_chars",),
    max_training_docs: int = 12_000,
) -> FactorisationMachine:
    """Fit on at most about ``max_training_docs`` of the labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1).  Texts become features
    in the tasks; only the features of the bounded sample reach the driver.
    """
    agreed = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
        .where("label = other")
    )
    chosen = agreed.join(bounded_sample(agreed, "doc_id", max_training_docs), "doc_id").select("doc_id", "label")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label, text, *extra = (c.to_pylist() for c in batch.columns)
            rows = [features(t, m) for t, *m in zip(text, *extra)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(label, pa.int32()),
                 pa.array([i for i, _ in rows], pa.list_(pa.int32())), pa.array([v for _, v in rows], pa.list_(pa.float32()))],
                ["doc_id", "label", "feature", "value"],
            )

    extra = [F.col(c).cast("double").alias(f"meta_{i}") for i, c in enumerate(metadata)]
    found = (
        docs.select("doc_id", "text", *extra)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text", *[f"meta_{i}" for i in range(len(metadata))])
        .mapInArrow(extract, "doc_id long, label int, feature array<int>, value array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    rows = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(found["feature"], found["value"])]
    size = WORD_BUCKETS + BINS * (STATISTICS + len(metadata))
    return fit(rows, found["label"].to_numpy().astype(np.float64), size)


def batch_scores(model: FactorisationMachine, text: pa.Array, metadata: list[pa.Array], step: int = 256) -> np.ndarray:
    """Scores of one Arrow batch, a few hundred texts at a time to bound memory."""
    parts = []
    for at in range(0, len(text), step):
        columns = [c.slice(at, step).to_pylist() for c in (text, *metadata)]
        parts.append(model.scores([features(t, m) for t, *m in zip(*columns)]))
    return np.concatenate(parts) if parts else np.zeros(0)


def score(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch_scores(model, batch.column(1), batch.columns[2:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    extra = [F.col(c).cast("double").alias(f"meta_{i}") for i, c in enumerate(metadata)]
    return docs.select(F.col("doc_id").cast("long"), "text", *extra).mapInArrow(run, "doc_id long, score double")


def keep_good(
    docs: DataFrame, model: FactorisationMachine, min_score: float = 0.3, metadata: Sequence[str] = ("n_chars",)
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``min_score``."""
    at = [docs.columns.index(c) for c in ("text", *metadata)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, *extra = (batch.column(i) for i in at)
            yield batch.filter(pa.array(batch_scores(model, text, extra) >= min_score))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
