"""Embedding whitening: projections onto the main components, scaled to variance one.

Components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows C.
From a random v it forms u = Cv and the next v from Cᵀu, again and again, each
orthogonal to all earlier ones; the singular values of the small bidiagonal matrix
that results are those of C.  Every u is C times a short vector, so only vectors as
long as an embedding are kept, and both products take one pass over the rows.  Spark
runs that pass; each task returns one sum.

Vectors are fixed-point integers (see ``fixed_point``), so that sums and centring are
exact however many rows there are and however far the mean is from zero.

Null vectors and those with a null or non-finite entry are left out.  So are vectors
that are not as long as the longest one.  Rows that repeat count each time.  There are
fewer components than asked for where the rows vary in fewer directions, and none
without rows or where all rows are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import store


@dataclass
class Whitening:
    """What ``fit`` learned; ``components`` has a unit vector in each row, ``variances`` fall."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def fixed_point(vector: Column, scale: int) -> Column:
    """An array of numbers as integers, ``scale`` to one, rounded down; null if an entry is null or not finite."""
    numbers = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(numbers, lambda c: F.floor(c * scale)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors (id, vector)`` that can be used, stored for many passes."""
    stored = store(vectors.select("id", F.col("vector").cast("array<long>").alias("vector")).where("vector IS NOT NULL AND NOT exists(vector, c -> c IS NULL)"), "whitening")
    length = stored.agg(F.max(F.size("vector"))).first()[0]
    return stored.where(F.size("vector") == (length or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def total_of(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], fan_in: int = 8) -> np.ndarray:
    """The sum of ``measure(block)`` over all blocks of rows; an empty array without rows.

    Tasks add up their blocks, ``fan_in`` more tasks add up the tasks' sums.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.dtype.str]), pa.array([total.tobytes()])], ["kind", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for kind, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.frombuffer(found, kind)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.dtype.str]), pa.array([total.tobytes()])], ["kind", "total"])

    sums = vectors.select("vector").mapInArrow(per_task, "kind string, total binary").repartition(fan_in).mapInArrow(add, "kind string, total binary")
    return sum((np.frombuffer(r["total"], r["kind"]) for r in sums.collect()), np.zeros(0) if vectors.isEmpty() else 0)


def orthogonal_to(basis: list[np.ndarray], vector: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the unit vectors ``basis``; done twice, as rounding leaves a rest."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(
    product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, max_steps: int, tolerance: float = 1e-14
) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of C and their right singular vectors, in rows.

    ``product(g)`` returns ``|Cg|^2`` followed by ``CᵀCg``.  Up to ``max_steps``
    dimensions every direction is tried, so that equal singular values are all
    found; beyond, steps end when the wanted ones have settled.
    """
    rng = np.random.default_rng(5)
    v = rng.normal(size=dims)
    right, short, back = [v / np.linalg.norm(v)], [], []  # v; y with u = Cy; Cᵀu
    alphas, betas, largest, fresh = [], [], 0.0, True
    while True:
        g = right[-1]
        for _ in range(2):
            for y, z in zip(short, back):
                g = g - (z @ g) * y
        found = product(g)
        alpha = float(np.sqrt(max(0.0, found[0])))
        largest = max(largest, alpha)
        beta = 0.0
        if alpha > 1e-12 * largest:
            short.append(g / alpha)
            back.append(found[1:] / alpha)
            rest = orthogonal_to(right, back[-1] - alpha * right[-1])
            beta = float(np.linalg.norm(rest))
        elif fresh:
            # C takes a random direction to zero, and so all that are left.
            right.pop()
            break
        alphas.append(alpha)
        if len(right) == dims:
            break
        if len(alphas) >= max_steps:
            left, values, _ = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
            if (beta * abs(left[-1, :wanted]) <= tolerance * values[0]).all():
                break
        fresh = beta <= 1e-12 * largest
        if fresh:
            # The directions so far are complete in themselves; others start anew.
            beta, rest = 0.0, orthogonal_to(right, rng.normal(size=dims))
        betas.append(beta)
        right.append(rest / np.linalg.norm(rest))
    if not alphas:
        return np.zeros(0), np.zeros((0, dims))
    _, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas[: len(alphas) - 1], 1))
    return values[:wanted], turned[:wanted] @ np.array(right[: len(alphas)])


def fit(vectors: DataFrame, components: int = 8, max_steps: int = 256) -> Whitening:
    """Learn the components of ``usable_vectors(...)``."""
    sums = total_of(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)]))
    if not len(sums):
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    rows, sums = int(sums[0]), sums[1:]
    centred = lambda x: (rows * x - sums) / rows

    def product(g: np.ndarray) -> np.ndarray:
        def of_block(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            u = c @ g
            return np.concatenate([[u @ u], u @ c])

        return total_of(vectors, of_block)

    total = float(total_of(vectors, lambda x: np.array([(centred(x) ** 2).sum()]))[0])
    values, found = bidiagonalise(product, len(sums), components, max_steps) if total else (np.zeros(0), np.zeros((0, len(sums))))
    used = values > 1e-10 * values[:1].sum()
    return Whitening(rows, sums, found[used], values[used] ** 2 / rows, total / rows)


def projected(x: np.ndarray, model: Whitening) -> np.ndarray:
    """The whitened coordinates of the vectors in the rows of ``x``."""
    return (model.rows * x - model.sums) / model.rows @ (model.components / np.sqrt(model.variances)[:, None]).T


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened rows' covariance and the identity."""
    size = len(model.variances)
    if not size:
        return 0.0

    def of_block(x: np.ndarray) -> np.ndarray:
        w = projected(x, model)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    total = total_of(vectors, of_block) / model.rows
    mean, square = total[:size], total[size:].reshape(size, size)
    return float(abs(square - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``whitened`` and ``deviation`` of every row of ``vectors``.

    ``deviation`` is the exact squared distance from the mean, times the squared number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            apart = model.rows * x - model.sums
            # Python's integers where the sum may not fit into 64 bits.
            exact = apart if float(abs(apart).max(initial=0)) ** 2 * max(1, apart.shape[1]) < 2**62 else apart.astype(object)
            deviation = pa.array([str(d) for d in (exact**2).sum(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(projected(x, model)), pa.list_(pa.float64())), deviation], ["id", "whitened", "deviation"])

    kind = vectors.schema["id"].dataType.simpleString()
    rows = vectors.mapInArrow(run, f"id {kind}, whitened array<double>, deviation string")
    return rows.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
