"""Embedding whitening: leading principal components with unit variance.

Vectors are put on a grid of whole numbers first. Their sums, and the products of
their deviations from the rounded mean, are then exact integers, whatever the
order in which tasks add them up; the rounding of the mean is corrected in the
end. The covariance matrix depends on the dimensions only, so the driver can
decompose it: Householder reflections bring it to tridiagonal form, counting
sign changes of Sturm sequences brackets each leading eigenvalue, and inverse
iteration finds its vector, kept orthogonal to those of close eigenvalues. Tasks
then project every vector on the components.

Vectors that are NULL or hold a NULL or non-finite entry are left out, and so
are vectors of another length than most (the longest of equally common ones).
Entries beyond ``LARGEST`` count as that. Components without variance are left
out. Repeated rows count each time; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table

COMPONENTS = 32
STEPS_PER_UNIT = 64
ZERO = 1_000_000
LARGEST = 2.0 ** 24
ROWS_AT_ONCE = 4096
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


class Moments(NamedTuple):
    """Number of vectors, their sums per dimension (exact) and their covariance."""

    count: int
    sums: list[int]
    covariance: np.ndarray


class Whitening(NamedTuple):
    """How to whiten: the fitted moments, unit components as columns, and their eigenvalues."""

    moments: Moments
    components: np.ndarray
    eigenvalues: np.ndarray


def grid_vectors(batch: pa.RecordBatch, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a batch (vec_id, embedding), and the vectors on the grid."""
    vectors = batch.column(1)
    lengths = vectors.value_lengths().fill_null(-1).to_numpy()
    places = np.flatnonzero(lengths == size)
    entries = vectors.take(pa.array(places)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    entries = entries.reshape(len(places), size)
    whole = np.isfinite(entries).all(axis=1)
    grid = np.floor(np.clip(entries[whole], -LARGEST, LARGEST) * STEPS_PER_UNIT).astype(np.int64) + ZERO
    return places[whole], grid


def _parts(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, *grid_vectors(part, size)


def usual_length(vectors: DataFrame) -> int:
    """The most common length of the usable vectors, the longest of equally common ones; 0 without any."""
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    common = (vectors.where(F.coalesce(whole, F.lit(False)) & (F.size("embedding") > 0))
              .groupBy(F.size("embedding").alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    return common["size"] if common else 0


def _exact_sums(vectors: DataFrame, count_part) -> np.ndarray:
    """Add up whole-number arrays of all partitions exactly; ``count_part`` lists those of a partition."""
    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count_part(batches)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array([str(t) for t in total.tolist()])],
                                         ["cell", "total"])

    summed = vectors.mapInArrow(cells, "cell long, total string").groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).cast("string").alias("total")).collect()
    totals = np.zeros(len(summed), dtype=object)
    for row in summed:
        totals[row.cell] = int(row.total)
    return totals


def measure(vectors: DataFrame, size: int) -> Moments:
    """Exact moments of all usable vectors of length ``size``."""
    def sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size + 1, np.int64)
        for _, _, grid in _parts(batches, size):
            total += np.append(grid.sum(axis=0), len(grid))
        return total

    *totals, count = (int(t) for t in _exact_sums(vectors, sums))
    middle = np.array([round(t / count) for t in totals], np.int64)

    def products(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((size, size), dtype=object)
        for _, _, grid in _parts(batches, size):
            centred = grid - middle
            # Doubles add up 4096 products of numbers below 2**20 exactly; larger ones need Python's integers.
            centred = centred.astype(float if np.abs(centred).max(initial=0) < 2 ** 20 else object)
            products_of_part = centred.T @ centred
            total += products_of_part.astype(np.int64) if centred.dtype == float else products_of_part
        return total[np.triu_indices(size)]

    upper = _exact_sums(vectors, products)
    covariance = np.zeros((size, size))
    # The mean lies up to half a step off the rounded one; the difference is exact too.
    off = [t - int(m) * count for t, m in zip(totals, middle)]
    for (i, j), total in zip(zip(*np.triu_indices(size)), upper):
        covariance[i, j] = covariance[j, i] = (total * count - off[i] * off[j]) / count ** 2
    return Moments(count, totals, covariance)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of a symmetric matrix brought to tridiagonal form by reflections."""
    work, basis = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = work[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        work[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ work[k + 1:, k:])
        work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), basis


def values_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    term = diagonal[0] - limits
    count = (term < 0).astype(int)
    for entry, beside in zip(diagonal[1:], off):
        term = entry - limits - beside ** 2 / np.where(np.abs(term) < tiny, -tiny, term)
        count += term < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` greatest eigenvalues, greatest first, by bisection."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low = np.full(wanted, (diagonal - reach).min())
    high = np.full(wanted, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(wanted)  # so many values are at most the one sought
    for _ in range(128):
        middle = (low + high) / 2
        above = values_below(diagonal, off, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a symmetric tridiagonal system by elimination with row exchanges."""
    size = len(diagonal)
    rows = np.zeros((size, 3))  # each row's entries on and right of the diagonal
    rows[:, 0], rows[:-1, 1] = diagonal, off
    answer = right.astype(float).copy()
    for k in range(size - 1):
        below = np.array([off[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            answer[k], answer[k + 1] = answer[k + 1], answer[k]
        factor = below[0] / (rows[k, 0] or tiny)
        rows[k + 1] = [below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2], 0]
        answer[k + 1] -= factor * answer[k]
    for k in reversed(range(size)):
        known = answer[k] - rows[k, 1:min(3, size - k)] @ answer[k + 1:k + 3]
        answer[k] = known / (rows[k, 0] or tiny)
    return answer


def inverse_iteration(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of the tridiagonal matrix for ``values``, greatest first.

    Vectors of eigenvalues that lie close together are made orthogonal to each
    other in every step: iteration alone would give nearly the same one twice.
    """
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    tiny, draw = np.finfo(float).eps * scale or 1.0, np.random.default_rng(0)
    found: list[np.ndarray] = []
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            first = k
        cluster = np.array(found[first:]).reshape(k - first, len(diagonal))
        vector = draw.standard_normal(len(diagonal))
        for _ in range(6):
            vector = solve_tridiagonal(diagonal - value - (k - first) * tiny, off, vector, tiny)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= cluster.T @ (cluster @ vector)
            vector /= np.linalg.norm(vector)
        found.append(vector)
    return np.array(found).T


def fit_whitening(moments: Moments, wanted: int = COMPONENTS) -> Whitening:
    """The leading components of a covariance matrix and their eigenvalues."""
    diagonal, off, basis = tridiagonal(moments.covariance)
    values = leading_values(diagonal, off, min(wanted, len(diagonal)))
    values = values[values > len(diagonal) * np.finfo(float).eps * max(np.trace(moments.covariance), 0)]
    if not len(values):
        return Whitening(moments, np.zeros((len(diagonal), 0)), values)
    return Whitening(moments, basis @ inverse_iteration(diagonal, off, values), values)


def _whitened(grid: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Projections with unit variance, and exact squared deviations from the mean (times the count squared)."""
    count, sums = model.moments.count, np.array(model.moments.sums, dtype=object)
    if count * (LARGEST * STEPS_PER_UNIT + ZERO) < 2 ** 63:
        away = grid * count - sums.astype(np.int64)
    else:
        away = grid.astype(object) * count - sums
    centred = away.astype(float) / count
    if (np.square(centred).sum(axis=1) * float(count) ** 2).max(initial=0) >= 2 ** 62:
        away = away.astype(object)
    return centred @ model.components / np.sqrt(model.eigenvalues), np.square(away).sum(axis=1)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity matrix."""
    width = len(model.eigenvalues)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for _, _, grid in _parts(batches, len(model.components)):
            white = np.column_stack([_whitened(grid, model)[0], np.ones(len(grid))])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    total = np.zeros((width + 1) ** 2)
    for row in vectors.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        total[row[0]] = row[1]
    total = total.reshape(width + 1, width + 1) / model.moments.count
    mean = total[-1, :-1]  # next to zero, as the vectors are centred before
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(width)).max())


def whiten(vectors: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """One row per usable vector (vec_id, embedding) and component.

    ``whitened`` is the vector's place on the component in standard deviations,
    ``explained`` the component's share of the variance, ``deviation`` the sum over
    dimensions of (n * x - sum of x) squared for the vector x on the grid (NULL
    where that does not fit 64 bits), ``identity_error`` how far the whitened
    vectors' covariance is from the identity matrix.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    size = usual_length(vectors)
    schema = f"{WHITENED}, identity_error double"
    model = fit_whitening(measure(vectors, size), wanted) if size else None
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)
    width, count = len(model.eigenvalues), model.moments.count
    explained = model.eigenvalues / np.trace(model.moments.covariance)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, places, grid in _parts(batches, size):
            white, deviation = _whitened(grid, model)
            deviation = pa.array([d if d < 2 ** 63 else None for d in deviation.tolist()], pa.int64())
            rows = pa.array(np.repeat(np.arange(len(places)), width))
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(places)).take(rows),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(places))),
                pa.array(np.full(len(rows), count)), deviation.take(rows), pa.array(white.ravel()),
                pa.array(np.tile(explained, len(places)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(project, WHITENED).withColumn(
        "identity_error", F.lit(identity_error(vectors, model)))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` on its 32 leading whitened components."""
    return whiten(read_table(spark, folder, "embeddings"))
