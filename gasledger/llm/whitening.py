"""Whiten embeddings: project them on their principal components, scaled to unit variance.

The centred vectors are a tall matrix that only tasks see. Shifted Cholesky QR finds its triangular factor: a
pass over all rows adds up their Gram matrix, whose Cholesky factor orthogonalises the rows of the next pass by
a triangular solve. The first factor is of a slightly shifted Gram matrix, which keeps it positive
definite for nearly dependent dimensions, and two more passes remove what the shift and rounding left. The
composed factors are a small matrix with the singular values and right vectors of all rows.

Entries are scaled to whole numbers first, so sums, centred values and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
PASSES = 3
#: Entries beyond this size count as this.
LARGEST = 2.0**30
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-13
#: So many tasks add up the matrices of all others.
ADDING_TASKS = 16


def whole_numbers(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` that have ``size`` finite entries, and these entries scaled to whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == size)
    entries = pc.cast(vectors.take(pa.array(rows)).flatten(), pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    finite = np.isfinite(entries).all(axis=1)
    return rows[finite], np.floor(SCALE * np.clip(entries[finite], -LARGEST, LARGEST)).astype(np.int64) + OFFSET


@dataclass
class Fit:
    """Count and sums of the whole-number vectors, and their components as columns with their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exactly, for each entry."""
        return self.n * vectors - self.sums


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """size, n and sums of the vectors of each size in one task."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        vectors = batch.column(0)
        for size in pc.unique(pc.list_value_length(vectors)).to_pylist():
            if size:
                found = whole_numbers(vectors, size)[1]
                n, sums = totals.get(size, (0, 0))
                totals[size] = (n + len(found), sums + found.sum(axis=0))
    rows = [(size, n, sums.tolist()) for size, (n, sums) in totals.items() if n]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)],
                                     names=["size", "n", "sums"])


def added_up(rows: DataFrame, matrix_of: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """Sum over all ``rows`` (one column) of ``size`` x ``size`` matrices, each made from a batch.

    Tasks send one matrix each; ADDING_TASKS further ones add these up, so the driver gets no more than that.
    """

    def add(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            if first:
                total += matrix_of(batch.column(0)).ravel()
            else:
                for part in batch.column(0):
                    total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    parts = rows.mapInArrow(lambda batches: add(batches, True), "part binary")
    parts = parts.repartition(ADDING_TASKS).mapInArrow(lambda batches: add(batches, False), "part binary")
    return np.sum([np.frombuffer(row.part) for row in parts.collect()], axis=0).reshape(size, size)


def cholesky(gram: np.ndarray, shift: bool) -> np.ndarray:
    """Upper triangular factor of ``gram``, plus a small multiple of the identity if asked for or needed."""
    if not shift:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # dimensions depend on each other
            pass
    small = 100 * len(gram) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + small * np.eye(len(gram))).T


def fit(rows: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Fit to all ``rows`` (embedding); None if no vector is usable."""
    vectors = rows.select("embedding")
    totals = (vectors.mapInArrow(_sums, "size long, n long, sums array<long>").select("size", "n", F.posexplode("sums").alias("at", "sum"))
              .groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")))
    most = totals.orderBy(F.desc("n"), F.desc("size")).select("size").head()
    if most is None:
        return None
    size = most["size"]
    sums = sorted((row["at"], row["n"], row["sum"]) for row in totals.filter(F.col("size") == size).collect())
    found = Fit(sums[0][1], np.array([s for _, _, s in sums], dtype=np.int64), np.eye(size), np.ones(size), 0.0)
    factor = np.eye(size)
    for number in range(PASSES):

        def gram(column: pa.Array, factor: np.ndarray = factor) -> np.ndarray:
            centred = found.deviations(whole_numbers(column, size)[1]) / found.n
            orthogonal = np.linalg.solve(factor.T, centred.T)
            return orthogonal @ orthogonal.T

        total = added_up(vectors, gram, size)
        if number == 0:
            found.trace = float(np.trace(total)) / found.n
            if not found.trace:
                break
        factor = cholesky(total, shift=number == 0) @ factor
    _, singular, right = np.linalg.svd(factor)
    eigenvalues = singular**2 / found.n
    kept = np.flatnonzero(eigenvalues > LEAST_SHARE * found.trace)[:components] if found.trace else []
    found.components, found.eigenvalues = right[kept].T, eigenvalues[kept]
    return found


def identity_error(rows: DataFrame, found: Fit) -> float:
    """Largest difference between the covariance of all whitened ``rows`` and the identity matrix."""
    size, k = found.components.shape

    def gram(column: pa.Array) -> np.ndarray:
        whitened = found.deviations(whole_numbers(column, size)[1]) / found.n @ found.components / np.sqrt(found.eigenvalues)
        return whitened.T @ whitened

    return float(np.abs(added_up(rows.select("embedding"), gram, k) / found.n - np.eye(k)).max())


def squared_lengths(deviations: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; NULL where it exceeds a long."""
    rough = (deviations.astype(float) ** 2).sum(axis=1)
    exact = (deviations * deviations).sum(axis=1)
    return pa.array(exact, pa.int64(), mask=rough >= 9.2e18)


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each row (vec_id, embedding), fitted to all of them.

    Returns a row for each vector and component, numbered from 1 by falling variance: vec_id, component, n
    (vectors in the fit), deviation (squared distance from the mean in whole numbers, times n squared), whitened,
    explained (share of all variance) and identity_error (the same in all rows). Vectors that are NULL or hold
    NULL or non-finite entries are left out, as are those of another length than most have. Components
    without variance are left out, so equal vectors give no rows. Repeated rows count and are returned
    each time; other columns are ignored.
    """
    schema = f"vec_id {dict(rows.dtypes)['vec_id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = rows.select("vec_id", "embedding")
    found = fit(rows, components)
    if found is None or not len(found.eigenvalues):
        return rows.sparkSession.createDataFrame([], schema)
    size, k = found.components.shape
    error = identity_error(rows, found)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, vectors = whole_numbers(batch.column(1), size)
            deviations = found.deviations(vectors)
            whitened = deviations / found.n @ found.components / np.sqrt(found.eigenvalues)
            each = pa.array(np.repeat(np.arange(len(kept)), k))
            same = lambda value: pa.array(np.full(len(kept) * k, value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(kept))), same(found.n),
                 squared_lengths(deviations).take(each), pa.array(whitened.ravel()), pa.array(np.tile(found.eigenvalues / found.trace, len(kept))), same(error)],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
