"""Whitening of embeddings: centred, decorrelated coordinates of unit variance.

Two passes over the vectors give their mean and covariance.  The covariance, a matrix
as wide as a vector is long, is then reduced to three diagonals by Householder
reflections.  Sturm counts bisect for its largest eigenvalues, and inverse iteration
gives their vectors; those of neighbouring eigenvalues are made orthogonal to each
other.  The components are broadcast, and every task projects its own vectors.

Defined results: null vectors and those holding a null, NaN or infinite entry are left
out; all others must have one length; repeated vectors count as often as they occur;
directions without variance give no component, so equal vectors or an empty table give
vectors of length 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Variance, relative to the largest, below which a direction counts as having none.
NO_VARIANCE = 1e-12
#: Eigenvalues nearer to each other than this share of the largest form a cluster.
CLUSTER_GAP = 1e-3


@dataclass
class Moments:
    """Size, mean and covariance of a table of vectors.

    The mean is ``centre + offset``.  The centre has few digits, so differences from it
    are exact and large means cost no precision.
    """

    count: int
    centre: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray

    def sums(self) -> list[Fraction]:
        """Sum of each entry; exact for whole-numbered vectors."""
        return [self.count * Fraction(c) + Fraction(round(o * self.count * 2 ** 20), 2 ** 20)
                for c, o in zip(self.centre.tolist(), self.offset.tolist())]


@dataclass
class Whitening:
    """Moments of the vectors it was fitted on, and their leading components by falling variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    def explained(self) -> list[float]:
        """Share of the whole variance that each component carries."""
        return (self.variances / max(np.trace(self.moments.covariance), np.finfo(float).tiny)).tolist()


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is present and has only finite entries."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return vectors.filter(F.coalesce(F.forall(column, lambda c: F.coalesce(finite(c), F.lit(False))), F.lit(False)))


def _matrix(lists: pa.Array) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1)


def _total(rows: DataFrame, column: str, part) -> np.ndarray:
    """Sum over all batches of the matrix that ``part`` makes of a batch.

    Tasks add up their own batches.  Rows of the matrix are then added up by separate
    tasks, and only the total reaches the Spark driver.
    """
    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": list(range(len(total))), "part": list(total)})

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"i": table["i"][:1], "part": [_matrix(table["part"].combine_chunks()).sum(axis=0)]})

    schema = "i long, part array<double>"
    found = rows.select(column).mapInArrow(per_task, schema).groupBy("i").applyInArrow(add, schema).collect()
    return np.array([r["part"] for r in sorted(found, key=lambda r: r["i"])])


def moments(vectors: DataFrame, column: str) -> Moments:
    """Size, mean and covariance (divided by the size) of usable vectors, in two passes."""
    lengths = [r[0] for r in vectors.select(F.size(column)).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors in {column!r} have different lengths, such as {lengths[0]} and {lengths[1]}")
    if not lengths or not lengths[0]:
        return Moments(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    n, *sums = _total(vectors, column, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None, :])[0]
    centre = (np.array(sums) / n).astype(np.float32).astype(np.float64)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return np.vstack([x.sum(axis=0), x.T @ x])

    rest, *squares = _total(vectors, column, products)
    return Moments(int(n), centre, rest / n, (np.array(squares) - np.outer(rest, rest) / n) / n)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    a = matrix.copy()
    q = np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_above(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each bound: the positive terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    above, term = np.zeros(len(bounds), int), np.ones(len(bounds))
    for d, e in zip(diagonal, np.concatenate([[0.0], off])):
        term = d - bounds - e * e / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        above += term > 0
    return above


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, each bisected until its interval can't shrink."""
    reach = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    wanted = np.arange(1, min(most, len(diagonal)) + 1)
    low = np.full(len(wanted), (diagonal - reach).min())
    high = np.full(len(wanted), (diagonal + reach).max())
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        larger = eigenvalues_above(diagonal, off, middle) >= wanted
        low, high = np.where(larger, middle, low), np.where(larger, high, middle)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of ``(t - shift) x = right`` for all shifts at once, by elimination with row exchanges."""
    n, least = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    rows = np.zeros((n, 3, len(shifts)))        # per row: its pivot and the two entries right of it
    x = right.copy()
    here = np.stack([diagonal[0] - shifts, np.full(len(shifts), off[0] if n > 1 else 0.0), 0 * shifts])
    for k in range(n - 1):
        below = np.stack([np.full(len(shifts), off[k]), diagonal[k + 1] - shifts,
                          np.full(len(shifts), off[k + 1] if k + 2 < n else 0.0)])
        swap = np.abs(below[0]) > np.abs(here[0])
        top, under = np.where(swap, below, here), np.where(swap, here, below)
        x[k], x[k + 1] = np.where(swap, x[k + 1], x[k]), np.where(swap, x[k], x[k + 1])
        top[0] = np.where(np.abs(top[0]) < least, least, top[0])
        factor = under[0] / top[0]
        x[k + 1] -= factor * x[k]
        rows[k] = top
        here = np.stack([under[1] - factor * top[1], under[2] - factor * top[2], 0 * shifts])
    here[0] = np.where(np.abs(here[0]) < least, least, here[0])
    rows[n - 1] = here
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= rows[k, 1] * x[k + 1]
        if k + 2 < n:
            x[k] -= rows[k, 2] * x[k + 2]
        x[k] /= rows[k, 0]
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Unit eigenvectors of falling eigenvalues, as rows, by inverse iteration from fixed random starts.

    Within a cluster of neighbouring eigenvalues, each vector is made orthogonal to
    those before it in every round.
    """
    x = np.random.default_rng(0).standard_normal((len(diagonal), len(values)))
    first = np.zeros(len(values), int)          # where the cluster of each eigenvalue begins
    for k in range(1, len(values)):
        first[k] = first[k - 1] if values[k - 1] - values[k] <= CLUSTER_GAP * values[0] else k
    for _ in range(rounds):
        x = _solve_shifted(diagonal, off, values, x / np.linalg.norm(x, axis=0))
        for k in range(len(values)):
            x[:, k] /= np.linalg.norm(x[:, k])
            for _ in range(2):                  # twice, as the first time leaves a rounding error
                before = x[:, first[k]:k]
                x[:, k] -= before @ (before.T @ x[:, k])
                x[:, k] /= np.linalg.norm(x[:, k])
    return x.T


def fit_whitening(vectors: DataFrame, column: str, most: int = 32) -> Whitening:
    """Leading components of all usable vectors, at most ``most``."""
    found = moments(usable_vectors(vectors, column), column)
    if not found.count or not np.trace(found.covariance) > 0:
        return Whitening(found, np.zeros(0), np.zeros((0, len(found.centre))))
    diagonal, off, q = tridiagonal(found.covariance)
    values = leading_eigenvalues(diagonal, off, most)
    values = values[values > NO_VARIANCE * values[0]]
    return Whitening(found, values, eigenvectors(diagonal, off, values) @ q.T)


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Usable rows with their coordinates on the components, each of variance 1, as column ``name``."""
    centre, offset = model.moments.centre, model.moments.offset
    axes = model.components.T / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(lists: pa.Array) -> pa.Array:
        found = (_matrix(lists) - centre - offset) @ axes if len(centre) else np.zeros((len(lists), 0))
        ends = np.arange(len(lists) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return usable_vectors(vectors, column).withColumn(name, project(column))


def identity_error(whitened: DataFrame, name: str = "whitened") -> float:
    """Largest entry by which the covariance of whitened vectors departs from the identity."""
    found = moments(whitened, name).covariance
    return float(np.abs(found - np.eye(len(found))).max(initial=0.0))
