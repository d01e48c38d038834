"""Whiten embeddings along their leading principal components, found by slicing the spectrum.

For a symmetric matrix V and a number s, the pivots of V - s I = L D Lᵀ have as
many positive signs as V has eigenvalues above s.  Such counts cut the spectrum
into slices with one eigenvalue each.  Rayleigh quotient iteration then finds the
eigenvector, tripling its correct digits in each step, and the slice certifies
which eigenvalue it is.

Vectors are whole numbers (scaled and rounded embeddings), so their sums are
exact.  The matrix has the size of a vector; all else stays in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.tables import lists, struct_array
from ordermill.session import scratch_path

#: Whole numbers up to this size keep their differences exact as doubles.
LARGEST = 2**52


def whole_vectors(embedding: Column, scale: float, shift: int) -> Column:
    """``floor(scale * entry) + shift`` for all entries; null if the vector is null or empty or an entry is no usable number.

    Null and non-finite entries are not usable, nor are those beyond 2**52 once scaled.
    """
    entries = embedding.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c * scale) <= LARGEST, F.lit(False)))  # NaN counts as largest
    return F.when((F.size(entries) > 0) & usable, F.transform(entries, lambda c: F.floor(c * scale) + shift))


def _rows(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), dtype=np.int64)


def _totals(vectors: DataFrame, per_part, kind: str) -> np.ndarray:
    """Sum over partitions of the arrays that ``per_part`` makes of their vectors, one number for each place."""
    parts = vectors.mapInArrow(per_part, f"parts array<{kind}>").select(F.posexplode("parts").alias("place", "part"))
    sums = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    return np.array([r.total for r in sums])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of each dimension."""
    total = None
    for batch in batches:
        x = _rows(batch.column(0))
        if len(x):
            part = np.concatenate(([len(x)], x.sum(axis=0)))
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([lists(pa.array(total), np.array([len(total)]))], names=["parts"])


@dataclass(frozen=True)
class Whitening:
    """What a fit over ``n`` vectors with the dimension sums ``sums`` found; components are columns, largest variance first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; only the last step rounds."""
        whole, rest = self.sums // self.n, self.sums % self.n
        return (x - whole) - rest / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances))


def _covariance(vectors: DataFrame, n: int, transform) -> np.ndarray:
    """Mean product of all pairs of entries of the transformed vectors, which are centred."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                y = transform(_rows(batch.column(0)))
                total = total + y.T @ y
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([lists(pa.array(total.reshape(-1)), np.array([total.size]))], names=["parts"])

    found = _totals(vectors, products, "double") / n
    size = int(np.sqrt(len(found)))
    return found.reshape(size, size)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDLᵀ of the shifted matrix."""
    a, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        size = np.abs(a)
        at = int(size.diagonal().argmax())
        if not size.max():
            break
        if size[at, at] >= 0.64 * size.max():
            block = [at]
            positive += int(a[at, at] > 0)
        else:  # two rows at once: their pivot block has one eigenvalue of each sign
            block = list(np.unravel_index(int(size.argmax()), size.shape))
            positive += 1
        rest = np.delete(np.arange(len(a)), block)
        across = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - across @ np.linalg.solve(a[np.ix_(block, block)], across.T)
    return positive


def _rayleigh_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector, at right angles to the columns ``found``."""

    def step(value: float, x: np.ndarray) -> np.ndarray:
        try:
            x = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (value + tolerance) * np.eye(len(matrix)), x)
        x = x / np.abs(x).max()
        for _ in range(2):
            x = x - found @ (found.T @ x)
        return x / np.linalg.norm(x)

    x = np.random.default_rng(found.shape[1]).standard_normal(len(matrix))
    for _ in range(3):
        x = step(shift, x)
    value, before = float(x @ matrix @ x), np.inf
    while (error := float(np.linalg.norm(matrix @ x - value * x))) < before:
        best, before = (value, x), error
        x = step(value, x)
        value = float(x @ matrix @ x)
    return best


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a matrix without negative ones, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from 0 are left out.  Those it cannot
    tell apart get vectors at right angles within their common space.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=0).max(initial=0))
    tolerance = bound * size * np.finfo(float).eps
    values, vectors = [], np.zeros((size, 0))
    above = {-tolerance: size, bound + tolerance: 0}
    while bound and len(values) < min(most, size):
        number = len(values) + 1
        while True:
            low = max(s for s, count in above.items() if count >= number)
            high = min(s for s, count in above.items() if count < number)
            narrow = high - low <= 4 * tolerance
            if narrow or above[low] - above[high] == 1:
                value, vector = _rayleigh_iteration(matrix, (low + high) / 2, vectors, tolerance)
                if narrow or low <= value <= high:
                    break
            above[(low + high) / 2] = eigenvalues_above(matrix, (low + high) / 2)
        if value <= 4 * tolerance:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the distinct vectors in the one column of ``vectors``; None if there are none.

    Nulls are left out.  All vectors have the same length.  The distinct ones
    are written to the shared scratch folder and read three times: for the
    means, for the covariance, and to measure how far the covariance of the
    whitened vectors is from the identity.  Where the vectors vary in fewer
    directions than ``components``, only these are found.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    vectors.toDF("x").where("x is not null").distinct().write.parquet(path)
    distinct = spark.read.schema("x array<bigint>").parquet(path)
    sums = _totals(distinct, _sums, "bigint")
    if not len(sums):
        return None
    n, sums = int(sums[0]), sums[1:]
    plain = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0), 0.0)
    covariance = _covariance(distinct, n, plain.centred)
    variances, found = leading_eigenpairs(covariance, components)
    fitted = Whitening(n, sums, found, variances, variances / np.trace(covariance), 0.0)
    if not len(variances):
        return fitted
    error = np.abs(_covariance(distinct, n, fitted.apply) - np.eye(len(variances))).max()
    return Whitening(n, sums, found, variances, fitted.explained, float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of ``(n * x - sums) ** 2`` over the dimensions, exact; null where it needs more than 64 bits."""
    spread = float(n) * np.abs(x - sums / n).max(initial=0)
    if spread**2 * max(1, x.shape[1]) < 2**62 and float(n) * np.abs(x).max(initial=0) < 2**62:
        return pa.array(((n * x - sums) ** 2).sum(axis=1))
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def whitened(spark: SparkSession, vector: Column, fitted: Whitening) -> Column:
    """Struct ``deviation, entries``: the scaled squared distance from the mean, and the vector whitened along each component."""
    shared = spark.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x, by = _rows(batch), shared.value
            x = x if len(x) else np.zeros((0, len(by.sums)), dtype=np.int64)
            out = by.apply(x)
            yield struct_array(deviation=_deviations(x, by.n, by.sums), entries=lists(pa.array(out.reshape(-1)), np.full(len(x), out.shape[1])))

    return F.arrow_udf(run, "deviation bigint, entries array<double>")(vector)
