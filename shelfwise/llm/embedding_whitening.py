"""Whitening of embedding vectors by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix ``A``. Every pass sums the
Gram matrix of its rows in Spark, factors it as ``R'R`` on the driver and solves
the rows for the triangle ``R``, until their columns are orthonormal (Fukaya and
others, 2020). The triangles multiply to one ``R`` with ``A = QR``, and the
singular values and vectors of that small matrix are those of ``A``. Squaring
``A`` only once would lose half of the digits of the small components.

The driver holds matrices of dimensions x dimensions, however many vectors there
are. Vectors of one table that differ in length cannot be compared: those of the
most frequent length count, the longest if several are as frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 8
#: Largest difference of an orthonormal Gram matrix from what it should be.
ORTHONORMAL = 1e-12


@dataclass
class Whitening:
    """Centre, components and variances of a table of vectors.

    ``sums`` are exact if the vectors hold whole numbers. ``components`` has one
    unit vector a row, by falling variance; components without any variance are
    left out. ``total_variance`` is that of all dimensions.
    """

    n: int
    sums: list
    rest_of_mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) for s in self.sums]) / max(1, self.n)

    @property
    def dimensions(self) -> int:
        return len(self.sums)


def is_complete(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _rows_of(batch: pa.Array, dimensions: int) -> np.ndarray:
    flat = batch.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(-1, dimensions)


def _solve_rows(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """The rows ``q`` with ``q @ triangle = row``, column by column."""
    solved = np.empty_like(rows)
    for j in range(rows.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ triangle[:j, j]) / triangle[j, j]
    return solved


def _gram(vectors: DataFrame, vector: str, dimensions: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``q'q`` over the prepared rows ``q`` of all vectors.

    Each task adds up its own rows. The sums of all tasks are added row by row of
    the matrix, in as many tasks as the session shuffles to.
    """
    schema = "row int, sums array<double>"

    def table(matrix: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(matrix), pa.int32()), pa.array([r.tolist() for r in matrix.values()], pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, names=["row", "sums"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = prepare(_rows_of(batch.column(0), dimensions))
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield table(dict(enumerate(total)))

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[row] = total.get(row, 0.0) + np.array(sums)
        if total:
            yield table(total)

    parts = vectors.select(vector).mapInArrow(of_task, schema)
    rows = {r.row: r.sums for r in parts.repartition("row").mapInArrow(of_all, schema).collect()}
    return np.array([rows[i] for i in range(len(rows))])


def _common_length(vectors: DataFrame, vector: str) -> int:
    lengths = vectors.groupBy(F.size(vector).alias("length")).count()
    top = lengths.agg(F.max(F.struct("count", "length"))).first()[0]
    return top["length"] if top else 0


def _dimension_sums(vectors: DataFrame, vector: str, from_: np.ndarray | None = None) -> tuple[list, int]:
    """Sums of each dimension, or of its distances from ``from_``; and the rows."""
    entries = vectors.select(F.posexplode(vector).alias("i", "c"))
    if from_ is not None:
        entries = entries.select("i", (F.col("c").cast("double") - F.get(F.lit([float(m) for m in from_]), F.col("i"))).alias("c"))
    found = {r.i: r for r in entries.groupBy("i").agg(F.sum("c").alias("s"), F.count("c").alias("n")).collect()}
    return [found[i].s for i in range(len(found))], found[0].n if found else 0


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening:
    """Learn the whitening of all complete vectors of a table.

    Vectors that are null or hold a null or non-finite entry are left out. With no
    vectors, or only equal ones, there are no components.
    """
    usable = usable_vectors(vectors, vector)
    sums, n = _dimension_sums(usable, vector)
    d = len(sums)
    fitted = Whitening(n, sums, np.zeros(d), np.empty((0, d)), np.empty(0), 0.0)
    if not n or not d:
        return fitted
    # The mean of large entries is rounded; what is missing is a mean of its own.
    fitted.rest_of_mean = np.array(_dimension_sums(usable, vector, fitted.mean)[0]) / n
    mean, rest = fitted.mean, fitted.rest_of_mean
    triangles: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = (rows - mean) - rest
        for triangle in triangles:
            rows = _solve_rows(rows, triangle)
        return rows

    composed = np.eye(d)
    while True:
        gram = _gram(usable, vector, d, orthogonalised)
        if not triangles:
            fitted.total_variance = float(np.trace(gram)) / n
            if not fitted.total_variance:
                return fitted
        # Dimensions that depend on others end as zero columns, so that the Gram
        # matrix becomes a projection instead of the identity.
        done = np.abs(gram @ gram - gram).max() < ORTHONORMAL * d or len(triangles) == MAX_PASSES
        if triangles and done:
            break
        # The shift keeps the factor real whatever rounding did to the sums. Later
        # passes need it only for dimensions that depend on others.
        shift = 11 * d * (n + d + 1) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        if triangles and np.linalg.eigvalsh(gram)[0] > shift:
            shift = 0.0
        triangles.append(np.linalg.cholesky(gram + shift * np.eye(d)).T)
        composed = triangles[-1] @ composed
    values, axes = np.linalg.eigh(gram)
    last = np.sqrt(np.maximum(values, 0))[:, None] * axes.T
    _, singular, right = np.linalg.svd(last @ composed)
    real = singular > singular[0] * max(n, d) * np.finfo(float).eps
    right, singular = right[real][:components], singular[real][:components]
    # Of the two directions of a component, the one whose largest entry is positive.
    signs = np.sign(right[np.arange(len(right)), np.abs(right).argmax(axis=1)])
    fitted.components, fitted.variances = right * signs[:, None], singular**2 / n
    return fitted


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is complete and of the table's usual length."""
    complete = vectors.where(is_complete(F.col(vector)))
    return complete.where(F.size(vector) == _common_length(complete, vector))


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """Add ``into``: the centred vector on each component, scaled to variance 1.

    It is null for vectors that :func:`fit_whitening` leaves out, and for all if
    there are no components. It replaces a column of that name; all other columns
    pass through.
    """
    if not len(fitted.components):
        return vectors.withColumn(into, F.lit(None).cast("array<double>"))
    d, mean, rest = fitted.dimensions, fitted.mean, fitted.rest_of_mean
    scaled = (fitted.components / np.sqrt(fitted.variances)[:, None]).T

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            given = batch.is_valid().to_numpy(zero_copy_only=False)
            found = (_rows_of(batch.drop_null(), d) - mean - rest) @ scaled
            ends = np.concatenate([[0], np.cumsum(given * scaled.shape[1])])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()), mask=pa.array(~given))

    usable = is_complete(F.col(vector)) & (F.size(vector) == d)
    return vectors.withColumn(into, F.arrow_udf(project, "array<double>")(F.when(usable, F.col(vector))))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest entry by which the covariance of whitened vectors misses the identity."""
    given = whitened.where(F.size(column) > 0)
    sums, n = _dimension_sums(given, column)
    if not n:
        return 0.0
    mean = np.array(sums) / n
    covariance = _gram(given, column, len(mean), lambda rows: rows - mean) / n
    return float(np.abs(covariance - np.eye(len(mean))).max())
