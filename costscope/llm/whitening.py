"""Whiten embeddings: centred, uncorrelated and of unit variance.

The covariance's eigenvectors come from spectra that grow by rank-one updates.
Each task keeps the spectrum of the vectors it has read: their number, exact
sums, and the eigenvalues and eigenvectors of their scatter around the mean. A
new centred vector changes the scatter by a matrix of rank one, whose new
eigenvalues are the roots of a secular equation; entries that the vector does
not touch, and equal eigenvalues, are deflated first. Spectra of several tasks
merge in the same way, one eigenvector at a time. A last pass over all vectors
refines the result by Rayleigh and Ritz: it measures the covariance in the found
basis, where it is nearly diagonal, and solves that small matrix exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from costscope.llm.components import stored

SPECTRUM = "part int, n bigint, sums array<bigint>, scales array<double>, directions array<double>"
MERGED_AT_ONCE = 32
LEAST_VARIANCE = 1e-12   # as a share of the largest; below it a direction holds rounding errors only
EPS = np.finfo(float).eps


def add_rank_one(scales: np.ndarray, directions: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of a symmetric matrix
    after ``vector`` times its transpose was added to it."""
    z = directions.T @ vector
    norm = float(z @ z)
    near = 8 * EPS * (abs(scales[-1]) + norm)
    directions = directions.copy()
    for i in np.flatnonzero(np.diff(scales) <= near):   # equal eigenvalues: turn the pair so that one is untouched
        size = np.hypot(z[i], z[i + 1])
        if size:
            cos, sin = z[i + 1] / size, z[i] / size
            directions[:, [i, i + 1]] = directions[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            z[i], z[i + 1] = 0.0, size
    touched = np.flatnonzero(np.abs(z) * np.sqrt(norm) > near)
    if not len(touched):
        return scales, directions
    poles, weights = scales[touched], z[touched] ** 2
    roots, gaps = _secular_roots(poles, weights)
    # weights for which the found roots are exact, so that the eigenvectors are orthogonal (Gu and Eisenstat, 1994)
    apart = poles[None, :] - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    ratio = -gaps.T / apart
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z[touched])
    vectors = exact[None, :] / gaps
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = scales.copy()
    scales[touched] = roots
    directions[:, touched] = directions[:, touched] @ vectors.T
    order = np.argsort(scales, kind="stable")
    return scales[order], directions[:, order]


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - root)) = 0, one above each pole, and
    ``gaps[i, j] = poles[j] - roots[i]`` to full relative precision.

    Each root is sought by bisection as its distance from the nearer pole.
    """
    width = np.diff(np.r_[poles, poles[-1] + weights.sum()])
    middle = poles + width / 2
    rising = 1 + (weights / (poles - middle[:, None])).sum(axis=1) > 0   # then the root lies in the lower half
    upper_pole = ~rising & (np.arange(len(poles)) < len(poles) - 1)
    origin = np.where(upper_pole, np.r_[poles[1:], 0.0], poles)
    shifted = poles[None, :] - origin[:, None]
    low = np.where(upper_pole, -width / 2, np.where(rising, 0.0, width / 2))
    high = np.where(upper_pole, 0.0, np.where(rising, width / 2, width))
    for _ in range(200):
        # the geometric mean finds tiny distances as fast as large ones
        near, far = np.minimum(np.abs(low), np.abs(high)), np.maximum(np.abs(low), np.abs(high))
        step = np.where(near > far / 4, (near + far) / 2, np.sqrt(np.maximum(near, far * 1e-18) * far))
        tried = np.where(upper_pole, -step, step)
        above = 1 + (weights / (shifted - tried[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, tried), np.where(above, tried, high)
        if np.all(np.abs(high - low) <= 2 * EPS * np.maximum(np.abs(high), np.abs(low))):
            break
    distance = tried
    return origin + distance, shifted - distance[:, None]


@dataclass
class Spectrum:
    """Number, exact sums and scatter around the mean of some whole-number vectors."""

    n: int
    sums: np.ndarray
    scales: np.ndarray
    directions: np.ndarray

    @classmethod
    def none(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, parts: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter is the sum of the rows of ``parts`` times their transposes."""
        if self.n and n:
            apart = _mean(self.n, self.sums) - _mean(n, sums)
            between = (apart[0] + apart[1]) * np.sqrt(self.n / (self.n + n) * n)
            parts = np.vstack([parts, between])
        for part in parts:
            self.scales, self.directions = add_rank_one(self.scales, self.directions, part)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, vectors: np.ndarray) -> None:
        """Add the rows of a whole-number matrix.

        More rows than dimensions are first turned into as many rows as there are
        dimensions (the triangle of a QR factorisation), which have the same scatter.
        """
        sums = vectors.sum(axis=0)
        parts = _centred(vectors, _mean(len(vectors), sums))
        self.add(len(vectors), sums, np.linalg.qr(parts, mode="r") if len(parts) > parts.shape[1] else parts)

    def row(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([self.n]), pa.array([self.sums.tolist()], pa.list_(pa.int64())),
             pa.array([self.scales.tolist()], pa.list_(pa.float64())),
             pa.array([self.directions.ravel().tolist()], pa.list_(pa.float64()))],
            names=["part", "n", "sums", "scales", "directions"])


def _mean(n: int, sums: np.ndarray) -> np.ndarray:
    """The mean as whole numbers and the fractions above them, so that large means lose no digits."""
    return np.stack([sums // n, sums % n / n])


def _centred(vectors: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return (vectors - mean[0].astype(np.int64)).astype(np.float64) - mean[1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _merged(spectra: DataFrame) -> Spectrum:
    """The spectrum of all tasks' vectors, merged in groups until one is left."""
    def merge(table: pa.Table) -> pa.Table:
        whole = None
        for row in table.to_pylist():
            size = len(row["sums"])
            directions = np.array(row["directions"]).reshape(size, size)
            scales, sums = np.maximum(row["scales"], 0), np.array(row["sums"], np.int64)
            if whole is None:
                whole = Spectrum(row["n"], sums, scales, directions)
            else:
                whole.add(row["n"], sums, (directions * np.sqrt(scales)).T)
        return pa.Table.from_batches([whole.row(min(table["part"].to_pylist()))])

    spectra = stored(spectra, "spectra")
    count = spectra.count()
    while count > 1:
        count = -(-count // MERGED_AT_ONCE)
        place = F.pmod(F.xxhash64("part"), F.lit(count))
        spectra = stored(spectra.groupBy(place).applyInArrow(merge, SPECTRUM), "spectra")
        count = spectra.count()
    row = spectra.first()
    return Spectrum(row.n, np.array(row.sums, np.int64), np.array(row.scales), np.array(row.directions).reshape(len(row.sums), -1))


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' coordinates in ``basis``, summed in Spark."""
    size = basis.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            coordinates = _centred(_matrix(batch["vector"]), mean) @ basis
            total += coordinates.T @ coordinates
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]), dtype=np.int32)), pa.array(total[upper])], names=["place", "value"])

    sums = vectors.select("vector").mapInArrow(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    covariance = np.zeros((size, size))
    for place, value in sums.collect():   # size x size numbers at most
        covariance[upper[0][place], upper[1][place]] = covariance[upper[1][place], upper[0][place]] = value / n
    return covariance


def on_grid(embeddings: DataFrame, steps: int = 64, origin: int = 1_000_000) -> DataFrame:
    """(vec_id, vector) with every entry as a whole number of 1/``steps`` above
    ``-origin / steps``. Vectors that are null or hold a null, infinite or
    undefined entry are left out."""
    entry = lambda x: x.cast("double")
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(entry(x)) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(steps)) * entry(x)) + F.lit(origin).cast("bigint"))
    return embeddings.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("vector"))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Coordinates of each vector along the principal components, with unit variance.

    ``vectors`` has (vec_id, vector array<bigint>). Returns per row vec_id, ``n``
    (number of vectors), ``deviation`` (squared distance from the mean times n
    squared, exact; null beyond the range of a bigint), ``whitened`` and
    ``explained`` (one entry per component, by falling variance; the share of the
    whole variance) and ``identity_error`` (how far the covariance of all
    whitened vectors is from the identity, at most, as measured).

    There are fewer components where the vectors have fewer dimensions or do not
    vary in all of them, so a single vector or equal ones have none. Vectors of
    another length than most take no part; ties go to the longer ones. Repeated
    rows count each; an empty table gives an empty result; further columns are
    not read. The driver and every task hold square matrices of the dimensions only.
    """
    size = vectors.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None or size["size"] == 0:
        return vectors.where("false").selectExpr("vec_id", "0L as n", "0L as deviation", "array(0D) as whitened",
                                                 "array(0D) as explained", "0D as identity_error")
    vectors = vectors.where(F.size("vector") == size["size"]).select("vec_id", "vector")

    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.none(size["size"])
        for batch in batches:
            if batch.num_rows:
                own.add_vectors(_matrix(batch["vector"]))
        if own.n:
            yield own.row(TaskContext.get().partitionId())

    found = _merged(vectors.mapInArrow(spectrum, SPECTRUM))
    n, sums, mean = found.n, found.sums, _mean(found.n, found.sums)
    variances, turn = np.linalg.eigh(_covariance(vectors, n, mean, found.directions))
    variances, directions = variances[::-1], (found.directions @ turn)[:, ::-1]
    kept = np.flatnonzero(variances[:components] > LEAST_VARIANCE * max(variances[0], 0))
    scaled = directions[:, kept] / np.sqrt(variances[kept])
    error = np.abs(_covariance(vectors, n, mean, scaled) - np.eye(len(kept))).max(initial=0) if len(kept) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"])
            apart = n * (rows - sums // n) - sums % n
            beyond = (apart.astype(np.float64) ** 2).sum(axis=1) > 9.2e18
            whitened = _centred(rows, mean) @ scaled
            ends = np.arange(len(rows) + 1, dtype=np.int32) * len(kept)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array((apart ** 2).sum(axis=1), mask=beyond),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    schema = StructType([vectors.schema["vec_id"]]).add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))
    explained = (variances[kept] / variances.sum()).tolist()
    return vectors.mapInArrow(project, schema).select(
        "vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))
