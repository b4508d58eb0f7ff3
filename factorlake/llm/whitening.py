"""Whitening of vectors by an incremental eigendecomposition.

Each partition keeps the spectrum of its vectors' scatter around their mean and
updates it by centred rank-one terms: the new eigenvalues solve a secular equation,
and directions that a term hardly touches are set aside first (deflation). Spectra are
joined in the same way, one rank-one term for each direction. Last, a Rayleigh-Ritz
step measures the scatter of all vectors in the basis found and corrects it.

Vectors are laid on a grid, so that equal ones are equal exactly and their sums are
whole numbers. Copies of a vector count once for the spectrum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.tables import read_table, stored

FARTHEST = 1 << 30
JOINS = (256, 1)
_SPECTRUM = "n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising poles, and the matrix poles - roots.

    Each root is found as a distance from its nearer pole, so that the differences keep their leading digits.
    """
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    right = (1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) < 0) & (np.arange(len(poles)) < len(poles) - 1)
    origin = np.where(right, ends, poles)
    apart = poles[:, None] - origin
    low, high = np.where(right, middle - ends, 0.0), np.where(right, 0.0, ends - poles)
    for _ in range(60):
        x = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (weights[:, None] / (apart - x)).sum(axis=0) < 0
        low, high = np.where(below, x, low), np.where(below, high, x)
    x = (low + high) / 2
    differences = apart - x
    differences[differences == 0] = np.finfo(float).tiny
    return origin + x, differences


def rank_one(values: np.ndarray, vectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(term, term)``."""
    order = np.argsort(values)
    values, vectors = values[order], vectors[:, order]
    z = vectors.T @ term
    least = 8 * np.finfo(float).eps * max(np.abs(values).max(), z @ z)
    moved = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > least)
    if (np.diff(values[moved]) <= least).any():  # equal eigenvalues: turn their directions so that only one is touched
        for i, j in zip(moved[:-1], moved[1:], strict=True):
            if values[j] - values[i] <= least:
                length = np.hypot(z[i], z[j])
                cos, sin = z[j] / length, z[i] / length
                vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[cos, sin], [-sin, cos]])
                z[i], z[j] = 0.0, length
        moved = moved[z[moved] != 0]
    if not len(moved):
        return values, vectors
    poles = values[moved]
    roots, differences = secular_roots(poles, z[moved] ** 2)
    gaps = poles - poles[:, None]
    np.fill_diagonal(gaps, 1.0)
    fitted = np.sqrt(np.abs(np.prod(differences / gaps, axis=1)))  # the term for which these roots are exact
    turned = np.copysign(fitted, z[moved])[:, None] / differences
    vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
    values[moved] = roots
    return values, vectors


@dataclass
class Spectrum:
    """``n`` vectors with their sums; eigenvalues and eigenvectors (columns) of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    @classmethod
    def of_row(cls, row: dict) -> Spectrum:
        size = len(row["sums"])
        return cls(row["n"], np.array(row["sums"], np.int64), np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(size, size))

    def to_table(self) -> pa.Table:
        columns = {"n": [self.n], "sums": [self.sums], "eigenvalues": [self.values], "eigenvectors": [self.vectors.ravel()]}
        return pa.table(columns)

    def _include(self, n: int, sums: np.ndarray, terms: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter is the sum of the terms' outer products."""
        if self.n and n:
            between = (sums / n - self.sums / self.n) * np.sqrt(self.n * n / (self.n + n))
            terms = np.vstack([terms, between])
        for term in terms:
            self.values, self.vectors = rank_one(self.values, self.vectors, term)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, block: np.ndarray) -> None:
        """Add the rows of a block; many rows are first reduced to as many terms as they have dimensions."""
        centred = block - block.mean(axis=0)
        self._include(len(block), block.sum(axis=0), np.linalg.qr(centred, mode="r") if len(block) > block.shape[1] else centred)

    def join(self, other: Spectrum) -> None:
        self._include(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def spectrum(points: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows of ``point``, joined over partitions in two levels."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                own.add(matrix(batch.column(0), size))
        if own.n:
            yield own.to_table().to_batches()[0]

    def joined(rows: pa.Table) -> pa.Table:
        first, *others = map(Spectrum.of_row, rows.drop_columns("part").to_pylist())
        for other in others:
            first.join(other)
        return first.to_table()

    found = points.select("point").mapInArrow(fold, _SPECTRUM).withColumn("part", F.spark_partition_id())
    for parts in JOINS:
        found = found.withColumn("part", F.col("part") % parts).groupBy("part").applyInArrow(joined, _SPECTRUM).withColumn("part", F.spark_partition_id())
    row = found.drop("part").first()
    return Spectrum.of_row(row.asDict()) if row else Spectrum.empty(size)


def centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Points minus the mean, without losing digits to the size of either."""
    whole, rest = np.divmod(sums, n)
    return (points - whole) - rest / n


def covariance(points: DataFrame, found: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of all points in the given basis (columns), summed over partitions."""
    size, width = basis.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            seen = centred(matrix(batch.column(0), size), found.n, found.sums) @ basis
            total += np.vstack([seen.T @ seen, seen.sum(axis=0)])
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = points.select("point").mapInArrow(sums, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros((width + 1, width))
    for cell, value in cells.collect():
        total.flat[cell] = value
    mean = total[-1] / found.n
    return total[:-1] / found.n - np.outer(mean, mean)


@dataclass
class Whitener:
    """Directions of falling variance; ``explained`` is each one's share of the whole variance."""

    spectrum: Spectrum
    basis: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(points: DataFrame, size: int, components: int) -> Whitener:
    """Fit on ``point``, an array of ``size`` whole numbers in each row. Directions without variance are left out."""
    found = spectrum(points, size)
    if not found.n:
        return Whitener(found, np.zeros((size, 0)), np.zeros(0), 0.0)
    start = np.linalg.qr(found.vectors)[0]
    values, turn = np.linalg.eigh(covariance(points, found, start))
    values, vectors = values[::-1], (start @ turn)[:, ::-1]
    kept = np.flatnonzero(values > size * np.finfo(float).eps * max(values[0], 0))[:components]
    basis = vectors[:, kept] / np.sqrt(values[kept])
    error = np.abs(covariance(points, found, basis) - np.eye(len(kept))).max(initial=0.0)
    return Whitener(found, basis, values[kept] / values.sum(), float(error))


def on_grid(vector: Column, steps: int) -> Column:
    """Whole numbers of steps, rounded down; components beyond ``FARTHEST`` steps count as that far."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c * steps, F.lit(float(FARTHEST))), F.lit(float(-FARTHEST)))).cast("int"))


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", steps: int = 64, components: int = 16) -> DataFrame:
    """Uncorrelated components of unit variance for each vector, those of most variance first.

    Vectors are taken in steps of 1 / ``steps``. Null ones and those with a null or non-finite
    component are left out, as are vectors of another length than most have. Repeated rows stay, but equal
    vectors count once for the fit. Returns the id, ``whitened`` and ``explained`` (arrays of up to ``components``
    numbers, fewer where the vectors span fewer directions), ``n`` (distinct vectors), ``deviation`` (squared distance from the mean
    in steps, times n squared, exact; null beyond a long) and ``identity_error``, the largest
    entry by which the covariance of the whitened distinct vectors misses the identity.
    """
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"), F.size(embedding).alias("length")).where(F.col(embedding).isNotNull() & finite)
    longest = rows.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    size = longest["length"] if longest else 0
    placed = rows.where(F.col("length") == size).select("id", on_grid(F.col("vector"), steps).alias("point"))
    points = stored(placed.select("point").distinct(), "distinct-vectors")
    model = fit(points, size, components) if size else Whitener(Spectrum.empty(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums, basis = model.spectrum.n, model.spectrum.sums, model.basis

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = matrix(batch.column(1), size) if size else np.zeros((batch.num_rows, 0), np.int64)
            whole, rest = np.divmod(sums, max(n, 1))
            far = n * (own - whole) - rest
            exact = (far.astype(float) ** 2).sum(axis=1) < 2.0**62
            white = centred(own, max(n, 1), sums) @ basis
            out = [batch.column(0), pa.array(list(white), pa.list_(pa.float64())), pa.array((far**2).sum(axis=1), mask=~exact)]
            yield pa.record_batch(out, ["id", "whitened", "deviation"])

    kind = vectors.schema[vec_id].dataType.simpleString()
    out = placed.mapInArrow(project, f"id {kind}, whitened array<double>, deviation long")
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return out.select(F.col("id").alias(vec_id), "whitened", explained.alias("explained"), F.lit(n).cast("long").alias("n"), "deviation", F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of all embeddings, one row for each component."""
    found = whiten(read_table(spark, folder, "embeddings")).select("*", F.posexplode("whitened").alias("at", "value"))
    share = F.element_at("explained", F.col("at") + 1)
    return found.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"), share.alias("explained"), "identity_error")
