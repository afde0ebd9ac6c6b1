"""Whitening of embeddings: principal components built up by rank-one updates and refined on all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from docketlens.llm.storage import stored
from docketlens.llm.vectors import matrix, usable

#: Partial results that one task joins.
FAN_IN = 16
_EPS = np.finfo(float).eps


def add_outer_product(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a symmetric matrix after v v' was added to it, from those before.

    Directions that v does not touch, and all but one of the directions that share an eigenvalue, keep what they have.
    The other eigenvalues are the roots of the secular equation, one between each two of the old ones; they are found as
    distances from the nearer of these, which keeps the eigenvectors orthogonal.
    """
    z = vectors.T @ v
    total = z @ z
    small = 8 * _EPS * max(values[-1], total)
    if total <= small:
        return values, vectors
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= small):
        # Turn the pair so that v lies in the second direction only.
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    moved = np.abs(z) * np.sqrt(total) > small
    d, z = values[moved], z[moved]
    square, last = z * z, len(d) - 1
    gap = np.append(np.diff(d), square.sum())
    far = 1 + (square / (d - d[:, None] - gap[:, None] / 2)).sum(axis=1) < 0
    far[last] = False
    poles = d - np.where(far, np.append(d[1:], 0.0), d)[:, None]
    half = np.where(np.arange(len(d)) == last, gap, gap / 2)
    low, high = np.where(far, -half, 0.0), np.where(far, 0.0, half)
    for _ in range(60):
        middle = (low + high) / 2
        above = 1 + (square / (poles - middle[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    root = (low + high) / 2
    distance = poles - root[:, None]
    between = d[:, None] - d
    np.fill_diagonal(between, 1.0)
    # The vector for which the computed roots are exact.
    exact = np.sqrt(np.abs(np.prod(distance / between, axis=0))) * np.sign(z)
    turn = (exact / distance).T
    vectors[:, moved] = vectors[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    values = values.copy()
    values[moved] = np.where(far, np.append(d[1:], 0.0), d) + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, exact sums and mean of some rows, and the eigenvalues and eigenvectors of their scatter around the mean."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(dims: int) -> Spectrum:
        return Spectrum(0, np.zeros(dims, np.int64), np.zeros(dims), np.zeros(dims), np.eye(dims))

    def _join(self, n: int, sums: np.ndarray, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add n rows with this mean, whose centred scatter is that of the given rows around zero."""
        shift = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        for row in (*rows, shift):
            self.values, self.vectors = add_outer_product(self.values, self.vectors, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Add rows. More rows than dimensions are first turned into as many as there are dimensions, with equal scatter."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        self._join(len(rows), rows.sum(axis=0), mean, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        self._join(other.n, other.sums, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T[other.values > 0])

    def packed(self) -> bytes:
        return np.int64(self.n).tobytes() + b"".join(x.tobytes() for x in (self.sums, self.mean, self.values, self.vectors))

    @staticmethod
    def unpacked(data: bytes, dims: int) -> Spectrum:
        head, rest = np.frombuffer(data, np.int64, dims + 1), np.frombuffer(data, float, offset=8 * (dims + 1))
        return Spectrum(int(head[0]), head[1:], rest[:dims], rest[dims:2 * dims], rest[2 * dims:].reshape(dims, dims))


def _reduced(rows: DataFrame, each: Callable[[Iterator[np.ndarray]], bytes], join: Callable[[list[bytes]], bytes]) -> bytes:
    """each over the vectors of every partition, then join over groups of results, until one is left."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (matrix(b["vector"], np.int64) for b in batches if b.num_rows)
        first = next(blocks, None)
        if first is not None:
            data = each(x for part in ((first,), blocks) for x in part)
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([data], pa.binary())], ["part", "data"])

    def group(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        return pa.table([pa.array([table["part"][0].as_py() // FAN_IN], pa.int64()), pa.array([join(table["data"].to_pylist())], pa.binary())], ["part", "data"])

    parts = stored(rows.select("vector").mapInArrow(partition, "part long, data binary"), "partials")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts, last = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(group, "part long, data binary"), last // FAN_IN
    return parts.first()["data"]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the rows it was fitted on: their number and exact sums, and their principal components.

    values are the components' variances, falling; vectors has one unit eigenvector per column; trace is the variance
    over all dimensions.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Rows of integers as whitened components; a component without variance is not a number."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return (self.n * rows - self.sums) / self.n @ self.vectors / np.where(self.values > 0, np.sqrt(np.maximum(self.values, 0)), np.nan)


def _sum_of_products(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    def each(blocks: Iterator[np.ndarray]) -> bytes:
        return sum((y.T @ y for y in map(of, blocks)), np.zeros((width, width))).tobytes()

    total = _reduced(rows, each, lambda parts: sum(np.frombuffer(x) for x in parts).tobytes())
    return np.frombuffer(total).reshape(width, width)


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Principal components of rows (vector array<long>), every row counted once; None for no rows.

    Each partition keeps the spectrum of its rows and changes it by centred rank-one updates; spectra are joined in the
    same way, several to a task. The last spectrum's eigenvectors are a basis of the whole space. One more pass takes the
    rows' covariance in that basis, where it is all but diagonal, and its eigenvectors correct what the updates rounded.
    The driver holds one square matrix of the dimensions. All vectors must have one length.
    """
    first = rows.first()
    if first is None:
        return None
    dims = len(first["vector"])

    def spectrum(blocks: Iterator[np.ndarray]) -> bytes:
        total = Spectrum.empty(dims)
        for rows in blocks:
            total.add(rows)
        return total.packed()

    def joined(parts: list[bytes]) -> bytes:
        total, *others = (Spectrum.unpacked(x, dims) for x in parts)
        for other in others:
            total.merge(other)
        return total.packed()

    rough = Spectrum.unpacked(_reduced(rows, spectrum, joined), dims)
    n, sums = rough.n, rough.sums
    basis = np.linalg.qr(rough.vectors[:, ::-1])[0]
    inner = _sum_of_products(rows, lambda x: (n * x - sums) / n @ basis, dims) / n
    values, turn = np.linalg.eigh(inner)
    trace, values, vectors = float(np.trace(inner)), values[::-1][:components], (basis @ turn)[:, ::-1][:, :components]
    # What rounding leaves of a direction without variance is none.
    values = np.where(values > dims * _EPS * max(values[0], 0), values, 0.0)
    return Whitening(n, sums, values, vectors * np.where(vectors.sum(axis=0) < 0, -1, 1), trace)


def identity_error(rows: DataFrame, model: Whitening) -> float | None:
    """Largest absolute entry of the whitened rows' covariance minus the identity, over components with variance."""
    live = int((model.values > 0).sum())
    if not live:
        return None
    covariance = _sum_of_products(rows, lambda x: model.scaled(x)[:, :live], live) / model.n
    return float(np.abs(covariance - np.eye(live)).max())


def whiten(rows: DataFrame, model: Whitening, by: str = "vec_id") -> DataFrame:
    """One row per row (by, vector array<long>) and component: by, component from 1, deviation and whitened.

    deviation is the sum over dimensions of (n * x - sum)^2, exact; where it does not fit in 64 bits, it is null. A
    component without variance has null as whitened.
    """
    k = len(model.values)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], np.int64)
            off = model.n * x - model.sums
            deviation = pa.array((off * off).sum(axis=1), mask=(off.astype(float) ** 2).sum(axis=1) >= 2.0**63)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch[by].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), deviation.take(pa.array(each)),
                pa.array(model.scaled(x).ravel(), from_pandas=True)], [by, "component", "deviation", "whitened"])

    kind = rows.schema[by].dataType.simpleString()
    return rows.select(by, "vector").mapInArrow(scale, f"{by} {kind}, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted on the distinct vectors in steps of 1/64.

    Vectors that are null or hold null or non-finite components take no part.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    rows = rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * 64).cast("long") + 1000000).alias("vector"))
    distinct = stored(rows.select("vector").distinct(), "vectors")
    model = fit_whitening(distinct)
    if model is None:
        empty = "n long, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id long, component int, {empty}, deviation long, whitened double").select(
            "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    explained = F.element_at(F.array(*(F.lit(float(e / model.trace) if model.trace else None).cast("double") for e in model.values)), F.col("component"))
    return whiten(rows, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(identity_error(distinct, model)).cast("double").alias("identity_error"))
