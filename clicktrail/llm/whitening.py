"""Whitening of vectors: new axes along which they vary independently and equally much.

Every task keeps the spectrum of its vectors: their number, sums, and the eigenvalues and
eigenvectors of their scatter.  New vectors, centred on their own mean, change it by
rank-one updates, and one more update accounts for the difference in means.  A
batch of many vectors is first reduced to as few as they have dimensions, by a
triangular factor with the same scatter.  An update solves the secular equation for the new
eigenvalues; directions that it leaves alone are set aside first (deflation).  Spectra
of tasks are combined the same way, a few at a time.

Rounding adds up over many updates, so the vectors are then projected on the axes found,
and the small covariance of those projections gives the final axes (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clicktrail.llm.stored import stored

# Summaries combined in one task.
TOGETHER = 16


def _roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """All roots of 1 + sum(squares / (poles - x)), each as its distance to every pole.

    There is one root above each pole and below the next.  It is sought from the pole that
    lies closer, as a number with full precision however small it is: positive floats
    are ordered like their bits, so the search halves a range of bits.
    """
    count = len(poles)
    gaps = np.append(np.diff(poles), squares.sum())
    middle = (squares[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(axis=0) + 1
    upper = (middle < 0) & (np.arange(count) < count - 1)  # closer to the next pole
    origin = np.arange(count) + upper
    away = poles[:, None] - poles[origin]
    sign = np.where(upper, -1.0, 1.0)
    low = np.zeros(count, np.int64)
    high = np.where(np.arange(count) < count - 1, gaps / 2, gaps).view(np.int64) + 1
    while (high - low > 1).any():
        half = low + (high - low) // 2
        step = sign * half.view(np.float64)
        with np.errstate(divide="ignore", over="ignore"):
            value = 1 + (squares[:, None] / (away - step)).sum(axis=0)
        beyond = (value > 0) != upper  # further from the origin than the root
        high, low = np.where(beyond, half, high), np.where(beyond, low, half)
    return away - sign * np.maximum(low, 1).view(np.float64)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after adding the outer product of `update`."""
    order = np.argsort(values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    parts = update @ vectors
    length = parts @ parts
    if not length:
        return values, vectors
    slack = 8 * np.finfo(float).eps * max(values[-1], length)
    parts[np.abs(parts) * np.sqrt(length) <= slack] = 0.0
    last = None
    for i in np.flatnonzero(parts).tolist():
        # Of two directions with equal eigenvalues, one can be turned away from the update.
        if last is not None:
            size = np.hypot(parts[last], parts[i])
            cos, sin = parts[i] / size, parts[last] / size
            if (values[i] - values[last]) * abs(cos * sin) <= slack:
                turned = cos * vectors[:, last] - sin * vectors[:, i]
                vectors[:, i] = sin * vectors[:, last] + cos * vectors[:, i]
                vectors[:, last] = turned
                own = values[last], values[i]
                values[last] = cos**2 * own[0] + sin**2 * own[1]
                values[i] = sin**2 * own[0] + cos**2 * own[1]
                parts[last], parts[i] = 0.0, size
        last = i
    live = np.flatnonzero(parts)
    poles = values[live]
    away = _roots(poles, parts[live] ** 2)  # pole, root
    # The update for which these roots are exact, so that the new directions are at right angles.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.copysign(np.sqrt(np.abs(np.prod(-away / between, axis=1))), parts[live])
    turn = exact[:, None] / away
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[live] = poles - np.diagonal(away)
    vectors[:, live] = vectors[:, live] @ turn
    return values, vectors


@dataclass
class Spectrum:
    """Number, sums and scatter of vectors; the scatter by eigenvalues and eigenvectors (columns)."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, count: int, sums: np.ndarray, updates: np.ndarray) -> None:
        """Take in vectors whose scatter is the sum of the outer products of `updates`."""
        for update in updates:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, update)
        if self.count:
            shift = sums / count - self.sums / self.count
            weight = np.sqrt(self.count * count / (self.count + count))
            self.values, self.vectors = rank_one_update(self.values, self.vectors, weight * shift)
        self.count, self.sums = self.count + count, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        """Take in whole-numbered vectors."""
        sums = rows.sum(axis=0)
        centred = rows - sums / len(rows)
        self.add(len(rows), sums, centred if len(rows) <= len(sums) else np.linalg.qr(centred, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        self.add(other.count, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self) -> list:
        return [self.count, self.sums.tolist(), self.values.tolist(), self.vectors.ravel().tolist()]

    @classmethod
    def of_row(cls, count: int, sums: list, values: list, vectors: list) -> Spectrum:
        return cls(count, np.array(sums), np.array(values), np.array(vectors).reshape(len(sums), -1))


@dataclass
class Scatter:
    """Number, sums and scatter of vectors; the scatter as a matrix."""

    count: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Scatter:
        return cls(0, np.zeros(size), np.zeros((size, size)))

    def add(self, count: int, sums: np.ndarray, products: np.ndarray) -> None:
        if self.count:
            shift = sums / count - self.sums / self.count
            products = products + np.outer(shift, shift) * (self.count * count / (self.count + count))
        self.count, self.sums, self.products = self.count + count, self.sums + sums, self.products + products

    def add_rows(self, rows: np.ndarray) -> None:
        centred = rows - rows.mean(axis=0)
        self.add(len(rows), rows.sum(axis=0), centred.T @ centred)

    def add_spectrum(self, other: Scatter) -> None:
        self.add(other.count, other.sums, other.products)

    def row(self) -> list:
        return [self.count, self.sums.tolist(), self.products.ravel().tolist()]

    @classmethod
    def of_row(cls, count: int, sums: list, products: list) -> Scatter:
        return cls(count, np.array(sums), np.array(products).reshape(len(sums), -1))


_FIELDS = {
    Spectrum: "count long, sums array<long>, values array<double>, vectors array<double>",
    Scatter: "count long, sums array<double>, products array<double>",
}


def _matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def summarize(rows: DataFrame, column: str, size: int, kind: type, project: Callable = lambda x: x):
    """One summary of `kind` over all vectors of `column`, each as `project` gives it, or None.

    Each task makes one, and then TOGETHER at a time are combined, so only the last one
    comes to the driver.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = kind.empty(size)
        for batch in batches:
            if len(batch):
                total.add_rows(project(_matrix(batch[column])))
        if total.count:
            found = pd.DataFrame([[TaskContext.get().partitionId(), *total.row()]], columns=names)
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        total = kind.empty(size)
        for part in parts.sort_values("part").itertuples(index=False):
            total.add_spectrum(kind.of_row(*part[1:]))
        return pd.DataFrame([[parts["part"].min() // TOGETHER, *total.row()]], columns=names)

    fields = f"part long, {_FIELDS[kind]}"
    names = [f.split()[0] for f in fields.split(", ")]
    parts = stored(rows.select(column).mapInArrow(first, fields))
    while (last := parts.agg(F.max("part")).first()[0]) is not None and last > 0:
        parts = stored(parts.groupBy(F.floor(F.col("part") / TOGETHER)).applyInPandas(combine, fields))
    found = parts.drop("part").first()
    return found and kind.of_row(*found)


@dataclass
class Whitening:
    """How to whiten: vectors less `centre`, turned by `axes` (columns), over the root of `variances`."""

    count: int
    sums: list[int]
    centre: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre) @ self.axes / np.sqrt(self.variances)


def complete_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has no null or non-finite entry, and as many entries as most of these."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    complete = rows.where(~odd & (F.size(column) > 0))
    sizes = complete.groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return complete.where(F.size(column) == most.size) if most else complete


def fit_whitening(rows: DataFrame, column: str = "vector", components: int = 32) -> Whitening | None:
    """Learn from all vectors of whole numbers in `column`, which have one length and no nulls.

    The components are those of the largest variance, from the largest on.  Those without
    any variance are left out, as nothing can be brought to a variance of 1 there.  Without
    vectors there is nothing to learn, and the result is None.
    """
    longest = rows.agg(F.max(F.size(column))).first()[0]
    found = longest and summarize(rows, column, longest, Spectrum)
    if not found:
        return None
    centre, axes = found.sums / found.count, np.linalg.qr(found.vectors)[0]
    seen = summarize(rows, column, longest, Scatter, lambda x: (x - centre) @ axes)
    values, turn = np.linalg.eigh(seen.products / found.count)
    used = np.flatnonzero(values > values[-1] * longest * 1e-14)[::-1][:components]
    return Whitening(found.count, found.sums.tolist(), centre, axes @ turn[:, used], values[used], values[used] / values.sum())


def identity_error(rows: DataFrame, fit: Whitening, column: str = "vector") -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    seen = summarize(rows, column, len(fit.variances), Scatter, fit.apply)
    return float(np.abs(seen.products / seen.count - np.eye(len(fit.variances))).max())


def whiten(vector: Column, fit: Whitening) -> Column:
    """The whitened components of each vector as array<double>."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def compute(vectors: pa.Array) -> pa.Array:
        found = fit.apply(_matrix(vectors)) if len(vectors) else np.zeros((0, len(fit.variances)))
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return compute(vector)


def deviation(vector: Column, fit: Whitening) -> Column:
    """The exact squared distance of a vector from the mean, both multiplied by the number of vectors."""
    gap = F.zip_with(vector, F.lit(fit.sums), lambda x, s: fit.count * x - s)
    return F.aggregate(gap, F.lit(0).cast("long"), lambda total, g: total + g * g)
