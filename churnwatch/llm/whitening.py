"""Embedding whitening: leading principal components with unit variance and no correlation.

The covariance of the vectors is never built up.  A block of directions Q is multiplied by it instead, in one pass over
the rows that adds up y (y Q) for every centred row y.  A Chebyshev polynomial of the covariance, made of a recurrence
of such passes, damps the part of the spectrum that isn't wanted.  QR and Rayleigh-Ritz steps then turn what is left
into eigenvectors, and the rounds go on until their residuals prove them.

Each pass brings as many rows to the driver as a vector has components, whatever the number of vectors.

Vectors hold whole numbers, so sums and deviations are exact, and rows are centred before anything is squared.

Defined cases: vectors that are null or hold nulls take no part; directions in which all vectors agree have no
component; equal rows count each time; without vectors the result is empty; vectors of different lengths are an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.llm.tables import written

#: Directions carried along beside the wanted ones; they keep the last wanted ones apart from the rest.
SPARE = 16
DEGREE = 12
#: Powers of e by which a polynomial may raise the first wanted direction above the last.
MOST_APART = 16
#: Steps that find where the spectrum begins.
FLOOR_STEPS = 6
MOST_ROUNDS = 60


@dataclass
class Whitening:
    """What a fit knows: components are columns, sorted by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _whole(vectors: DataFrame, vector: str) -> DataFrame:
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double") -> np.ndarray:
    """The sum of ``partial``, a matrix of so many columns, over blocks of vectors; its rows are added up apart from one another."""
    names = [f"c{i}" for i in range(columns)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = partial(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T)], ["place", *names])

    parts = rows.select("vector").mapInArrow(run, "place int, " + ", ".join(f"{n} {kind}" for n in names))
    return parts.groupBy("place").sum(*names).toPandas().sort_values("place").drop(columns="place").to_numpy()


def _damped(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float, top: float, last: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times the block: at most 1 between low and high, and steep above."""
    centre, half = (high + low) / 2, (high - low) / 2
    steep = np.arccosh(np.maximum(1, (np.array([top, last]) - centre) / half))
    degree = int(np.clip(MOST_APART / max(steep[0] - steep[1], 1e-9), 2, DEGREE))  # else rounding errors along the first drown the last
    scale = first = half / (top - centre)
    before, now = block, (times(block) - centre * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (times(now) - centre * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def _floor(times: Callable[[np.ndarray], np.ndarray], width: int, rng: np.random.Generator) -> float:
    """About where the spectrum begins, from a few Lanczos steps; hardly ever too high."""
    v = [np.linalg.qr(rng.standard_normal((width, 1)))[0]]
    diagonal, beside = [], []
    for _ in range(min(FLOOR_STEPS, width)):
        w = times(v[-1])
        diagonal.append((v[-1].T @ w).item())
        basis = np.hstack(v)
        w = w - basis @ (basis.T @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        v.append(w / beside[-1])
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1])


def leading_components(times: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors of the matrix that ``times`` multiplies by."""
    rng = np.random.default_rng(seed)
    block = np.linalg.qr(rng.standard_normal((width, min(width, count + SPARE))))[0]
    low, before = _floor(times, width, rng) if block.shape[1] < width else 0.0, np.inf
    sure, found = np.zeros((width, 0)), np.zeros(0)

    def apart(x: np.ndarray) -> np.ndarray:
        return x - sure @ (sure.T @ x)

    for _ in range(MOST_ROUNDS):
        image = apart(times(block))
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.linalg.norm(image - block * values, axis=0)
        away = np.abs(np.subtract.outer(np.concatenate([found, values]), values))
        np.fill_diagonal(away[len(found):], np.inf)
        # an eigenvector is off by at most residual / gap; equal eigenvalues leave their vectors free, so there the residual alone decides
        certain = (off <= 1e-11 * away.min(0)) | (off <= 1e-13 * np.concatenate([found, values])[0])
        ready = len(off) if certain.all() else int(certain.argmin())
        sure, found = np.hstack([sure, block[:, :ready]]), np.concatenate([found, values[:ready]])
        if len(found) >= count:
            order = np.argsort(-found, kind="stable")[:count]
            return found[order], sure[:, order]
        block, values, left = block[:, ready:], values[ready:], off[ready:ready + count - len(found)].max()
        if not ready and left > 0.3 * before:  # something below the floor grew along; there is nothing below 0
            low /= 2
        before = left
        high = max(low + 0.95 * (values[-1] - low), low + 1e-9 * values[0])
        block = _damped(lambda q: apart(times(q)), block, low, high, values[0], values[count - len(found) - 1])
        block = np.linalg.qr(apart(block))[0]
    raise ArithmeticError(f"components are still off by {before:g} after {MOST_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, count: int = 32, vector: str = "vector") -> Whitening:
    """Up to ``count`` components of all vectors, which hold whole numbers."""
    rows = written(_whole(vectors, vector).select(F.col(vector).cast("array<long>").alias("vector")), "whitening-rows")
    size = rows.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("width")).first()
    if not size.n or not size.width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    if size.least != size.width:
        raise ValueError(f"vectors have {size.least} to {size.width} components")
    n = size.n
    sums = _summed(rows, lambda x: x.sum(0, dtype=np.int64)[:, None], 1, "long")[:, 0]
    centred = lambda x: (n * x - sums) / n

    def times(block: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            y = centred(x)
            return y.T @ (y @ block)

        return _summed(rows, partial, block.shape[1]) / n

    total = float(_summed(rows, lambda x: (centred(x) ** 2).sum(0)[:, None], 1).sum() / n)
    if not total:
        return Whitening(n, sums, np.zeros((size.width, 0)), np.zeros(0), 0.0, 0.0)
    values, components = leading_components(times, size.width, min(count, size.width))
    varied = values > 1e-12 * total
    values, components = values[varied], components[:, varied]
    scaled = components / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return w.T @ w

    error = np.abs(_summed(rows, spread, len(values)) / n - np.eye(len(values))).max()
    return Whitening(n, sums, components, values, total, float(error))


def _squares(deviation: np.ndarray) -> np.ndarray:
    """Exact sums of squares by row; beyond 64 bits Python's own integers add them up."""
    if np.abs(deviation).max(initial=0) < (2 ** 63 / max(1, deviation.shape[1])) ** 0.5:
        return (deviation * deviation).sum(1)
    return (deviation.astype(object) ** 2).sum(1)


def whiten(vectors: DataFrame, fit: Whitening, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each whole vector: key, deviation (squared distance of n times the vector from the sums) and whitened."""
    kind = vectors.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    n, sums, scaled = fit.rows, fit.sums, fit.components / np.sqrt(fit.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                off = n * _matrix(batch.column(1)) - sums
                white = (off / n) @ scaled
                places = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(_squares(off).tolist(), pa.decimal128(38, 0)), pa.ListArray.from_arrays(places, white.ravel())],
                    [key, "deviation", "whitened"])

    return _whole(vectors, vector).select(key, F.col(vector).cast("array<long>")).mapInArrow(run, schema)
