"""Whitening of vectors: their leading principal components, each scaled to variance 1.

The covariance is summed in tasks; only it reaches the driver, where spectrum
slicing finds its leading eigenvalues. The signs of the pivots in the
factorisation L D L' of a shifted matrix tell how many eigenvalues lie below
the shift. Such counts isolate each eigenvalue, Rayleigh quotient iteration
then converges on it, and two more counts certify its number.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.vectors import whole_steps

EPS = np.finfo(float).eps


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns from the vectors of one length."""

    #: Vectors seen, and their sum in each dimension.
    n: int
    sums: np.ndarray
    #: Eigenvalues, largest first, and their unit eigenvectors as columns.
    values: np.ndarray
    vectors: np.ndarray
    #: Each eigenvalue's share of the whole variance.
    explained: np.ndarray
    #: The largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole vectors less the mean, times ``n``, so that nothing is rounded."""
        return vectors * self.n - self.sums


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one (Householder reflections)."""
    a = np.array(matrix, float)
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            rest = a[i + 1 :, i + 1 :]
            p = rest @ v * (2 / size)
            w = p - v * (p @ v / size)
            a[i + 1, i] -= v[0]
            a[i, i + 1] = a[i + 1, i]
            rest -= np.outer(v, w) + np.outer(w, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of L D L' of the shifted matrix."""
    least = EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    above, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, b in zip(diagonal, [0.0, *beside], strict=True):
        pivot = d - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from 0 are left out. Equal ones get
    orthogonal vectors from their common space.
    """
    width = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if norm == 0:
        return np.empty(0), np.empty((width, 0))
    form, noise = tridiagonal(matrix), 4 * EPS * norm * np.sqrt(width)
    draw = np.random.default_rng(0)
    values, vectors = [], np.empty((width, 0))
    for number in range(1, min(k, width) + 1):
        low, high = -norm, 2 * norm
        while True:  # until one eigenvalue lies between the bounds and none as near on either side, or they touch
            middle, span = (low + high) / 2, high - low
            here, left, right = count_above(*form, np.array([middle, low - span, high + span]))
            if span <= noise or (left == number and right == number - 1):
                break
            low, high = (middle, high) if here >= number else (low, middle)
        x, value = draw.standard_normal(width), middle
        for _ in range(60):
            try:
                x = np.linalg.solve(matrix - value * np.eye(width), x)
            except np.linalg.LinAlgError:
                value += noise
                continue
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= vectors @ (vectors.T @ x)
            x /= np.linalg.norm(x)
            image = matrix @ x
            quotient = float(x @ image)
            miss = float(np.linalg.norm(image - quotient * x))
            if miss <= noise and low - noise <= quotient <= high + noise:
                break
            value = quotient if low <= quotient <= high else middle
        near = miss + noise
        at_least, more = count_above(*form, np.array([quotient - near, quotient + near]))
        if not more < number <= at_least:
            raise ArithmeticError(f"eigenvalue {number} was not isolated")
        if quotient <= width * EPS * norm:
            break
        values.append(quotient)
        vectors = np.column_stack([vectors, x])
    return np.array(values), vectors


def _by_width(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and matrix of the vectors of each length in a batch."""
    sizes = np.diff(column.offsets.to_numpy())
    for width in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == width)
        yield width, at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit(rows: DataFrame, components: int) -> dict[int, Whitening]:
    """Learn from ``vector`` (array of longs without nulls); vectors of each length count by themselves."""
    width = F.size("vector").alias("width")
    counts = {r["width"]: r["n"] for r in rows.groupBy(width).agg(F.count("*").alias("n")).collect() if r["width"] > 0}
    sums: dict[int, np.ndarray] = {w: np.zeros(w, np.int64) for w in counts}
    for r in rows.select(width, F.posexplode("vector").alias("at", "x")).groupBy("width", "at").agg(F.sum("x").alias("total")).collect():
        sums[r["width"]][r["at"]] = r["total"]
    centres = {w: Whitening(n, sums[w], *[np.empty(0)] * 3, 0.0) for w, n in counts.items()}

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for w, _, vectors in _by_width(batch.column("vector")):
                off = centres[w].centred(vectors) / centres[w].n
                found[w] = found.get(w, 0) + off.T @ off
        for w, matrix in found.items():
            cells = np.flatnonzero(np.tri(w).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), w, np.int32)), pa.array(cells), pa.array(matrix.ravel()[cells])],
                                             names=["width", "cell", "value"])

    learned = {}
    totals = rows.select("vector").mapInArrow(products, "width int, cell long, value double").groupBy("width", "cell").agg(F.sum("value").alias("value"))
    lower = {w: np.zeros(w * w) for w in counts}
    for r in totals.collect():
        lower[r["width"]][r["cell"]] = r["value"]
    for w, seen in centres.items():
        half = lower[w].reshape(w, w) / seen.n
        covariance = half + np.tril(half, -1).T
        values, vectors = leading_eigenpairs(covariance, components)
        # A linear map P turns the covariance V into P' V P.
        scaled = vectors / np.sqrt(values)
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0)
        learned[w] = Whitening(seen.n, seen.sums, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))
    return learned


def whiten(rows: DataFrame, learned: dict[int, Whitening]) -> DataFrame:
    """Every vector's whitened components.

    ``rows`` has ``id`` and ``vector`` (array of longs without nulls); other
    columns are left behind. Returns ``id``, ``n`` (vectors learned from),
    ``deviation`` (sum over the dimensions of the squared distance from the
    mean, times ``n`` squared: exact, and null beyond a long), ``whitened``
    and ``explained`` (an entry for each component) and ``identity_error``.
    Repeated rows and null ids are rows like others. Where all vectors are
    equal there is no component, and the arrays are empty. Vectors without
    entries, or of a length that was not learned, give no row.
    """
    kinds = {"id": rows.schema["id"].dataType.simpleString(), "n": "long", "deviation": "long", "whitened": "array<double>",
             "explained": "array<double>", "identity_error": "double"}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, vectors in _by_width(batch.column("vector")):
                if width not in learned:
                    continue
                own = learned[width]
                off, k = own.centred(vectors), len(own.values)
                wide = (off.astype(float) ** 2).sum(axis=1) > 9.2e18
                scores = (off / own.n) @ (own.vectors / np.sqrt(own.values))
                starts = pa.array(np.arange(len(at) + 1, dtype=np.int32) * k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), pa.array(np.full(len(at), own.n)), pa.array((off * off).sum(axis=1), mask=wide),
                     pa.ListArray.from_arrays(starts, pa.array(scores.ravel())), pa.ListArray.from_arrays(starts, pa.array(np.tile(own.explained, len(at)))),
                     pa.array(np.full(len(at), own.identity_error))], names=list(kinds))

    return rows.select("id", "vector").mapInArrow(project, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Eight whitened components of each of ``embeddings``, in steps of 1/1024, a row for each component."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").where(finite(F.col("embedding")))
    vectors = rows.select(F.col("vec_id").alias("id"), F.transform(whole_steps(F.col("embedding"), 1024), lambda x: x + 100_000).alias("vector"))
    each = whiten(vectors, fit(vectors, 8)).select("*", F.posexplode("whitened").alias("at", "value"))
    return each.select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", F.col("at")).alias("explained"), "identity_error")
