"""Whiten vectors: uncorrelated components of unit variance, from the singular values of the centred rows.

The covariance matrix is never formed, as squaring would cost half of the
digits.  Each task reduces its centred rows to a small triangle by block-wise
QR, and the triangles of all tasks are merged in the same way.  The last one
becomes bidiagonal by Householder reflections; the differential quotient
difference transform with shifts finds its singular values to high relative
accuracy, and twisted factorisations give the direction of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Directions whose singular values are this close, relative to their size, are kept orthogonal explicitly.
CLOSE = 1e-3
#: Tasks that merge triangles; so many of them reach the driver.
MERGES = 16


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and V, where the square ``matrix`` is U B V' for some orthogonal U."""
    a, n = matrix.copy(), len(matrix)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(n - 1):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        w = reflector(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
        v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One differential qd transform: new q and e, and its remainders; None if ``shift`` is above the least eigenvalue."""
    d, new_q, new_e, rest = q[0] - shift, [], [], []
    for k, step in enumerate(e):
        if d < 0:
            return None
        rest.append(d)
        new_q.append(d + step)
        ratio = q[k + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(step * ratio)
        d = d * ratio - shift if new_q[-1] else q[k + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e, [*rest, d])


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling.

    Remainders of a transform without shift bound the least eigenvalue from both sides: it is at most the
    least remainder, and at least the reciprocal of the sum of their reciprocals.  The first is tried as the
    shift, less a little; the second is always safe.
    """
    q, e, total, found = (diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0, []
    while q:
        while e and e[-1] > (EPS / 4) ** 2 * (total + q[-1]) and e[-1] > 1e-300:
            q, e, rest = shifted(q, e, 0.0)
            least = min(rest)
            if least <= 0:
                continue
            for shift in (least * (1 - 1e-3), (1 - 1e-12) / sum(1 / r for r in rest)):
                moved = shifted(q, e, shift)
                if moved and total + shift > total:
                    q, e, _ = moved
                    total += shift
                    break
        found.append(total + q.pop())
        if e:
            e.pop()
    return np.sort(found)[::-1]


def twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors that nearly solve B'Bz = value * z, one for each place of the twist, and their residuals."""
    n = len(diagonal)
    d = np.maximum(diagonal ** 2, 1e-300)
    low = above * diagonal[:-1] / d[:-1]
    tiny = EPS * EPS * max(value, d.max()) + 1e-300
    down, up = np.zeros(n), np.zeros(n)
    left, right = np.zeros(n), np.zeros(n)
    down[0], up[-1] = -value, d[-1] - value
    for k in range(n - 1):
        pivot = down[k] + d[k] or tiny
        left[k] = d[k] * low[k] / pivot
        down[k + 1] = left[k] * low[k] * down[k] - value
    for k in range(n - 2, -1, -1):
        pivot = d[k] * low[k] ** 2 + up[k + 1] or tiny
        right[k] = low[k] * d[k] / pivot
        up[k] = up[k + 1] * d[k] / pivot - value
    vectors = np.eye(n)
    with np.errstate(over="ignore", invalid="ignore"):
        for k in range(n - 2, -1, -1):
            vectors[k, k + 1:] = -left[k] * vectors[k + 1, k + 1:]
        for k in range(n - 1):
            vectors[k + 1, :k + 1] = -right[k] * vectors[k, :k + 1]
        sizes = np.linalg.norm(vectors, axis=0)
        residuals = np.abs(down + up + value) / sizes
        usable = np.isfinite(sizes) & np.isfinite(residuals)
        return np.where(usable, vectors / sizes, 0.0), np.where(usable, residuals, np.inf)


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, one column for each of ``values``, which fall."""
    found, near = np.zeros((len(diagonal), len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * values[k - 1]:
            near = k
        vectors, residuals = twisted(diagonal, above, value)
        basis = found[:, near:k]
        for _ in range(2):
            vectors = vectors - basis @ (basis.T @ vectors)
        sizes = np.linalg.norm(vectors, axis=0)
        best = np.argmin((residuals + EPS * value) / np.maximum(sizes, 1e-300))
        found[:, k] = vectors[:, best] / sizes[best]
    return found


def rows_of(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def total(rows: DataFrame, values, kind: str) -> np.ndarray:
    """Sum ``values(vectors)``, an array for each batch of rows, over all rows."""
    def run(batches):
        part = None
        for batch in batches:
            if batch.num_rows:
                more = values(rows_of(batch["x"]))
                part = more if part is None else part + more
        if part is not None:
            yield pa.RecordBatch.from_pydict({"v": pa.array([part])})
    sums = rows.select("x").mapInArrow(run, f"v array<{kind}>").select(F.posexplode("v").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v"))
    return np.array([r.v for r in sums.orderBy("at").collect()])


def triangles(prepare):
    """Reduce all rows of a task, after ``prepare``, to one triangle with the same inner products."""
    def run(batches):
        kept = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                rows = prepare(rows_of(batch.column(0).slice(start, 4096)))
                kept = np.linalg.qr(rows if kept is None else np.vstack([kept, rows]), mode="r")
        if kept is not None:
            yield pa.RecordBatch.from_pydict({"x": pa.array(list(kept))})
    return run


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with sums ``sums``; ``explained`` are shares of the total variance."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes


def common_length(vectors: DataFrame) -> int:
    """The most frequent length of ``x``, the greater of equally frequent ones; 0 for no vectors."""
    sizes = vectors.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n")).where("d > 0")
    most = sizes.orderBy(F.desc("n"), F.desc("d")).first()
    return most["d"] if most else 0


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Find the whitening of integer vectors ``x`` of one length; None without any variance.

    Sums are exact.  Components whose variance is nothing but rounding are left out.
    """
    counted = total(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "bigint")
    if not len(counted):
        return None
    model = Whitening(int(counted[0]), counted[1:], np.zeros((0, 0)), np.zeros(0))
    width = f"x array<double>"
    parts = vectors.select("x").mapInArrow(triangles(model.centred), width).repartition(MERGES).mapInArrow(triangles(lambda x: x), width)
    last = np.linalg.qr(np.vstack([np.zeros((len(model.sums), len(model.sums))), *(np.array([r.x]) for r in parts.collect())]), mode="r")
    diagonal, above, v = bidiagonal(last)
    values = squared_singular_values(diagonal, above)
    kept = values[:components][values[:components] > (len(values) * EPS) ** 2 * values[0]] if values[0] > 0 else values[:0]
    if not len(kept):
        return None
    axes = v @ directions(diagonal, above, kept) / np.sqrt(kept / model.n)
    return Whitening(model.n, model.sums, axes, kept / values.sum())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of all whitened vectors differs from the identity."""
    k = model.axes.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
    sums = total(vectors, moments, "double") / model.n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten integer vectors: one row for each vector and component.

    ``vectors`` has ``id`` and ``x``, an array of integers.  Null vectors,
    vectors with null entries, and those of another than the most frequent
    length are left out.  Returns id, component (from 1, by falling variance),
    n, deviation (exact sum over dimensions of ``(n * x - sum)`` squared, which
    must stay below 2 ** 63), whitened, explained (share of all variance) and
    identity_error, measured on all rows.  No variance at all gives no rows.
    """
    whole = vectors.where(F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull()))
    whole = whole.where(F.size("x") == common_length(whole)).select("id", F.col("x").cast("array<bigint>").alias("x"))
    model = fit(whole, components)
    if model is None:
        return whole.where("false").selectExpr("id", "1 AS component", "1L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error")
    error = identity_error(whole, model)

    def project(x: pa.Array) -> pa.Array:
        rows = rows_of(x)
        away = model.n * rows - model.sums
        if len(rows) and (away.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
            raise OverflowError("a deviation does not fit 64 bits")
        return pa.StructArray.from_arrays([pa.array((away ** 2).sum(axis=1), pa.int64()), pa.array(list(model.apply(rows)), pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])
    white = whole.select("id", F.arrow_udf(project, "struct<deviation:bigint,whitened:array<double>>")("x").alias("w"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (white.select("id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
