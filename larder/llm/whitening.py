"""Whitening of embeddings by accurate singular values.

Entries are first rounded down to multiples of 1 / ``STEPS``, so that sums over
all vectors are exact whole numbers. Every distinct vector counts once. Blocks
of centred vectors are reduced to triangles by QR, and triangles are joined by
QR again until one is left, whose size depends on the number of dimensions only.
Householder reflections make it bidiagonal; the differential quotient-difference
algorithm with shifts (dqds) finds its singular values, and twisted
factorisations the directions that belong to the greatest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.scratch import written

STEPS = 256
COMPONENTS = 4
# Vectors are centred and reduced this many at a time.
BLOCK = 4096
# Triangles joined by one task.
FAN_IN = 16
_EPS = np.finfo(float).eps
_LONG = 1 << 63


# Small dense algebra: one triangle of dimensions x dimensions

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right transform ``w`` of ``r``: ``r @ w`` is orthogonal times bidiagonal."""
    a, size = np.array(r, dtype=float), r.shape[1]
    w = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        length = np.linalg.norm(x)
        if length == 0 or not x[1:].any():
            return None
        v = x.copy()
        v[0] += length if x[0] >= 0 else -length
        return v / np.linalg.norm(v)

    for k in range(size):
        v = reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = reflector(a[k, k + 1 :])
            if v is not None:
                a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
                w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), w


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix in falling order, each to high relative accuracy."""
    found, blocks = [], [([float(v) ** 2 for v in diagonal], [float(v) ** 2 for v in upper], 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        least = 0.0
        while len(q) > 1:
            if e[-1] <= _EPS**2 * (shifted + q[-1]):
                found.append(shifted + q.pop())
                e.pop()
                continue
            cut = next((k for k, v in enumerate(e) if v <= _EPS**2 * shifted), None)
            if cut is not None:
                blocks.append((q[cut + 1 :], e[cut + 1 :], shifted))
                q, e = q[: cut + 1], e[:cut]
                continue
            shift = least * 0.99 if least > _EPS * shifted else 0.0
            # A shift above the least value makes a pivot negative and is tried again, smaller.
            while (step := _shifted_step(q, e, shift)) is None:
                shift = shift / 4 if shift > _EPS * least else 0.0
            q, e, least = step
            shifted += shift
        found.extend(shifted + v for v in q)
    return np.sort(np.array(found))[::-1]


def _shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference sweep and a bound of the least value left; None if the shift is too great."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for k, off in enumerate(e):
        if d < 0:
            return None
        pivot = d + off
        ratio = q[k + 1] / pivot
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for a squared singular value, orthogonal to ``known`` ones.

    The shifted tridiagonal product is factorised from the top and from the
    bottom, and the two are joined where the joint pivot is smallest. Equal
    values have several vectors: then further joints are tried.
    """
    n, tiny = len(diagonal), np.finfo(float).tiny * 2**60
    d, lower = diagonal**2, np.where(diagonal[:-1] != 0, upper / np.where(diagonal[:-1] != 0, diagonal[:-1], 1), 0.0)
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0] = -value
    for k in range(n - 1):
        pivot = s[k] + d[k]
        pivot = pivot if abs(pivot) > tiny else tiny
        down[k] = d[k] * lower[k] / pivot
        s[k + 1] = down[k] * lower[k] * s[k] - value
    p[n - 1] = d[n - 1] - value
    for k in range(n - 2, -1, -1):
        pivot = d[k] * lower[k] ** 2 + p[k + 1]
        pivot = pivot if abs(pivot) > tiny else tiny
        up[k] = lower[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    for joint in np.argsort(np.abs(s + p + value)):
        z = np.zeros(n)
        z[joint] = 1
        for k in range(joint - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(joint, n - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in known:
                z -= (other @ z) * other
        length = np.linalg.norm(z)
        if length > 0.1:
            return z / length
    raise ArithmeticError("no further direction for this singular value")


# Vectors as whole numbers

def whole_numbers(vector: Column) -> Column:
    """Entries times ``STEPS``, rounded down, as packed 64-bit numbers; null if an entry is missing or not finite."""

    @F.pandas_udf("binary")
    def pack(values: pd.Series) -> pd.Series:
        packed = []
        for v in values:
            v = None if v is None else np.floor(np.asarray(v, dtype=float) * STEPS)
            packed.append(None if v is None or not np.isfinite(v).all() else np.clip(v, -(2.0**62), 2.0**62).astype("<i8").tobytes())
        return pd.Series(packed, dtype=object)

    return pack(vector)


def _rows(packed: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype="<i8").reshape(len(packed), size)


@dataclass
class Whitening:
    """What whitens a vector: number and sums of the fitted vectors, directions and their variances."""

    n: int
    sums: np.ndarray  # whole numbers, as Python integers where 64 bits do not hold them
    directions: np.ndarray  # dimensions x components, unit columns by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact."""
        most = max((int(np.abs(x).max()) if x.size else 0) * self.n + max((abs(int(s)) for s in self.sums), default=0), 1)
        return x * self.n - self.sums.astype(np.int64) if most < _LONG else x.astype(object) * self.n - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.offsets(x) / self.n).astype(float) @ (self.directions / np.sqrt(self.variances))


def _sums(fitted: DataFrame, size: int) -> np.ndarray:
    """Exact sum of every dimension; one row per dimension reaches Spark's driver."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=object)
        for batch in batches:
            # Halves of 32 bits cannot overflow in a batch.
            x = _rows(batch["x"], size)
            total += (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        yield pd.DataFrame({"place": np.arange(size), "high": [int(t) >> 32 for t in total], "low": [int(t) & 0xFFFFFFFF for t in total]})

    rows = fitted.mapInPandas(add, "place int, high bigint, low bigint").groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    sums = np.zeros(size, dtype=object)
    for r in rows:
        sums[r["place"]] = r["high"] * (1 << 32) + r["low"]
    return sums


def _triangle(fitted: DataFrame, model: Whitening, size: int) -> np.ndarray:
    """The triangle of a QR decomposition of all centred vectors."""

    def reduce_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, size))
        for batch in batches:
            x = _rows(batch["x"], size)
            for k in range(0, len(x), BLOCK):
                r = np.linalg.qr(np.vstack([r, (model.offsets(x[k : k + BLOCK]) / model.n).astype(float)]), mode="r")
        if len(r):
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "r": [r.tobytes()]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, size))
        for other in rows.sort_values("part")["r"]:
            r = np.linalg.qr(np.vstack([r, np.frombuffer(other).reshape(-1, size)]), mode="r")
        return pd.DataFrame({"part": [rows["part"].min() // FAN_IN], "r": [r.tobytes()]})

    triangles = written(fitted.mapInPandas(reduce_block, "part bigint, r binary"), "triangles")
    while triangles.count() > 1:
        triangles = written(triangles.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(join, "part bigint, r binary"), "triangles")
    r = np.frombuffer(triangles.first()["r"]).reshape(-1, size)
    return np.vstack([r, np.zeros((max(size - len(r), 0), size))])


def _identity_error(fitted: DataFrame, model: Whitening, size: int) -> float:
    """Greatest distance of the whitened vectors' covariance from the identity, measured over all of them."""
    k = len(model.variances)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = model.project(_rows(batch["x"], size))
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    rows = fitted.mapInPandas(moments, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((k + 1) * k)
    for r in rows:
        total[r["place"]] = r["total"]
    total = total.reshape(k + 1, k) / model.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def fit(table: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct vectors of a column.

    Missing vectors and those with a missing or infinite entry are left out, and
    so are vectors of another length than most. There are fewer components when
    the vectors vary in fewer directions, and none for an empty table or one
    distinct vector.
    """
    fitted = written(table.select(whole_numbers(F.col(vector)).alias("x")).where("x is not null").distinct(), "fitted-vectors")
    lengths = fitted.groupBy((F.length("x") / 8).cast("int").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None or lengths["size"] == 0:
        return Whitening(0, np.zeros(0, dtype=object), np.zeros((0, 0)), np.zeros(0), 0.0)
    size, n = lengths["size"], lengths["count"]
    fitted = fitted.where(F.length("x") == 8 * size)
    model = Whitening(n, _sums(fitted, size), np.zeros((size, 0)), np.zeros(0), 0.0)
    r = _triangle(fitted, model, size)
    diagonal, upper, w = bidiagonal(r)
    squares = squared_singular_values(diagonal, upper)
    model.total_variance = float((r**2).sum()) / n
    vectors: list[np.ndarray] = []
    for value in squares[:components]:
        if value <= squares[0] * (_EPS * size) ** 2 or value == 0:
            break
        vectors.append(twisted_vector(diagonal, upper, float(value), vectors))
    if vectors:
        model.directions, model.variances = w @ np.stack(vectors, axis=1), squares[: len(vectors)] / n
        model.identity_error = _identity_error(fitted, model, size)
    return model


def whitened(table: DataFrame, model: Whitening, vector: str = "embedding", output: str = "_white") -> DataFrame:
    """``table`` with a struct ``output``: ``deviation`` (sum over dimensions of the squared offsets) and ``values``, one per component.

    The struct is null where the vector could not be fitted; a deviation that a
    64-bit number cannot hold is null.
    """
    shared, size = table.sparkSession.sparkContext.broadcast(model), len(model.sums)

    @F.pandas_udf("deviation bigint, values array<double>")
    def whiten(packed: pd.Series) -> pd.DataFrame:
        deviations, values = [None] * len(packed), [None] * len(packed)
        good = [k for k, v in enumerate(packed) if v is not None and len(v) == 8 * size]
        if good and size:
            x = _rows(packed.iloc[good], size)
            offsets = shared.value.offsets(x)
            small = offsets.dtype != object and int(np.abs(offsets).max()) ** 2 * size < _LONG
            squares = (offsets**2).sum(axis=1) if small else (offsets.astype(object) ** 2).sum(axis=1)
            for k, square, row in zip(good, squares, shared.value.project(x)):
                deviations[k], values[k] = int(square) if square < _LONG else None, row
        return pd.DataFrame({"deviation": pd.array(deviations, dtype="Int64"), "values": pd.Series(values, dtype=object)})

    packed = whole_numbers(F.col(vector))
    fits = F.length(packed) == 8 * size if size else F.lit(False)
    return table.withColumn(output, F.when(fits, whiten(packed)))
