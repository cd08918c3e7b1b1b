"""Whitening: embeddings as uncorrelated components of variance one.

The centred vectors are the rows of a tall matrix, which is never multiplied with itself, since that
would square its condition. Tasks reduce their rows to small triangles by QR, and
triangles to fewer ones in the same way, until one is left. Householder reflections turn
it bidiagonal, the shifted quotient-difference algorithm finds its singular values to full relative
accuracy, and a twisted factorisation for each gives its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulecast.sources.intermediate import stored

COMPONENTS = 32
#: Triangles that one task, or at the end the driver, brings together.
FAN_IN = 64
#: Rows that a task reduces at once.
BLOCK = 4096
#: Singular values up to this share of the largest one are rounding: their directions hold no variance.
NO_VARIANCE = 1e-13


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, v) of the upper bidiagonal B with r = U B v.T, by Householder reflections."""
    b, n = r.copy(), len(r)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        w, size = x.copy(), np.linalg.norm(x)
        w[0] += np.copysign(size, x[0])
        return w / (np.linalg.norm(w) or 1.0)

    for k in range(n):
        w = mirror(b[k:, k])
        b[k:, k:] -= 2 * np.outer(w, w @ b[k:, k:])
        if k < n - 1:
            w = mirror(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by dqds.

    Every sweep shifts by a bound below the smallest value left, so nothing
    turns negative and no digits cancel.
    """
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    found, shifted = [], 0.0

    def sweep(shift: float) -> tuple[list[float], list[float], list[float]]:
        d, new_q, new_e, seen = q[0] - shift, [], [], [q[0] - shift]
        for i, off in enumerate(e):
            total = d + off
            ratio = q[i + 1] / total if total else 0.0
            new_q.append(total)
            new_e.append(off * ratio)
            d = d * ratio - shift if total else q[i + 1] - shift
            seen.append(d)
        return [*new_q, d], new_e, seen

    while q:
        if not e or e[-1] <= 1e-17 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        plain_q, plain_e, seen = sweep(0.0)
        bound = 0.99 / sum(1 / d for d in seen) if min(seen) > 0 else 0.0
        q, e = plain_q, plain_e
        if bound > 1e-3 * q[-1]:
            new_q, new_e, seen = sweep(bound)
            if min(seen) >= 0:
                q, e, shifted = new_q, new_e, shifted + bound
    return np.sort(found)[::-1]


def singular_directions(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) for the given squares, by twisted factorisations.

    Factorisations from both ends meet at the place where they fit best. Where values nearly
    agree, other places are tried until the direction is a new one.
    """
    n, least = len(diagonal), 1e-30 * (squares[0] if len(squares) else 1.0)
    safe = lambda pivot: pivot if abs(pivot) > least else least
    out = np.zeros((n, len(squares)))
    for j, square in enumerate(squares):
        top, bottom = np.zeros(n), np.zeros(n)
        down, up = np.zeros(n - 1), np.zeros(n - 1)
        top[0], bottom[-1] = -square, diagonal[-1] ** 2 - square
        for i in range(n - 1):
            pivot = safe(top[i] + diagonal[i] ** 2)
            down[i] = diagonal[i] * above[i] / pivot
            top[i + 1] = above[i] ** 2 * (top[i] / pivot) - square
        for i in range(n - 2, -1, -1):
            pivot = safe(above[i] ** 2 + bottom[i + 1])
            up[i] = diagonal[i] * above[i] / pivot
            bottom[i] = bottom[i + 1] * (diagonal[i] ** 2 / pivot) - square
        near = out[:, :j][:, np.abs(squares[:j] - square) <= 1e-3 * square]
        best = np.zeros(n), 0.0
        for twist in np.argsort(np.abs(top + bottom + square)):
            z = np.zeros(n)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            size = np.linalg.norm(z)
            if size > best[1]:
                best = z / size, size
            if size > 0.1:
                break
        out[:, j] = best[0]
    return out


def _triangle(rows: Iterator[np.ndarray], width: int) -> np.ndarray:
    """The upper triangle R of the rows' QR, a block at a time."""
    r = np.zeros((0, width))
    for block in rows:
        for lo in range(0, len(block), BLOCK):
            r = np.linalg.qr(np.vstack([r, block[lo:lo + BLOCK]]), mode="r")
    return r


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Whitening:
    """A fitted whitening: ``sums`` of the ``n`` vectors fitted to, ``variances`` of the components, largest first,
    their unit ``directions`` (columns) and ``total``, the variance of all dimensions."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean. Whole numbers are subtracted exactly, before they become doubles."""
        return (x * self.n - self.sums) / self.n if x.dtype.kind == "i" else x - self.sums / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (``vec_id``, ``vector``) whose vector is complete, finite and of the usual length."""
    kind = vectors.schema["vector"].dataType.elementType
    whole = isinstance(kind, T.IntegralType)
    fine = (lambda c: c.isNotNull()) if whole else (lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select("vec_id", F.col("vector").cast("array<long>" if whole else "array<double>"))
            .where(F.coalesce(F.forall("vector", fine), F.lit(False)) & (F.size("vector") > 0)))
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("vector") == (usual["width"] if usual else 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits up to ``components`` components to all rows of ``vectors`` (from usable_vectors).

    Directions without variance are left out. None if no direction has any, as in an empty table.
    """
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    width = len(sums)
    fitted = Whitening(sums[0]["n"], np.array([r["sum"] for r in sums]), np.zeros(0), np.zeros((width, 0)), 0.0)

    def reduced(batches: Iterator[pa.RecordBatch], centre: bool) -> Iterator[pa.RecordBatch]:
        rows = (_matrix(batch["vector"], width) for batch in batches)
        r = _triangle(map(fitted.centred, rows) if centre else rows, width)
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["vector"])

    triangles = stored(vectors.select("vector").mapInArrow(lambda b: reduced(b, True), "vector array<double>"))
    while (held := triangles.count()) > FAN_IN * width:
        triangles = stored(triangles.repartition(-(-held // (FAN_IN * width))).mapInArrow(lambda b: reduced(b, False), "vector array<double>"))
    last = np.array([r["vector"] for r in triangles.collect()])
    r = np.zeros((width, width))
    triangle = _triangle(iter([last]), width)
    r[:len(triangle)] = triangle
    diagonal, above, v = bidiagonal(r)
    squares = squared_singular_values(diagonal, above)
    kept = squares[:components][squares[:components] > squares[0] * NO_VARIANCE ** 2]
    if not len(kept) or not kept[0]:
        return None
    fitted.variances, fitted.total = kept / fitted.n, squares.sum() / fitted.n
    fitted.directions = v @ singular_directions(diagonal, above, kept)
    return fitted


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the whitened vectors' covariance differs from the identity."""
    width, size = len(model.sums), len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            w = model.whitened(_matrix(batch["vector"], width))
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], ["place", "product"])

    entry = F.sum("product") / model.n - (F.col("place") % (size + 1) == 0).cast("double")
    return (vectors.select("vector").mapInArrow(products, "place long, product double").groupBy("place")
            .agg(F.abs(entry).alias("error")).agg(F.max("error")).first()[0])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitens ``vectors`` (``vec_id``, ``vector``), with a row per vector and component, the one with most variance first.

    ``component`` counts from 1; ``whitened`` is the coordinate; ``explained`` the component's share of all variance.
    ``n``: vectors fitted to; ``deviation``: the sum over dimensions of (n * x - sum of all x)^2, an exact
    distance from the mean for vectors of whole numbers, null beyond a long, and a double for others;
    ``identity_error``: see there.

    Vectors that are null or empty, hold nulls or non-finite numbers, or have another length than most take no part.
    Repeated rows count each time. A table without variance gives no rows, and a component without variance none.
    Other columns are ignored.
    """
    rows = usable_vectors(vectors)
    whole = rows.schema["vector"].dataType.elementType == T.LongType()
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation {'long' if whole else 'double'}, "
              "whitened double, explained double")
    model = fit_whitening(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    width, size = len(model.sums), len(model.variances)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], width)
            apart = x * model.n - model.sums
            deviation = pa.array((apart ** 2).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)
            row = pa.array(np.repeat(np.arange(len(x)), size))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(row), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), model.n)), deviation.take(row), pa.array(model.whitened(x).reshape(-1)),
                 pa.array(np.tile(model.variances / model.total, len(x)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(applied, schema).withColumn("identity_error", F.lit(identity_error(rows, model)))
