"""Whitening of embeddings from a bidiagonal singular value decomposition.

Tasks reduce their centred rows block by block to a triangle (QR), and triangles
to one of them all.  Householder reflections make it bidiagonal.  Its singular
values come from the differential quotient-difference algorithm with shifts
(dqds), which keeps small ones accurate; its right singular vectors, turned back
by the reflections, from factorisations twisted where each vector is largest.
No product of the rows with themselves is formed, so no accuracy is lost by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)
#: Triangles that the first of two merging steps leaves.
MERGERS = 64


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with these column ``sums`` have variance ``variances[i]``,
    falling, along the unit vector ``directions[i]``; ``total`` is that of all."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Rows along each direction, in units of its deviation; NaN where there is none."""
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return (rows - self.sums / self.count) @ self.directions.T / scale


def bidiagonalised(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of a square matrix between two rotations, and
    the rotation on its right."""
    r, size = r.astype(float), len(r)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x / (np.abs(x).max() or 1.0)
        v[0] += np.copysign(np.sqrt(v @ v), v[0])
        return v / (np.sqrt(v @ v) or 1.0)

    for k in range(size - 1):
        v = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        v = reflector(r[k, k + 1:])
        r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ v, v)
        right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diagonal(r).copy(), np.diagonal(r, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int, float]:
    """One transform of squared diagonals, which lowers all eigenvalues by ``shift``.
    Also the place of the first negative result, or -1, and its value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return new_q, new_e, i, d
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 1.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, len(e) if d < 0 else -1, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squares of an upper bidiagonal matrix's singular values, falling."""
    waiting = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    found = []
    while waiting:
        q, e, lowered = waiting.pop()
        while len(q) > 1:
            split = next((i for i in range(len(e) - 1, -1, -1)
                          if e[i] <= EPS ** 2 * (lowered + min(q[i], q[i + 1])) or e[i] < 1e-300), None)
            if split is not None:
                waiting.append((q[:split + 1], e[:split], lowered))
                q, e = q[split + 1:], e[split + 1:]
                continue
            # The smaller eigenvalue of the last two rows is a little above the smallest of all.
            x, y = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            half = (x + y + np.hypot(x - y, 2 * np.sqrt(q[-2] * e[-1]))) / 2
            shift = max(0.0, float((x * y - q[-2] * e[-1]) / half)) if half else 0.0
            for attempt in range(8):
                new_q, new_e, place, value = _step(q, e, shift)
                if place < 0:
                    break
                # Only the last result negative: the shift was too large by about that much.
                shift = max(0.0, (shift + value) * (1 - 4 * EPS)) if place == len(e) and attempt < 4 else shift / 4
            else:
                shift = 0.0
                new_q, new_e, _, _ = _step(q, e, shift)
            q, e, lowered = new_q, new_e, lowered + shift
        found += [value + lowered for value in q]
    return np.sort(np.maximum(found, 0))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (rows) of an upper bidiagonal matrix for the given
    squared singular values.

    The matrix is factorised from its top and from its bottom; the two meet where
    the vector is largest, or for values that lie close together at the best place
    that gives a vector apart from theirs.
    """
    size, largest = len(diagonal), np.abs(diagonal).max(initial=0) + np.abs(above).max(initial=0)
    tiny = EPS * (largest or 1.0)
    b = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    pivots, slopes = b ** 2, above / b[:-1]
    guard = lambda x: x if abs(x) > tiny ** 2 * EPS else tiny ** 2 * EPS
    out = np.zeros((len(values), size))
    for number, value in enumerate(values):
        top, bottom = np.empty(size), np.empty(size)
        down, up = np.empty(size - 1), np.empty(size - 1)
        top[0], bottom[-1] = -value, pivots[-1] - value
        for i in range(size - 1):
            down[i] = pivots[i] * slopes[i] / guard(top[i] + pivots[i])
            top[i + 1] = down[i] * slopes[i] * top[i] - value
        for i in range(size - 2, -1, -1):
            ratio = pivots[i] / guard(pivots[i] * slopes[i] ** 2 + bottom[i + 1])
            up[i] = slopes[i] * ratio
            bottom[i] = bottom[i + 1] * ratio - value
        near = out[:number][np.abs(values[:number] - value) <= 1e-3 * value]
        best, kept = None, -1.0
        for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
            z = np.ones(size)
            z[:twist] = np.cumprod(-down[:twist][::-1])[::-1]
            z[twist + 1:] = np.cumprod(-up[twist:])
            z /= np.sqrt(z @ z)
            for _ in range(2):
                z -= near.T @ (near @ z)
            left = np.sqrt(z @ z)
            if left > kept:
                best, kept = z / (left or 1.0), left
            if kept > 0.5:
                break
        out[number] = best
    return out


def _triangle(rows: np.ndarray, size: int) -> np.ndarray:
    """The triangle of a QR factorisation, filled with zeros to a square."""
    r = np.linalg.qr(rows, mode="r")
    return np.concatenate([r, np.zeros((size - len(r), size))])


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> Whitening | None:
    """The ``components`` widest directions (all, unless told) of an array column whose
    values are finite and equally long; None for an empty table.

    The driver receives sums and one triangle, whose size is that of a vector squared.
    """
    rows = vectors.select(F.col(column).alias("x"))
    exact = rows.schema["x"].dataType.elementType.simpleString() in ("int", "bigint", "smallint", "tinyint")

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = 0, 0
        for batch in batches:
            if len(batch):
                count, total = count + len(batch), total + np.stack(batch["x"].to_list()).sum(axis=0)
        if count:
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total, "n": count})

    sums = (rows.mapInPandas(added, f"place int, total {'long' if exact else 'double'}, n long")
            .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").toPandas())
    if not len(sums):
        return None
    count, totals, size = int(sums["n"][0]), sums["total"].to_numpy(), len(sums)
    mean = totals / count

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, size))
        for batch in batches:
            if len(batch):
                r = _triangle(np.concatenate([r, np.stack(batch["x"].to_list()) - mean]), size)
        if len(r):
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "r": [r.ravel()]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, size))
        for other in group["r"]:
            r = _triangle(np.concatenate([r, other.reshape(size, size)]), size)
        return pd.DataFrame({"part": group["part"].iloc[:1], "r": [r.ravel()]})

    triangles = rows.mapInPandas(reduced, "part int, r array<double>")
    for mergers in (MERGERS, 1):
        triangles = triangles.groupBy(F.pmod("part", F.lit(mergers)).alias("to")).applyInPandas(
            merged, "part int, r array<double>")
    r = np.array(triangles.first()["r"]).reshape(size, size)

    diagonal, above, right = bidiagonalised(r)
    values = squared_singular_values(diagonal, above)
    wanted = values[:components]
    directions = twisted_vectors(diagonal, above, wanted) @ right.T
    noise = (EPS * size) ** 2 * values.max(initial=0)
    return Whitening(count, totals, np.where(wanted > noise, wanted, 0) / count, directions, float(values.sum() / count))


def whiten(column: Column | str, model: Whitening) -> Column:
    """An array column along the model's directions, each with variance 1; null where
    the fitted vectors have no variance."""

    @F.pandas_udf("array<double>")
    def placed(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        found = model.whitened(np.stack(rows.to_list()))
        return pd.Series([[None if np.isnan(x) else x for x in row] for row in found.tolist()], dtype=object)

    return placed(column)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened column and the
    identity, over directions with variance; 0 without any."""
    kept = model.variances > 0
    size = int(kept.sum())

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = model.whitened(np.stack(batch["x"].to_list()))[:, kept]
                total += rows.T @ rows
        yield pd.DataFrame({"place": np.arange(size * size), "total": total.ravel()})

    found = (vectors.select(F.col(column).alias("x")).mapInPandas(products, "place int, total double")
             .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas())
    covariance = found["total"].to_numpy().reshape(size, size) / model.count
    return float(np.abs(covariance - np.eye(size)).max(initial=0))
