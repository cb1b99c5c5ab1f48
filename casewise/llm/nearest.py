"""Nearest neighbours by inner product through low-dimensional projections.

Vectors get one more coordinate that makes them equally long, so that the
largest inner product is the smallest distance.  Gaussian (2-stable)
projections to a few dimensions keep distances in distribution: a projected
squared distance is the true one times a chi-square variable.  A kd-tree cuts
the projected space into cells, each worked on where its vectors lie.  A query
visits leaves by projected distance, verifies their vectors by true inner
products, and stops when the chi-square test says that a better one beyond the
next leaf is too unlikely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries worked on together.
CELL, QUERIES, LEAF = 16_384, 8_192, 256
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(dimensions: int, probability: float) -> float:
    """The value that a chi-square variable with an even number of dimensions stays
    below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if 1 - above < probability else (low, middle)
    return low


@dataclass(frozen=True)
class Projection:
    """Random directions for vectors of one length, and the largest norm."""

    directions: np.ndarray
    longest: float

    @classmethod
    def drawn(cls, size: int, longest: float, dimensions: int, seed: int = 5) -> Projection:
        return cls(np.random.default_rng(seed).standard_normal((size + 1, dimensions)), longest)

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.directions

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        scale = self.longest / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        return (vectors * scale) @ self.directions[:-1]

    def distances(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squared distances from scaled queries of candidates with these inner products."""
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        return np.maximum(2 * self.longest ** 2 - 2 * self.longest * scores / norms, 0)


def halved(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The leaves of a kd-tree: rows of ``points``, halved along their widest side."""
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            yield rows
            continue
        side = int(np.argmax(np.ptp(points[rows], axis=0)))
        order = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        waiting += [order[:len(rows) // 2], order[len(rows) // 2:]]


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of points from boxes."""
    out = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        x = points[:, i, None]
        out += np.maximum(np.maximum(low[:, i] - x, x - high[:, i]), 0) ** 2
    return out


def search(projection: Projection, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
           queries: np.ndarray, bounds: np.ndarray, count: int, stop: float) -> pd.DataFrame:
    """Up to ``count`` best vectors for each query, ties to smaller ids.  ``bounds``
    are scores that already found vectors reach; what is worse is left out."""
    points, places = projection.candidates(vectors), projection.queries(queries)
    leaves = list(halved(points, LEAF))
    far = box_distances(places, np.stack([points[r].min(axis=0) for r in leaves]),
                        np.stack([points[r].max(axis=0) for r in leaves]))
    order = np.argsort(far, axis=1)
    best = np.repeat(bounds[:, None], count, axis=1)
    found = []
    for step in range(len(leaves)):
        leaf = order[:, step]
        going = far[np.arange(len(queries)), leaf] <= stop * projection.distances(queries, best[:, 0])
        for number in np.unique(leaf[going]):
            mine, rows = np.flatnonzero(going & (leaf == number)), leaves[number]
            scores = queries[mine] @ vectors[rows].T
            scores[query_ids[mine, None] == ids[rows]] = -np.inf
            q, v = np.nonzero(scores >= best[mine, :1] - 1e-9)
            q, v = q[np.isfinite(scores[q, v])], v[np.isfinite(scores[q, v])]
            found.append((mine[q], rows[v]))
            top = np.concatenate([best[mine], scores], axis=1)
            best[mine] = np.sort(np.partition(top, -count, axis=1)[:, -count:], axis=1)
        if not going.any():
            break
    q, v = (np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*found)) if found else np.empty((2, 0), int)
    scores = (queries[q] * vectors[v]).sum(axis=1)  # one order of summing, so that equal vectors tie
    kept = scores >= best[q, 0] - 1e-9
    out = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": scores})[kept]
    out = out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(count)


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): one vector of doubles for each id, without null, zero and
    non-finite ones, and of the commonest length."""
    number = F.col("embedding").cast("array<double>")
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("v"))
              .filter("vec_id IS NOT NULL AND v IS NOT NULL")
              .filter(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
              .filter(F.exists("v", lambda x: x != 0)))
    size = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.filter(F.size("v") == (size["size"] if size else 0)).groupBy("vec_id").agg(F.min("v").alias("v"))


def nearest_neighbours(vectors: DataFrame, every: int = 20, count: int = 20, dimensions: int = 8,
                       certainty: float = 0.95, sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each vector whose id is divisible by
    ``every``, the ``count`` others with the largest inner products.

    ``vectors`` has vec_id and embedding; vectors that are null, zero, not finite
    or not of the commonest length take no part, and an id that repeats counts
    once.  A neighbour beyond the point where a search stops had a chance of at
    most 1 - ``certainty``.  The cells are cut by about ``sample`` vectors; every
    vector is indexed.
    """
    usable = _usable(vectors).checkpoint()
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    total, longest, size = usable.agg(F.count("*"), F.sqrt(F.max(norm)), F.max(F.size("v"))).first()
    if not total:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projection = Projection.drawn(size, longest, dimensions)
    stop = chi_square_quantile(dimensions, certainty)

    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < max(sample / total, 1e-6) * (1 << 20)
    points = projection.candidates(np.stack([r.v for r in usable.filter(drawn).collect()] or [np.zeros(size)]))
    parts = [points[rows] for rows in halved(points, max(64, int(CELL * min(1, sample / total))))]
    centres = np.stack([part.mean(axis=0) for part in parts])

    @F.pandas_udf("int")
    def cell(values: pd.Series) -> pd.Series:
        own = projection.candidates(np.stack(values.to_list())) if len(values) else np.empty((0, dimensions))
        return pd.Series(((own[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1), dtype="int32")

    @F.pandas_udf("array<double>")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(list(projection.candidates(np.stack(values.to_list()))) if len(values) else [], dtype=object)

    placed = usable.withColumn("cell", cell("v")).checkpoint()
    # One row for each cell and dimension.
    edges = (placed.select("cell", F.posexplode(place("v")).alias("side", "x")).groupBy("cell", "side")
             .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n")).toPandas())
    boxes = {c: rows.sort_values("side") for c, rows in edges.groupby("cell")}
    cells = np.array(list(boxes))
    low, high = (np.stack([boxes[c][name].to_numpy() for c in cells]) for name in ("low", "high"))
    # A cell that many vectors share is cut further, by a hash of the id.
    pieces = {int(c): -(-int(boxes[c]["n"].iloc[0]) // CELL) for c in cells}
    batches = -(-total // every // QUERIES) + 1
    queries = placed.filter(F.pmod("vec_id", F.lit(every)) == 0).withColumn(
        "batch", F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(batches)).cast("int"))
    piece_count = F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair])
    blocks = placed.withColumn(
        "piece", F.pmod(F.xxhash64("vec_id", F.lit("piece")), F.element_at(piece_count, F.col("cell"))).cast("int")
    ).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))

    def within(asked: DataFrame) -> DataFrame:
        """Best vectors for queries (vec_id, v, cell, batch, bound) in the cells they ask for."""
        asked = asked.withColumn("piece", F.explode(F.sequence(F.lit(0), F.element_at(piece_count, F.col("cell")) - 1)))
        asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in ("vec_id", "v", "bound", "cell", "piece", "batch")])

        def found(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
            if not len(mine) or not len(theirs):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            return search(projection, theirs["vec_id"].to_numpy(), np.stack(theirs["v"].to_list()),
                          mine["q_vec_id"].to_numpy(), np.stack(mine["q_v"].to_list()),
                          mine["q_bound"].to_numpy(np.float64), count, stop)

        return (asked.groupBy("q_cell", "q_piece", "q_batch").cogroup(blocks.groupBy("cell", "piece", "batch"))
                .applyInPandas(found, FOUND))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    home = ranked(within(queries.withColumn("bound", F.lit(float("-inf"))))).checkpoint()

    @F.pandas_udf("array<int>")
    def others(values: pd.Series, own: pd.Series, bounds: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=object)
        asked = np.stack(values.to_list())
        near = (box_distances(projection.queries(asked), low, high)
                <= stop * projection.distances(asked, bounds.to_numpy(np.float64))[:, None])
        return pd.Series([cells[row & (cells != c)].astype(np.int32) for row, c in zip(near, own)], dtype=object)

    bounds = home.filter(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    further = (queries.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
               .withColumn("cell", F.explode(others("v", "cell", "bound"))))
    return ranked(home.drop("rank").union(within(further))).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
