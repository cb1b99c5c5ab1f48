"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task follows at a time.
LINKS = 1 << 18


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of these links and the smallest node that each reaches along them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, higher := root[root]):
            root = higher
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    return nodes, nodes[root]


def _shortened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b) that join the same nodes, from each with the smallest that it reaches
    among about LINKS links."""
    def stars(held: list[pd.DataFrame]) -> pd.DataFrame:
        links = pd.concat(held)
        nodes, least = smallest_reached(links["a"].to_numpy(), links["b"].to_numpy())
        return pd.DataFrame({"a": nodes, "b": least})[nodes != least]

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LINKS:
            yield stars(held)
            held = []
    if held:
        yield stars(held)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node that
    it reaches.  Loops and repeated links change nothing.

    Links are first shortened where they lie, which settles a short list.  For a
    longer one every round hangs each node's larger neighbours, then its smaller
    ones, on the smallest of them, until only stars are left; rounds grow with
    the logarithm of the longest path.
    """
    links = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    count = links.count()
    links = links.coalesce(1 + count // LINKS).mapInPandas(_shortened, links.schema).checkpoint()
    before, now = None, _state(links) if count >= LINKS else None
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")).select("link.*")
        links = small.filter("a != b").distinct().checkpoint()
        before, now = now, _state(links)
    roots = links.select("b").distinct()
    return links.toDF("node", "component").union(roots.select("b", "b"))
