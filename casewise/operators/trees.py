"""Additive tree ensembles given as node tables: scoring and TreeSHAP.

A node table has one row per node: (tree_id, node_id, feature, threshold,
left, right, value, cover).  A row goes left when its feature value is at or
below the threshold; a null value goes right; a feature the row does not have
counts as 0.  The margin is the sum of one leaf value per tree (log-odds).  Only a
node with a feature, a threshold and two children that exist is a split; every
other node is a leaf, worth 0 without a value.

The model is small and bounded (trees x nodes per tree); it is collected once
after a size check.  Scoring compiles every tree into one nested CASE
expression, so it runs in the JVM inside whole-stage code generation.
Attribution runs as an Arrow-batched ``mapInPandas`` over the case rows, with
per-leaf lookup tables computed once on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def leaf_value(self) -> float:
        return 0.0 if self.value is None else float(self.value)


Ensemble = dict[int, dict[int, Node]]


def _reachable(tree: dict[int, Node]) -> dict[int, Node]:
    """The nodes that can be reached from node 0, each a whole split or a plain leaf.
    A tree without node 0 is a leaf worth 0."""
    out, waiting = {}, [0]
    while waiting:
        number = waiting.pop()
        node = tree.get(number, Node(None, None, None, None, None, 1.0))
        split = (node.feature is not None and node.threshold is not None
                 and node.left in tree and node.right in tree)
        out[number] = node if split else Node(None, None, None, None, node.value, node.cover)
        if split:
            waiting += [node.left, node.right]
    return out


def collect_ensemble(nodes: DataFrame) -> Ensemble:
    """The node table, which is a model and not data, as {tree_id: {node_id: Node}}:
    splits and leaves told apart, and nodes cut off from the root left out."""
    trees: Ensemble = {}
    for r in nodes.distinct().collect():
        trees.setdefault(int(r.tree_id), {})[int(r.node_id)] = Node(
            r.feature, r.threshold, r.left, r.right, r.value, float(r.cover))
    return {number: _reachable(tree) for number, tree in trees.items()}


def used_features(trees: Ensemble) -> list[str]:
    """Features split on by at least one tree, sorted."""
    return sorted({n.feature for t in trees.values() for n in t.values() if not n.is_leaf})


def sql_double(x: float) -> str:
    """An exact double literal for Spark SQL."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def margin_sql(trees: Ensemble, feature_sql: Callable[[str], str]) -> str:
    """Sum over trees of the reached leaf value, as one SQL expression.

    Each tree becomes a nested CASE; the text is parsed once by the JVM, which
    is far cheaper than assembling thousands of Column objects from Python."""

    def walk(tree: dict[int, Node], node_id: int) -> str:
        node = tree[node_id]
        if node.is_leaf:
            return sql_double(node.leaf_value)
        return (f"CASE WHEN {feature_sql(node.feature)} <= {sql_double(node.threshold)} "
                f"THEN {walk(tree, node.left)} ELSE {walk(tree, node.right)} END")

    parts = [f"({walk(trees[tid], 0)})" for tid in sorted(trees)]
    return " + ".join(["CAST(0 AS DOUBLE)"] + parts)


def margin_expression(trees: Ensemble, feature_sql: Callable[[str], str]) -> Column:
    """The margin of every row as a JVM expression (see ``margin_sql``)."""
    return F.expr(margin_sql(trees, feature_sql))


def base_value(trees: Ensemble) -> float:
    """Expected margin v(empty set): each tree walked from its root, both
    branches weighted by child cover / node cover.  For a well-formed tree this
    is the cover-weighted mean of its leaf values."""

    def expect(tree: dict[int, Node], nid: int) -> float:
        node = tree[nid]
        if node.is_leaf:
            return node.leaf_value
        left, right = tree[node.left], tree[node.right]
        return (left.cover * expect(tree, node.left)
                + right.cover * expect(tree, node.right)) / node.cover

    return sum(expect(tree, 0) for tree in trees.values())


# --------------------------------------------------------------------------- TreeSHAP

@dataclass
class LeafTable:
    """A leaf and the distinct features on its path.

    features: indices (into the model's feature list) of the d path features.
    conditions: per path feature, a list of (threshold, goes_left) tests that
    a row must meet to follow the path.  ratios: per path feature, the share of
    training weight that its conditions let through."""

    features: list[int]
    conditions: list[list[tuple[float, bool]]]
    value: float
    ratios: list[float]


def _shapley_weights(d: int) -> list[float]:
    return [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]


def pattern_phi(value: float, z: list[float], patterns: np.ndarray) -> np.ndarray:
    """Exact Shapley values of v(S) = value * prod_{j in S} o_j * prod_{j not in S} z_j,
    one row for each pattern, whose bit j is o_j: phi_i = value (o_i - z_i) sum_S w(|S|)
    prod_{S} o_j prod_{rest} z_j over subsets S of the other path features."""
    d = len(z)
    w, o = np.array(_shapley_weights(d)), (patterns[:, None] >> np.arange(d)) & 1
    out = np.zeros((len(patterns), d))
    for i in range(d):
        # Polynomial prod_{j != i} (z_j + o_j t): coefficient s sums subsets of size s.
        poly = np.ones((len(patterns), 1))
        for j in range(d):
            if j != i:
                wider = np.zeros((len(patterns), poly.shape[1] + 1))
                wider[:, :-1] += poly * z[j]
                wider[:, 1:] += poly * o[:, j, None]
                poly = wider
        out[:, i] = value * (o[:, i] - z[i]) * (poly @ w)
    return out


def leaf_tables(trees: Ensemble, features: list[str]) -> list[LeafTable]:
    """Attribution tables for every leaf of every tree."""
    index = {f: i for i, f in enumerate(features)}
    out: list[LeafTable] = []
    for tree in trees.values():
        stack = [(0, {}, {})]  # node, feature -> conditions, feature -> cover ratio product
        while stack:
            nid, conds, zs = stack.pop()
            node = tree[nid]
            if node.is_leaf:
                feats = sorted(conds)
                z = [zs[f] for f in feats]
                out.append(LeafTable([index[f] for f in feats], [conds[f] for f in feats],
                                     node.leaf_value, z))
                continue
            for child, left in ((node.left, True), (node.right, False)):
                c = dict(conds)
                c[node.feature] = conds.get(node.feature, []) + [(float(node.threshold), left)]
                zz = dict(zs)
                zz[node.feature] = zs.get(node.feature, 1.0) * tree[child].cover / node.cover
                stack.append((child, c, zz))
    return out


def attribute_batch(x: np.ndarray, leaves: list[LeafTable]) -> np.ndarray:
    """phi (rows x features) for a batch of feature values x (rows x features);
    NaN stands for a null value and goes right."""
    n = x.shape[0]
    phi = np.zeros_like(x, dtype=np.float64)
    with np.errstate(invalid="ignore"):
        for leaf in leaves:
            pattern = np.zeros(n, dtype=np.int64)
            for j, (fi, conds) in enumerate(zip(leaf.features, leaf.conditions)):
                col = x[:, fi]
                ok = np.ones(n, dtype=bool)
                for thr, left in conds:
                    le = col <= thr  # False for NaN, so a null goes right
                    ok &= le if left else ~le
                pattern |= ok.astype(np.int64) << j
            # Only patterns that occur in the batch are worked out.
            present = np.flatnonzero(np.bincount(pattern))
            table = np.zeros((1 << len(leaf.features), len(leaf.features)))
            table[present] = pattern_phi(leaf.value, leaf.ratios, present)
            phi[:, leaf.features] += table[pattern]
    return phi


def _feature_inputs(df: DataFrame, features: list[str], feature_sql: Callable[[str], str],
                    key: str, carry: list[str]) -> tuple[DataFrame, list[str]]:
    cols = [f"_f{i}" for i in range(len(features))]
    inputs = df.select(F.col(key), *[F.col(c) for c in carry],
                       *[F.expr(f"CAST({feature_sql(f)} AS DOUBLE)").alias(c)
                         for f, c in zip(features, cols)])
    return inputs, cols


def shap_long(df: DataFrame, trees: Ensemble, feature: Callable[[str], str],
              key: str = "case_id", carry: list[str] | None = None,
              only: str | None = None) -> DataFrame:
    """Long table (key, carry..., feature, value, phi): one row per row of
    ``df`` and per feature used by the ensemble, or for the feature ``only``.  Runs
    as Arrow batches in Python workers; ``carry`` columns are copied to every output row."""
    import pandas as pd

    carry = list(carry or [])
    features = used_features(trees)
    shown = [i for i, f in enumerate(features) if only in (None, f)]
    leaves = [leaf for leaf in leaf_tables(trees, features) if set(leaf.features) & set(shown)]
    inputs, cols = _feature_inputs(df, features, feature, key, carry)
    names = np.array([features[i] for i in shown], dtype=object)
    k = len(shown)
    carried_types = dict(inputs.dtypes)

    def attribute(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64, na_value=np.nan)
            phi = attribute_batch(x, leaves)
            out = {key: np.repeat(pdf[key].to_numpy(), k)}
            for c in carry:
                out[c] = np.repeat(pdf[c].to_numpy(), k)
            out["feature"] = np.tile(names, len(pdf))
            out["value"] = x[:, shown].reshape(-1)
            out["phi"] = phi[:, shown].reshape(-1)
            yield pd.DataFrame(out)

    schema = ", ".join([f"{key} long"] + [f"`{c}` {carried_types[c]}" for c in carry]
                       + ["feature string", "value double", "phi double"])
    return inputs.mapInPandas(attribute, schema)


def reason_codes(df: DataFrame, trees: Ensemble, feature: Callable[[str], str],
                 top: int = 3, key: str = "case_id") -> DataFrame:
    """Per row, the ``top`` features with the largest |phi| (ties by feature
    name), with position, value, phi and direction.  Chosen inside the same
    Arrow batches that compute phi, so no attribution rows are shuffled."""
    import pandas as pd

    features = used_features(trees)
    leaves = leaf_tables(trees, features)
    inputs, cols = _feature_inputs(df, features, feature, key, [])
    names = np.array(features, dtype=object)
    keep = min(top, len(features))

    def pick(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64, na_value=np.nan)
            phi = attribute_batch(x, leaves)
            # Features are sorted by name, so a stable sort on -|phi| breaks
            # ties by name.
            order = np.argsort(-np.abs(phi), axis=1, kind="stable")[:, :keep]
            rows = np.arange(len(pdf))[:, None]
            chosen_phi = phi[rows, order]
            direction = np.where(chosen_phi > 0, "up",
                                 np.where(chosen_phi < 0, "down", "none"))
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), keep),
                "position": np.tile(np.arange(1, keep + 1, dtype=np.int32), len(pdf)),
                "feature": names[order].reshape(-1),
                "value": x[rows, order].reshape(-1),
                "phi": chosen_phi.reshape(-1),
                "direction": direction.reshape(-1),
            })

    schema = (f"{key} long, position int, feature string, value double, phi double, "
              "direction string")
    return inputs.mapInPandas(pick, schema)
