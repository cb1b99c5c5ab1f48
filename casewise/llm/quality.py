"""Document quality by a regularised quadratic discriminant.

Every text becomes a short vector of transformed statistics: sizes as
logarithms, shares as smoothed log-odds.  Each class gets a Gaussian whose
covariance is shrunk towards the pooled one and towards its diagonal.  A score
is the logistic of the difference of the two log-densities, each computed from
the class's cached Cholesky factor as a Mahalanobis length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.llm.text import one_label

_BYTES = np.arange(256)
#: Kinds of bytes whose share in a text is a statistic.
_KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
    np.isin(_BYTES, list(b".,;:'?-\"()")),
    np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    _BYTES >= 128,
], axis=1).astype(float)


def _log_odds(part, whole):
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def document_statistics(texts: pd.Series) -> np.ndarray:
    """Transformed statistics, one row for each text; a null text counts as empty."""
    raw = np.zeros((len(texts), 7 + _KINDS.shape[1]))
    for row, text in zip(raw, texts):
        data = (text or "").encode("utf-8", "replace")
        words, lines = data.split(), data.split(b"\n")
        row[:7] = (len(data), len(words), len(set(words)), len(lines), len(set(lines)),
                   sum(map(len, set(words))), len(zlib.compress(data, 1)))
        row[7:] = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS
    size, words, distinct, lines, distinct_lines, letters, packed = raw[:, :7].T
    return np.column_stack([
        np.log1p(size), np.log1p(words / (lines + 1)), np.log((letters + 1) / (distinct + 1)),
        _log_odds(distinct, words), _log_odds(distinct_lines, lines), np.log((packed + 1) / (size + 16)),
        *[_log_odds(part, size) for part in raw[:, 7:].T]])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    """``document_statistics`` as a column."""
    return pd.Series(list(document_statistics(texts)))


@dataclass
class Discriminant:
    """Two Gaussians with their log prior odds.  ``factors`` holds, for each
    class, the inverse of the Cholesky factor of its covariance."""

    means: np.ndarray
    factors: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        density = []
        for mean, factor in zip(self.means, self.factors):
            length = (((rows - mean) @ factor.T) ** 2).sum(axis=1)
            density.append(np.log(np.diag(factor)).sum() - length / 2)
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -50, 50)))


def discriminant(moments: dict[int, np.ndarray], to_pooled: float = 0.3,
                 to_diagonal: float = 0.05) -> Discriminant | None:
    """The model from each class's summed outer products of (1, statistics);
    None when a class has no example."""
    if len(moments) < 2:
        return None
    sizes = np.array([moments[k][0, 0] for k in (0, 1)])
    means = np.stack([moments[k][0, 1:] / moments[k][0, 0] for k in (0, 1)])
    spread = np.stack([moments[k][1:, 1:] / moments[k][0, 0] - np.outer(m, m)
                       for k, m in zip((0, 1), means)])
    pooled = (spread * sizes[:, None, None]).sum(axis=0) / sizes.sum()
    factors = []
    for own, size in zip(spread, sizes):
        weight = max(to_pooled, len(own) / (len(own) + size))
        shrunk = (1 - weight) * own + weight * pooled
        shrunk = (1 - to_diagonal) * shrunk + to_diagonal * np.diag(np.diag(shrunk))
        factors.append(np.linalg.inv(np.linalg.cholesky(shrunk + 1e-6 * np.eye(len(own)))))
    return Discriminant(means, np.stack(factors), float(np.log(sizes[1] / sizes[0])))


def _outer_products(batches):
    """Summed outer products of (1, statistics) by class, one row for each class and partition."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for label, rows in batch.groupby("label")["stats"]:
            x = np.column_stack([np.ones(len(rows)), np.stack(rows.to_list())])
            held[label] = held.get(label, 0) + x.T @ x
    if held:
        yield pd.DataFrame({"label": list(held), "products": [m.ravel() for m in held.values()]})


def fit_quality(measured: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Learn from every row of ``measured`` (doc_id, stats) that ``labels``
    (doc_id, label) marks.  Only sums over all rows reach the driver."""
    sums = (measured.join(labels, "doc_id").select("label", "stats")
            .mapInPandas(_outer_products, "label int, products array<double>")
            .select("label", F.posexplode("products"))
            .groupBy("label", "pos").agg(F.sum("col").alias("total")).collect())
    moments: dict[int, np.ndarray] = {}
    for label in {r.label for r in sums}:
        flat = np.array([r.total for r in sorted((r for r in sums if r.label == label), key=lambda r: r.pos)])
        moments[label] = flat.reshape(int(len(flat) ** 0.5), -1)
    return discriminant(moments)


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """(doc_id, score) for each row of ``documents`` (doc_id, text); higher means
    that label 1 is likelier.

    ``labels`` (doc_id and ``label``, 0 or 1) names the documents to learn from.
    Null and empty texts get the score of an empty text.  Repeated rows are
    scored each.  With no example of one of the classes every score is 0.5.
    Other columns are ignored.
    """
    measured = documents.select("doc_id", statistics("text").alias("stats")).checkpoint()
    model = fit_quality(measured, one_label(labels, label))

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        if model is None or not len(stats):
            return pd.Series(np.full(len(stats), 0.5))
        return pd.Series(model.score(np.stack(stats.to_list())))

    return measured.select("doc_id", score("stats").alias("score"))
