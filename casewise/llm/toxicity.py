"""Toxicity from the nearest labelled examples.

Examples and texts are TF-IDF vectors over words, and beginnings of words, that
tell the labels apart.  The examples lie in an inverted index cut into blocks; each block knows the
largest weight that every word reaches in it.  A search visits blocks by what
they could score at most and ends when no other block can change the answer,
so the nearest examples are exact.  Their votes, weighted by similarity and
smoothed towards the rate among examples with none of these words, give a
score; the examples themselves are its evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.text import one_label

_WORD = re.compile(r"[^\W\d_]+")
#: Examples in one block of the index.
BLOCK = 128
#: Lengths of the word beginnings that count as terms.
STEMS = (4, 5, 6, 7)
#: Numbers of occurrences in a text that make terms of their own.
LEVELS = (1, 2, 3, 5)
#: Votes that the rate among examples without terms counts for.
PRIOR = 0.3
#: Terms that one task counts before it hands its counts on.
COUNTED = 100_000


@dataclass(frozen=True)
class Examples:
    """Labelled examples as an inverted index.

    ``terms`` numbers the words.  Word t's postings are ``places[t]`` (positions
    of examples, ascending) with ``weights[t]``; ``starts[t, b]`` is where block b
    begins in them and ``most[t, b]`` the largest weight within it.
    """

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    places: list[np.ndarray]
    weights: list[np.ndarray]
    starts: np.ndarray
    most: np.ndarray
    plain_rate: float

    def vector(self, terms: Iterable[str]) -> tuple[list[int], np.ndarray]:
        """Unit TF-IDF vector of a text's terms, as their numbers and weights.  How
        often a stem occurs shows in the levels it reaches."""
        numbers = sorted(self.terms[term] for term in terms)
        weights = self.idf[numbers]
        return numbers, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, terms: list[int], weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, cosines) of the ``count`` nearest examples that share a
        term, nearest first; equal ones in the order of the index."""
        limits = weights @ self.most[terms]
        found_at, found = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-limits, kind="stable"):
            if limits[block] <= 0 or len(found) == count and limits[block] < found[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                a, b = self.starts[term, block:block + 2]
                scores[self.places[term][a:b] - block * BLOCK] += weight * self.weights[term][a:b]
            hits = np.flatnonzero(scores)
            found_at = np.concatenate([found_at, hits + block * BLOCK])
            found = np.concatenate([found, scores[hits].round(12)])
            kept = np.lexsort((found_at, -found))[:count]
            found_at, found = found_at[kept], found[kept]
        return found_at, found


def index_examples(rows: list[tuple[int, int, Sequence[str]]], terms: list[str]) -> Examples:
    """Index (id, label, own terms) rows; those without a term only set the plain rate."""
    numbers = {term: i for i, term in enumerate(terms)}
    plain = [label for _, label, own in rows if not own]
    rows = sorted((row for row in rows if row[2]), key=lambda row: (row[0], row[1]))
    held = Counter(term for _, _, own in rows for term in own)
    total = len(rows) + len(plain)
    idf = np.array([np.log((1 + total) / (1 + held[term])) + 1 for term in terms])
    overall = (sum(plain) + sum(row[1] for row in rows) + 0.5) / (total + 1)
    blocks = -(-len(rows) // BLOCK)
    bare = Examples(numbers, idf, np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64),
                    [], [], np.zeros((len(terms), blocks + 1), np.int64), np.zeros((len(terms), blocks)),
                    (sum(plain) + overall) / (len(plain) + 1))
    postings: list[list[tuple[int, float]]] = [[] for _ in terms]
    for place, (_, _, own) in enumerate(rows):
        for term, weight in zip(*bare.vector(own)):
            postings[term].append((place, weight))
    for term, entries in enumerate(postings):
        places = np.array([p for p, _ in entries], np.int64)
        weights = np.array([w for _, w in entries])
        bare.places.append(places)
        bare.weights.append(weights)
        bare.starts[term] = np.searchsorted(places, np.arange(blocks + 1) * BLOCK)
        np.maximum.at(bare.most[term], places // BLOCK, weights)
    return bare


def stems_of(word: str) -> list[str]:
    """A word and its beginnings of 4 to 7 letters, which related words share."""
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


def levels(stem: str, times: int) -> list[str]:
    """The terms of a stem that occurs so often: one for each level it reaches."""
    return [f"{stem}{level}" for level in LEVELS if level <= times]


def _term_totals(batches):
    """In how many of a partition's examples, by label, each term occurs.  Counts are
    handed on in parts, so that a task never holds the terms of all its texts."""
    held = Counter(), Counter()

    def totals() -> pd.DataFrame:
        terms = list(held[0].keys() | held[1].keys())
        return pd.DataFrame({"term": pd.Series(terms, dtype=object), "n": [held[0][t] for t in terms],
                             "p": [held[1][t] for t in terms]})

    for batch in batches:
        for label, text in zip(batch["label"], batch["text"]):
            times: Counter[str] = Counter()
            for word, n in Counter(_WORD.findall((text or "").lower())).items():
                for stem in stems_of(word):
                    times[stem] += n
            held[label].update([term for stem, n in times.items() for term in levels(stem, n)])
            if len(held[0]) + len(held[1]) > COUNTED:
                yield totals()
                held = Counter(), Counter()
    yield totals()


def telling_terms(examples: DataFrame, ratio: float = 6.0) -> list[str]:
    """All terms that one label's examples (label, text) hold ``ratio`` times as often as
    the other's, unless that may be an accident (chi-square below 15).  The examples'
    number bounds theirs."""
    totals = dict(examples.groupBy("label").count().collect())
    if len(totals) < 2:
        return []
    negative, positive = (F.lit(float(totals[label])) for label in (0, 1))
    p, n, everything = F.col("p"), F.col("n"), positive + negative
    chi = (everything * F.pow(p * (negative - n) - n * (positive - p), 2)
           / ((p + n) * F.greatest(everything - p - n, F.lit(1.0)) * positive * negative))
    odds = F.log(((p + 0.5) / positive) / ((n + 0.5) / negative))
    chosen = (examples.select("label", "text").mapInPandas(_term_totals, "term string, n double, p double")
              .groupBy("term").agg(F.sum("n").alias("n"), F.sum("p").alias("p")).filter(p + n >= 3)
              .filter((chi >= 15) & (F.abs(odds) >= float(np.log(ratio)))))
    return sorted(row.term for row in chosen.select("term").collect())


class TermFinder:
    """Finds the chosen terms of texts; remembers which stems matter in what it met."""

    def __init__(self, terms: Iterable[str]):
        self.terms, self.met = frozenset(terms), {}
        self.stems = {term.rstrip("0123456789") for term in self.terms}

    def __call__(self, text: str | None) -> tuple[str, ...]:
        times: Counter[str] = Counter()
        if len(self.met) > 500_000:
            self.met.clear()
        for part in (text or "").lower().split():
            held = self.met.get(part)
            if held is None:
                held = self.met[part] = [stem for word in _WORD.findall(part) for stem in stems_of(word)
                                         if stem in self.stems]
            if held:
                times.update(held)
        return tuple(sorted(t for stem, n in times.items() for t in levels(stem, n) if t in self.terms))


def learn_examples(documents: DataFrame, labels: DataFrame, label: str = "toxic", size: int = 20_000) -> Examples:
    """The index of labelled documents.

    ``size`` bounds the examples: with more labels, those with the smallest
    hashes of their ids are taken.  Of equal texts with one label, one stays.
    """
    chosen = one_label(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    examples = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .groupBy("label", F.sha2("text", 256).alias("digest"))
                .agg(F.min(F.struct("doc_id", "text")).alias("first"))
                .select("label", "first.*").checkpoint())
    terms = telling_terms(examples)

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        find = TermFinder(terms)
        return pd.Series([find(t) for t in texts], dtype=object)

    rows = examples.select("doc_id", "label", found("text").alias("own")).collect()
    return index_examples([(r.doc_id, r.label, r.own) for r in rows], terms)


def toxicity(text: Column | str, examples: Examples, neighbours: int = 15, shown: int = 5) -> Column:
    """(score, evidence) of a text column.

    ``score`` is the weighted vote of the nearest examples, from 0 to 1; a null or
    empty text, or one with no telling word, gets the rate among such examples.
    ``evidence`` lists the ``shown`` nearest (doc_id, similarity, label); equal
    similarities go to the smaller id.
    """

    def voted(own: tuple[str, ...]) -> tuple[float, list[dict]]:
        if not own:
            return examples.plain_rate, []
        at, near = examples.nearest(*examples.vector(own), neighbours)
        weights = near ** 2
        score = (weights @ examples.labels[at] + PRIOR * examples.plain_rate) / (weights.sum() + PRIOR)
        return float(score), [{"doc_id": int(examples.ids[i]), "similarity": float(s), "label": int(examples.labels[i])}
                              for i, s in zip(at[:shown], near[:shown])]

    @F.pandas_udf("score double, evidence array<struct<doc_id: long, similarity: double, label: int>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        find = TermFinder(examples.terms)
        terms = [find(t) for t in texts]
        answers = {own: voted(own) for own in set(terms)}
        return pd.DataFrame([answers[own] for own in terms], columns=["score", "evidence"], dtype=object)

    return judge(text)
