"""Helpers shared by the text operators: reading tables, splits by id, labelled
samples of bounded size, and words and their hashes in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import ship_package, storage_root
from casewise.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, with this package and a checkpoint folder at hand."""
    ship_package(spark)
    storage_root(spark)
    return spark.read.parquet(table_path(folder, name))


def remainder(key: str, parts: int) -> Column:
    """crc32 of an id's decimal text, modulo ``parts``; null for a null id."""
    return F.crc32(F.col(key).cast("string")) % parts


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether an id falls in the part kept from training; a null id does not."""
    return F.coalesce(remainder(key, parts) == part, F.lit(False))


def one_label(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label): one row for each labelled document.  Repeated rows count
    once; a document with contradicting labels teaches nothing and is left out."""
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
            .filter("label = _most").select("doc_id", F.col("label").cast("int").alias("label")))


def in_blocks(texts: Sequence[str], characters: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) of ``texts`` that hold about so many characters,
    which bounds the memory of numpy steps; a longer text is a block of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > characters:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Sequence[str] | Sequence[bytes]) -> np.ndarray:
    """64-bit hashes of words, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object)) if len(words) else np.empty(0, np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count])
    return out


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd base and of its inverse, modulo 2**64."""
    return _power_table(max(1 << 20, 1 << size.bit_length()))


# Python workers outlive their tasks, so one table is kept, which serves all usual blocks of texts.
@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (_BASE, inverse))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """As ``window_hashes``, with other values, at a cost that does not grow with ``size``."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    powers, inverse = _powers(len(hashes))
    sums = np.cumsum(np.r_[np.zeros(1, np.uint64), hashes * powers[:len(hashes)]])
    return mix((sums[size:] - sums[:count]) * inverse[:count])


@dataclass(frozen=True)
class Words:
    """The words of several texts, parted by ASCII white space: bytes ``start`` to
    ``end`` of ``data``, and the text that each belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        encoded = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
        space = _SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, end = edges[::2], edges[1::2]
        first = np.cumsum([1, *(len(e) + 1 for e in encoded)])
        return cls(data, start, end, np.searchsorted(first, start, "right") - 1)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of other spans, with A-Z as a-z.  A span is a
        number in a large base; differences of running sums give all at once."""
        start, end = (self.start, self.end) if start is None else (start, end)
        powers, inverse = _powers(len(self.data))
        sums = np.cumsum((_LOWER[self.data].astype(np.uint64) + np.uint64(1)) * powers[:len(self.data)])
        return mix((sums[end - 1] - sums[start - 1]) * inverse[start])
