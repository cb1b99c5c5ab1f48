"""Benchmark questions in a corpus, also with other numbers, names or units.

Words become templates: numbers, units and names give way to typed
placeholders.  Windows of templates are hashed and joined with those of the
benchmark.  Where one matches, the whole question is compared at that position.
A match counts only if its placeholders were filled consistently: wherever the
question has one value, the document has one value too.
Questions without such a window, which are short or mostly placeholders, are
looked for word by word instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.text import Words, in_blocks, mix, run_hashes, window_hashes
from casewise.session import new_location, write_stage

#: Words in a window, and how many of them must be no placeholders for it to find a question.
WINDOW, LITERAL = 5, 3
#: Bits that a document window must pass before it is joined.
SIEVE = 1 << 20

_UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces
    pound pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours
    day days week weeks month months year years metre metres meter meters kilometre kilometres kilometer
    kilometers dollar dollars cent cents euro euros percent degree degrees celsius fahrenheit kmh mph
    """.split()
_LITERAL, _NUMBER, _UNIT, _NAME = range(4)


def _among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_DIGIT, _UPPER = _among("0123456789"), _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Bytes that belong to a word at its edges, and those that numbers consist of.
_BARE = ~_among("!\"#&'()*+,-./:;<=>?@[\\]^_`{|}~ \t\n\r\v\f")
_IN_NUMBER = _among("0123456789.,:/-$%")


def _accents_lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 with the capitals from U+00C0 to U+00DE as small letters."""
    second = data[1:]
    capital = (data[:-1] == 0xC3) & (second >= 0x80) & (second <= 0x9E) & (second != 0x97)
    return np.r_[data[:1], second + np.uint8(32) * capital].astype(np.uint8)


def _unit_hashes() -> np.ndarray:
    return np.sort(Words.of(_UNITS).hashes())


def _bare_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word's bare form, from its first to its last byte
    that is no punctuation."""
    bare = np.flatnonzero(_BARE[words.data])
    low, high = np.searchsorted(bare, words.start), np.searchsorted(bare, words.end)
    some = high > low
    edge = np.r_[bare, 0]
    start, end = np.where(some, edge[low], words.start), np.where(some, edge[high - 1] + 1, words.end)
    return start, end, replace(words, data=_accents_lowered(words.data)).hashes(start, end)


def word_runs(texts: Sequence[str | None], sizes: Sequence[int] | None = None) -> pd.DataFrame:
    """The distinct runs of so many words in each text, or all its words as one run:
    ``row`` (index of the text), ``size`` and ``hash``."""
    texts, out = [t or "" for t in texts], [np.empty((0, 3), np.int64)]
    for begin, stop in in_blocks(texts):
        words = Words.of(texts[begin:stop])
        if not len(words.start):
            continue
        hashes, counts = _bare_words(words)[2], np.bincount(words.text)
        for size in np.unique(counts[counts > 0]).tolist() if sizes is None else sizes:
            runs = run_hashes(hashes, size)
            text = words.text[:len(runs)]
            kept = text == words.text[size - 1:size - 1 + len(runs)]
            if sizes is None:
                kept &= counts[text] == size
            out.append(np.column_stack([begin + text[kept], np.full(kept.sum(), size), runs[kept].astype(np.int64)]))
    return pd.DataFrame(np.concatenate(out), columns=["row", "size", "hash"]).drop_duplicates()


def _near(places: np.ndarray, count: int, reach: int) -> np.ndarray:
    """Which of ``count`` positions lie at most ``reach`` from one of ``places``."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.maximum(places - reach, 0), 1)
    np.add.at(edges, np.minimum(places + reach + 1, count), -1)
    return np.cumsum(edges)[:count] > 0


def template_windows(texts: Sequence[str | None], sieve: np.ndarray | None = None, reach: int = 0) -> pd.DataFrame:
    """The template windows of texts: ``row`` (index of the text), ``at`` (first
    word), ``hash``, ``telling`` (whether enough words are no placeholders) and
    ``slots`` (what the placeholders stand for, in order).  ``sieve`` keeps windows
    whose hash hits one of its set bits, at most ``reach`` words from a telling one."""
    texts, out, units = [t or "" for t in texts], [], _unit_hashes()
    for begin, stop in in_blocks(texts):
        words = Words.of(texts[begin:stop])
        if len(words.start) < WINDOW:
            continue
        start, end, hashes = _bare_words(words)
        counted = lambda kind: np.cumsum(np.r_[0, kind[words.data]])
        digits, numeric = counted(_DIGIT), counted(_IN_NUMBER)
        kind = np.zeros(len(start), np.int8)
        following = words.data[np.minimum(start + 1, end - 1)]
        kind[_UPPER[words.data[start]] & ~_UPPER[following]] = _NAME
        kind[units[np.minimum(np.searchsorted(units, hashes), len(units) - 1)] == hashes] = _UNIT
        kind[(digits[end] > digits[start]) & (numeric[end] - numeric[start] == end - start)] = _NUMBER
        last = np.where(_among("\"')")[words.data[words.end - 1]], words.end - 2, words.end - 1)
        opening = np.r_[True, _among(".!?:")[words.data[last[:-1]]] | (words.text[1:] != words.text[:-1])]
        kind[opening & (kind == _NAME)] = _LITERAL
        literal = kind == _LITERAL
        windows = window_hashes(np.where(literal, hashes, mix(kind.astype(np.uint64))), WINDOW)
        literals = np.cumsum(np.r_[0, literal])
        kept = words.text[WINDOW - 1:] == words.text[:len(windows)]
        telling = literals[WINDOW:] - literals[:-WINDOW] >= LITERAL
        if sieve is not None:
            kept &= sieve[(windows % np.uint64(SIEVE)).astype(np.int64)]
            kept &= _near(np.flatnonzero(kept & telling), len(kept), reach)
        first = np.searchsorted(words.text, words.text)
        for i in np.flatnonzero(kept).tolist():
            slots = [words.data[start[j]:end[j]].tobytes().decode("utf-8", "replace").lower()
                     for j in range(i, i + WINDOW) if not literal[j]]
            out.append((begin + int(words.text[i]), i - int(first[i]), int(windows[i].astype(np.int64)),
                        bool(telling[i]), slots))
    return pd.DataFrame(out, columns=["row", "at", "hash", "telling", "slots"])


def _windows(frame: DataFrame, key: list[str], sieve: np.ndarray | None = None, reach: int = 0) -> DataFrame:
    """The template windows of a frame's ``text``, with the ``key`` columns."""
    schema = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in frame.select(*key).schema)

    def cut(batches):
        for batch in batches:
            windows = template_windows(batch["text"].to_list(), sieve, reach)
            rows = batch[key].iloc[windows.pop("row").to_numpy(np.int64)].reset_index(drop=True)
            yield pd.concat([rows, windows], axis=1)

    return frame.select(*key, "text").mapInPandas(cut, f"{schema}, at int, hash long, telling boolean, slots array<string>")


def _runs(frame: DataFrame, key: list[str], sizes: list[int] | None = None,
          sieve: np.ndarray | None = None) -> DataFrame:
    """The word runs of a frame's ``text``, with the ``key`` columns."""
    schema = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in frame.select(*key).schema)

    def cut(batches):
        for batch in batches:
            runs = word_runs(batch["text"].to_list(), sizes)
            if sieve is not None:
                runs = runs[sieve[runs["hash"].to_numpy() % SIEVE]]
            rows = batch[key].iloc[runs.pop("row").to_numpy()].reset_index(drop=True)
            yield pd.concat([rows, runs.reset_index(drop=True)], axis=1)

    return frame.select(*key, "text").mapInPandas(cut, f"{schema}, size long, hash long")


def _sieve(items: DataFrame) -> np.ndarray:
    """The bits that the items' hashes set: at most SIEVE numbers, however large the benchmark."""
    bits = items.select(F.pmod("hash", F.lit(SIEVE)).alias("bit")).distinct().toPandas()["bit"]
    sieve = np.zeros(SIEVE, bool)
    sieve[bits.to_numpy(np.int64)] = True
    return sieve


def contaminated(documents: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """(doc_id, text_hash, item_id, share) of documents (doc_id, text) that hold a
    benchmark item (item_id, text).

    ``share`` is the part of all the item's windows that the document has, in
    place and with consistent placeholders; rows below the limit are left out.
    Documents are told apart by id and text, so repeated rows give one row here and
    null ids are kept apart by their texts.  An item without a telling window is
    found, with a share of 1, where all its words follow each other.  Texts without
    words match nothing.
    """
    items = (_windows(benchmark.filter("item_id IS NOT NULL"), ["item_id"]).distinct()
             .withColumnRenamed("at", "item_at").withColumnRenamed("slots", "item_slots").checkpoint())
    sieve = _sieve(items)
    sizes = (items.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"), F.max("telling").alias("telling"))
             .filter("telling").drop("telling"))
    reach = items.agg(F.coalesce(F.max("item_at"), F.lit(0))).first()[0]

    document = ["doc_id", "text_hash"]
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # Only windows close to a likely match: few beside the texts.
    windows = write_stage(_windows(keyed, document, sieve, reach)
                          .select(F.struct(*document).alias("document"), "at", "hash", "telling", "slots"),
                          new_location(documents.sparkSession, "template-windows"))
    places = (windows.filter("telling").join(items.filter("telling").select("item_id", "item_at", "hash"), "hash")
              .select("document", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    # An item and a shift fix the window, so a group has no more rows than the item has windows.
    runs = (places.join(items.drop("telling"), "item_id").withColumn("at", F.col("shift") + F.col("item_at"))
            .join(windows.drop("telling"), ["document", "at", "hash"])
            .groupBy("document", "item_id", "shift")
            .agg(F.collect_set(F.struct("item_at", F.arrays_zip("item_slots", "slots").alias("filled")))
                 .alias("run")))
    filled = F.array_distinct(F.flatten(F.col("run.filled")))
    values = F.transform("pairs", lambda p: p.item_slots)
    unclear = F.filter("values", lambda v: F.size(F.filter("values", lambda w: w == v)) > 1)
    found = (runs.withColumn("pairs", filled).withColumn("values", values).withColumn("unclear", unclear)
            .select("document", "item_id", F.explode(F.filter("run", lambda w: ~F.arrays_overlap(
                F.transform(w.filled, lambda p: p.item_slots), F.col("unclear")))).alias("window"))
            .groupBy("document", "item_id").agg(F.count_distinct("window.item_at").alias("found"))
            .join(sizes, "item_id")
            .select("document.*", "item_id", (F.col("found") / F.col("windows")).alias("share"))
            .filter(F.col("share") >= share))

    bare = benchmark.filter("item_id IS NOT NULL").join(sizes, "item_id", "left_anti")
    whole = _runs(bare, ["item_id"]).distinct().checkpoint()
    lengths = [row.size for row in whole.select("size").distinct().collect()]
    if not lengths:
        return found
    exact = _runs(keyed, document, lengths, _sieve(whole)).join(whole, ["size", "hash"])
    return found.union(exact.select(*document, "item_id", F.lit(1.0).alias("share")).distinct())


def without_contaminated(documents: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """The rows and columns of ``documents`` that hold no benchmark item; see ``contaminated``."""
    found = (contaminated(documents, benchmark, share).select("doc_id", "text_hash").distinct()
             .toDF("_found_id", "_found_text"))
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("_found_id"))
                          & (F.xxhash64("text") == F.col("_found_text")), "left_anti")
