"""Alignment of two tokenizers over a corpus, and how often each pair of ids meets.

Both tokenizers cut the same bytes, so each of one's tokens overlaps certain
tokens of the other: these are links.  How often the corpus links two ids is
counted outside memory.  Blocks of documents write their records of pair and
document as compressed runs, dealt by the low bits of the second side's id and
sorted by that side.  A heap merges the runs' totals; since a second-side id's
pairs follow each other, its highest count is known when they end.  The counts
then go back to the runs, which add up what they give to each document.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from io import BytesIO
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.lengths import encoding
from casewise.llm.text import in_blocks

#: Parts of the second side's ids; what a merge holds is bounded by the vocabularies, not by the corpus.
PARTS = 16
#: Links and documents that a block gathers before it writes its runs.
LINKS, DOCUMENTS = 1 << 21, 1 << 16
#: Runs that one task merges.
FAN = 64
_PLACE = 16

RUN = "pairs binary, totals binary, held binary, places binary, times binary"
FOUND = ("doc_id string, n_a long, n_b long, n_groups long, n_links long, groups {kind}, block long, place int, part int, "
         + RUN)


@dataclass(frozen=True)
class Side:
    """One tokenizer: how it encodes texts, the bytes of each of its tokens, and its
    ids in writing, first as they stand within a group and then as they close one."""

    encode: Callable[[list[str]], list]
    tokens: np.ndarray
    lengths: np.ndarray
    written: np.ndarray


def _side(encode: Callable, tokens: list[bytes], last: str) -> Side:
    return Side(encode, np.array(tokens, object), np.array([len(t) for t in tokens]),
                np.array([f"{i}{end}" for end in (",", last) for i in range(len(tokens))], object))


@lru_cache(maxsize=2)
def ranked(path: str) -> Side:
    """The first side: a file of ``base64 rank`` lines, given a space before each text."""
    own = encoding(path)
    return _side(lambda texts: [own.encode_to_numpy(" " + text).astype(np.int64) for text in texts],
                 [own.decode_single_token_bytes(i) for i in range(own.max_token_value + 1)], "|")


@lru_cache(maxsize=2)
def pieces(path: str) -> Side:
    """The second side: a model whose pieces write spaces as U+2581 and lone bytes as ``<0xHH>``."""
    own = sentencepiece.SentencePieceProcessor(model_file=path)

    def written(number: int) -> bytes:
        if own.is_byte(number):
            return bytes([int(own.id_to_piece(number)[3:5], 16)])
        return own.id_to_piece(number).replace("▁", " ").encode()

    return _side(lambda texts: [np.array(ids, np.int64) for ids in own.encode(texts, num_threads=1)],
                 [written(i) for i in range(own.get_piece_size())], ";")


def _whole(side: Side, ids: np.ndarray, text: bytes) -> bool:
    return b"".join(side.tokens[ids].tolist()) == text


def align(texts: Sequence[str | None], a: Side, b: Side) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Counts and written groups of each text, and its links: pairs (second id
    times the first side's size, plus first id) and the texts they are in.

    Groups lie between offsets where tokens of both sides end, and are written as
    ``a1,a2|b1;a3|b2,b3``.  A text that is null or empty, or whose tokens do not
    join to a space and the text, has no tokens.
    """
    out = pd.DataFrame(0, index=range(len(texts)), columns=["n_a", "n_b", "n_groups", "n_links"])
    out["groups"] = pd.Series("", out.index, dtype=object)
    some = [i for i, text in enumerate(texts) if text]
    kept = []
    for i, own, other in zip(some, a.encode([texts[i] for i in some]), b.encode([texts[i] for i in some])):
        text = b" " + texts[i].encode("utf-8", "replace")
        if _whole(a, own, text) and _whole(b, other, text):
            kept.append((i, own, other))
    if not kept:
        return out, np.empty(0, np.int64), np.empty(0, np.int64)
    rows, of_a, of_b = zip(*kept)
    rows, n_a, n_b = np.array(rows), np.array([len(x) for x in of_a]), np.array([len(x) for x in of_b])
    of_a, of_b = np.concatenate(of_a), np.concatenate(of_b)

    # All texts lie end to end; every offset where a token ends closes one link.
    ends_a, ends_b = np.cumsum(a.lengths[of_a]), np.cumsum(b.lengths[of_b])
    ends = np.zeros((2, ends_a[-1] + 1), bool)
    ends[0, ends_a] = ends[1, ends_b] = True
    cuts = np.flatnonzero(ends[0] | ends[1])
    in_a, in_b = ends[:, cuts]
    both = in_a & in_b
    links = of_b[np.cumsum(in_b) - in_b] * len(a.tokens) + of_a[np.cumsum(in_a) - in_a]
    text = np.searchsorted(ends_a[np.cumsum(n_a) - 1], cuts)
    group = np.cumsum(both) - both

    # The groups in writing: each one's tokens of the first side, then those of the second.
    group_a, group_b, groups = group[in_a], group[in_b], int(both.sum())
    sizes_a, sizes_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    words = np.empty(len(of_a) + len(of_b), object)
    words[np.arange(len(of_a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]] = a.written[of_a + len(a.tokens) * both[in_a]]
    words[np.arange(len(of_b)) + np.cumsum(sizes_a)[group_b]] = b.written[of_b + len(b.tokens) * both[in_b]]
    stops = np.cumsum(n_a + n_b).tolist()
    out.loc[rows, "groups"] = ["".join(words[start:stop].tolist())[:-1] for start, stop in zip([0, *stops], stops)]
    out.loc[rows, ["n_a", "n_b", "n_groups", "n_links"]] = np.stack(
        [n_a, n_b, np.bincount(text[both], minlength=len(rows)), np.bincount(text, minlength=len(rows))], axis=1)
    return out, links, rows[text]


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers of 0 and above, in the narrowest type that holds them."""
    file = BytesIO()
    np.save(file, numbers.astype(np.min_scalar_type(numbers.max(initial=0))))
    return zstandard.compress(file.getvalue())


def unpack(data: bytes) -> np.ndarray:
    return np.load(BytesIO(zstandard.decompress(data))).astype(np.int64)


def _runs(records: np.ndarray, size: int) -> Iterator[dict]:
    """Sorted runs of a block's records (pair, place), one for each part: every pair
    with its total and how many documents hold it, then their places and times."""
    records, times = np.unique(records, return_counts=True)
    part = (records >> _PLACE) // size % PARTS
    for number in np.unique(part):
        own, n = records[part == number], times[part == number]
        pairs, first, held = np.unique(own >> _PLACE, return_index=True, return_counts=True)
        yield {"part": number, "pairs": pack(np.diff(pairs, prepend=0)), "totals": pack(np.add.reduceat(n, first)),
               "held": pack(held), "places": pack(own & ((1 << _PLACE) - 1)), "times": pack(n)}


def _merged(runs: Sequence[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, totals) of several sorted runs, merged by a heap of their next pairs."""
    streams = [zip(np.cumsum(unpack(pairs)).tolist(), unpack(totals).tolist()) for pairs, totals in runs]
    counted = [(pair, sum(total for _, total in same)) for pair, same in groupby(heapq.merge(*streams), itemgetter(0))]
    return tuple(np.array(counted, np.int64).reshape(-1, 2).T)


def pair_counts(runs: DataFrame, size: int) -> DataFrame:
    """(part, pairs, totals, best): corpus-wide counts of each part's pairs, from runs
    (block, part, pairs, totals); ``best`` marks the highest of each second-side id."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        pairs, totals = _merged(list(zip(group["pairs"], group["totals"])))
        of = pairs // size
        first = np.flatnonzero(np.diff(of, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(of))))
        return pd.DataFrame({"part": group["part"].iloc[:1], "block": group["block"].min(), "best": [pack(totals == highest)],
                             "pairs": [pack(np.diff(pairs, prepend=0))], "totals": [pack(totals)]})

    found = runs.select("part", "block", "pairs", "totals")
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    while True:
        bundles = -(-most // FAN)
        bundle = F.pmod(F.xxhash64("block"), F.lit(max(1, bundles)))
        found = found.groupBy("part", bundle.alias("bundle")).applyInPandas(
            merge, "part int, block long, best binary, pairs binary, totals binary")
        if bundles <= 1:
            return found.drop("block")
        most = bundles


def contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """(block, place, n_best, count_sum): what each run's links add to its documents."""
    bundles = -(-(runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0) // FAN)

    def give(mine: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"block": [], "place": [], "n_best": [], "count_sum": []})]
        if len(mine):
            pairs, totals, best = np.cumsum(unpack(known["pairs"][0])), unpack(known["totals"][0]), unpack(known["best"][0])
        for row in mine.itertuples():
            at = np.repeat(np.searchsorted(pairs, np.cumsum(unpack(row.pairs))), unpack(row.held))
            places, times = unpack(row.places), unpack(row.times)
            sums = np.zeros((2, places.max() + 1), np.int64)
            np.add.at(sums[0], places, times * best[at])
            np.add.at(sums[1], places, times * totals[at])
            filled = np.flatnonzero(sums[1])
            out.append(pd.DataFrame({"block": row.block, "place": filled, "n_best": sums[0, filled],
                                     "count_sum": sums[1, filled]}))
        return pd.concat(out)

    mine = runs.withColumn("bundle", F.pmod(F.xxhash64("block"), F.lit(max(1, bundles))))
    known = counts.withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, bundles) - 1))))
    return (mine.groupBy("part", "bundle").cogroup(known.groupBy("part", "bundle"))
            .applyInPandas(give, "block long, place int, n_best long, count_sum long")
            .groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_tokenizers(documents: DataFrame, ranks: str, model: str, kept: Callable[[str], object] = str,
                     kind: str = "string") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum) for each row
    of ``documents`` (doc_id, text).

    ``ranks`` and ``model`` are the two tokenizers' files, which every executor can
    open.  ``groups`` is what ``kept`` makes of a document's written groups (see
    ``align``), of SQL type ``kind``: the text itself unless told otherwise.
    ``n_best`` counts the links whose pair is the commonest of its second-side id,
    ties included; ``count_sum`` adds up how often the corpus holds each link's
    pair.  Null and empty texts, and those that a tokenizer does not give back,
    have zeros and no groups.  Repeated rows count and are returned each time.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = ranked(ranks), pieces(model)
        block, place, links = TaskContext.get().partitionId() << 32, 0, []

        def written() -> Iterator[pd.DataFrame]:
            if links:
                yield pd.DataFrame(_runs(np.concatenate(links), len(a.tokens))).assign(block=block)

        for batch in batches:
            texts = batch["text"].to_list()
            for start, end in in_blocks([text or "" for text in texts]):
                if place + end - start > DOCUMENTS or sum(map(len, links)) > LINKS:
                    yield from written()
                    block, place, links = block + 1, 0, []
                out, pairs, text = align(texts[start:end], a, b)
                links.append(pairs << _PLACE | text + place)
                out["groups"] = pd.Series([kept(groups) for groups in out["groups"]], dtype=object)
                yield out.assign(doc_id=batch["doc_id"].iloc[start:end].to_numpy(), block=block,
                                 place=np.arange(place, place + end - start))
                place += end - start
        yield from written()

    columns = [field.split()[0] for field in FOUND.split(", ")]
    # Ids travel as text: pandas would round large ones where others are null.
    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        lambda batches: (out.reindex(columns=columns).astype(object) for out in found(batches)), FOUND.format(kind=kind)
    ).checkpoint()
    runs = rows.filter("part IS NOT NULL").select("block", "part", *[field.split()[0] for field in RUN.split(", ")])
    size = len(ranked(ranks).tokens)
    given = contributions(runs, pair_counts(runs, size).checkpoint())
    return rows.filter("part IS NULL").join(given, ["block", "place"], "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "groups",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")])
