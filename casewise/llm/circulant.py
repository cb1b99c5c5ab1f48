"""Near-duplicate documents by circulant MinHash, confirmed on their whole sets.

Two permutations of 32-bit numbers give every coordinate of a signature: the
first scatters a document's shingles, the second is read from another starting
point for each coordinate, as if it were shifted in a circle.  Documents that
agree on all coordinates of a band may link.  A bitmap of each set bounds how much
two of them can share, which rules out most pairs without their texts; links are
decided by the overlap of the whole sets.

Groups of copies are not multiplied out.  Equal sets become one node.  In a
large band one leader is compared with all others at first; documents that these
links bring together need no further comparison.  For those still apart, products
of their bitmaps tell which pairs can link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.llm.text import Words, in_blocks, mix, window_hashes

WORDS = 3
#: Shared part of two sets' union, in percent, from which they link.
SIMILAR = 85
#: Bands and coordinates in each: a link at the limit is missed once in a million times.
BANDS, ROWS = 24, 5
#: Bits of a set's bitmap.
BITS = 2048
#: Documents of a band that are all compared with each other at once.
FEW = 8
#: Documents that are compared with one leader in a row.
RUN = 500
#: Documents of a band whose bitmaps are multiplied at once with those of so many others.
BLOCK = 1024
#: Slots of rows that a text must fall in before it is joined by its row.
SLOTS = 1 << 18


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The hashed three-word shingles of each text, distinct and ascending.  A text of
    fewer words has one shingle of them all, a text without words none."""
    texts = [text or "" for text in texts]
    for begin, stop in in_blocks(texts):
        words = Words.of(texts[begin:stop])
        hashes = words.hashes()
        windows = window_hashes(hashes, WORDS)
        ends = np.cumsum(np.bincount(words.text, minlength=stop - begin)).tolist()
        for a, b in zip([0, *ends], ends):
            short = 0 < b - a < WORDS
            yield np.unique(window_hashes(hashes[a:b], b - a) if short else windows[a:max(a, b - WORDS + 1)])


def signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """``size`` coordinates (rows) for each of the sets (columns), none of them empty.

    Coordinate k is the smallest value that the second permutation, shifted by k,
    gives to the set's shingles as the first has placed them.
    """
    first = np.cumsum([0, *map(len, sets)])[:-1]
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    out, h, high = np.empty((size, len(sets)), np.uint32), np.empty_like(places), np.empty_like(places)
    for k in range(size):
        np.add(places, np.uint32(k), out=h)  # wraps around: a circular shift
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B), (16, 1)):
            np.right_shift(h, np.uint32(shift), out=high)
            np.bitwise_xor(h, high, out=h)
            if factor > 1:
                np.multiply(h, np.uint32(factor), out=h)
        np.minimum.reduceat(h, first, out=out[k])
    return out


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each document (row) and band (column); bands never share values."""
    bands = coordinates.reshape(BANDS, ROWS, -1).astype(np.uint64)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64)[:, None], bands[:, 0].shape)
    for row in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    return out.T.astype(np.int64)


def bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """BITS bits for each set, as longs: those that its shingles fall on."""
    marked = np.zeros((len(sets), BITS), bool)
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    marked[owner, (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(marked, axis=1).view(np.int64)


def can_link(n_a: Column, n_b: Column, bits_a: Column, bits_b: Column) -> Column:
    """Whether sets of these sizes and bitmaps can share enough.  Every bit that only
    one of them has stands for at least one shingle that the other lacks."""
    apart = sum((F.bit_count(F.get(bits_a, F.lit(i)).bitwiseXOR(F.get(bits_b, F.lit(i)))) for i in range(BITS // 64)),
                F.lit(0))
    return (100 + SIMILAR) * (n_a + n_b - apart) >= 2 * SIMILAR * (n_a + n_b)


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row's set size, a digest of the set, its bands and its bitmap."""
    for batch in batches:
        texts = batch["text"].to_list()
        for start, end in in_blocks([text or "" for text in texts]):
            sets = list(shingle_sets(texts[start:end]))
            filled = [i for i, own in enumerate(sets) if len(own)]
            bands, bits = np.empty((2, len(sets)), object)
            if filled:
                some = [sets[i] for i in filled]
                for i, own, marked in zip(filled, band_hashes(signatures(some, BANDS * ROWS)), bitmaps(some)):
                    bands[i], bits[i] = own, marked
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[start:end].to_numpy(), "row": batch["row"].iloc[start:end].to_numpy(),
                "n_shingles": [len(own) for own in sets],
                "key": [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets], "bands": bands,
                "bits": bits})


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(a, b) of the members that link with their leader, which comes before them."""
    leader, lead = None, np.empty(0, np.uint64)
    for batch in batches:
        found = []
        for own, row, of, member in zip(shingle_sets(batch["text"].to_list()), batch["row"], batch["leader"],
                                        batch["member"]):
            if not member:
                leader, lead = row, own
            elif of == leader and len(own) and len(lead):
                at = np.minimum(np.searchsorted(lead, own), len(lead) - 1)
                both = int((lead[at] == own).sum())
                if 100 * both >= SIMILAR * (len(lead) + len(own) - both):
                    found.append((leader, row))
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _linked(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """(a, b) of the pairs whose whole sets overlap enough.  ``rows`` has row and text.

    Every leader ``a`` is sent once to each run of its partners, however many it has.
    """
    runs = pairs.groupBy("a").agg(F.ceil(F.count("*") / RUN).alias("runs"))
    members = pairs.join(runs, "a").select(
        F.col("b").alias("row"), F.col("a").alias("leader"), F.pmod(F.xxhash64("b"), F.col("runs")).alias("run"),
        F.lit(True).alias("member"))
    leaders = runs.select(F.col("a").alias("row"), F.col("a").alias("leader"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("runs") - 1)).alias("run"),
                          F.lit(False).alias("member"))
    asked = members.union(leaders)
    slot = F.pmod(F.xxhash64("row"), F.lit(SLOTS))
    # At most SLOTS rows; keeps most texts out of the join.
    slots = F.broadcast(asked.select(slot.alias("slot")).distinct())
    texts = rows.join(slots, slot == F.col("slot"), "left_semi")
    return (asked.join(texts, "row").repartition("leader", "run").sortWithinPartitions("leader", "run", "member")
            .select("row", "leader", "member", "text").mapInPandas(_compared, "a long, b long"))


def _first_pairs(members: DataFrame) -> DataFrame:
    """(a, b) of documents to compare, of those that can link: within each band (band,
    node, n, bits, weight, held) all, or where more than FEW share it, all with one leader."""
    small = F.col("held") <= FEW
    part = F.when(small, F.col("node")).otherwise(0)
    one = F.max_by(F.struct("node", "n", "bits", "weight"), F.struct("weight", "node")).alias("one")
    chosen = members.groupBy("band", part.alias("part")).agg(one).select("band", "one.*")
    x, y = chosen.alias("x"), members.alias("y")
    first = F.struct("x.weight", "x.node") > F.struct("y.weight", "y.node")
    alike = can_link(*[F.col(c) for c in ("x.n", "y.n", "x.bits", "y.bits")])
    return (x.join(y, (F.col("x.band") == F.col("y.band")) & first & alike)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def linkable(n_a: np.ndarray, n_b: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """``can_link`` for each set of one group (rows) with each of another (columns)."""
    a, b = (np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) for bits in (bits_a, bits_b))
    apart = a.sum(axis=1)[:, None] + b.sum(axis=1) - 2 * (a @ b.T)
    both = n_a[:, None] + n_b
    return (100 + SIMILAR) * (both - apart.astype(np.int64)) >= 2 * SIMILAR * both


def _multiplied(block: pd.DataFrame) -> pd.DataFrame:
    """(a, b) of the documents of one block that can link and are apart: each that is
    ``asked`` with each that is not."""
    x, y = block[block["asked"]], block[~block["asked"]]
    if x.empty or y.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    (a, of_a, main), (b, of_b, _) = ([own[c].to_numpy() for c in ("node", "component", "main")] for own in (x, y))
    # Two documents outside the main component would meet twice.
    wanted = (of_a[:, None] != of_b) & ((of_b == main[0]) | (a[:, None] < b))
    i, j = np.nonzero(wanted & linkable(x["n"].to_numpy(), y["n"].to_numpy(), np.stack(x["bits"]), np.stack(y["bits"])))
    return pd.DataFrame({"a": a[i], "b": b[j]})


def _further_pairs(members: DataFrame) -> DataFrame:
    """(a, b) of all documents that share a band (band, node, n, bits, component, held),
    can link and are apart.  Large bands are dealt out in blocks."""
    # The leader's component is mostly the largest; only documents outside it ask.
    main = members.groupBy("band").agg(F.max_by("component", F.struct("weight", "node")).alias("main"),
                                       F.min("component").alias("low"), F.max("component").alias("high"))
    placed = members.join(main.filter("low != high").select("band", "main"), "band")
    parts = F.ceil(F.col("held") / BLOCK)
    own, each = F.pmod(F.xxhash64("node"), parts), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    columns = ["band", "node", "n", "bits", "component", "main"]
    asked = placed.filter("component != main").select(*columns, F.lit(True).alias("asked"), own.alias("i"), each.alias("j"))
    others = placed.select(*columns, F.lit(False).alias("asked"), each.alias("i"), own.alias("j"))
    return asked.union(others).groupBy("band", "i", "j").applyInPandas(_multiplied, "a long, b long").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    Two documents link when their sets of three-word shingles share at least 85
    percent of their union; ``component_id`` is the smallest id that links lead
    to, its own included.  Documents without words link with none, those with a
    null id neither, and theirs is null.  Repeated rows give a row each; rows with
    one id and different texts are different documents.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "row", F.xxhash64("doc_id", "text"))
    # Ids travel as text: pandas would round large ones where others are null.
    outlined = (rows.withColumn("doc_id", F.col("doc_id").cast("string"))
                .mapInPandas(_outline, "doc_id string, row long, n_shingles long, key binary, bands array<long>, "
                                       "bits array<long>")
                .withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint())
    sets = (outlined.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key")
            .agg(F.min("row").alias("node"), F.min("doc_id").alias("first"), F.any_value("n_shingles").alias("n"),
                 F.any_value("bands").alias("bands"), F.any_value("bits").alias("bits")).checkpoint())

    held = sets.select("node", "n", F.explode("bands").alias("band"))
    several = held.groupBy("band").agg(F.count("*").alias("held")).filter("held > 1")
    shared = held.join(several, "band").checkpoint()
    # The document that shares most bands leads: the original of a group of copies.
    weights = shared.groupBy("node").agg(F.sum("held").alias("weight"))
    members = shared.join(weights.join(sets.select("node", "bits"), "node"), "node").checkpoint()
    links = connected_components(_linked(_first_pairs(members).checkpoint(), rows)).checkpoint()
    # Small bands are settled.
    large = members.filter(F.col("held") > FEW).join(links, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    further = _linked(_further_pairs(large).checkpoint(), rows)
    links = connected_components(links.toDF("a", "b").union(further))

    classes = sets.select("key", "node", "first").join(links, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component"), "first").checkpoint()
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "component").select("key", "component_id")
    return outlined.select("doc_id", "n_shingles", "key").join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(),
                                       F.coalesce("component_id", "doc_id")).alias("component_id"))
