"""Exact Jaccard join of documents by their five-word shingles, and its components.

Shingles are ordered from rare to common.  The sizes of two sets bound the overlap
that a link needs, so two sets that link share one of each set's rarest fifth, and
only documents that do are paired.  A pair is dropped when the places of the shared
shingle leave too little of the sets, or when the sizes of both sets in blocks of
shingles cannot reach the bound.  For all other pairs the product of the documents'
rows is accumulated over blocks of shingles: a pair is given up as soon as its count
and the sizes of the blocks to come fall short of the bound, and the full count
decides each link.

Groups of copies are not multiplied out.  Equal sets become one node.  Each
shingle first pairs its documents with one leader only; further pairs are
needed just between documents that those links leave apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.llm.text import Words, in_blocks, window_hashes

WORDS = 5
#: Shared part of two sets' union, in percent, from which they link.
SIMILAR = 80
#: Blocks of shingles, by their hashes, whose sizes bound an overlap.
BLOCKS = 256
#: Blocks of shingles over which the overlap of a pair is accumulated.
STEPS = 8
#: Texts whose shingles one Python worker holds at a time.
TEXTS = 1000
#: Common shingles whose order by frequency is known; others count as rare.
COMMON = 200_000
#: Slots of ids that a text must fall in before it is joined by its id.
SLOTS = 1 << 18


def shingle_sets(texts: pd.Series) -> list[np.ndarray]:
    """The hashed shingles of each text, distinct and ascending.  A text of fewer
    words has one shingle of them all, a text without words none."""
    texts, out = [t or "" for t in texts], []
    for begin, stop in in_blocks(texts):
        words = Words.of(texts[begin:stop])
        hashes = words.hashes()
        windows = window_hashes(hashes, WORDS)
        ends = np.cumsum(np.bincount(words.text, minlength=stop - begin)).tolist()
        for a, b in zip([0, *ends], ends):
            whole = window_hashes(hashes[a:b], b - a) if 0 < b - a < WORDS else windows[a:max(a, b - WORDS + 1)]
            out.append(np.unique(whole))
    return out


def shared_shingles(sets: DataFrame) -> DataFrame:
    """(node, at, shingle) of the leading shingles that several of ``sets`` (node, leading)
    have.  Most shingles occur in one set only, so they are dealt out just once, in narrow
    rows that are counted and kept where they arrive."""
    return (sets.select("node", F.posexplode("leading").alias("at", "shingle"))
            .withColumn("held", F.count("*").over(Window.partitionBy("shingle")))
            .filter("held > 1").drop("held"))


def needed(a: Column, b: Column) -> Column:
    """The least overlap with which sets of these sizes link."""
    return F.ceil((a + b) * SIMILAR / (100 + SIMILAR) - 1e-9)


def _sliced(batches, size: int = TEXTS):
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.iloc[start:start + size].reset_index(drop=True)


def _repeated(batches):
    """Shingles that several neighbouring texts share, and how many do."""
    for batch in _sliced(batches, 4 * TEXTS):
        sets = shingle_sets(batch["text"])
        shingles, times = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        yield pd.DataFrame({"shingle": shingles[times > 1].astype(np.int64), "times": times[times > 1]})


def common_shingles(documents: DataFrame, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` frequent shingles of all texts, ascending, and their counts.
    They only set the order in which shingles are multiplied, never what links."""
    rows = (documents.select("text").mapInPandas(_repeated, "shingle long, times long")
            .groupBy("shingle").agg(F.sum("times").alias("times")).filter("times >= 8")
            .orderBy(F.desc("times"), "shingle").limit(most).toPandas())
    shingles = rows["shingle"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["times"].to_numpy(np.int64)[order]


def _outlined(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, n_shingles, key, leading, rare, blocks): the size and a digest of each
    set, the shingles that can begin a link, in order, how many are not common,
    and how many lie in each block."""
    known, times = common

    def outline(batches):
        for batch in _sliced(batches):
            rows = []
            for own in shingle_sets(batch["text"]):
                size = len(own)
                key = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                blocks = np.minimum(np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=BLOCKS), 32767)
                count = np.zeros(size, np.int64)
                if len(known) and size:
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    count = np.where(known[at] == own, times[at], 0)
                    own = own[np.argsort(count, kind="stable")]
                leading = own[:size - -(-SIMILAR * size // 100) + 1] if size else own
                rows.append((size, key, leading.astype(np.int64), int((count == 0).sum()),
                             blocks.astype(np.int16)))
            out = pd.DataFrame(rows, columns=["n_shingles", "key", "leading", "rare", "blocks"])
            yield pd.concat([batch[["doc_id"]], out], axis=1)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        outline, "doc_id long, n_shingles long, key binary, leading array<long>, rare long, blocks array<short>")


def _begins(n_a: Column, n_b: Column, at_a: Column, at_b: Column) -> Column:
    """Whether a link can have its first shared shingle at these places: enough of both sets follows."""
    return F.least(n_a - at_a, n_b - at_b) >= needed(n_a, n_b)


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) of pairs that can still link, from rows (a, b, n_a, n_b, ...) of shared
    leading shingles.  A set whose block is too full to be counted has no bound there."""
    least = needed(F.col("n_a"), F.col("n_b"))
    pairs = pairs.select("a", "b", "n_a", "n_b").distinct()
    sizes = sets.select("node", "blocks")
    shared = F.aggregate(F.zip_with("x", "y", lambda x, y: F.least(x, y).cast("long")), F.lit(0).cast("long"),
                         lambda total, x: total + F.when(x == 32767, F.lit(1 << 40)).otherwise(x))
    return (pairs.join(sizes.toDF("a", "x"), "a").join(sizes.toDF("b", "y"), "b")
            .filter(shared >= least).select("a", "b"))


def in_steps(shingles: np.ndarray) -> list[np.ndarray]:
    """An ascending set cut at fixed hashes into ``STEPS`` blocks, the same for every set."""
    edges = (np.arange(1, STEPS, dtype=np.uint64) * np.uint64((1 << 64) // STEPS))
    return [part.astype(np.int64) for part in np.split(shingles, np.searchsorted(shingles, edges))]


def overlap(of_a: str, of_b: str, least: Column) -> Column:
    """Shared shingles of two sets in blocks, added up block by block.  Once the count and
    the smaller sizes of the blocks to come cannot reach ``least``, no more are multiplied
    and the count stays below it."""
    def state(count: Column, to_come: Column) -> Column:
        return F.struct(count.cast("int").alias("count"), to_come.cast("int").alias("to_come"))

    blocks = F.zip_with(of_a, of_b, lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    smaller = lambda block: F.least(F.size(block["x"]), F.size(block["y"]))
    begin = state(F.lit(0), F.aggregate(blocks, F.lit(0), lambda total, block: total + smaller(block)))
    return F.aggregate(blocks, begin, lambda now, block: F.when(
        now["count"] + now["to_come"] >= least,
        state(now["count"] + F.size(F.array_intersect(block["x"], block["y"])), now["to_come"] - smaller(block))
    ).otherwise(now), lambda end: end["count"])


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(a, b) of the pairs whose whole sets overlap enough."""
    pairs = pairs.checkpoint()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(SLOTS))
    # At most SLOTS rows; keeps most texts out of the join by id.
    slots = F.broadcast(nodes.select(slot("node").alias("slot")).distinct())

    def measured(batches):
        for batch in _sliced(batches):
            sets = shingle_sets(batch["text"])
            yield pd.DataFrame({"node": batch["doc_id"],
                                "n": [len(s) for s in sets], "shingles": [in_steps(s) for s in sets]})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = (texts.join(slots, slot("doc_id") == F.col("slot"), "left_semi")
            .mapInPandas(measured, "node long, n int, shingles array<array<long>>").join(nodes, "node", "left_semi"))
    both = pairs.join(sets.toDF("a", "n_a", "of_a"), "a").join(sets.toDF("b", "n_b", "of_b"), "b")
    least = needed(F.col("n_a"), F.col("n_b"))
    return both.filter(overlap("of_a", "of_b", least) >= least).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    Two documents link when their sets of five-word shingles share at least 80
    percent of their union; ``component_id`` is the smallest id that links lead
    to, its own included.  Documents without words link with none, those with a
    null id neither, and theirs is null.  Repeated rows give a row each.
    """
    outlined = _outlined(documents, common_shingles(documents)).checkpoint()
    sets = (outlined.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key")
            .agg(F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n"),
                 F.any_value("leading").alias("leading"), F.any_value("rare").alias("rare"),
                 F.any_value("blocks").alias("blocks")).checkpoint())

    shared = shared_shingles(sets).join(sets.select("node", "n", "rare"), "node").checkpoint()
    # The leader is the document with the fewest rare shingles: the original of a group of copies.
    lead = F.col("rare") / F.col("n") + F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / 1e15
    place = F.col("n") * (1 << 32) + F.col("at")
    leaders = shared.groupBy("shingle").agg(F.min_by("node", lead).alias("leader"), F.min_by(place, lead).alias("place"))
    first = shared.join(leaders, "shingle").filter("node != leader").select(
        F.col("leader").alias("a"), F.col("node").alias("b"), F.shiftright("place", 32).alias("n_a"),
        F.col("n").alias("n_b"), (F.col("place") % (1 << 32)).alias("at_a"), F.col("at").alias("at_b"))
    places = [F.col(c) for c in ("n_a", "n_b", "at_a", "at_b")]
    links = _linked(_possible(first.filter(_begins(*places)), sets), documents)
    found = connected_components(links).checkpoint()

    # Pairs that are still apart: each document outside a shingle's first component with all others there.
    placed = shared.select("shingle", "node", "n", "at").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    apart = (placed.groupBy("shingle").agg(F.min("component").alias("main"), F.max("component").alias("last"))
             .filter("main != last").drop("last"))
    placed = placed.join(apart, "shingle").checkpoint()
    one, other = placed.filter("component != main").alias("x"), placed.alias("y")
    close = _begins(*[F.col(c) for c in ("x.n", "y.n", "x.at", "y.at")])
    second = one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & close
                      & (F.col("x.component") != F.col("y.component"))
                      & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"),
        F.col("x.at").alias("at_a"), F.col("y.at").alias("at_b"))
    further = _linked(_possible(second, sets), documents)
    found = connected_components(found.toDF("a", "b").union(further))

    classes = sets.select("key", "node").join(found, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component_id"))
    return outlined.select("doc_id", "n_shingles", "key").join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(),
                                       F.coalesce("component_id", "doc_id")).alias("component_id"))
