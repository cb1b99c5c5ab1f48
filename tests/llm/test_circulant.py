"""Near-duplicate components by circulant MinHash against a comparison of all pairs.  All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from casewise.llm import circulant


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def components(rows):
    """doc_id -> (set size, smallest id reachable), by comparing all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_components_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    bases = [[word() for _ in range(rng.choice([2, 30, 90]))] for _ in range(12)]
    rows = []
    for i in range(260):
        # One base has a large group of copies, each with edits of its own.
        copy = list(bases[0] if i % 2 else rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = word()
        rows.append((i, " ".join(copy)))
    rows += [(300, None), (301, ""), (302, " \n "), (303, "One"), (304, "one"), (305, "word " * 30_000), (2**53 + 1, "one")]
    # Other columns, whatever their names, change nothing.
    table = spark.createDataFrame([(*row, 1, "x") for row in rows] + [(None, "one", 1, "x")],
                                  "doc_id long, text string, row int, component string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in circulant.near_duplicates(table).collect()}
    assert found.pop(None) == (1, None)
    assert found == components(rows)


def test_rows_with_one_id_and_other_texts_are_apart(spark):
    first, second = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    rows = [(7, first), (7, second), (7, second), (5, second), (3, first + " end")]
    found = circulant.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 5), (7, 3), (7, 5), (7, 5)]


def test_equal_coordinates_estimate_the_similarity():
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = numbers[:2000], numbers[1000:]
    one, other = circulant.signatures([a, b], 2000).T
    assert abs((one == other).mean() - 1 / 3) < 0.04


def test_bitmaps_rule_out_no_link(spark):
    rng = np.random.default_rng(4)
    numbers = rng.integers(0, 2**63, 900).astype(np.uint64)
    # The sets share 701 to 800 numbers with the first; the last shares none.
    sets = [np.unique(numbers[k:k + 800]) for k in range(0, 100)] + [np.unique(rng.integers(0, 2**63, 800).astype(np.uint64))]
    rows = [(len(own), bits.tolist(), len(np.intersect1d(own, sets[0]))) for own, bits in zip(sets, circulant.bitmaps(sets))]
    table = spark.createDataFrame([(*row, rows[0][1]) for row in rows], "n long, bits array<long>, both long, first array<long>")
    kept = table.select("both", circulant.can_link(F.lit(800), F.col("n"), F.col("first"), F.col("bits")).alias("may")).collect()
    assert all(r.may for r in kept if 100 * r.both >= 85 * (1600 - r.both))
    assert not kept[-1].may


def test_no_documents_give_no_components(spark):
    assert circulant.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_products_of_bitmaps_rule_out_the_same_pairs(spark):
    rng = np.random.default_rng(5)
    numbers = rng.integers(0, 2**63, 900).astype(np.uint64)
    sets = [np.unique(numbers[k:k + 500]) for k in range(0, 400, 7)]
    sizes, bits = np.array([len(own) for own in sets]), circulant.bitmaps(sets)
    table = spark.createDataFrame([(i, int(n), own.tolist()) for i, (n, own) in enumerate(zip(sizes, bits))],
                                  "i long, n long, bits array<long>")
    x, y = table.alias("x"), table.alias("y")
    kept = x.join(y, circulant.can_link(*[F.col(c) for c in ("x.n", "y.n", "x.bits", "y.bits")])).select("x.i", "y.i")
    assert {tuple(r) for r in kept.collect()} == set(zip(*np.nonzero(circulant.linkable(sizes, sizes, bits, bits))))


def test_large_bands_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(circulant, "BLOCK", 16)
    rng = random.Random(12)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        # Edits in one half or the other: many copies link with some others, but not with the leader.
        copy, half = list(base), i % 2 * 60
        for _ in range(rng.randint(0, 9)):
            copy[half + rng.randrange(60)] = f"x{rng.randrange(5)}"
        rows.append((i, " ".join(copy)))
    found = circulant.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows)
