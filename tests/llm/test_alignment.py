"""Tokenizer alignment against a walk over both tokenizers' tokens.  All texts are made up."""

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from casewise.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def aligned(text, first, second):
    """(links, groups) of one text, token by token."""
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    sizes = [[len(side.tokens[i]) for i in ids] for side, ids in
             ((alignment.ranked(RANKS), a), (alignment.pieces(MODEL), b))]
    links, groups, i, j = [], [[[], []]], 0, 0
    while i < len(a):
        links.append((a[i], b[j]))
        step = min(sizes[0][i], sizes[1][j])
        sizes[0][i] -= step
        sizes[1][j] -= step
        ended = sizes[0][i] == 0, sizes[1][j] == 0
        if ended[0]:
            groups[-1][0].append(str(a[i]))
            i += 1
        if ended[1]:
            groups[-1][1].append(str(b[j]))
            j += 1
        if all(ended):
            groups.append([[], []])
    return links, ["|".join(map(",".join, group)) for group in groups[:-1]]


def test_alignment_matches_a_walk_over_the_tokens(spark, monkeypatch):
    # Small blocks and merges, so that several runs meet in every part.
    monkeypatch.setattr(alignment, "LINKS", 50)
    monkeypatch.setattr(alignment, "FAN", 3)
    rng = random.Random(2)
    parts = [" the", "ing", "'s", "  ", "\n", "é", "½", "日本", "12", "<|endoftext|>", "<0x41>", "aaaa", " x", "un"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 30)))) for i in range(200)]
    rows += [(300, "same text"), (300, "same text"), (301, "word " * 30_000), (2**53 + 1, "one")]
    none = [(400, None), (401, ""), (402, "a piece▁mark")]  # the last does not come back from its pieces
    table = spark.createDataFrame([(*row, 1) for row in rows + none] + [(None, None, 1)],
                                  "doc_id long, text string, block int").repartition(5, "doc_id")
    found = alignment.align_tokenizers(table, RANKS, MODEL).collect()

    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(
        model_file=MODEL)
    first.encode_special_tokens = True
    walked = [(i, text, *aligned(text, first, second)) for i, text in rows]
    counts = Counter(link for *_, links, _ in walked for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    wanted = [(i, len(links), len(groups), ";".join(groups), sum(counts[x] == most[x[1]] for x in links),
               sum(counts[x] for x in links)) for i, _, links, groups in walked]
    wanted += [(i, 0, 0, "", 0, 0) for i in (400, 401, 402, None)]
    assert sorted(map(repr, wanted)) == sorted(
        repr((r.doc_id, r.n_links, r.n_groups, r.groups, r.n_best, r.count_sum)) for r in found)


def test_no_documents_give_no_rows(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), RANKS, MODEL).count() == 0
