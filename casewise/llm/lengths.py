"""Token counts of a corpus from an exact histogram of encoded lengths.

The histogram is one aggregation; its rows are as many as there are different
lengths, not documents.  Sums over the rows from each length upwards then
answer totals, quantiles and the tokens left after truncation for any limit.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths summed together before the sums of single lengths are added.
SPAN = 4096


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def length_histogram(documents: DataFrame, ranks: str) -> DataFrame:
    """(n_tokens, documents): how many rows of ``documents`` (text) encode to each
    length.  Whole texts are encoded; null and empty ones have length 0.
    ``ranks`` is a vocabulary file that every executor can open.  The result is
    checkpointed, so that no later step encodes the texts again."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoding(ranks).encode_ordinary
        return pd.Series([len(encode(text)) if text else 0 for text in texts], dtype="int64")

    return (documents.select(count("text").alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count("*").alias("documents")).checkpoint())


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """Every length with what lies at or above it.

    Adds ``documents_from`` and ``tokens_from`` (documents at least so long, and
    their tokens), ``documents_below`` and ``truncated_tokens``: all tokens
    left when every document is cut at this length.  An empty histogram gives
    no row.
    """
    lengths = histogram.select("n_tokens", "documents",
                               F.floor(F.col("n_tokens") / SPAN).alias("span"))
    spans = lengths.groupBy("span").agg(
        F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    # One row for every SPAN lengths: as many as the longest text needs.
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    spans = spans.select(
        "span", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(every).alias("d_all"), F.sum("t").over(every).alias("t_all"))
    within = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    summed = lengths.join(spans, "span").select(
        "n_tokens", "documents", "d_all", "t_all",
        (F.col("d_above") + F.sum("documents").over(within)).alias("documents_from"),
        (F.col("t_above") + F.sum(F.col("documents") * F.col("n_tokens")).over(within)).alias("tokens_from"))
    return summed.select(
        "n_tokens", "documents", "documents_from", "tokens_from",
        (F.col("d_all") - F.col("documents_from")).alias("documents_below"),
        (F.col("t_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from"))
        .alias("truncated_tokens"))


def tokens_within(sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """(max_tokens, tokens, cut_documents) for any context limits: tokens left
    when documents are cut there, and how many documents lose some.  A limit
    above the longest document cuts nothing."""
    row = F.struct("n_tokens", "documents", "documents_from", "tokens_from")
    whole = F.max(F.struct("documents_from", "tokens_from"))
    found = sums.agg(whole.alias("all"), *[
        F.min(F.when(F.col("n_tokens") >= limit, row)).alias(f"at_{limit}") for limit in limits])
    parts = []
    for limit in limits:
        at = F.col(f"at_{limit}")
        longer = at.documents_from - F.when(at.n_tokens == limit, at.documents).otherwise(0)
        parts.append(F.struct(
            F.lit(limit).cast("long").alias("max_tokens"),
            F.coalesce(F.col("all.tokens_from") - at.tokens_from + limit * at.documents_from,
                       F.col("all.tokens_from"), F.lit(0)).alias("tokens"),
            F.coalesce(longer, F.lit(0)).alias("cut_documents")))
    return found.select(F.inline(F.array(*parts)))


def length_quantiles(sums: DataFrame, shares: Sequence[float]) -> DataFrame:
    """(share, n_tokens): the smallest length that at least so large a share of
    documents do not exceed; null for an empty corpus."""
    up_to = (F.col("documents_below") + F.col("documents"))
    held = sums.select("n_tokens", up_to.alias("up_to"), "documents_from")
    found = held.agg(F.max("documents_from").alias("all"),
                     F.sort_array(F.collect_list(F.struct("n_tokens", "up_to"))).alias("rows"))
    parts = [F.struct(F.lit(float(share)).alias("share"), F.get(F.filter(
        "rows", lambda r: r.up_to >= share * F.col("all")), F.lit(0)).n_tokens.alias("n_tokens"))
        for share in shares]
    return found.select(F.inline(F.array(*parts)))
