"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs, fixed by its code point.  An n-gram
vector binds its letters' vectors, each permuted by its place; a document
bundles the vectors of all its n-grams; a language's prototype bundles its
documents.  A document gets the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.text import in_blocks, remainder

DIMENSIONS = 1024
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random signs of one code point; 0 stands for whatever parts words."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def document_vectors(texts: list[str]) -> np.ndarray:
    """The bundled trigram vectors of texts; zeros for a text without letters."""
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in padded])
    codes = np.where(_is_letter()[codes], codes, 0)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[kept], owner[kept]
    whole = (owner[2:] == owner[:-2]) & (codes[1:-1] != 0)
    keys, owner = ((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:])[whole], owner[2:][whole]
    if not len(keys):
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    place, grams = pd.factorize(keys)
    counts = np.bincount(owner * len(grams) + place, minlength=len(texts) * len(grams))
    places = [grams >> 42, (grams >> 21) & 0x1FFFFF, grams & 0x1FFFFF]
    bound = np.ones((len(grams), DIMENSIONS), np.float32)
    for shift, letters in enumerate(places):
        at, distinct = pd.factorize(letters)
        bound *= np.stack([np.roll(letter_vector(int(c)), shift) for c in distinct])[at]
    return counts.reshape(len(texts), -1).astype(np.float32) @ bound


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; zeros stay."""
    length = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(length > 0, length, 1)


def _bundles(batches):
    """Summed unit vectors by language, one row for each language and partition."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        texts = batch["text"].to_list()
        for start, end in in_blocks(texts):
            vectors = unit(document_vectors(texts[start:end]))
            for lang, rows in pd.Series(range(end - start)).groupby(batch["lang"].to_numpy()[start:end]):
                held[lang] = held.get(lang, 0) + vectors[rows].sum(axis=0, dtype=np.float64)
    if held:
        yield pd.DataFrame({"lang": list(held), "vector": list(held.values())})


def language_prototypes(examples: DataFrame, size: int = 5000) -> dict[str, np.ndarray]:
    """Unit prototypes by language from ``examples`` (doc_id, lang, text).

    About ``size`` documents of each language, chosen by a hash of the id,
    are bundled; languages with fewer use them all.
    """
    examples = examples.select("doc_id", "lang", "text").filter("text IS NOT NULL AND lang IS NOT NULL")
    # One row for each language, as in the model itself.
    shares = examples.groupBy("lang").agg((F.lit(float(size)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1 << 20)) / (1 << 20)
    sums = (examples.join(F.broadcast(shares), "lang").filter(drawn < F.col("share"))
            .select("lang", "text").mapInPandas(_bundles, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos").agg(F.sum("col").alias("total")).toPandas())
    return {lang: unit(rows.sort_values("pos")["total"].to_numpy()[None])[0].astype(np.float32)
            for lang, rows in sums.groupby("lang")}


def predict_language(text: Column | str, prototypes: dict[str, np.ndarray]) -> Column:
    """(lang, score) of a text column: the nearest prototype and its cosine, at
    least 0.  Equal cosines go to the language first in the alphabet.  Null
    texts, texts without letters, and all texts when no language is known are
    ``und`` with score 0."""
    names = sorted(prototypes)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if names:
            known = np.stack([prototypes[name] for name in names])
            for start, end in in_blocks(texts):
                vectors = document_vectors(texts[start:end])
                near = unit(vectors) @ known.T
                some = vectors.any(axis=1)
                lang[start:end][some] = np.array(names, dtype=object)[near.argmax(axis=1)[some]]
                score[start:end][some] = np.clip(near.max(axis=1)[some], 0, 1)
        return pd.DataFrame({"lang": lang, "score": score})

    return predict(text)


def identify_languages(documents: DataFrame, parts: int = 3, kept_out: int = 1, size: int = 5000) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``documents`` (doc_id, text, lang).

    Learns from rows with a language whose id does not fall in part
    ``kept_out`` of ``parts``; see ``language_prototypes`` for ``size``.
    """
    prototypes = language_prototypes(documents.filter(remainder("doc_id", parts) != kept_out), size)
    return (documents.select("doc_id", predict_language("text", prototypes).alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score"))
