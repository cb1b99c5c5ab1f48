"""The text operators applied to the tables of one folder, with the results in plain columns."""

from __future__ import annotations

import hashlib
import os
import secrets as randomness

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import (alignment, circulant, decontamination, languages, lengths, nearest, pseudonyms, quality,
                          secrets, shingle_join, toxicity, whitening)
from casewise.llm.text import held_out, read, remainder

#: A score from which a document counts as having label 1.
ACCEPTED = 0.7


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of the session's ``spark.casewise.pseudonymKey``; without
    one, a random key, which links values within this run only."""
    key = spark.conf.get("spark.casewise.pseudonymKey", None)
    return key.encode() if key else randomness.token_bytes(32)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    labels = read(spark, folder, "labels").filter(remainder("doc_id", 4) != 2)
    scored = quality.score_quality(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """For every encoded length in the corpus: documents and tokens at, above and
    below it, and the tokens left when documents are cut there."""
    histogram = lengths.length_histogram(read(spark, folder, "documents"),
                                         vocabulary("byte_bpe_50k.tiktoken"))
    return lengths.suffix_sums(histogram)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal values replaced by linked pseudonyms."""
    documents = read(spark, folder, "documents")
    return (documents.select("doc_id", pseudonyms.pseudonymise("text", pseudonym_key(spark)).alias("new"))
            .select("doc_id", "new.text", "new.replaced"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    found = languages.identify_languages(read(spark, folder, "documents"))
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = read(spark, folder, "documents").select("doc_id", secrets.secrets_in("text").alias("found"))
    plain = F.filter("found", lambda s: s.kind.isin(*secrets.PATTERN_KINDS))
    counts = {kind: F.size(F.array_remove(F.transform("found", lambda s: s.kind == F.lit(kind)), False))
              for kind in secrets.PATTERN_KINDS}
    return found.select(
        "doc_id",
        *[count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()],
        F.sha2(secrets.written(plain), 256).alias("base_sha256"),
        secrets.written(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its evidence, learned from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").filter(remainder("doc_id", 3) != 1)
    examples = toxicity.learn_examples(documents, labels)
    judged = documents.select("doc_id", toxicity.toxicity("text", examples).alias("found"))
    return judged.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "found.score",
                         (F.col("found.score") >= ACCEPTED).cast("int").alias("predicted"), "found.evidence")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the part of the item found."""
    return (decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
            .select("doc_id", "item_id", "share"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return shingle_join.near_duplicates(read(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest.nearest_neighbours(read(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Every embedding, in steps of 1/1024, along the ``components`` widest directions of
    them all.  Vectors that are null, empty or hold null or non-finite entries take no part.
    ``deviation`` is null where it exceeds a long."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * 1024).cast("long") + 100_000)
    vectors = (read(spark, folder, "embeddings")
               .filter(F.size("embedding") > 0)
               .filter(F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
               .select("vec_id", steps.alias("x")))
    model = whitening.fit_whitening(vectors, "x", components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    off = F.zip_with("x", F.lit(model.sums.tolist()), lambda x, total: x * model.count - total)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.lit((model.variances / (model.total or 1.0)).tolist())
    return (vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whiten("x", model)).alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error(vectors, "x", model)).alias("identity_error")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, with a digest of the groups that they share."""
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    return (alignment.align_tokenizers(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"),
                                       vocabulary("piece_bpe_32k.model"), digest)
            .withColumnRenamed("groups", "groups_sha256"))


def close_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document by three-word shingles, and whether it stays: one of each does."""
    return circulant.near_duplicates(read(spark, folder, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
