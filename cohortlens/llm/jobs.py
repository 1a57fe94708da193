"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, unless a job is given another.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (codec, fingerprints, jaccard_join, language_id, minhash, packing, quality, subword_lm, topk_search,
                            toxicity)
from cohortlens.llm import token_counts as counts
from cohortlens.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file.  It is read here once and sent to the tasks, which may not see the folder."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def fold(n: int) -> Column:
    """One of n folds for each ``doc_id``, the same in every run: its CRC-32 as text, modulo n."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, with those of more than 2,048 tokens marked."""
    return counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document and digests of its token ids and of the text decoded from them."""
    model = tokenizer_file("byte_bpe_50k.json", tokenizers)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", codec.encode("text", model).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids", model), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens, similar documents side by side."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), memory=180_000_000)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings, by inner product in steps of 1/256, of every embedding whose id is divisible by 50."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk_search.top_k(rows.filter(F.col("vec_id") % 50 == 0), rows, k=5)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited text and of the next document."""
    return fingerprints.edit_sensitivity(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.filter(fold(4) != 2))
    return language_id.predict(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams overlap by 85% or more."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that no two sets of five-word n-grams overlap by 85% or more."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=5, percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels.filter(fold(5) != 0))
    return (toxicity.score(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.filter(fold(5) != 0))
    return (quality.score(docs.select("doc_id", "text", "source", "lang"), model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_likelihood(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probability of every document under a subword model learned from nine tenths of them."""
    vocabulary = Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return subword_lm.score(read_table(spark, data_dir, "documents"), vocabulary, fold(10) == 0)
