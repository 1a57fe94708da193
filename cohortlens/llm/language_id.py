"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import MIX, code_points, groups

#: Classes that letter n-grams are hashed into.
GRAMS = 4096
TOGETHER = 300_000


@dataclass(frozen=True)
class LanguageModel:
    """Weight of each n-gram class, and the centroids with the language of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each class of n-grams of one to three letters occurs in each text, and which texts have letters.

    Case is ignored.  Everything but letters counts as a space, and an n-gram ends in a letter.
    """
    codes, text = code_points([t.lower() for t in texts])
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    counts, grams = np.zeros(len(texts) * GRAMS, np.int64), np.zeros(len(codes), np.uint64)
    text_of = text * GRAMS
    for n in range(3):
        before = np.concatenate([np.zeros(min(n, len(codes)), np.uint64), codes[:len(codes) - n]])
        same = np.concatenate([np.zeros(min(n, len(codes)), bool), text[n:] == text[:len(text) - n]])
        grams = (grams * np.uint64(0x110001) + np.where(same, before, 0) + np.uint64(n + 1)) * MIX
        counts += np.bincount(text_of[letter] + (grams[letter] >> np.uint64(52)).astype(np.int64), minlength=len(counts))
    return counts.reshape(len(texts), GRAMS), np.bincount(text[letter], minlength=len(texts)) > 0


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1, or 0 for a text without letters."""
    vectors = (np.log1p(counts) * weights).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of up to k clusters by cosine; each starts from the vector farthest from those before."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit(docs: DataFrame, clusters: int = 4, per_language: int = 2000) -> LanguageModel:
    """Learn a model from ``text`` and ``lang``; rows where either is null are left out.

    The weights of the n-grams come from all rows.  The centroids of a language
    come from a bounded sample, about ``per_language`` of its different texts,
    chosen by hash.  The model holds every language, so there are few enough
    to send their counts to all tasks.
    """
    docs = docs.select("text", F.col("lang").alias("language")).filter(F.col("text").isNotNull() & F.col("language").isNotNull())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(GRAMS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for group in groups(batch["text"].to_pylist(), TOGETHER):
                found += (gram_counts(group)[0] > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, GRAMS)), pa.array([rows, *found])], ["gram", "docs"])

    totals = dict(docs.select("text").mapInArrow(spread, "gram long, docs long").groupBy("gram").agg(F.sum("docs")).collect())
    n = totals.get(-1, 0)
    weights = np.log((1 + n) / (1 + np.array([totals.get(g, 0) for g in range(GRAMS)]))) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([_vectors(gram_counts(g)[0], weights) for g in groups(sorted(rows["text"]), TOGETHER)])
        found = _cluster(vectors, clusters)
        return pd.DataFrame({"language": rows["language"].iloc[0], "centroid": [c.tobytes() for c in found]})

    # Copies of a text count once, so that a language of few texts keeps them all.
    docs = docs.withColumn("hash", F.xxhash64("text"))
    shares = (docs.select("language", "hash").distinct().groupBy("language")
              .agg((F.lit(float(per_language)) / F.count("*")).alias("share")))
    sample = (docs.join(F.broadcast(shares), "language").filter(F.pmod("hash", F.lit(1_000_000)) / 1_000_000 < F.col("share"))
              .groupBy("language", "hash").agg(F.first("text").alias("text")).drop("hash"))
    found = sorted(map(tuple, sample.groupBy("language").applyInPandas(centroids, "language string, centroid binary").collect()))
    return LanguageModel(weights, np.array([np.frombuffer(c, np.float32) for _, c in found]).reshape(-1, GRAMS),
                         [language for language, _ in found])


def predict(docs: DataFrame, model: LanguageModel, least: float = 0.0, unknown: str = "und") -> DataFrame:
    """Language of every document from its text alone: ``doc_id``, ``lang_pred`` and ``score``, the cosine.

    A row without letters, or farther than a cosine of ``least`` from every
    centroid, gets ``unknown`` and a score of 0.  So does every row if the model
    has no languages.  Other columns are ignored, and repeated rows are kept.
    """
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for group in groups(batch["text"].to_pylist(), TOGETHER):
                counts, known = gram_counts(group)
                cosines = _vectors(counts, model.weights) @ model.centroids.T if model.languages else np.zeros((len(group), 1))
                best = cosines.max(axis=1).clip(0, 1)
                known &= bool(model.languages) & (best >= least)
                languages += [model.languages[i] if k else unknown for i, k in zip(cosines.argmax(axis=1), known)]
                scores += np.where(known, best, 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(nearest, "doc_id long, lang_pred string, score double"))
