"""Quality scores by co-training a classifier of the text and one of the page it stands on.

The two classifiers see different features of a document.  In each round, each
labels the documents without a label that it is sure of, and the other learns
from these too.  At the end a small model, fitted to labelled documents that
neither has seen, weighs and calibrates their scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import class_sample, release_memory
from cohortlens.session import stable

#: Columns that describe the page; those that a table lacks count as empty.
PAGE_COLUMNS = ("source", "lang")
CLASSES = 16


def content_features(text: bytes) -> list[float]:
    """How words are used: variety, repetition, length and the signs in them."""
    words = text.split()
    n = max(len(words), 1)
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    plain = sum(map(bytes.isalpha, (w.rstrip(b".,") for w in words if w.isascii())))
    ascii_words = sum(map(bytes.isascii, words))
    _, counts = np.unique(hashes, return_counts=True)
    runs = hashes[:-4] * 3 + hashes[1:-3] * 5 + hashes[2:-2] * 7 + hashes[3:-1] * 11 + hashes[4:] * 13
    return [len(counts) / n, len(counts) / n**0.5, (hashes[1:] == hashes[:-1]).sum() / n, counts.max(initial=0) / n,
            1 - len(np.unique(runs)) / max(len(runs), 1), lengths.mean() / 10 if words else 0.0,
            lengths.std() / 10 if words else 0.0, 1 - plain / max(ascii_words, 1), float(np.log1p(len(words)))]


def page_features(text: bytes, about: list[str]) -> list[float]:
    """How the page is laid out: size, lines and kinds of characters; and where it comes from, by hashed class."""
    kinds, size = np.bincount(np.frombuffer(text, np.uint8), minlength=256), max(len(text), 1)
    lines = kinds[10] + 1
    letters = kinds[65:91].sum() + kinds[97:123].sum() + kinds[128:].sum()
    signs = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    classes = np.zeros(CLASSES * len(about))
    for i, value in enumerate(about):
        classes[CLASSES * i + crc32(value.encode()) % CLASSES] = 1
    return [float(np.log1p(len(text))), float(np.log(lines)), float(np.log1p(len(text) / lines)), kinds[65:91].sum() / max(letters, 1),
            kinds[48:58].sum() / size, signs / size, (signs - kinds[44] - kinds[46]) / size, (kinds[32] + kinds[9]) / size, *classes]


def _views(docs: DataFrame) -> tuple[Column, Column]:
    """Both feature vectors of each row of ``docs``, worked out together so that a task needs one Python worker."""
    about = [F.coalesce(F.col(c).cast("string"), F.lit("")) if c in docs.columns else F.lit("") for c in PAGE_COLUMNS]

    @F.arrow_udf("content array<double>, page array<double>")
    def views(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, *about in batches:
            texts, about = text.cast(pa.binary()), zip(*(a.to_pylist() for a in about))
            found = [(content_features(t := x.as_py()), page_features(t, a)) for x, a in zip(texts, about)]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.list_(pa.float64())) for i in (0, 1)], ["content", "page"])
        release_memory()

    both = views(F.coalesce("text", F.lit("")), *about)
    return array_to_vector(both["content"]), array_to_vector(both["page"])


@dataclass(frozen=True)
class QualityModel:
    """Classifiers of both views and the one that joins them; only the share of good texts if labels are too few."""

    share: float
    views: tuple[LogisticRegressionModel, LogisticRegressionModel] | None = None
    joint: LogisticRegressionModel | None = None


def _odds(rows: DataFrame, views: tuple[LogisticRegressionModel, ...]) -> DataFrame:
    """``rows`` with the log-odds of each view, ``odds_0`` and ``odds_1``."""
    for i, view in enumerate(views):
        view = view.copy().setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
        rows = view.transform(rows).withColumn(f"odds_{i}", vector_to_array("raw")[1]).drop("raw")
    return rows


def fit(docs: DataFrame, labels: DataFrame, rounds: int = 3, sure: float = 0.98, most: int = 20_000) -> QualityModel:
    """Learn from ``docs`` and the ``label`` (1 good, 0 poor) that ``labels`` gives for a ``doc_id``.

    Of each class, a sample of about ``most`` / 2 labelled documents is used,
    chosen by hash and weighted for its class.  All documents without a label take
    part in every round: each classifier scores them all, and of those it is sure of
    (a probability of ``sure`` or more), about ``most`` / 2 of each class teach the
    other.  Rows with a null text, id or label are left out.
    """
    labels = labels.select("doc_id", F.col("label").cast("double").alias("y")).filter("doc_id is not null and y in (0, 1)")
    sample = class_sample(labels, "y", most).groupBy("doc_id").agg(F.min("y").alias("y"), F.max("weight").alias("weight"))
    docs = docs.filter("text is not null and doc_id is not null")
    content, page = _views(docs)
    # The sample is bounded by ``most``, so it can go to all tasks.
    rows = stable(docs.join(F.broadcast(sample), "doc_id", "left")
                  .select(F.xxhash64("text").alias("chosen"), "y", "weight", content.alias("view_0"), page.alias("view_1")))
    part = F.pmod("chosen", F.lit(5))
    labelled = rows.filter("y is not null").withColumn("unseen", part == 0).repartition(6).cache()
    n, good, checked, checked_good = labelled.agg(F.count("y"), F.coalesce(F.sum("y"), F.lit(0.0)), F.count_if("unseen"),
                                                  F.coalesce(F.sum(F.when(F.col("unseen"), F.col("y"))), F.lit(0.0))).first()
    if min(good - checked_good, n - checked - good + checked_good, checked_good, checked - checked_good) < 3:
        labelled.unpersist()
        return QualityModel(good / n if n else 1.0)

    def learned(i: int, more: DataFrame | None) -> LogisticRegressionModel:
        known = labelled.filter("not unseen").select(F.col(f"view_{i}").alias("x"), "y", "weight")
        return (LogisticRegression(featuresCol="x", labelCol="y", weightCol="weight", regParam=1e-4, maxIter=50)
                .fit(known.union(more) if more else known).setFeaturesCol(f"view_{i}"))

    views = learned(0, None), learned(1, None)
    bound = float(np.log(sure / (1 - sure)))
    for _ in range(rounds - 1):
        guessed = _odds(rows.filter("y is null"), views)
        taught = [stable(class_sample(guessed.filter(F.abs(f"odds_{1 - i}") >= bound)
                                      .select(F.col(f"view_{i}").alias("x"), (F.col(f"odds_{1 - i}") > 0).cast("double").alias("y"), "chosen"),
                                      "y", most, "chosen").select("x", "y", F.lit(1.0).alias("weight"))) for i in (0, 1)]
        views = learned(0, taught[0]), learned(1, taught[1])
    both = _odds(labelled.filter("unseen"), views).select(array_to_vector(F.array("odds_0", "odds_1")).alias("x"), "y", "weight")
    joint = LogisticRegression(featuresCol="x", labelCol="y", weightCol="weight", regParam=1e-3, maxIter=50).fit(both)
    labelled.unpersist()
    return QualityModel(good / n, views, joint)


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with one more column: the probability, from 0 to 1, that a document is good.

    All other columns stay as they are; ``name`` must not be one of them.  A null
    text counts as empty.  Without enough labels every text gets the same score.
    """
    if model.views is None:
        return docs.withColumn(name, F.lit(float(model.share)))
    content, page = _views(docs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), content.alias("view_0"), page.alias("view_1"))
    both = _odds(rows, model.views).select("row", array_to_vector(F.array("odds_0", "odds_1")).alias("x"))
    joint = model.joint.copy().setRawPredictionCol("").setPredictionCol("").setProbabilityCol("p")
    return joint.transform(both).select("row.*", vector_to_array("p")[1].alias(name))
