"""Likeness of words by the company they keep, and themes that are constructs by another name.

Words that occur next to the same other words mean similar things.  A word's
vector holds how much more often than by chance each other word stands near it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.retrieval import ENGLISH_STOP_WORDS, tokens
from cohortlens.session import stable

#: Ends of sentences; words on either side are not neighbours.
SENTENCE_END = r"[.!?;\n]+"


def _neighbours(near: int):
    """Counts the pairs of different words that stand within ``near`` words of each other, batch by batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentence = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["words"]).to_numpy(zero_copy_only=False))
            encoded = batch["words"].flatten().dictionary_encode()
            codes, size = encoded.indices.to_numpy().astype(np.int64), max(1, len(encoded.dictionary))
            found = []
            for d in range(1, near + 1):
                a, b = codes[:-d], codes[d:]
                apart = (sentence[:-d] == sentence[d:]) & (a != b)
                found.append((np.minimum(a, b) * size + np.maximum(a, b))[apart])
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            a, b = np.divmod(pairs, size)
            words = [encoded.dictionary.take(pa.array(np.concatenate(c))) for c in ((a, b), (b, a))]
            yield pa.RecordBatch.from_arrays([*words, pa.array(np.concatenate([n, n]), pa.int64())], ["word", "context", "n"])

    return count


def word_vectors(texts: DataFrame, column: str, near: int = 4, min_pairs: int = 5,
                 stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Unit vectors of words as ``word, context, weight``, from all texts in ``column``.

    Two words are neighbours if they stand within ``near`` words of each other in
    a sentence, stop words aside.  The weight is the positive pointwise mutual
    information of word and context.  Words with fewer than ``min_pairs``
    neighbours in all, and texts that are null, have no part in it.
    """
    sentences = texts.select(F.explode(F.split(column, SENTENCE_END)).alias("_s")).select(tokens(F.col("_s"), stop_words).alias("words"))
    pairs = sentences.mapInArrow(_neighbours(near), "word string, context string, n long")
    # The counts are used four times below; the texts are read once.
    counts = stable(pairs.groupBy("word", "context").agg(F.sum("n").alias("n")))
    # Pairs are symmetric, so one table holds the totals of both sides.
    totals = counts.groupBy("word").agg(F.sum("n").alias("total")).filter(F.col("total") >= min_pairs)
    everything = totals.agg(F.sum("total").alias("all"))
    informed = (counts.join(totals, "word").join(totals.select(F.col("word").alias("context"), F.col("total").alias("seen")), "context")
                .join(F.broadcast(everything)).withColumn("weight", F.log(F.col("n") * F.col("all") / (F.col("total") * F.col("seen")))))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("word")))
    return informed.filter("weight > 0").select("word", "context", (F.col("weight") / length).alias("weight"))


def construct_words(constructs: DataFrame, key: str, text: str, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Words that stand in one construct's text only: ``key, word``."""
    words = constructs.select(key, F.explode(tokens(F.col(text), stop_words)).alias("word")).distinct()
    return words.withColumn("_n", F.count("*").over(Window.partitionBy("word"))).filter("_n = 1").drop("_n")


def closest_construct(themes: DataFrame, constructs: DataFrame, vectors: DataFrame, theme: str = "theme", key: str = "construct_id",
                      text: str = "text") -> DataFrame:
    """The construct that each one-word theme is closest to: ``theme, construct_id, similarity`` (0 to 1).

    A theme is as close to a construct as to the nearest of the words that only
    this construct's text has: 1 if it is such a word, else the cosine of their
    vectors.  Themes that share no context with any construct are left out.
    """
    named = construct_words(constructs, key, text)
    themes = themes.select(F.col(theme).alias("theme")).distinct()
    same = themes.join(named, F.col("theme") == F.col("word")).select("theme", key, F.lit(1.0).alias("similarity"))
    a = themes.join(vectors, F.col("theme") == F.col("word")).select("theme", "context", F.col("weight").alias("_a"))
    b = named.join(vectors, "word").select(key, "word", "context", F.col("weight").alias("_b"))
    near = a.join(b, "context").groupBy("theme", key, "word").agg(F.least(F.sum(F.col("_a") * F.col("_b")), F.lit(1.0)).alias("similarity"))
    best = same.union(near.select("theme", key, "similarity")).groupBy("theme").agg(
        F.max_by(F.struct(key, "similarity"), F.struct("similarity", key)).alias("_best"))
    return best.select(F.col("theme").alias(theme), f"_best.{key}", "_best.similarity")


def classify_themes(themes: DataFrame, closest: DataFrame, variant_min: float = 0.80, min_support: int = 10, min_sources: int = 2) -> DataFrame:
    """Each theme as a VARIANT of a construct, a NEW theme or NOISE, with the size of its class.

    ``themes`` holds ``theme``, ``support`` (mentions) and ``sources`` (segments that
    raise it); ``closest`` comes from ``closest_construct``.  A new theme needs
    ``min_support`` mentions from ``min_sources`` segments, and gets an id.
    """
    near = F.coalesce("similarity", F.lit(0.0))
    kind = (F.when(near > variant_min, "VARIANT")
            .when((F.col("support") < min_support) | (F.col("sources") < min_sources), "NOISE").otherwise("NEW"))
    return (themes.join(closest, "theme", "left")
            .select("theme", "support", "sources", F.when(near > variant_min, F.col("construct_id")).alias("construct_id"),
                    near.alias("similarity"), kind.alias("class"))
            .withColumn("theme_id", F.when(F.col("class") == "NEW", F.concat(F.lit("EMR-"), F.upper(F.substring("theme", 1, 3)))))
            .withColumn("class_count", F.count("*").over(Window.partitionBy("class"))))
