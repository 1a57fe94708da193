"""Fingerprints of texts by locally consistent parsing.

A text is parsed into short phrases, these into longer phrases, and so on.
Where a phrase begins depends only on a few symbols around that place: coin
tossing gives each symbol a small label from the lowest bit in which it differs
from its left neighbour, and a phrase begins at each peak of the labels.  Equal
passages are therefore parsed alike wherever they stand, except at their edges.
A phrase's name is a hash of its content.  A fingerprint keeps the smallest
name in each of 64 classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import MIX, code_points, groups, mixed

CLASSES = 64
#: Phrases of this level span some 25 characters; shorter ones are common to most texts.
LOWEST_LEVEL = 3
#: Characters parsed at once, few enough for the processor's cache.
TOGETHER = 200_000
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _changes(x: np.ndarray) -> np.ndarray:
    """Marks the places that differ from the one before; the first does."""
    return np.concatenate([np.ones(min(1, len(x)), bool), x[1:] != x[:-1]])


def _parse(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: the names of the phrases, and the text of each."""
    # A run of one symbol becomes a symbol of its own, so that neighbours differ.
    at = np.flatnonzero(_changes(symbols) | _changes(text))
    runs = np.diff(at, append=len(symbols)).astype(np.uint64)
    symbols, text = symbols[at], text[at]
    symbols = np.where(runs > 1, mixed(symbols + runs * MIX), symbols)
    first = _changes(text)
    # Four rounds of coin tossing take 64-bit symbols to labels from 0 to 5.
    labels = symbols
    for _ in range(4):
        one = labels.dtype.type(1)
        left = np.where(first, labels ^ one, np.roll(labels, 1))
        differ = labels ^ left
        lowest = differ & (~differ + one)
        labels = np.bitwise_count(lowest - one) * np.uint8(2) + ((labels & lowest) != 0)
    peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1)) & ~np.roll(first, -1)
    starts = np.flatnonzero(first | peak)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    names = np.add.reduceat(mixed(symbols + place.astype(np.uint64) * MIX), starts)
    return mixed(names), text[starts]


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 64 numbers for each text; 0 marks a class that no phrase of the text falls into."""
    smallest = np.full(len(texts) * CLASSES, 1 << 16, np.int64)
    codes, text = code_points(texts)
    symbols, level = mixed(codes.astype(np.uint64) + MIX), 0
    while len(symbols):
        alone = np.bincount(text, minlength=len(texts))[text] == 1
        kept = slice(None) if level >= LOWEST_LEVEL else alone
        np.minimum.at(smallest, text[kept] * CLASSES + (symbols[kept] % np.uint64(CLASSES)).astype(np.int64),
                      (symbols[kept] >> np.uint64(48)).astype(np.int64))
        symbols, text, level = symbols[~alone], text[~alone], level + 1
        if len(symbols):
            symbols, text = _parse(symbols, text)
    return ((smallest + 1) % ((1 << 16) + 1)).reshape(-1, CLASSES)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrases that two texts have in common, from 0 to 1, for rows of fingerprints."""
    same, used = ((a == b) & (a > 0)).sum(axis=1), ((a > 0) | (b > 0)).sum(axis=1)
    return np.where(used == 0, 1.0, 2 * same / np.maximum(used + same, 1))


def _written(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in (prints % (1 << 16)).astype(">u2")]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint documents and their edited texts; the rows come bucket by bucket, each with the next one's head last."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("bucket", "is_next", "doc_id", "text")))

    def compared(pairs: list[tuple]) -> pa.RecordBatch:
        ids, texts, after = zip(*pairs)
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, after)]
        own, changed, following = (np.concatenate([fingerprints(g) for g in groups(x, TOGETHER)])
                                   for x in (texts, edited, after[-1:]))
        # The next document of each row but the last is the next row, save where a bucket ends.
        nexts = np.concatenate([own[1:], following])
        for i in range(len(ids) - 1):
            if after[i] is not texts[i + 1]:
                nexts[i] = fingerprints([after[i]])[0]
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
            pa.array(_written(own)), pa.array(_written(changed)), pa.array(likeness(own, changed)),
            pa.array(likeness(own, nexts))], [c.split()[0] for c in RESULT.split(", ")])

    before, pairs, size = None, [], 0
    for row in rows():
        if before and before[0] == row[0] and not before[1]:
            pairs.append((before[2], before[3], row[3]))
            size += len(before[3])
            if size > 10 * TOGETHER:
                yield compared(pairs)
                pairs, size = [], 0
        before = row
    if pairs:
        yield compared(pairs)


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and see how the fingerprint follows an edit.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  In the
    edited text the last half of the characters gives way to as many from the
    start of the next document, in descending order of ``doc_id``; the first
    document follows the last.  ``near_edited`` and ``near_next`` compare the
    document with its edited text and with the next document, from 0 to 1.

    A null text counts as empty; two empty texts are alike.  Rows without an id
    come last in the order, and rows that repeat an id are ordered by text.

    The documents are shuffled once, in buckets of neighbouring ids.  A bucket
    also gets the first document of the next one.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       order.alias("order"), order.cast("double").alias("place"))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("place", [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))
    cut = Bucketizer(splits=[float("-inf"), *sorted({c for c in cuts if c > -2.0**63}), float("inf")] if cuts
                     else [float("-inf"), 0.0, float("inf")], inputCol="place", outputCol="bucket")
    docs = cut.transform(docs)
    heads = sorted(docs.groupBy("bucket").agg(F.max("order")).collect(), reverse=True)
    into = [(head, bucket) for (_, head), (bucket, _) in zip(heads[1:] + heads[:1], heads)]
    heads = docs.sparkSession.createDataFrame(into, "order long, before double")
    rows = (docs.join(F.broadcast(heads), "order", "left")
            .withColumn("copy", F.explode(F.array_compact(F.array(
                F.struct("bucket", F.lit(False).alias("is_next")),
                F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("is_next")))))))
            .select("copy.*", "order", "doc_id", "text"))
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "is_next", F.desc("order"), "text")
            .select("bucket", "is_next", "doc_id", "text").mapInArrow(_compare, RESULT))
