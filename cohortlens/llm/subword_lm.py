"""Probability of texts under a language model that spells words with subwords.

An existing vocabulary gives the subwords.  Their weights are relative
frequencies in the training documents.  The probability of a word adds up all
ways to spell it with subwords, by a forward recursion over the lattice of
subwords in log space.  A word that the training documents hold is also an arc
of the lattice by itself, weighted by its count.  Words are independent, so the
probability of a text is the product over its words and its end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.batches import dealt, entries, groups, hash_ranges
from cohortlens.session import stable

#: Words spelled at once, characters read at once, and words that a worker remembers.
AT_ONCE, TOGETHER, REMEMBERED = 4000, 1_000_000, 1_000_000
SPACE = "▁"


class Lattice:
    """All spellings of words with weighted subwords.  A word starts with a space."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        following, values = [{}, {}], [-np.inf, -np.inf]  # place 0: no such subword; place 1: the empty one
        for piece, log in zip(pieces, logs):
            at = 1
            for b in piece:
                if b not in following[at]:
                    following[at][b] = len(following)
                    following.append({})
                    values.append(-np.inf)
                at = following[at][b]
            values[at] = np.logaddexp(values[at], log)
        self.following = np.zeros((len(following), 256), np.int32)
        for at, after in enumerate(following):
            self.following[at, list(after)] = list(after.values())
        self.values = np.array(values)

    def _spelled(self, words: np.ndarray) -> np.ndarray:
        """Log probabilities of words of equal length, given as a row of bytes each."""
        m, n = words.shape
        arcs, at = [], np.ones((m, n), np.int32)
        for length in range(1, n + 1):  # arcs[length - 1][:, i]: the subword of that length that starts at i
            at = self.following[at[:, :n - length + 1], words[:, length - 1:]]
            if not at.any():
                break
            arcs.append(self.values[at])
        total = np.zeros((m, n + 1))
        for end in range(1, n + 1):
            paths = np.stack([total[:, end - k] + arc[:, end - k] for k, arc in enumerate(arcs[:end], 1)])
            best = paths.max(axis=0)
            total[:, end] = best + np.log(np.exp(paths - best).sum(axis=0))
        return total[:, n]

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of the sum over all spellings of each word."""
        words = [b" " + w for w in words]
        sizes, found = np.array([len(w) for w in words]), np.zeros(len(words))
        order = np.argsort(sizes, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if words else []:
            for i in range(0, len(same), AT_ONCE):
                some = same[i:i + AT_ONCE]
                letters = np.frombuffer(b"".join(words[j] for j in some), np.uint8).reshape(len(some), -1)
                found[some] = self._spelled(letters)
        return found


def _pieces(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each subword; control symbols spell nothing, so they get a byte that UTF-8 does not use."""
    def spelled(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        return b"\xff" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

    return [spelled(i) for i in range(model.get_piece_size())]


def _weights(texts: DataFrame, vocabulary: bytes) -> tuple[np.ndarray, int, int]:
    """Log weight of each subword in the texts, and the number of texts and words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=vocabulary)
        found, texts, words = np.zeros(model.get_piece_size(), np.int64), 0, 0
        for batch in batches:
            texts += batch.num_rows
            for group in groups([t.as_py() for t in batch["text"].cast(pa.binary())], 10 * TOGETHER):
                seen = Counter()
                for text in group:
                    seen.update(text.lower().split())
                words += seen.total()
                ids = model.encode([w.decode(errors="replace") for w in seen], num_threads=1)
                flat = np.fromiter((i for x in ids for i in x), np.int64)
                times = np.repeat(np.fromiter(seen.values(), np.int64), np.fromiter(map(len, ids), np.int64))
                found += np.bincount(flat, times, len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(found))), pa.array([texts, words, *found])], ["piece", "n"])

    totals = dict(texts.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect())
    counts = np.array([totals.get(i, 0) for i in range(SentencePieceProcessor(model_proto=vocabulary).get_piece_size())]) + 1.0
    return np.log(counts / counts.sum()), totals.get(-2, 0), totals.get(-1, 0)


class _Words:
    """Hash and spelling probability of words, remembered by word."""

    def __init__(self, lattice: Lattice):
        self.lattice = lattice
        self.place: dict[bytes, int] = {}
        self.hashes, self.logs = np.zeros(0, np.int64), np.zeros(0, np.float32)

    def look_up(self, texts: list[list[bytes]]) -> np.ndarray:
        """Places of all words of the texts in ``hashes`` and ``logs``."""
        if len(self.place) > REMEMBERED:
            self.__init__(self.lattice)
        new = [w for w in set().union(*texts) if w not in self.place]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)).view(np.int64)
        self.hashes = np.concatenate([self.hashes, hashes])
        self.logs = np.concatenate([self.logs, self.lattice.log_probabilities(new).astype(np.float32)])
        return np.fromiter((p for t in texts for p in map(self.place.__getitem__, t)), np.int64, sum(map(len, texts)))


def score(docs: DataFrame, vocabulary: bytes, held_out: Column, novel: float = 0.05) -> DataFrame:
    """Log10 probability of every document, under this model and under plain word counts.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` marks the rows to learn
    nothing from.  ``vocabulary`` is the content of a ``sentencepiece`` model
    file.  Words end at ASCII white space, the letters A-Z count as a-z, and the
    end of a text counts as one more token.  ``novel`` is the share of words
    that the model expects to have to spell.

    The result has a row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all of these),
    ``base_score`` (word counts with 0.1 added to each) and ``score``.  A null
    text counts as empty; repeated rows are documents of their own.

    Words are counted by ranges of their 64-bit hash.  Each document sends its
    distinct words there, and gets a partial sum back from each range.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    logs, ends, words = _weights(docs.filter("not held_out").select("text"), vocabulary)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = (ends + 0.5) / (ends + words + 1)
    counted, spelled = np.log((1 - end) * (1 - novel) / max(words, 1)), np.log((1 - end) * novel)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(Lattice(_pieces(SentencePieceProcessor(model_proto=vocabulary)), logs))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, held = batch["doc_id"], batch["held_out"].to_numpy(zero_copy_only=False)
            at = 0
            for group in groups([t.as_py() for t in batch["text"].cast(pa.binary())], TOGETHER):
                texts = [t.lower().split() for t in group]
                sizes = np.array([len(t) for t in texts])
                places = known.look_up(texts)
                entries, counts = np.unique(np.repeat(np.arange(len(texts)), sizes) << 32 | places, return_counts=True)
                text, places = entries >> 32, entries & 0xFFFFFFFF
                hashes = known.hashes[places]
                rows = np.arange(row, row + len(texts))
                told = dealt(rows % ranges, ranges, {"ids": rows, "about": pa.StructArray.from_arrays(
                    [ids[at:at + len(texts)], pa.array(held[at:at + len(texts)]), pa.array(sizes + 1)], ["doc_id", "held_out", "n_tokens"])})
                shown = dealt(hash_ranges(hashes, ranges), ranges, {
                    "rows": rows[text], "words": hashes, "counts": counts.astype(np.int32), "trained": ~held[at:at + len(texts)][text],
                    "logs": known.logs[places]})
                yield pa.RecordBatch.from_arrays([*shown.columns, *told.columns[1:]], [*shown.schema.names, *told.schema.names[1:]])
                row, at = row + len(texts), at + len(texts)

    def add_up(table: pa.Table) -> pa.Table:
        rows, words, counts, trained, logs = entries(table, "rows", "words", "counts", "trained", "logs")
        _, word = np.unique(words, return_inverse=True)
        seen = np.bincount(word, counts * trained)
        c = seen[word]
        with np.errstate(divide="ignore"):
            own = np.logaddexp(np.log(c) + counted, logs + spelled) / np.log(10)
        rows, at = np.unique(rows, return_inverse=True)
        sums = {n: np.bincount(at, counts * x, len(rows)).astype(float) for n, x in (("known", c > 0), ("base", np.log10(c + 0.1)), ("own", own))}
        sent = dealt(rows % ranges, ranges, {"rows": rows} | sums)
        # What is known about the documents of this part, and its number of distinct words, stay in it.
        here = np.arange(ranges) == table["part"][0].as_py()
        about = [table[c].combine_chunks().flatten() for c in ("ids", "about")]
        ends = pa.array(np.append(0, np.cumsum(here * len(about[0]))), pa.int32())
        return pa.Table.from_arrays([*sent.columns, *(pa.ListArray.from_arrays(ends, c) for c in about), pa.array(here * int((seen > 0).sum()))],
                                    [*sent.schema.names, "ids", "about", "distinct"])

    def finish(table: pa.Table) -> pa.Table:
        """A row for each document, and one without ``n_tokens`` for the number of distinct words."""
        rows, ids, *sums = entries(table, "rows", "ids", "known", "base", "own")
        about = table["about"].combine_chunks().flatten()
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, rows, sorter=order)] if len(ids) else rows
        documents = pa.table([about.field("doc_id"), about.field("held_out"), about.field("n_tokens"),
                              *(pa.array(np.bincount(at, x, len(ids)).astype(float)) for x in sums), pa.nulls(len(ids), pa.int64())], names)
        return pa.concat_tables([documents, pa.table([*(pa.nulls(1, t) for t in documents.schema.types[:-1]),
                                                      pa.array([table["distinct"].to_numpy().sum()])], names)])

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "distinct"]
    about = "ids array<long>, about array<struct<doc_id:long,held_out:boolean,n_tokens:long>>"
    sums = stable(
        docs.mapInArrow(deal, f"part long, rows array<long>, words array<long>, counts array<int>, trained array<boolean>, logs array<float>, {about}")
        .groupBy("part").applyInArrow(add_up, f"part long, rows array<long>, known array<double>, base array<double>, own array<double>, {about}, distinct long")
        .groupBy("part").applyInArrow(finish, "doc_id long, held_out boolean, n_tokens long, n_known double, base_score double, score double, distinct long"))
    distinct = (sums.agg(F.sum("distinct")).first()[0] or 0) + (ends > 0)
    tokens = ends + words
    each = float(np.log10(tokens + 0.1 * (distinct + 1)))
    return sums.filter("n_tokens is not null").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + float(np.log10(ends + 0.1)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + float(np.log10(end))).alias("score"))
