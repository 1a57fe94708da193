"""Pack documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed token counts, projected to three
dimensions.  Its place on a Hilbert curve through that space is one number, so
sorting by it puts documents with similar tokens next to each other.  They then
fill the sequences in that order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.batches import groups, sliced
from cohortlens.llm.bpe import ENTRY, LONGEST, Remembered, ends_in_stop
from cohortlens.llm.bulk import BulkEncoder
from cohortlens.session import stable

DIMENSIONS, BITS = 3, 16
#: Characters that the library encodes at a time.
TOGETHER = 200_000
#: Bytes of words that a worker remembers unless told otherwise.
MEMORY = 30_000_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whole numbers below 2**bits (Skilling's method)."""
    x = [c.astype(np.int64) for c in cells.T]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            high, swap = x[i] >> b & 1 == 1, (x[0] ^ x[i]) & low
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = np.where(high, x[i], x[i] ^ swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn = np.where(x[-1] >> b & 1 == 1, turn ^ ((1 << b) - 1), turn)
    key = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ turn) >> b & 1
    return key


class _Encoder:
    """Token ids of texts, remembered by word where spaces leave no trace in the ids."""

    #: Stands between new words that are encoded as one text.
    CUT = "\x01"

    def __init__(self, tokenizer_json: str, memory: int = MEMORY):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        #: Texts that hold one of these are encoded whole.
        self.whole = [self.CUT, *(t.content for t in self.library.get_added_tokens_decoder().values())]
        size = self.library.get_vocab_size(with_added_tokens=True)
        #: Ids are stored in two bytes where the vocabulary allows it.
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.by_word = self._ids(f" a {self.CUT}").tolist() == [*self._ids("a"), *self._ids(self.CUT)]
        self.known = Remembered(lambda word: self._ids(word).tobytes(), memory)
        self.is_cut = np.arange(size) == self._ids(self.CUT)[0]
        self.word_ends = np.zeros(size, bool)
        if suffix := self.library.model.end_of_word_suffix:
            self.word_ends[[i for w, i in self.library.get_vocab().items() if w.endswith(suffix)]] = True
        hashed = np.arange(1, size * DIMENSIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
        self.bulk = BulkEncoder(tokenizer_json, lambda texts: [
            np.frombuffer(r, self.kind).astype(np.int32) for group in groups(texts, TOGETHER) for r in self.encode(group)])
        self.directions = (hashed.astype(np.float32) / (1 << 23) - 1).reshape(size, DIMENSIONS)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _words(self, text: str) -> list[str] | None:
        """The text cut at spaces, or None if it must stay whole."""
        if not self.by_word or any(s in text for s in self.whole):
            return None
        return text.replace("\n", " ").split(" ")

    def _learn(self, words: list[str], ends: np.ndarray, between: str) -> bool:
        """Encode words as one text, with ``between`` between them, and tell them apart by the ids that end a word."""
        ids = self._ids(between.join([*words, ""]))
        last = np.flatnonzero(ends[ids]) + 1
        if len(last) != len(words):
            return False
        if between != " ":
            ids, last = np.delete(ids, last - 1), last - np.arange(1, len(last) + 1)
        stored, at = ids.tobytes(), (last * self.kind.itemsize).tolist()
        self.known.update(zip(words, [stored[a:b] for a, b in zip([0, *at], at)]))
        return True

    def _learn_all(self, words: Iterable[str]) -> None:
        """Learn new words, a thousand at a time.  A word of letters is one word to the tokenizer as well; others
        may be several, so a mark stands between them."""
        letters, mixed = [], []
        for w in words:
            (letters if w.isalpha() else mixed).append(w)
        for i in range(0, len(letters), 1000):
            if not self._learn(letters[i:i + 1000], self.word_ends, " "):
                mixed += letters[i:i + 1000]
        for i in range(0, len(mixed), 1000):
            self._learn(mixed[i:i + 1000], self.is_cut, f" {self.CUT} ")

    def encode(self, texts: list[str]) -> list[bytes]:
        words, known = [*map(self._words, texts)], self.known
        known.make_room()
        new = {w for w in set().union(*filter(None, words)) if w not in known}
        # A full stop or comma after letters is a word of its own, so only the letters need encoding.
        stopped = {w for w in new if ends_in_stop(w) and w[:-1].isalpha()}
        self._learn_all((new - stopped).union(w for s in stopped for w in (s[:-1], s[-1]) if w not in known))
        for w in stopped:
            known[w] = known[w[:-1]] + known[w[-1]]
        found = [self._ids(t).tobytes() if w is None else b"".join(map(known.__getitem__, w)) for t, w in zip(texts, words)]
        for w in new:
            if len(w) > LONGEST:
                known.pop(w, None)
        # A key, its ids and the entry itself take about this much.
        known.make_room(len(new) * (2 * ENTRY) + 2 * sum(len(w) for w in new if len(w) <= LONGEST))
        return found

    def curve_keys(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Curve position of documents, given as all their ids in a row and how many each has: one or more."""
        middle = np.add.reduceat(self.directions[ids], np.cumsum(sizes) - sizes) / sizes[:, None]
        return hilbert_keys(((middle + 1) * (1 << BITS - 1)).clip(0, (1 << BITS) - 1), BITS)


@lru_cache(maxsize=4)
def _encoder(tokenizer_json: str, memory: int = MEMORY) -> _Encoder:
    return _Encoder(tokenizer_json, memory)


def _lay_out(batches: Iterator[pa.RecordBatch], length: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Fill one task's sequences with its documents in order."""
    names = [c.split()[0] for c in PIECES.split(", ")]
    rows: list[tuple] = []
    sequence, filled = TaskContext.get().partitionId() << 33, 0
    waiting: list[tuple] = []

    def close(pieces: list[tuple]) -> None:
        nonlocal sequence
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, offset))
            offset += len(ids)
        sequence += 1

    def written() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
        rows.clear()
        return batch

    for batch in batches:
        for doc, stored in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            ids, start = np.frombuffer(stored.as_buffer(), kind).astype("<u4"), 0
            while start < len(ids):
                piece = ids[start:start + length - filled]
                waiting.append((doc, start, piece, len(ids)))
                start += len(piece)
                filled += len(piece)
                if filled == length:
                    close(waiting)
                    waiting, filled = [], 0
        if rows:
            yield written()
    # What is left fills sequences of 1024, 512, ... tokens, which need no padding.
    while filled:
        size = 1 << filled.bit_length() - 1
        filled -= size
        pieces = []
        while size:
            doc, start, ids, total = waiting.pop(0)
            pieces.append((doc, start, ids[:size], total))
            if len(ids) > size:
                waiting.insert(0, (doc, start + size, ids[size:], total))
            size -= len(pieces[-1][2])
        close(pieces)
    if rows:
        yield written()


def pack(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1, memory: int = MEMORY) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``length`` tokens (a power of two).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty.  Every input row is packed, so a repeated row is packed as
    often as it occurs.  The result has a row per piece: where it lies in its
    document (``start``, ``length``, ``doc_tokens``) and in its sequence
    (``sequence_id``, ``offset``), and the CRC-32 of its ids as little-endian
    32-bit integers.  Documents are cut where a sequence is full.

    Words are encoded in bulk.  Each worker remembers the ids of those that cannot be,
    in up to ``memory`` bytes.

    The token ids are written to the checkpoint folder once, then range-sorted by
    curve position.  Each task fills its own sequences; its last tokens go into
    sequences whose lengths are smaller powers of two, so nothing is padded.
    Copies have equal positions and are split between tasks by ``doc_id``.
    """
    kind = _encoder(tokenizer_json).kind

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, memory)
        for batch in sliced(batches, 1000):
            at = 0
            for ids, sizes in encoder.bulk.encode(batch["text"].to_pylist()):
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype(encoder.kind), sizes + 1
                ends = np.cumsum([0, *sizes * encoder.kind.itemsize], dtype=np.int32)
                stored = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(sizes)), pa.array(encoder.curve_keys(ids, sizes), pa.int64()), stored],
                    ["doc_id", "place", "ids"])
                at += len(sizes)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    tokens = stable(texts.mapInArrow(encoded, "doc_id long, place long, ids binary"))
    return (tokens.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
            .mapInArrow(lambda batches: _lay_out(batches, length, kind), PIECES))
