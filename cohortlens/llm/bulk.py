"""Token ids of many texts at once, for byte-pair vocabularies.

NumPy cuts the texts into words, Arrow finds which words are equal, and all
different words are merged side by side.  The time for a text hardly depends on
how many of its words are rare.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import groups
from cohortlens.llm.bpe import SPACE

#: Characters of the texts that are worked on together.  A worker needs about 50 bytes for each.
TOGETHER = 1_000_000
#: Longer words, in bytes, are rare and left to ``others``.
LONGEST = 64
#: Rank of a pair that is never merged.
NEVER = 1 << 23
ODD, WHITE, LETTER, NUMBER, OTHER = range(5)
SPACES = "".join(c for c in map(chr, range(0x3100)) if re.match(f"[{SPACE}]", c))
#: The pattern of vocabularies that cut texts in lower case and drop white space.
LOWER_CASE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, as letter: byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _lowers(spec: dict) -> bool | None:
    """Whether a ``tokenizers`` file compares words in lower case and drops white space, or keeps both as they are.

    None if it does neither, or merges in a way not known here.
    """
    model, cut, normal = spec["model"], spec["pre_tokenizer"] or {}, spec["normalizer"]
    unusual = ("dropout", "continuing_subword_prefix", "ignore_merges", "byte_fallback")
    if model.get("type", "BPE") != "BPE" or "merges" not in model or any(model.get(k) for k in unusual):
        return None
    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    if not normal and byte_level.items() <= cut.items() and cut.get("use_regex", True):
        return False
    steps, changes = cut.get("pretokenizers", []), (normal or {}).get("normalizers", [])
    if ([c["type"] for c in changes] == ["NFC", "Replace", "Lowercase"] and len(steps) == 2
            and changes[1]["pattern"] == {"Regex": r"\s+"} and changes[1]["content"] == " "
            and steps[0].items() >= {"type": "Split", "pattern": {"Regex": LOWER_CASE}, "behavior": "Removed", "invert": True}.items()
            and steps[1].items() >= (byte_level | {"use_regex": False}).items()):
        return True
    return None


def _kinds() -> np.ndarray:
    """The kind of each code point.  Odd ones are those that normalizing may change or that Unicode
    has not always classed alike, and capitals whose lower case is not one letter or depends on its neighbours."""
    kinds, old = np.full(0x110000, ODD, np.uint8), unicodedata.ucd_3_2_0
    for i in range(0x3100):
        c = chr(i)
        group = unicodedata.category(c)
        if group == old.category(c) and group[0] != "M" and group != "Cn" and unicodedata.is_normalized("NFC", c):
            if len(c.lower()) == 1 and len(c.lower().encode()) <= len(c.encode()) and c != "Σ":
                kinds[i] = {"L": LETTER, "N": NUMBER}.get(group[0], OTHER)
    kinds[0x4e00:0x9fa6] = kinds[0xac00:0xd7a4] = LETTER
    kinds[0x1100:0x1200] = ODD  # parts of Korean syllables, which normalizing joins
    kinds[[*map(ord, SPACES)]] = WHITE
    return kinds


class BulkEncoder:
    """Encodes texts as the ``tokenizers`` library does without added special tokens.

    ``others`` encodes the few strings that need the library's own rules, each to
    its ids: words with odd characters or contractions, very long words, and texts
    with special tokens.  If the file cuts texts in a way not known here, it gets
    all texts.
    """

    def __init__(self, tokenizer_json: str, others: Callable[[list[str]], list[np.ndarray]]):
        spec = json.loads(tokenizer_json)
        self.others, self.lower = others, _lowers(spec)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.kinds = _kinds()
        self.inside, self.last = np.zeros((2, 256), np.int32)
        if self.lower is None:
            return
        vocab, end = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.base = max(vocab.values()) + 1
        self.ranks = pd.Index(np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        for letter, byte in byte_letters().items():
            self.inside[byte], self.last[byte] = vocab[letter], vocab[letter + end]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each run of texts all their ids in a row, and how many each text has."""
        for group in groups(texts, TOGETHER):
            yield self._encode(group)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts, odd = self._cut(codes, bounds, self._whole(texts, joined))
        data = joined.encode()
        at = np.append(starts, len(codes))
        if len(data) > len(codes):
            widths = 1 + (codes > 0x7f).view(np.uint8) + (codes > 0x7ff) + (codes > 0xffff)
            at = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])[at]
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        index, ids = coded.indices.to_numpy(), self._different(coded.dictionary, np.unique(coded.indices.to_numpy()[odd]))
        found = ids.take(pa.array(index))
        ends = found.offsets.to_numpy()[np.searchsorted(starts, bounds)]
        return found.flatten().to_numpy(), np.diff(ends)

    def _whole(self, texts: list[str], joined: str) -> list[int]:
        """Which texts must not be cut."""
        if self.lower is None:
            return [i for i, t in enumerate(texts) if t]
        special = [s for s in self.special if s in joined]
        return [i for i, t in enumerate(texts) if any(s in t for s in special)] if special else []

    def _cut(self, codes: np.ndarray, bounds: np.ndarray, whole: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Where words start, and which of them are left to ``others``.

        A space belongs to the word after it.  Other white space before a word
        stands apart from it, and so does the last of several white characters.
        """
        first = bounds[:-1][np.diff(bounds) > 0]
        kinds = self.kinds[codes]
        white = kinds == WHITE
        word_after = white[:-1] & ~white[1:]
        word_after[first[1:] - 1] = False
        chunk = np.zeros(len(codes), bool)
        chunk[1:] = ~white[:-1] & white[1:] | word_after & (codes[:-1] != 32)
        chunk[:-1] |= word_after
        chunk[first] = True
        inner = np.zeros(len(codes), bool)
        differ = kinds[1:] != kinds[:-1]
        if self.lower:
            differ |= kinds[1:] == NUMBER
        inner[1:] = differ & ~white[1:] & ~white[:-1]
        odd = kinds == ODD
        odd[:-1] |= (codes[:-1] == 39) & (kinds[1:] == LETTER)
        for i in whole:
            a, b = bounds[i], bounds[i + 1]
            chunk[a + 1:b] = inner[a + 1:b] = False
            odd[a] = True
        chunks, inside = np.flatnonzero(chunk), np.flatnonzero(inner)
        is_odd = np.zeros(len(chunks) + 1, bool)
        is_odd[np.searchsorted(chunks, np.flatnonzero(odd), "right")] = True
        chunk[inside[~is_odd[np.searchsorted(chunks, inside, "right")]]] = True
        starts = np.flatnonzero(chunk)
        return starts, np.searchsorted(starts, chunks[is_odd[1:]])

    def _different(self, words: pa.Array, odd: np.ndarray) -> pa.ListArray:
        """The ids of each of these words."""
        left = pc.greater(pc.binary_length(words), LONGEST).to_numpy(zero_copy_only=False)
        left[odd] = True
        plain = pc.if_else(pa.array(left), "", words)
        if self.lower:
            plain = pc.utf8_lower(pc.utf8_trim(plain, SPACES))
        ends = np.frombuffer(plain.buffers()[1], np.int32)[:len(plain) + 1]
        data = np.frombuffer(plain.buffers()[2] or b"", np.uint8)[:ends[-1]]
        ids, sizes = self._merge(data, ends) if len(data) else (np.zeros(0, np.int32), np.zeros(len(words), np.int64))
        left = np.flatnonzero(left)
        if not len(left):
            return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), ids)
        more = self.others(words.take(pa.array(left)).to_pylist())
        both = pa.ListArray.from_arrays(np.cumsum([0, *sizes, *map(len, more)], dtype=np.int32), np.concatenate([ids, *more]))
        where = np.arange(len(words))
        where[left] = len(words) + np.arange(len(left))
        return both.take(pa.array(where))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.ranks.get_indexer(left.astype(np.int64) * self.base + right)
        return np.where(found < 0, NEVER, found).astype(np.int32)

    def _merge(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of all words, given as bytes, and return all ids in a row and their number by word.

        Each step takes the words that have ``n`` symbols, one word a column.  Those
        with a pair to merge go on with one symbol less; the others are done.
        """
        begins, sizes = ends[:-1].astype(np.int64), np.diff(ends)
        symbols = self.inside[data]
        final = ends[1:][sizes > 0] - 1
        symbols[final] = self.last[data[final]]
        ranks = self._rank(symbols[:-1], symbols[1:])
        order = np.argsort(-sizes, kind="stable")
        done, most = [], int(sizes.max(initial=0))
        stops = np.searchsorted(-sizes[order], -np.arange(most + 1), "right")
        who, rows, pairs = np.zeros(0, np.int64), np.zeros((most, 0), np.int32), np.zeros((max(most - 1, 0), 0), np.int32)
        for n in range(most, 0, -1):
            new = order[stops[n + 1] if n < most else 0:stops[n]]
            places, steps = begins[new], np.arange(n)[:, None]
            who = np.concatenate([who, new])
            rows = np.concatenate([rows, symbols[places + steps]], axis=1)
            if n == 1:
                done.append((who, rows))
                break
            pairs = np.concatenate([pairs, ranks[places + steps[:-1]]], axis=1)
            best = (pairs * LONGEST + steps[:-1].astype(np.int32)).min(axis=0, initial=NEVER * LONGEST)
            go = best < NEVER * LONGEST
            done.append((who[~go], rows[:, ~go]))
            who, rows, pairs, best = who[go], rows[:, go], pairs[:, go], best[go]
            rank, at = best // LONGEST, best % LONGEST
            rows = np.where(steps[:-1] <= at, rows[:-1], rows[1:])
            pairs = np.where(steps[:-2] < at, pairs[:-1], pairs[1:])
            every = np.arange(len(who))
            rows[at, every] = self.merged[rank]
            for side in (at - 1, at):
                ok = np.flatnonzero((side >= 0) & (side < n - 2))
                side = side[ok]
                pairs[side, ok] = self._rank(rows[side, ok], rows[side + 1, ok])
        sizes = np.zeros(len(sizes), np.int64)
        for who, rows in done:
            sizes[who] = len(rows)
        begins, ids = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), np.int32)
        for who, rows in done:
            ids[begins[who] + np.arange(len(rows))[:, None]] = rows
        return ids, sizes
