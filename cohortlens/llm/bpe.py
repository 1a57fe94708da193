"""Byte-pair merging of one text at a time, for what cannot be encoded in bulk.

A text is cut at white space into short chunks that no token can cross.  The
same chunks come back again and again, so each Python worker remembers what it
has worked out for a chunk and merges only new ones.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from sys import getsizeof

from tokenizers import Tokenizer

#: Bytes that a worker may fill with what it remembers before it starts afresh.
MEMORY = 50_000_000
#: Bytes that a remembered entry takes besides its key and value.
ENTRY = 100
#: Longer chunks, such as texts without spaces, are rare and not remembered.
LONGEST = 100
#: White space as Unicode defines it (Python's own class also takes four control characters).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class MergeRules:
    """The vocabulary and ranked merges of a ``tokenizers`` BPE file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.base = max(self.vocab.values()) + 1
        self.word_end = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {self.vocab[a] * self.base + self.vocab[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._library = Tokenizer.from_str(tokenizer_json)
        self._folds_case = self._words("A") == self._words("a")
        self._space = self._words(" a")[0][:-1]
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def parts(self, text: str) -> list[str]:
        """The text cut around special tokens, which stand at the odd places."""
        return self._cut.split(text) if self._cut else [text]

    def _words(self, chunk: str) -> list[str]:
        t = self._library
        if t.normalizer:
            chunk = t.normalizer.normalize_str(chunk)
        return [w for w, _ in t.pre_tokenizer.pre_tokenize_str(chunk)]

    def pieces(self, chunk: str) -> list[list[int]]:
        """The chunk as words of initial symbols, one symbol per byte.

        Most chunks are one word of ASCII letters, perhaps after a space; what
        the library makes of these is known without asking it.
        """
        letters = chunk[1:] if chunk[0] == " " else chunk
        if letters.isascii() and letters.isalpha():
            word = letters.lower() if self._folds_case else letters
            words = [word if letters is chunk else self._space + word]
        else:
            words = self._words(chunk)
        return [[*map(self.vocab.__getitem__, w[:-1]), self.vocab[w[-1] + self.word_end]] for w in words]

    def merge(self, symbols: list[int]) -> int:
        """Merge adjacent symbols in place, lowest rank first, and return the number of merges.

        A merged pair leaves its new symbol at the left place and -1 at the right
        one.  The heap holds rank and place of each pair.  An entry whose pair
        has changed since is skipped when it is popped.
        """
        n, base, rank = len(symbols), self.base, self.rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            r = rank.get(symbols[i] * base + symbols[i + 1])
            if r is not None:
                queue.append(r * n + i)
        heapify(queue)
        merges = 0
        while queue:
            r, i = divmod(heappop(queue), n)
            right = after[i]
            if symbols[i] < 0 or right >= n or rank.get(symbols[i] * base + symbols[right]) != r:
                continue
            merges += 1
            new = symbols[i] = self.merged[r]
            symbols[right] = -1
            after[i] = right = after[right]
            if right < n:
                before[right] = i
                r = rank.get(new * base + symbols[right])
                if r is not None:
                    heappush(queue, r * n + i)
            left = before[i]
            if left >= 0:
                r = rank.get(symbols[left] * base + new)
                if r is not None:
                    heappush(queue, r * n + left)
        return merges


class Remembered(dict):
    """Results by chunk, worked out by ``find`` when a chunk is new.

    Only one operator keeps such results in a worker; the next one to use it clears them.
    """

    _in_use: Remembered | None = None

    def __init__(self, find=None, limit: int = MEMORY):
        self.find, self.limit, self.held = find, limit, 0

    def clear(self) -> None:
        super().clear()
        self.held = 0

    def make_room(self, n_bytes: int = 0) -> None:
        """Note that ``n_bytes`` are about to be filled, and forget everything if that is too much."""
        if Remembered._in_use is not self:
            if Remembered._in_use is not None:
                Remembered._in_use.clear()
            Remembered._in_use = self
        self.held += n_bytes
        if self.held > self.limit:
            self.clear()

    def __missing__(self, key):
        value = self.find(key)
        if len(key) <= LONGEST:
            self.make_room(getsizeof(key) + getsizeof(value) + ENTRY)
            self[key] = value
        return value


def ends_in_stop(chunk: str) -> bool:
    """Whether the chunk is a word with a full stop or comma, which is then a word of its own.

    The letter before it must be ASCII: the lower case of some others ends in a mark, which joins the stop.
    """
    return len(chunk) > 1 and chunk[-1] in ".," and chunk[-2].isascii() and chunk[-2].isalpha()


@lru_cache(maxsize=4)
def merge_rules(tokenizer_json: str) -> MergeRules:
    return MergeRules(tokenizer_json)
