"""Encode texts to token ids and decode ids to texts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.llm.batches import sliced
from cohortlens.llm.bpe import CHUNK, MergeRules, Remembered, ends_in_stop, merge_rules
from cohortlens.llm.bulk import BulkEncoder, byte_letters

#: Bytes of chunks that a worker remembers.  A task that also decodes has two workers, and either may encode later.
MEMORY = 60_000_000


@lru_cache(maxsize=4)
def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function that gives the token ids of one text as 32-bit integers in a row."""
    rules: MergeRules = merge_rules(tokenizer_json)

    def chunk_ids(chunk: str) -> bytes:
        if ends_in_stop(chunk):
            return known[chunk[:-1]] + known[chunk[-1]]
        found = []
        for word in rules.pieces(chunk):
            rules.merge(word)
            found += [s for s in word if s >= 0]
        return np.array(found, np.int32).tobytes()

    def ids(text: str) -> bytes:
        found = []
        for i, part in enumerate(rules.parts(text)):
            if i % 2:
                found.append(np.int32(rules.special[part]).tobytes())
            else:
                found += map(known.__getitem__, CHUNK.findall(part))
        return b"".join(found)

    known = Remembered(chunk_ids, MEMORY)
    return ids


@lru_cache(maxsize=4)
def bulk_encoder(tokenizer_json: str) -> BulkEncoder:
    """Encodes many texts at once; what needs the library's own rules is encoded one by one."""
    one = encoder(tokenizer_json)
    return BulkEncoder(tokenizer_json, lambda texts: [np.frombuffer(one(t), np.int32) for t in texts])


@lru_cache(maxsize=4)
def _vocabulary(tokenizer_json: str) -> pa.Array:
    """The bytes of each token id."""
    spec, byte = json.loads(tokenizer_json), byte_letters()
    strings = {i: bytes(map(byte.__getitem__, s)) for s, i in spec["model"]["vocab"].items()}
    strings |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.binary())


def _encoded(texts: Iterator[pa.Array], tokenizer_json: str) -> Iterator[pa.Array]:
    """The token ids of each text, a few hundred texts at a time."""
    tokens = bulk_encoder(tokenizer_json)  # looked up once a task, as the key is long
    for batch in sliced(texts):
        for found, sizes in tokens.encode(batch.to_pylist()):
            yield pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), found)


def _decoded(ids: Iterator[pa.Array], tokenizer_json: str) -> Iterator[pa.Array]:
    """The text of each list of ids, a few hundred lists at a time."""
    strings = _vocabulary(tokenizer_json)
    for batch in sliced(ids):
        values = batch.flatten()
        known = pc.if_else(pc.and_(pc.greater_equal(values, 0), pc.less(values, len(strings))), values, None)
        tokens = pc.fill_null(strings.take(known), b"")
        lengths = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *lengths], dtype=np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, tokens), b"")
        try:
            joined = joined.cast(pa.string())
        except pa.ArrowInvalid:
            joined = pa.array([b.as_py().decode(errors="replace") for b in joined], pa.string())
        yield pc.if_else(batch.is_valid(), joined, None)


def encode(text: Column | str, tokenizer_json: str) -> Column:
    """Token ids (array<int>) of a text column, as the ``tokenizers`` library gives them without added
    special tokens.  A null text counts as empty and gives an empty array.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded(texts, tokenizer_json)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column | str, tokenizer_json: str) -> Column:
    """The text that token ids stand for, special tokens included: their vocabulary strings joined.

    Bytes that are not valid UTF-8 become U+FFFD.  A null array gives null, and
    an id outside the vocabulary gives nothing.
    """
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decoded(batches, tokenizer_json)

    return text(ids)
