"""Token counts, codec and packing against the tokenizers library.  All texts are made up for the tests."""

import itertools
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import codec, packing, token_counts
from cohortlens.llm.bpe import Remembered
from cohortlens.llm.bulk import BulkEncoder
from cohortlens.llm.jobs import tokenizer_file

WORDS, BYTES = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Ordinary and odd texts: special tokens, control characters, combining marks, long runs."""
    parts = [*"ab's  \n\t\x1c\x85　\xa0éIİΣσς12९٣ǅﬁ́̈👍中ß.,!-_'\x00\x01", "<|endoftext|>", "<|startoftext|>", "'re", "The word,", "\r\n"]
    choose = random.Random(5)
    made = ["".join(choose.choices(parts, k=choose.randint(0, 40))) for _ in range(3000)]
    return [*made, "", " ", "a" * 3000, "no end " * 3000, "\n\n  <|endoftext|>  x", "same", "same"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(None, None, None, None), (0, texts[0], 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, ids string")


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_str(WORDS)
    got = token_counts.token_counts(docs, WORDS, limit=100).collect()
    assert len(got) == len(texts) + 2
    want = {i: len(e.ids) for i, e in enumerate(library.encode_batch(texts, add_special_tokens=False))}
    for r in got:
        n = want.get(r.doc_id, 0)
        assert (r.n_tokens, r.over_limit) == (n, n > 100)
        assert r.n_bytes == (len(texts[r.doc_id].encode()) if r.doc_id is not None else 0)


def test_codec_equals_the_library_and_restores_texts(docs, texts):
    library = Tokenizer.from_str(BYTES)
    rows = docs.select("doc_id", codec.encode("text", BYTES).alias("x")).withColumn("back", codec.decode("x", BYTES)).collect()
    for r in rows:
        text = texts[r.doc_id] if r.doc_id is not None else ""
        assert r.x == library.encode(text, add_special_tokens=False).ids
        assert r.back == text


def test_decoding_odd_ids(spark):
    df = spark.createDataFrame([([],), (None,), ([-1, 10**6],), ([0, 187],)], "x array<int>")
    got = [r[0] for r in df.select(codec.decode("x", BYTES)).collect()]
    assert got[:3] == ["", None, ""]
    assert got[3] == Tokenizer.from_str(BYTES).decode([0, 187], skip_special_tokens=False)


def test_every_token_is_packed_once_without_padding(docs, texts):
    library = Tokenizer.from_str(WORDS)
    rows = packing.pack(docs.filter("doc_id > 0 or doc_id is null"), WORDS, length=256).collect()
    ids = {i: np.array([*e.ids, 1], "<u4") for i, e in enumerate(library.encode_batch(texts, add_special_tokens=False))}
    ids[None] = np.array([1], "<u4")
    seen = dict.fromkeys(ids, 0)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length])
        seen[r.doc_id] += r.length
    assert all(n == len(ids[i]) for i, n in seen.items() if i != 0)
    by_sequence = itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id)
    for _, pieces in by_sequence:
        filled = 0
        for p in pieces:
            assert p.offset == filled
            filled += p.length
        assert filled <= 256 and filled & (filled - 1) == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(docs):
    none = docs.limit(0)
    assert token_counts.token_counts(none, WORDS).count() == 0
    assert packing.pack(none, WORDS).count() == 0
    assert none.select(F.sha2(codec.decode(codec.encode("text", BYTES), BYTES), 256)).count() == 0


def test_what_workers_remember_stays_within_its_limit(monkeypatch):
    words = [f"{a}{b}{c}" for a in "abcdefgh" for b in "aeiou" for c in "klmnprst"]
    monkeypatch.setattr(codec, "MEMORY", 5_000)
    forgetful = codec.encoder.__wrapped__(BYTES)
    found = [forgetful(w) for w in words]
    assert Remembered._in_use.held <= 5_000
    assert found == [codec.encoder(BYTES)(w) for w in words]
    small, large = packing._Encoder(WORDS, memory=5_000), packing._Encoder(WORDS, memory=1_000_000)
    assert small.encode(words) == large.encode(words)
    assert len(small.known) == 0 and len(large.known) == len(words)


@pytest.mark.parametrize("model", [WORDS, BYTES])
def test_rare_words_are_merged_together(texts, model):
    """Only words that need the library's own rules may be encoded one by one, however rare the others are."""
    library, alone = Tokenizer.from_str(model), []

    def one_by_one(strings):
        alone.extend(strings)
        return [np.array(e.ids, np.int32) for e in library.encode_batch(strings, add_special_tokens=False)]

    def same_as_library(made):
        found = [list(x) for ids, sizes in encoder.encode(made) for x in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [e.ids for e in library.encode_batch(made, add_special_tokens=False)]

    encoder, choose = BulkEncoder(model, one_by_one), random.Random(7)
    rare = ["".join(choose.choices("aeinrstäéñß", k=choose.randint(1, 20))) + choose.choice([".", ",", "$$$", "12", ""]) for _ in range(5000)]
    same_as_library([" ".join(rare[i:i + 50]).capitalize() + "\n" for i in range(0, 5000, 50)])
    assert not alone
    same_as_library([*texts, *(f"a{c}b A{c} {c}{c}1  {c}" for c in map(chr, [*range(0x3200), *range(0x4e00, 0xd7ff, 50), *range(0x1f600, 0x1f650)]))])
    assert alone


def test_packing_encodes_ordinary_words_in_bulk():
    encoder = packing._Encoder(WORDS)
    texts = [f"{a}{b}q{c}{a}, {c}zx{a}." for a in "abcdefgh" for b in "aeiou" for c in "klmnprst"]
    (ids, sizes), = encoder.bulk.encode(texts)
    assert not encoder.known
    assert [x.astype(encoder.kind).tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])] == encoder.encode(texts)


def test_encoding_many_texts_takes_little_memory():
    encoder, choose = packing._Encoder(WORDS), random.Random(9)
    texts = [" ".join("".join(choose.choices("aeinrst", k=6)) for _ in range(500)) for _ in range(900)]
    tracemalloc.start()
    try:
        assert sum(len(sizes) for _, sizes in encoder.bulk.encode(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


def test_codec_works_on_large_batches_in_parts():
    """A worker must not hold the ids and strings of a whole batch at once."""
    texts = pa.array([f"text {i}" for i in range(10_000)])
    ids = [*codec._encoded(iter([texts]), BYTES)]
    back = [*codec._decoded(iter([pa.concat_arrays(ids)]), BYTES)]
    assert max(map(len, ids + back)) <= 500
    assert pa.concat_arrays(back).equals(texts)
