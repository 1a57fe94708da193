"""Plain-Python helpers: distribution tails, JSON recovery, chunkers and tokens."""

from __future__ import annotations

import math

import pytest
from cohortlens.operators.replies import recover_json
from cohortlens.operators.retrieval import ENGLISH_STOP_WORDS, chunk_document, recursive_split, window_cuts


@pytest.mark.parametrize("raw,parsed,kind", [
    ('{"a": 1}', '{"a": 1}', "object"),
    ('  [1, 2]\n', "[1, 2]", "array"),
    ('Sure! Here are the themes: [{"t": "pay"}] Hope this helps.', '[{"t": "pay"}]', "array"),
    ('```json\n[1]\n```', "[1]", "array"),
    ('"text"', '"text"', "string"),
    ("42", "42", "number"),
    ("true", "true", "boolean"),
    ("null", "null", "null"),
    ('{"a": 1', None, None),
    ("I cannot help with that.", None, None),
    ("NaN", None, None),
    ("[1, 2", None, None),
])
def test_recover_json(raw, parsed, kind):
    assert recover_json(raw) == (parsed, kind)


def test_window_cuts_cover_the_text_and_move_forward():
    text = ("# Title\n\nFirst paragraph. It has sentences.\n\n## Part\n" + "word " * 300 + "\n" + "x" * 700)
    cuts = window_cuts(text, 120, 30)
    assert cuts[0][0] == 0 and cuts[-1][1] == len(text)
    for (s0, e0), (s1, e1) in zip(cuts, cuts[1:]):
        assert s1 > s0 and e1 > e0 and s1 <= e0
    assert all(e - s <= 120 for s, e in cuts)


def test_chunk_sections_follow_headings():
    text = "intro line\n# One\n" + "a " * 100 + "\n## Two\n" + "b " * 100
    chunks = chunk_document(text, 60, 10)
    assert chunks[0][2] == "General"
    assert any(sec == "One" for _, _, sec in chunks) and chunks[-1][2] == "Two"


def test_recursive_split_respects_size_and_prefixes_tail():
    text = "\n\n".join(f"Paragraph {i}. " + "lorem ipsum dolor " * (5 + i) for i in range(12))
    chunks = recursive_split(text, 200, 40)
    assert all(len(c) <= 200 for c in chunks)
    for a, b in zip(chunks, chunks[1:]):
        assert b.startswith(a[-40:])


def test_empty_and_blank_documents_give_no_chunks():
    assert chunk_document("") == [] and chunk_document("   \n\n  ") == []
    assert recursive_split("  ") == []


def test_stop_word_list_is_complete():
    assert len(ENGLISH_STOP_WORDS) == 318 and {"the", "and", "yourselves", "amoungst"} <= ENGLISH_STOP_WORDS
    assert not math.isnan(len(ENGLISH_STOP_WORDS))


def test_cuts_lie_after_the_first_character_of_a_window():
    assert window_cuts("\n" + "x" * 30, 10, 2)[0] == (0, 10)
    assert window_cuts("ab\n\n" + "x" * 30, 10, 2)[0] == (0, 4)


def test_recursive_split_loses_no_word():
    text = "\n\n".join(" ".join(f"w{i}x{j}." for j in range(i % 9)) for i in range(60)) + " " + "y" * 500
    chunks = recursive_split(text, 90, 20, min_chars=0)
    assert max(map(len, chunks)) <= 90
    bodies = [chunks[0], *(c[len(before[-20:]) + 1:] for before, c in zip(chunks, chunks[1:]))]
    assert "".join("".join(bodies).split()) == "".join(text.split())
