"""Themes, comments and their tone on small rows made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from cohortlens.operators import meaning as ME
from cohortlens.operators import personas as PE
from cohortlens.operators.quality import variance_gate

CONSTRUCTS = [("C1", "Confidence in leaders"), ("C2", "Fair pay and rewards"), ("C3", "Room to learn and grow")]


@pytest.fixture(scope="module")
def texts(spark):
    """Sentences in which "bosses" stands wherever "leaders" does, and "parking" among words of its own."""
    choose = random.Random(2)
    about = {"leaders": "listen decide honest distant plans admit explain senior", "pay": "low fair raise bonus monthly review late rent",
             "parking": "full gate cars ticket early barrier spaces visitors"}
    rows = []
    for _ in range(900):
        word, others = choose.choice([*about.items()])
        said = choose.sample(others.split(), 3)
        said.insert(choose.randrange(4), choose.choice(["leaders", "bosses"]) if word == "leaders" else word)
        rows.append((" ".join(said) + ". Thanks",))
    return spark.createDataFrame([*rows, (None,), ("",), ("alone",)], "said string")


def test_a_synonym_is_a_variant_of_its_construct(spark, texts):
    themes = spark.createDataFrame([("bosses", 40, 3), ("leaders", 5, 1), ("parking", 40, 3), ("gate", 40, 1), ("unheard", 9, 3)],
                                   "theme string, support long, sources long")
    constructs = spark.createDataFrame(CONSTRUCTS, "construct_id string, text string")
    closest = ME.closest_construct(themes, constructs, ME.word_vectors(texts, "said"))
    got = {r.theme: r for r in ME.classify_themes(themes, closest).collect()}
    assert (got["bosses"]["class"], got["bosses"].construct_id) == ("VARIANT", "C1") and 0.8 < got["bosses"].similarity < 1
    assert (got["leaders"]["class"], got["leaders"].similarity) == ("VARIANT", 1)
    assert (got["parking"]["class"], got["parking"].theme_id, got["parking"].construct_id) == ("NEW", "EMR-PAR", None)
    assert got["gate"]["class"] == got["unheard"]["class"] == "NOISE" and got["gate"].class_count == 2


def test_vectors_follow_from_neighbour_counts(spark):
    rows = spark.createDataFrame([("red apple red",), ("apple pie. red car",)], "said string")
    got = {(r.word, r.context): r.weight for r in ME.word_vectors(rows, "said", near=1, min_pairs=1).collect()}
    # Neighbours either way: red-apple 2, apple-pie 1, red-car 1; 8 in all.  By chance red-apple would have 3 * 3 / 8, red-car 3 * 1 / 8.
    assert set(got) == {("red", "apple"), ("apple", "red"), ("apple", "pie"), ("pie", "apple"), ("red", "car"), ("car", "red")}
    assert got["pie", "apple"] == pytest.approx(1)
    assert got["red", "apple"] / got["red", "car"] == pytest.approx(math.log(16 / 9) / math.log(8 / 3))


def test_comments_of_white_space_do_not_count(spark):
    said = ["late shifts"] * 3 + ["\t late\n", "shifts\r\n"] + [" \t\n", "\n", "", None]
    table = spark.createDataFrame([(1, i, t) for i, t in enumerate(said)], "segment int, id long, said string")
    got = {r.code: r for r in PE.comment_codes(table, "segment", "id", "said", min_comments=5).collect()}
    assert {c: (r.mentions, r.support, r.quotes) for c, r in got.items()} == {
        "late": (4, 0.8, ["late shifts"] * 3), "shifts": (4, 0.8, ["late shifts"] * 3)}
    assert PE.comment_codes(table, "segment", "id", "said", min_comments=6).count() == 0


def test_tone_and_answers_that_contradict_each_other(spark):
    passages = spark.createDataFrame([("A", 0.9), ("A", 0.7), ("A", None), ("B", 0.1), ("C", None)], "construct_id string, sentiment double")
    scores = spark.createDataFrame([(s, c, m) for c in "ABC" for s, m in ((1, 2.0), (2, 4.0))], "segment int, construct_id string, mean double")
    got = {(r.segment, r.construct_id): (r.n_passages, r.gap) for r in PE.sentiment_gaps(passages, scores).collect()}
    assert got == {(1, "A"): (2, "POSITIVE_POLICY_LOW_EXPERIENCE"), (2, "A"): (2, None), (1, "B"): (1, None),
                   (2, "B"): (1, "NEGATIVE_POLICY_HIGH_EXPERIENCE"), (1, "C"): (0, None), (2, "C"): (0, None)}


def test_an_item_that_nobody_answered_is_excluded(spark):
    table = spark.createDataFrame([(1, 1, None), (1, 5, None), (2, 3, 4)], "wave int, a int, b int")
    got = {(r.wave, r.item): (r.distinct_values, r.excluded) for r in variance_gate(table, ["a", "b"]).collect()}
    assert got == {(1, "a"): (2, False), (1, "b"): (0, True), (2, "a"): (1, True), (2, "b"): (1, True)}
