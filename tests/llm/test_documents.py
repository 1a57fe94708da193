"""Search, near duplicates, fingerprints and likelihood against brute force.  All rows are made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import components, fingerprints, jaccard_join, minhash, subword_lm, topk_search
from cohortlens.llm.components import connected_components
from cohortlens.llm.jobs import fold

SCHEMA = "doc_id long, text string, key string, size long"


def made_up(n: int = 150) -> list[tuple]:
    """Random texts, with copies, near copies, a chain of edits, short texts and odd rows."""
    choose = random.Random(3)
    words = ["".join(choose.choices("abcdefgh", k=choose.randint(1, 5))) for _ in range(300)]
    texts = [" ".join(choose.choices(words, k=choose.randint(1, 80))) for _ in range(n)]
    for i in range(n // 2):
        source = choose.choice(texts).split()
        source[choose.randrange(len(source))] = choose.choice(words)
        texts.append(" ".join(source))
    texts += [texts[0], texts[1].upper(), "", " \n ", None, "one", "One", "two words", "x " * 5000]
    return [(i * 3, t, "k", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


def linked_by_hand(rows, width, percent):
    """For each id: its n-grams, smallest id in its group, and links."""
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    links = {i: [j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in sets}
    lowest = dict(zip(sets, sets))
    for _ in sets:
        lowest = {i: min(lowest[i], *(lowest[j] for j in links[i])) if links[i] else i for i in sets}
    return {i: (len(sets[i]), lowest[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_equal_brute_force(spark, rows, width, percent):
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == linked_by_hand(rows, width, percent)


@pytest.mark.parametrize("width, percent", [(5, 85), (5, 80)])
def test_minhash_groups_equal_brute_force(spark, rows, width, percent):
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    want = linked_by_hand(rows, width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (n, low, i == low) for i, (n, low, _) in want.items()}
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_minhash_compares_all_parts_of_a_large_block(spark, monkeypatch):
    """A chain in which only neighbours link, between many copies of its first text."""
    words = [f"w{i}" for i in range(260)]
    chain = [" ".join(words[i * 8:i * 8 + 100]) for i in range(20)]
    copies = [" ".join([*words[:99], f"end{i}"]) for i in range(40)]
    rows = [(i, t, "", 0) for i, t in enumerate([*chain, *copies, None, "", chain[3]])] + [(7, chain[7], "", 0), (None, "of its own", "", 0)]
    monkeypatch.setattr(minhash, "TILE", 3000)
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 for i in (*range(60), 62)} | {60: 60, 61: 61, None: None}
    assert sum(r.kept for r in got) == 4


def test_register_estimates_are_close():
    numbers = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 9000)
    one = minhash.registers(numbers[:4000])
    others = np.stack([minhash.registers(numbers[a:b]) for a, b in ((0, 4000), (400, 4400), (4000, 9000))])
    found, used = minhash.estimates(one, others, 4000, np.array([4000, 4000, 5000]))
    assert found == pytest.approx([1, 3600 / 4400, 0], abs=0.08) and (used == minhash.BUCKETS).all()


def test_one_document_of_each_group_stays(spark, rows):
    odd = [*rows, rows[0], (None, "quite another text without an id", "k", 0)]
    docs = spark.createDataFrame(odd, SCHEMA)
    stay = jaccard_join.one_of_each(docs)
    groups = jaccard_join.similar_documents(docs)
    assert stay.columns == docs.columns
    assert stay.count() == groups.select("component_id").distinct().count()
    assert jaccard_join.one_of_each(docs.limit(0)).count() == 0


def test_large_blocks_are_split(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate([*texts, " ".join(base)])], SCHEMA)
    whole = {tuple(r) for r in jaccard_join.similar_documents(docs, 4, 85).collect()}
    monkeypatch.setattr(jaccard_join, "TILE", 500)
    assert {tuple(r) for r in jaccard_join.similar_documents(docs, 4, 85).collect()} == whole


def test_links_in_blocks_with_an_empty_part_count_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 80)
    texts = [[f"w{pair}x{i}" for i in range(100)] + [f"end{pair}x{copy}"] for pair in range(12) for copy in range(2)]
    docs = spark.createDataFrame([(i, " ".join(t), "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.component_id, r.n_links) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (i - i % 2, 1) for i in range(24)}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (3, 2)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_each_round_of_components_takes_one_shuffle(spark, monkeypatch):
    plans, stable = [], components.stable

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stable(df)

    monkeypatch.setattr(components, "stable", noted)
    choose = random.Random(11)
    links = [(choose.randrange(-500, 500), choose.randrange(-500, 500)) for _ in range(600)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    lowest = {i: i for a, b in links if a != b for i in (a, b)}
    for _ in lowest:
        for a, b in links:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert got == lowest
    assert {p.count("Exchange") for p in plans} == {1}


def test_search_equals_brute_force(spark):
    random_numbers = np.random.default_rng(2)
    vectors = random_numbers.integers(-5, 6, (300, 7)).tolist()
    vectors[10] = vectors[11] = vectors[12]
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(5, vectors[5], 0), (None, vectors[0], 0), (900, None, 0), (901, [1, None], 0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, score int")
    got = topk_search.top_k(table.filter("vec_id % 20 = 0"), table, k=4).collect()
    scores = np.array(vectors) @ np.array(vectors).T
    want = {(q, n + 1, i, scores[q, i]) for q in range(0, 300, 20)
            for n, i in enumerate([i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:4])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    few = table.filter("vec_id < 3")
    assert topk_search.top_k(few, few, k=5).count() == 6
    assert topk_search.top_k(few.limit(0), few.limit(0)).count() == 0


def test_search_resolves_few_rows_and_misses_none():
    random_numbers = np.random.default_rng(5)
    vectors = random_numbers.integers(-128, 128, (2000, 32))
    lists = topk_search._slice_scores(vectors[:20], vectors)
    own = np.arange(20)[:, None] == np.arange(2000)
    scores = np.where(own, -np.inf, lists.sum(axis=0))
    cutoffs = np.sort(scores, axis=1)[:, -5]
    found = np.zeros(scores.shape, bool)
    found[topk_search._reaching(lists, own, cutoffs)] = True
    assert found[scores >= cutoffs[:, None]].all() and found.mean() < 0.5


def test_fingerprints_follow_edits(spark, rows):
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].near_edited == 1) or edited != text
    by_text = {}
    for i, t, *_ in rows:
        assert by_text.setdefault(t or "", got[i].fingerprint) == got[i].fingerprint
    assert fingerprints.edit_sensitivity(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_do_not_depend_on_the_offset():
    choose = random.Random(1)
    passage, other = ("".join(choose.choices("abcdefghij klmno", k=4000)) for _ in range(2))
    a, b, c = fingerprints.fingerprints([passage, "some words before it, " + passage, other])
    assert fingerprints.likeness(a[None], b[None])[0] > 0.9
    assert fingerprints.likeness(a[None], c[None])[0] < 0.1


def test_spellings_add_up():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b" ab"]
    weights = [0.2, 0.2, 0.2, 0.1, 0.2, 0.1]
    lattice = subword_lm.Lattice(pieces, np.log(weights))
    found = np.exp(lattice.log_probabilities([b"ab", b"", b"a", b"b" * 500]))
    # " ab", " a"+"b", " "+"ab" and " "+"a"+"b"
    assert found[:3] == pytest.approx([0.1 + 0.2 * 0.2 + 0.2 * 0.1 + 0.2**3, 0.2, 0.2 + 0.2 * 0.2])
    assert lattice.log_probabilities([b"b" * 500])[0] == pytest.approx(501 * math.log(0.2))


@pytest.mark.parametrize("n", [160, 3])
def test_base_scores_equal_word_counts(spark, rows, n):
    from pathlib import Path
    import os
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame(rows[-n:], SCHEMA)
    got = {r.doc_id: r for r in subword_lm.score(docs, vocabulary, fold(10) == 0).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t, *_ in rows[-n:]}
    counts = Counter(w for i, ws in words.items() if not got[i].held_out for w in ws)
    total = counts.total()
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert subword_lm.score(docs.select("*", F.lit(1).alias("score")).limit(0), vocabulary, fold(10) == 0).count() == 0


def test_scores_do_not_depend_on_the_layout(spark):
    from pathlib import Path
    import os
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    texts = ["often often often seen", "often seen", "rarely often"] * 20 + ["oftentimes unseen rareness"]
    docs = spark.createDataFrame([(i, t, "k", i) for i, t in enumerate(texts)], SCHEMA)
    one, many = ({r.doc_id: r.score for r in subword_lm.score(docs.repartition(n, "doc_id"), vocabulary, F.col("doc_id") == 60).collect()}
                 for n in (1, 16))
    assert one == pytest.approx(many)

    model = subword_lm.SentencePieceProcessor(model_proto=vocabulary)
    counts = np.ones(model.get_piece_size())
    for word in " ".join(texts).split():
        np.add.at(counts, model.encode(word), 1)
    logs, ends, words = subword_lm._weights(docs.select("text").coalesce(1), vocabulary)
    assert logs == pytest.approx(np.log(counts / counts.sum())) and (ends, words) == (61, 163)
