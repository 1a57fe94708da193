"""The trie of conversations against a plain count of their beginnings.  All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from cohortlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def made_up(n: int = 120) -> dict[int, list[tuple[str, str]]]:
    """Conversations that branch off each other, some of them equal, some empty, one long."""
    choose = random.Random(5)
    threads = {0: [("user", "hello")], 1: [], 2: [("user", f"é{i}") for i in range(300)]}
    for c in range(3, n):
        other = threads[choose.randrange(c)]
        new = [(choose.choice(["user", "", "bot"]), choose.choice("abc") * choose.randint(0, 3)) for _ in range(choose.randint(0, 3))]
        threads[c * 11 % 1009] = threads[c] = other[:choose.randint(0, len(other))] + new
    return threads


def counted(threads: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in threads.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(list), {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return [(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
             sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()]


@pytest.mark.parametrize("container", [10_000, 30, 1])
def test_trie_equals_a_plain_count(spark, container):
    threads = made_up()
    rows = [(c, i * 2, role, text, 0) for c, turns in threads.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    conversations = spark.createDataFrame([(c, "x") for c in threads], "conv_id long, turn string")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), conversations, container).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, counted(threads)))


def test_odd_turns(spark):
    rows = [(4, 1, "user", "second", 0), (4, None, None, None, 0), (4, 1, "user", "second", 0), (None, 1, "user", "nobody's", 0),
            (9, None, "", "", 0), (9, 0, "user", "second", 0)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = counted({4: [("", ""), ("user", "second"), ("user", "second")], 9: [("", ""), ("user", "second")]})
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
