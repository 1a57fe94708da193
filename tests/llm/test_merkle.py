"""Merkle manifests against a tree built by hand.  All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import merkle
from cohortlens.llm.places import places

SCHEMA = "doc_id long, source string, text string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grown(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree of threes, and the siblings of every leaf."""
    siblings, under = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [hashes[j] for j in run if j != i]
        hashes, under = [digest("".join(hashes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return hashes[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    parts = [grown([leaf(r) for r in trees[s]]) for s in names]
    root, above = grown([subroot for subroot, _ in parts])
    return [(row[0], leaf(row), subroot, root, digest("".join(own + up)))
            for s, (subroot, siblings), up in zip(names, parts, above) for row, own in zip(trees[s], siblings)]


@pytest.mark.parametrize("height", [8, 1, 2])
def test_manifest_equals_a_tree_built_by_hand(spark, height):
    rows = [(i * 7 % 101, ["hot", "hot", "é", "", None, f"s{i}"][i % 6], f"text {i}\n", "x") for i in range(100)]
    rows += [rows[0], rows[0], (None, "hot", None, None), (None, "hot", "", None), (5, "alone", "long " * 50_000, None), (5, "hot", "tie", "")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.leaf_hash("doc_id", "source", "text"))
    got = merkle.manifest(table.repartition(5), "source", "doc_id", height=height)
    assert got.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "witness"]
    result = got.select("doc_id", "leaf", "subroot", "root", merkle.witness_hash("witness")).collect()
    assert sorted(map(str, map(tuple, result))) == sorted(map(str, expected(rows)))
    changed = F.when(F.col("doc_id") == 7, merkle.leaf_hash("doc_id", "source", F.lit("forged"))).otherwise(F.col("leaf"))
    wrong = got.filter(merkle.fold(changed, "witness") != F.col("root")).select("doc_id").distinct().collect()
    assert [r.doc_id for r in wrong] == [7]


def test_empty_and_single_rows(spark):
    table = spark.createDataFrame([(1, "a", "text", "")], SCHEMA).withColumn("leaf", merkle.leaf_hash("text"))
    assert merkle.manifest(table.limit(0), "source", "doc_id").count() == 0
    row = merkle.manifest(table, "source", "doc_id").first()
    assert row.leaf == row.subroot == row.root == digest("4:text") and row.witness == []


def test_places_of_large_and_equal_groups(spark):
    table = spark.range(0, 1000, 1, 13).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("g"),
                                               F.floor(F.col("id") / 100).alias("o"))
    got = places(table, "g", "o").collect()
    hot = sorted((r.place, r.o) for r in got if r.g == "hot")
    assert [p for p, _ in hot] == list(range(666)) and [o for _, o in hot] == sorted(o for _, o in hot)
    assert all(r.of == (666 if r.g == "hot" else 1) for r in got)
