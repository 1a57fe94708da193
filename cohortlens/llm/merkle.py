"""A Merkle tree over a table, with a witness for every row.

Whoever keeps the root can later check any row against it: the row's witness
holds the hashes beside its path to the root.  Rows form one tree per group, and
the groups' roots form the tree above them.

Leaves are appended one after the other to the open subtrees of a block.  When a
run of nodes is complete it becomes a node of the level above, and the witnesses
of its members grow by their siblings.  Blocks are aligned, so that each becomes
one node, and these nodes are then appended in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.places import places
from cohortlens.session import stable

#: Nodes that make one node of the next level.
RUN = 3
#: For each level: the hashes on either side in the run.
WITNESS = "array<struct<left string, right string>>"


class Node:
    """A hash, its siblings once its run is complete, the node that they make, and all siblings up to the top."""

    __slots__ = ("hash", "left", "right", "parent", "above")

    def __init__(self, value: str):
        self.hash, self.parent, self.above = value, None, None

    def witness(self) -> list[tuple[str, str]]:
        """The siblings on the way to the top.  Members of a subtree share what lies above it."""
        if self.above is None:
            self.above = [(self.left, self.right), *self.parent.witness()] if self.parent else []
        return self.above


class OpenTree:
    """Subtrees that still wait for siblings, by level."""

    def __init__(self):
        self.runs: list[list[Node]] = [[]]

    def append(self, node: Node, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        hashes = [n.hash for n in run]
        parent = Node(sha256("".join(hashes).encode()).hexdigest())
        for i, node in enumerate(run):
            node.left, node.right, node.parent = "".join(hashes[:i]), "".join(hashes[i + 1:]), parent
        self.append(parent, level + 1)

    def close(self, height: int | None = None) -> Node:
        """Complete what is open, up to a height or until one node is left, and return that."""
        level = 0
        while level < height if height else sum(map(len, self.runs)) > 1:
            if self.runs[level]:
                self._complete(level)
            level += 1
        return next(run[0] for run in self.runs if run)


class _Blocks:
    """The tree cut into aligned blocks of ``height`` levels, each built by one task."""

    def __init__(self, height: int):
        self.height, self.size = height, RUN**height

    def numbered(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", F.floor(F.col("place") / self.size))

    def _grown(self, table: pa.Table) -> tuple[list[Node], Node]:
        """The nodes of one block in order, and the node that they make."""
        tree, nodes = OpenTree(), [Node(h) for h in table["hash"].to_pylist()]
        for node in nodes:
            tree.append(node)
        return nodes, tree.close(self.height if table["of"][0].as_py() > self.size else None)

    def levels(self, nodes: DataFrame) -> list[DataFrame]:
        """Nodes, the nodes that their blocks make, and so on up to one node a tree: ``tree, place, of, hash``."""
        def top(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            place, of = table["place"][0].as_py(), table["of"][0].as_py()
            return pa.table({"tree": table["tree"][:1], "place": [place // self.size], "of": [-(-of // self.size)],
                             "hash": [self._grown(table)[1].hash]})

        levels = [nodes]
        while len(levels) == 1 or levels[-1].filter("of > 1").limit(1).count():
            below = self.numbered(levels[-1].select("tree", "place", "of", "hash"))
            levels.append(stable(below.groupBy("tree", "block").applyInArrow(top, "tree string, place long, of long, hash string")))
        return levels

    def witnessed(self, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
        """The lowest nodes with witnesses, handed down from those of the trees' tops: ``tree, place, hash, row, subroot, root, witness``."""
        def extend(table: pa.Table, above: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            nodes, top = self._grown(table)
            top.above = [(s["left"], s["right"]) for s in above["witness"][0].as_py()]
            steps, ends = [n.witness() for n in nodes], [0]
            for s in steps:
                ends.append(ends[-1] + len(s))
            sides = [pa.array([side[i] for s in steps for side in s], pa.string()) for i in (0, 1)]
            witness = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
            roots = {c: pa.array(above[c].to_pylist() * len(nodes), pa.string()) for c in ("subroot", "root")}
            return pa.table({c: table[c] for c in ("tree", "place", "hash", "row")} | roots | {"witness": witness})

        above = tops
        for nodes in levels[-2::-1]:
            if "row" not in nodes.columns:
                nodes = nodes.withColumn("row", F.lit(None).cast("boolean"))
            row = nodes.schema["row"].dataType.simpleString()
            above = (self.numbered(nodes.select("tree", "place", "of", "hash", "row")).groupBy("tree", "block")
                     .cogroup(above.select("tree", F.col("place").alias("block"), "subroot", "root", "witness").groupBy("tree", "block"))
                     .applyInArrow(extend, f"tree string, place long, hash string, row {row}, subroot string, root string, witness {WITNESS}"))
        return above


def leaf_hash(*columns: Column | str) -> Column:
    """SHA-256 (hex) of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", height: int = 8) -> DataFrame:
    """``rows`` with the root of their group's tree, the root of all, and a witness: ``subroot, root, witness``.

    ``leaf`` is the column with the rows' hashes (hex); within its group, a row
    stands by ``order``, and groups stand by their names in UTF-8.  Nulls come
    first in both.  Rows that tie stand by their hashes; equal rows each have a
    leaf.  An empty table gives an empty result.  All columns of ``rows`` are
    kept, except that the three new ones replace those of the same name.  One
    task builds ``height`` levels of a tree at a time, by default up to 6,561 leaves.
    """
    blocks = _Blocks(height)
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "witness")))
    # The empty name, which no group has, stands for null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = places(rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("hash"), kept.alias("row")),
                    "tree", "rank", "hash")
    groups = blocks.levels(leaves)
    subroots = groups[-1].select(F.lit("").alias("tree"), F.struct("tree").alias("row"), F.col("tree").alias("name"), "hash")
    whole = blocks.levels(places(subroots, "tree", "name"))
    nothing = F.array().cast(WITNESS)
    tops = whole[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("hash").alias("root"), nothing.alias("witness"))
    tops = blocks.witnessed(whole, tops).select("row.tree", F.lit(0).cast("long").alias("place"), F.col("hash").alias("subroot"), "root", "witness")
    return blocks.witnessed(groups, stable(tops)).select("row.*", "subroot", "root", "witness")


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and a witness lead to; it differs from the real one if either has been changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def witness_hash(witness: Column | str) -> Column:
    """SHA-256 (hex) of all hashes in a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)
