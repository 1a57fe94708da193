"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import hash_ranges, mixed
from cohortlens.session import stable


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, in order, but for the smallest of each component, and that smallest one for each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[tied], nodes[root[tied]]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node`` and ``component``, the smallest node in it.

    ``links`` has ``a`` and ``b`` (long); repeats, either order and links of a
    node to itself are fine.  Every node belongs to a part, chosen by hash, which
    ties it to the smallest node it knows of.  In each round, the parts ask those
    of these smallest nodes whether they are tied to smaller ones by now, and pass
    on the ties they find.  A round takes one shuffle.  No step gathers the
    neighbours of a node, so a node may have any number.
    """
    parts = 2 * int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def part_of(nodes: np.ndarray) -> np.ndarray:
        return hash_ranges(mixed(nodes.view(np.uint64)), parts)

    def sent(nodes: np.ndarray, roots: np.ndarray, new: np.ndarray, *answers: np.ndarray) -> dict[str, np.ndarray]:
        """Ties for the parts of their nodes, answers to other parts, and questions, where ``b`` is the part that asks."""
        to, asked, lower = answers or np.zeros((3, 0), np.int64)
        home = part_of(nodes)
        roots_asked, asking = np.unique(np.stack([roots, home]), axis=1)
        n = len(roots_asked)
        return {"part": np.concatenate([home, to, part_of(roots_asked)]), "a": np.concatenate([nodes, asked, roots_asked]),
                "b": np.concatenate([roots, lower, asking]), "asks": np.arange(len(nodes) + len(to) + n) >= len(nodes) + len(to),
                "new": np.concatenate([new, np.ones(len(to), bool), np.zeros(n, bool)])}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = _stars(batch["a"].to_numpy(), batch["b"].to_numpy())
            yield pa.RecordBatch.from_pydict(sent(nodes, roots, np.ones(len(nodes), bool)))

    def tie(table: pa.Table) -> pa.Table:
        a, b, asks = (table[c].to_numpy() for c in ("a", "b", "asks"))
        asked, to, a, b = a[asks], b[asks], a[~asks], b[~asks]
        nodes, roots = _stars(a, b)
        at, new = np.searchsorted(nodes, a), np.ones(len(nodes), bool)
        new[at[roots[at] == b]] = False
        tied = np.isin(asked, nodes)
        asked, to = asked[tied], to[tied]
        return pa.table(sent(nodes, roots, new, to, asked, roots[np.searchsorted(nodes, asked)]))

    told = "part long, a long, b long, asks boolean, new boolean"
    state = links.filter("a != b").select("a", "b").mapInArrow(deal, told)
    while True:
        state = stable(state.groupBy("part").applyInArrow(tie, told))
        if state.filter("new").isEmpty():
            ties = state.filter("not asks")
            return (ties.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(ties.select("b", "b")).distinct())
