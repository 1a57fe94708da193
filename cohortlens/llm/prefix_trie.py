"""The trie of all conversations by their turns, built as a burst trie.

Conversations that begin with the same turns share nodes, so the trie shows which
prefixes are worth keeping ready for a model and what that saves.

A sequence of turns lies in a container under the first of its prefixes that few
sequences share.  Prefixes that many share are the trie's heads: their containers
have burst and their sequences moved on by the next turn.  Shards hold whole
containers, sort them and sweep them into nodes; for heads, which span shards,
each shard gives its part of every sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import stable

#: Characters of a turn's id in a path.
WIDTH = 32
#: Parts in which the sequences below one head are looked up.
PARTS = 64
#: Rows that a task hands over at a time.
TOGETHER = 10_000
NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, ends_sha256 string")


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length."""
    held = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        if len(held) == TOGETHER:
            yield packed()
            held = []
    if held:
        yield packed()


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order: ``conv_id, path`` (the turns' ids in a row) ``, sizes, key`` (of the path)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                                            F.octet_length(text).cast("long").alias("size")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return (ordered.select("conv_id", F.array_join("at.id", "").alias("path"), F.col("at.size").alias("sizes"))
            .withColumn("key", F.md5("path")))


def _joined_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of each key's ascending, comma-joined ids: ``key, ends``.

    Sorted ids are joined piece by piece in many tasks.  What is left for one
    task is to hash the pieces of a key one after the other.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pa.table(batch).group_by("key", use_threads=False).aggregate([("conv_id", "list"), ("conv_id", "min")])
            pieces = [",".join(map(str, ids)) for ids in runs["conv_id_list"].to_pylist()]
            yield pa.RecordBatch.from_arrays([runs["key"].combine_chunks(), runs["conv_id_min"].combine_chunks(), pa.array(pieces, pa.string())],
                                             ["key", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key = None
        for batch in batches:
            for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if k == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        yield key, digest.hexdigest()
                    key, digest = k, sha256()
                digest.update(ids.encode())
        if key is not None:
            yield key, digest.hexdigest()

    order = ["key", "conv_id"]
    return (members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(joined, "key string, first long, ids string").repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(lambda b: _batches(hashed(b), ["key", "ends"], [pa.string()] * 2), "key string, ends string"))


def _prefixes(sequences: DataFrame) -> DataFrame:
    """All prefixes of all sequences, the empty one included: ``node, depth, low``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, low in zip(batch["path"].to_pylist(), batch["low"].to_pylist()):
                digest = blake2b(digest_size=16)
                yield digest.digest(), 0, low
                for depth in range(1, len(path) // WIDTH + 1):
                    digest.update(path[(depth - 1) * WIDTH:depth * WIDTH].encode())
                    yield digest.digest(), depth, low

    return sequences.select("path", "low").mapInArrow(
        lambda b: _batches(rows(b), ["node", "depth", "low"], [pa.binary(), pa.int64(), pa.int64()]), "node binary, depth long, low long")


class _Node:
    """An open node: what is known of it so far from the sequences swept."""

    __slots__ = ("id", "size", "depth", "head", "counted", "n_convs", "low", "n_children", "n_leaves", "saved", "ends", "digest", "waiting")

    def __init__(self, turn: str, size: int, depth: int, head: bool, above: _Node | None):
        self.id, self.size, self.depth, self.head = turn, size, depth, head
        #: Whether this shard counts the node itself; for a head only one shard does.
        self.counted = not head
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.low = self.ends = self.digest = None
        #: Finished children, which still need this node's smallest conversation.
        self.waiting: list[tuple] = []
        if head:
            self.digest = above.digest.copy() if above else blake2b(digest_size=16)
            self.digest.update(turn.encode())


def _close(node: _Node, above: _Node | None) -> Iterator[tuple]:
    """Add a node to the one above it, and return the rows that are now complete."""
    node.saved += (node.n_convs - node.counted) * node.size
    if not node.head and not node.n_children:
        node.n_leaves = 1
    for child in node.waiting:
        yield (None, None, *child[:2], node.low, *child[2:])
    about = (node.low, node.depth, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends)
    if above:
        above.n_convs += node.n_convs
        above.n_children += node.counted
        above.n_leaves += node.n_leaves
        above.saved += node.saved
        above.low = node.low if above.low is None else min(above.low, node.low)
    if above and not above.head:
        above.waiting.append(about)
    else:
        yield (node.digest.digest() if node.head else None, above.digest.digest() if above else None, *about[:2], None, *about[2:])


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Nodes from sequences in order; those of heads are parts, to be added up."""
    open_nodes: list[_Node] = []
    for batch in batches:
        for row in batch.to_pylist():
            path, heads = row["path"], row["heads"]
            turns = ["", *(path[i:i + WIDTH] for i in range(0, len(path), WIDTH))]
            same = 0
            while same < min(len(turns), len(open_nodes)) and open_nodes[same].id == turns[same]:
                same += 1
            while len(open_nodes) > same:
                node = open_nodes.pop()
                yield from _close(node, open_nodes[-1] if open_nodes else None)
            for depth in range(same, len(turns)):
                size = row["sizes"][depth - 1] if depth else 0
                open_nodes.append(_Node(turns[depth], size, depth, depth < heads, open_nodes[-1] if open_nodes else None))
            if row["owned"] is not None:
                for node in open_nodes[row["owned"]:heads]:
                    node.counted = True
            last = open_nodes[-1]
            last.n_convs, last.ends = last.n_convs + row["n"], row["ends"]
            last.low = row["low"] if last.low is None else min(last.low, row["low"])
    while open_nodes:
        node = open_nodes.pop()
        yield from _close(node, open_nodes[-1] if open_nodes else None)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = 10_000) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Two turns are equal if role and text are.  ``conversations`` may
    name more conversations (``conv_id``), which then have no turns.  The result:

    - ``conv_id``: the smallest conversation that begins this way; with ``depth``,
      the number of turns, it identifies the node; ``parent_conv_id`` is null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns, and
      nodes without a next turn in the subtree
    - ``saved_bytes``: text that need not be processed again if each node of the
      subtree is processed once instead of once a conversation
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here,
      ascending and joined by commas

    Turns are ordered by ``turn``, null first, then by a hash of their content; a
    repeated row is a turn of its own.  Null roles and texts count as empty.  Rows
    without ``conv_id`` are left out.  Without conversations there are no nodes.
    A container holds up to ``container`` different sequences; the result does
    not depend on it.  One task handles a conversation as a whole, with 40 bytes
    for each turn, whatever the length of its text.
    """
    sequences = stable(_sequences(turns, conversations))
    first = sequences.groupBy("key").agg(F.min("conv_id").alias("low"), F.count("*").alias("n"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    distinct = stable(first.join(_joined_ids(sequences), "key").drop("key"))

    heads = _prefixes(distinct).groupBy("node").agg(F.count("*").alias("n"), F.min("low").alias("owner")).filter(F.col("n") > container)
    # All sequences pass the root, so each head is joined in parts.
    part = F.pmod(F.xxhash64("low"), F.lit(PARTS)).cast("int")
    owners = heads.select("node", "owner", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    on_path = (_prefixes(distinct).withColumn("part", part).join(owners, ["node", "part"]).groupBy("low")
               .agg(F.count("*").cast("int").alias("heads"), F.min(F.when(F.col("owner") == F.col("low"), F.col("depth"))).cast("int").alias("owned")))
    placed = distinct.join(on_path, "low", "left").withColumn("heads", F.coalesce("heads", F.lit(0)))
    home = F.xxhash64(F.substring("path", F.lit(1), F.col("heads") * WIDTH))
    types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()]
    names = [f.split()[0] for f in NODES.split(", ")]
    swept = stable(placed.withColumn("home", home).repartition("home").sortWithinPartitions("path")
                   .select("path", "sizes", "low", "n", "ends", "heads", "owned").mapInArrow(lambda b: _batches(_swept(b), names, types), NODES))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    whole = stable(swept.filter("node IS NOT NULL").groupBy("node", "parent", "depth")
                   .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")))
    below = swept.filter("node IS NULL").unionByName(whole, allowMissingColumns=True)
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("up"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
               F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")]
    under_heads = below.filter("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("up"))
    return below.filter("parent IS NULL").select(*columns).union(under_heads.select(*columns))
