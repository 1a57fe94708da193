"""Join of documents with similar sets of word n-grams, by T-occurrence search.

Two documents link when their sets overlap enough for their sizes.  A document
can only link if nearly all its n-grams also occur elsewhere, which most
documents fail.  The others are put into blocks such that linked documents share
one, and each block is searched with inverted lists (DivideSkip): the short lists
of a document's n-grams are merged with a heap, which leaves few candidates, and
these are looked up in the long lists by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import MIX, dealt, entries, hash_ranges, mixed, release_memory, starts, unused_name
from cohortlens.llm.bpe import Remembered
from cohortlens.llm.components import connected_components
from cohortlens.session import stable

#: N-grams of a block that are searched together; larger blocks are split and their parts paired.
TILE = 100_000
#: Documents dealt out together.
TOGETHER = 1000


@lru_cache(maxsize=1)
def _word_hashes() -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text; of all its words if it has fewer than ``width``.

    Words end at ASCII white space, and the letters A-Z count as a-z.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    size = min(width, len(words))
    if not size:
        return np.zeros(0, np.int64)
    n, steps = len(words) - size + 1, np.arange(size, dtype=np.uint64) * MIX
    grams = mixed(sum(mixed(hashes[i:i + n] + steps[i]) for i in range(size)) + np.uint64(size))
    return np.unique(grams.view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Keys and n-gram sets of documents, some at a time, from ``key, text``."""
    for batch in batches:
        keys, texts = batch["key"].to_numpy(), batch["text"].cast(pa.binary())
        for at in range(0, len(keys), TOGETHER):
            yield keys[at:at + TOGETHER], [shingles(t.as_py(), width) for t in texts[at:at + TOGETHER]]
    release_memory()


def _entries(keys: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some sets, and the key of each."""
    return np.repeat(keys, [len(s) for s in sets]), np.concatenate(sets)


def _held_by_several(keys: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those (key, n-gram) entries whose n-gram has other keys too, by key, and how many keys it has."""
    order = np.lexsort((keys, grams))
    keys, grams = keys[order], grams[order]
    new = np.ones(len(keys), bool)  # a repeated row counts once
    new[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
    keys, grams = keys[new], grams[new]
    lengths = np.diff(starts(grams), append=len(grams))
    spread = np.repeat(lengths, lengths)
    keys, grams, spread = keys[spread > 1], grams[spread > 1], spread[spread > 1]
    order = np.argsort(keys, kind="stable")
    return keys[order], grams[order], spread[order]


def _ranges(df: DataFrame) -> int:
    """Ranges of n-grams to count apart, so that each fits a task: two for each shuffle partition."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _screened(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size and content hash of every document's set, and whether it may have partners: ``key, size, content, likely``.

    Linked sets hold nearly all of each other's n-grams, so they lack few in any
    part of them, too.  A look at a part chosen by hash is therefore enough to see
    that a document has too many n-grams of its own to link with any other.
    """
    ranges, kept = _ranges(docs), min(256, ceil(256 * 1.6 * (100 - percent) / 100))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets(batches, width):
            seen = [s[(s & 255) < kept] for s in sets]
            owners, grams = _entries(keys, seen)
            about = {"ids": keys, "sizes": np.array([len(s) for s in sets]), "seen": np.array([len(s) for s in seen]),
                     "contents": np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)}
            shown, told = dealt(hash_ranges(grams, ranges), ranges, {"keys": owners, "grams": grams}), dealt(keys % ranges, ranges, about)
            yield pa.RecordBatch.from_arrays([*shown.columns, *told.columns[1:]], [*shown.schema.names, *about])

    def count(table: pa.Table) -> pa.Table:
        keys, _, _ = _held_by_several(*entries(table, "keys", "grams"))
        at = starts(keys)
        ids, sizes, seen, contents = entries(table, "ids", "sizes", "seen", "contents")
        none, held = np.zeros(len(at), np.int64), np.diff(at, append=len(keys))
        found = {"keys": np.concatenate([ids, keys[at]]), "held": np.concatenate([np.zeros(len(ids), np.int64), held])}
        found |= {c: np.concatenate([x, none]) for c, x in (("sizes", sizes), ("seen", seen), ("contents", contents))}
        return pa.Table.from_batches([dealt(found["keys"] % ranges, ranges, found)])

    def finish(table: pa.Table) -> pa.Table:
        # A key has one entry about itself, or equal ones for repeated rows, and one for each range; the others are 0.
        keys, held, sizes, seen, contents = entries(table, "keys", "held", "sizes", "seen", "contents")
        order = np.lexsort((-sizes, keys))
        keys, held = keys[order], held[order]
        at = starts(keys)
        first = order[at]
        held = np.add.reduceat(held, at) if len(at) else held
        return pa.table({"key": keys[at], "size": sizes[first], "seen": seen[first], "content": contents[first], "held": held})

    lists = "part long, " + ", ".join(f"{c} array<long>" for c in ("keys", "grams", "ids", "sizes", "seen", "contents"))
    counts = "part long, " + ", ".join(f"{c} array<long>" for c in ("keys", "held", "sizes", "seen", "contents"))
    may_lack = F.col("size") - _least_overlap(percent)
    return (docs.mapInArrow(deal, lists).groupBy("part").applyInArrow(count, counts)
            .groupBy("part").applyInArrow(finish, "key long, size long, seen long, content long, held long")
            .select("key", "size", "content", ((F.col("size") > 0) & (F.col("seen") - F.col("held") <= may_lack)).alias("likely")))


def _shared(docs: DataFrame, width: int) -> DataFrame:
    """The n-grams that each document shares with others: ``key, grams, spread``, with the number of holders of each."""
    ranges = _ranges(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets(batches, width):
            owners, grams = _entries(keys, sets)
            yield dealt(hash_ranges(grams, ranges), ranges, {"keys": owners, "grams": grams})

    def count(table: pa.Table) -> pa.Table:
        keys, grams, spread = _held_by_several(*entries(table, "keys", "grams"))
        return pa.Table.from_batches([dealt(keys % ranges, ranges, {"keys": keys, "grams": grams, "spread": spread})])

    def finish(table: pa.Table) -> pa.Table:
        keys, grams, spread = entries(table, "keys", "grams", "spread")
        order = np.argsort(keys, kind="stable")
        at = starts(keys[order])
        ends = pa.array(np.append(at, len(keys)), pa.int32())
        return pa.table([pa.array(keys[order][at]), *(pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (grams, spread))],
                        ["key", "grams", "spread"])

    return (docs.mapInArrow(deal, "part long, keys array<long>, grams array<long>").groupBy("part")
            .applyInArrow(count, "part long, keys array<long>, grams array<long>, spread array<long>").groupBy("part")
            .applyInArrow(finish, "key long, grams array<long>, spread array<long>"))


def _search(percent: int):
    """The search of one tile: links of each set with sets of the other side, or of the same if the tile pairs a side with itself."""
    def search(tile: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = (x.as_py() for x in tile)
        one_side = low == high
        table = table.combine_chunks()
        keys, sizes, copies, side = (table[c].to_numpy() for c in ("key", "size", "copies", "side"))
        if not one_side and side.min() == side.max():  # the other side is empty; the tile of this side has its links
            return pa.table([pa.array([], pa.int64())] * 3, ["key", "tied", "links"])
        lengths = table["grams"].combine_chunks().value_lengths().to_numpy()
        _, grams = np.unique(table["grams"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(keys)), lengths)
        listed = np.ones(len(grams), bool) if one_side else side[owner] == low
        places = np.sort(grams[listed] * len(keys) + owner[listed])  # all inverted lists in a row
        begins = np.searchsorted(places, np.arange(grams.max() + 2) * len(keys))
        spread = np.diff(begins)
        links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, own in enumerate(np.split(grams, np.cumsum(lengths)[:-1])):
            if not one_side and side[i] == low:
                continue
            own = own[spread[own] > 0]
            own = own[np.argsort(spread[own], kind="stable")]
            need = -(-percent * sizes[i] // 100)  # the least overlap with any partner
            if len(own) < need:
                continue
            n_long = min(need - 1, int(need / (0.0085 * log2(spread[own[-1]] + 1) + 1)))
            short, long = own[:len(own) - n_long], own[len(own) - n_long:]
            merged = merge(*((places[begins[g]:begins[g + 1]] % len(keys)).tolist() for g in short))
            found = [(j, n) for j, n in ((j, sum(1 for _ in run)) for j, run in groupby(merged))
                     if n >= need - n_long and (j < i or not one_side)]
            if not found:
                continue
            other, overlap = np.array(found).T
            wanted = long[:, None] * len(keys) + other
            at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            overlap = overlap + (places[at] == wanted).sum(axis=0)
            linked = other[100 * overlap >= percent * (sizes[i] + sizes[other] - overlap)]
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            for j in linked:
                root[top(j)] = top(i)
        return pa.table([pa.array(keys), pa.array(keys[[top(i) for i in range(len(keys))]]), pa.array(links)],
                        ["key", "tied", "links"])

    return search


def _least_overlap(percent: int) -> Column:
    return F.ceil(F.col("size") * percent / 100)


def _linked(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Every row with its key, the size of its set, its links, its component, and the key that stays of that."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key"))
    # The smallest key stands for all documents with the same set.
    sets = stable(_screened(rows.select("key", F.coalesce("text", F.lit("")).alias("text")), width, percent))
    first = sets.groupBy("content", "size").agg(F.min("key").alias("stands_for"), F.count("*").alias("copies"))
    sets = stable(sets.join(first, ["content", "size"]).drop("content"))
    searched = sets.filter("likely and key = stands_for").select("key", "size", "copies")
    single = stable(_shared(rows.join(searched, "key").select("key", "text"), width).join(searched, "key")
                    .filter(F.size("grams") >= _least_overlap(percent)))

    # Linked documents share one of their rarest n-grams, as many as they may lack in common and one more.
    by_spread = F.array_sort(F.arrays_zip("spread", "grams"))
    rarest = single.select("key", F.explode(F.slice(by_spread, 1, (F.size("grams") - _least_overlap(percent) + 1).cast("int")))
                           .alias("gram")).select("key", "gram.grams")
    ties = rarest.join(rarest.groupBy("grams").agg(F.min("key").alias("low")), "grams").select(F.col("key").alias("a"), F.col("low").alias("b"))
    blocks = connected_components(ties).withColumnsRenamed({"node": "key", "component": "block"})

    parts = (single.select("key", F.size("grams").alias("n")).join(blocks, "key").groupBy("block")
             .agg(F.ceil(F.sum("n") / TILE).cast("int").alias("parts")))
    tiles = (single.join(blocks.join(parts, "block"), "key")
             .withColumn("side", F.pmod(F.xxhash64("key"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}))
    found = stable(tiles.select("block", "low", "high", "key", "size", "copies", "side", "grams")
                   .groupBy("block", "low", "high").applyInArrow(_search(percent), "key long, tied long, links long"))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("tied").alias("b")))

    # Back from sets to documents.  An empty set links with nothing.
    links = found.groupBy("key").agg(F.sum("links").alias("links")).withColumnRenamed("key", "stands_for")
    nodes = groups.withColumnRenamed("node", "stands_for").join(links, "stands_for", "full")
    empty = F.col("size") == 0
    sets = (sets.join(nodes, "stands_for", "left")
            .select("key", "size", F.when(empty, F.col("key")).otherwise(F.coalesce("component", "stands_for")).alias("component"),
                    F.when(empty, 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = stable(rows.select("doc_id", "key").join(sets, "key"))
    named = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("stays"))
    return members.join(named, "component")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar sets of word n-grams.

    Two documents link when the overlap of their sets of ``width``-word n-grams
    is at least ``percent`` of their union.  ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored.  The result has a row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``n_links`` (documents it links with).  All links are found.

    A null text, or one without words, has an empty set and links with nothing.
    A repeated row counts as one document, and its repeats get the same result.
    Rows that share an id but not the text are documents of their own.  Rows
    without an id are searched too; a group of such rows alone has a null
    ``component_id``.

    Within one block of documents that are all alike but not equal, the work
    grows with the square of the block's size.  It is split into tiles of
    bounded size, and each tile returns one row per document, never the pairs.
    """
    return (_linked(docs, width, percent)
            .select("doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents, that with the smallest id; all columns stay."""
    key = unused_name(docs, "key")
    stay = _linked(docs, width, percent).filter("key = stays").select(F.col("key").alias(key))
    return (docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), "text")).join(stay.distinct(), key, "left_semi")
            .dropDuplicates([key]).select(*(F.col(f"`{c}`") for c in docs.columns)))
