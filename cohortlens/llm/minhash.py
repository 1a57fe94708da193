"""Groups of near-duplicate documents by HyperMinHash.

A document's set of word n-grams is reduced to registers: each n-gram falls into
a bucket by the first bits of its hash, and a bucket keeps the leading zeros and
ten further bits of its smallest one.  Documents that agree on a band of
registers may be alike.  Their registers then give an estimate of the overlap,
corrected for chance agreement, and what this cannot rule out is compared on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import MIX, dealt, entries, hash_ranges, mixed, starts
from cohortlens.llm.components import connected_components
from cohortlens.llm.jaccard_join import shingles
from cohortlens.session import stable

BUCKETS = 256
#: Registers of a band, and bands.  Of pairs that overlap by 85%, less than one in 10**8 shares none.
ROWS, BANDS = 6, 42
#: Sets below this size would leave most buckets empty, so each of their n-grams enters several times.
SMALL, TIMES = 200, 8
#: N-grams that are compared together, with an allowance for each document.  Larger blocks are split.
TILE, EACH = 1_000_000, 500
#: Standard errors by which an estimate may fall short of the wanted overlap.
MARGIN = 5
#: Documents sketched together.
TOGETHER = 1000
#: The buckets of each band, spread over all of them.
BAND = np.argsort(mixed(np.arange(1, BUCKETS + 1, dtype=np.uint64) * MIX))[:ROWS * BANDS].reshape(BANDS, ROWS)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes; 0 where no hash falls into the bucket."""
    hashes = np.sort(hashes.view(np.uint64))
    buckets = (hashes >> np.uint64(56)).astype(np.int64)
    first = starts(buckets)
    # A float holds just what is wanted: the exponent, which counts leading zeros, and then the bits after the first 1.
    least = (hashes[first] << np.uint64(8)).astype(np.float64).view(np.int64) >> 42
    found = np.zeros(BUCKETS, np.uint16)
    found[buckets[first]] = np.maximum(least - (1023 << 10), 1)
    return found


def _bands(found: np.ndarray) -> np.ndarray:
    """A hash for each band.  An empty bucket borrows from the next one that is not."""
    filled = np.flatnonzero(found)
    found = found[filled[np.searchsorted(filled, np.arange(BUCKETS)) % len(filled)]].astype(np.uint64)
    steps = np.arange(ROWS, dtype=np.uint64) * MIX
    return mixed(mixed(found[BAND] + steps).sum(axis=1) + np.arange(1, BANDS + 1, dtype=np.uint64) * MIX)


def band_hashes(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share one if they overlap by ``percent``, but for a tiny chance.

    Small and large sets have bands of their own; those of a size between, which may link with either, have both.
    """
    found = []
    if 0 < len(grams) <= SMALL * 100 // percent + 1:
        salts = np.arange(1, TIMES + 1, dtype=np.uint64)[:, None] * MIX
        found.append(_bands(registers(mixed(grams.view(np.uint64) + salts).ravel())) ^ np.uint64(1))
    if len(grams) >= SMALL:
        found.append(_bands(registers(grams)) | np.uint64(1))
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


@lru_cache(maxsize=4096)
def _chance(a: int, b: int) -> float:
    """How often registers of two sets without common n-grams agree, for sizes of up to 2**a and 2**b."""
    exponents, steps = np.arange(-48, 1.0), np.arange(1025) / 1024
    edges = (2.0 ** (exponents[:, None] - 1) * (1 + steps)).ravel()
    held = [np.exp(-edges * 2.0**n / BUCKETS) for n in (a, b)]
    return float(np.prod([h[:-1] - h[1:] for h in held], axis=0).sum())


def estimates(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlap of a set with others by their registers, and the number of registers that this rests on."""
    used = ((others | one) != 0).sum(axis=1)
    agree = ((others == one) & (one != 0)).sum(axis=1)
    logs = np.ceil(np.log2(sizes)).astype(int)
    chance = np.zeros(len(sizes))
    for n in np.unique(logs):
        chance[logs == n] = _chance(int(size - 1).bit_length(), int(n))
    return (agree / used - chance) / (1 - chance), used


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Every document's set as ``key, size, content`` (a hash) and ``bands``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                sets = [shingles(t.as_py(), width) for t in part["text"].cast(pa.binary())]
                bands = [band_hashes(s, percent).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["key"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()), pa.array(bands, pa.binary())],
                    ["doc_id", "key", "size", "content", "bands"])

    return (docs.select("doc_id", "key", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(sketch, "doc_id long, key long, size long, content binary, bands binary"))


def _tied(keys: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which entry stands for each band (the one with the smallest key), and ties of the others to it."""
    order = np.lexsort((keys, bands))
    keys, bands = keys[order], bands[order]
    first = starts(bands)
    low = np.repeat(keys[first], np.diff(first, append=len(keys)))
    ties = np.unique(np.stack([keys, low])[:, keys != low], axis=1)
    return order[first], ties[0], ties[1]


def _blocks(sets: DataFrame) -> DataFrame:
    """Sets that share bands, directly or through others: ``node, component``.

    Each task ties what it holds of a band to one entry and passes on only that,
    so a band that very many documents share is never gathered.
    """
    ranges = 2 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["bands"]
            bands = np.frombuffer(b"".join(texts.to_pylist()), np.int64)
            keys = np.repeat(batch["key"].to_numpy(), [len(t.as_py()) // 8 for t in texts])
            stay, a, b = _tied(keys, bands)
            held = {"keys": keys[stay], "bands": bands[stay]}
            shown, told = dealt(hash_ranges(bands[stay], ranges), ranges, held), dealt(np.abs(a % ranges), ranges, {"a": a, "b": b})
            yield pa.RecordBatch.from_arrays([*shown.columns, *told.columns[1:]], [*shown.schema.names, "a", "b"])

    def tie(table: pa.Table) -> pa.Table:
        keys, bands, a, b = entries(table, "keys", "bands", "a", "b")
        _, more, low = _tied(keys, bands)
        return pa.table({"a": np.concatenate([a, more]), "b": np.concatenate([b, low])})

    lists = "part long, keys array<long>, bands array<long>, a array<long>, b array<long>"
    ties = sets.filter("size > 0").select("key", "bands").mapInArrow(deal, lists).groupBy("part").applyInArrow(tie, "a long, b long")
    return connected_components(stable(ties))


def _compare(percent: int):
    """Join the groups of sets in a tile that link.  Sets that are in one group already need no comparison."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        # A set may come twice, once to ask and once to be asked; it then asks.
        keys, asks = table["key"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        order = np.lexsort((~asks, keys))
        table = table.take(pa.array(order[starts(keys[order])]))
        keys, sizes, asks = table["key"].to_numpy(), table["size"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        grams = np.split(table["grams"].combine_chunks().flatten().to_numpy(), np.cumsum(sizes)[:-1])
        _, group = np.unique(table["joined"].to_numpy(), return_inverse=True)
        sketches = np.stack([registers(g) for g in grams])
        wanted = percent / 100
        a, b = [], []
        for i in np.flatnonzero(asks):
            near = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            others = np.flatnonzero(near)
            if not len(others):
                continue
            likeness, used = estimates(sketches[i], sketches[others], sizes[i], sizes[others])
            enough = likeness + MARGIN * np.sqrt(wanted * (1 - wanted) / used) >= wanted
            for j in others[enough]:
                if group[j] == group[i]:
                    continue
                common = len(np.intersect1d(grams[i], grams[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    group[group == group[j]] = group[i]
                    a.append(keys[i])
                    b.append(keys[j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all sets of a block which confirmed links connect: ``a, b``.  ``sets``: ``key, block, size, grams``.

    A large block is first compared in parts, each together with the block's
    smallest key.  That joins most sets of a group of copies.  Only the sets
    outside the block's largest group are then compared with the rest of it.
    """
    weight = F.sum(F.col("size") + EACH)
    parts = F.ceil(weight / TILE).cast("int")
    blocks = stable(sets.groupBy("block").agg(parts.alias("parts"), F.min("key").alias("hub")))
    dealt_out = sets.join(blocks, "block").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    everywhere = F.when(F.col("key") == F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    tile = ["key", "size", "grams", "joined", "asks"]
    near = stable(dealt_out.withColumns({"part": F.explode(everywhere), "joined": F.col("key"), "asks": F.lit(True)})
                  .select("block", "part", *tile).groupBy("block", "part").applyInArrow(_compare(percent), "a long, b long"))

    joined = connected_components(near).withColumnsRenamed({"node": "key", "component": "joined"})
    split = dealt_out.filter("parts > 1").join(joined, "key", "left").withColumn("joined", F.coalesce("joined", "key"))
    sums = split.groupBy("block", "joined").agg(weight.alias("weight"))
    outside = (sums.groupBy("block").agg(F.max_by("joined", F.struct("weight", "joined")).alias("main"), (F.sum("weight") - F.max("weight")).alias("rest"))
               .filter("rest > 0").withColumn("askers", F.ceil(F.col("rest") / TILE).cast("int")))
    # Those outside go to a row of tiles, and all sets of the block to a column.
    across = split.join(outside, "block").withColumn("row", F.pmod(F.xxhash64("key", F.lit(1)), "askers").cast("int"))
    asking = (across.filter("joined != main").withColumn("asks", F.lit(True))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    asked = across.withColumn("asks", F.lit(False)).withColumn("row", F.explode(F.sequence(F.lit(0), F.col("askers") - 1)))
    both = asking.select("block", "row", "part", *tile).union(asked.select("block", "row", "part", *tile))
    return near.union(both.groupBy("block", "row", "part").applyInArrow(_compare(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar sets of word n-grams, and which one of each to keep.

    Two documents link when the overlap of their sets of ``width``-word n-grams
    is at least ``percent`` of their union.  ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored.  The result has a row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is the document's own).

    Every link is confirmed on the full sets.  The search for candidates is
    random but fixed: a pair that overlaps by 85% is missed with a chance of about
    1 in 10**8, one at 80% of 3 in 10**6, or of 5 in 10**4 if it has under ten n-grams.

    A null text, or one without words, has an empty set and links with nothing.
    Repeated rows, and rows that share an id, are documents of their own; of a
    group, all rows with its smallest id are kept.  A group of rows without an id
    has a null ``component_id``, and all of them are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key"))
    sketches = stable(_sketches(rows, width, percent))
    # One document stands for all that have the same set.
    sets = stable(sketches.groupBy("content").agg(F.min("doc_id").alias("low"), F.min("key").alias("key"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    blocks = _blocks(sets).withColumnsRenamed({"node": "key", "component": "block"})

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), width) for t in batch["text"].cast(pa.binary())]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["block"], batch["size"], lists], ["key", "block", "size", "grams"])

    searched = blocks.join(sets.select("key", "size"), "key")
    found = stable(rows.filter("text IS NOT NULL").join(searched, "key").select("key", "block", "size", "text")
                   .mapInArrow(grams, "key long, block long, size long, grams array<long>").dropDuplicates(["key"]))
    groups = connected_components(_links(found, percent)).withColumnsRenamed({"node": "key"})

    members = sets.select("content", "key", "low").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = members.groupBy("component").agg(F.min("low").alias("component_id"))
    named = members.join(lowest, "component").select("content", "component_id")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketches.select("doc_id", "size", "content").join(named, "content")
            .select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")))
