"""Exact search for the rows with the highest inner products, by uniform thresholds.

A score is a sum over slices of the components, and each slice of each block of
rows is one local score list.  Three phases find the best k rows of a query:

1. Every list gives its k best entries.  The k-th best score among them all is a
   cutoff that the final result cannot fall below.
2. With the cutoffs known, every list gives the entries that reach a uniform
   share of the cutoff.  A row that reaches it in no slice cannot reach the sum.
3. The rows found, and no others, get their exact scores, and the best k of each
   query stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stable

#: Rows of a packed block, and rows scored at once.
BLOCK, STEP = 4096, 1024
SLICES = 4


def _packed(rows: DataFrame, partitions: int) -> DataFrame:
    """Rows ``id, vector, cutoff`` as blocks of up to ``BLOCK`` rows, each a few binary columns."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors, sizes = part["vector"], part["vector"].value_lengths().to_numpy()
                matrix = np.zeros((len(vectors), sizes.max()), np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
                columns = [part["id"].to_numpy().tobytes(), part["cutoff"].to_numpy().tobytes(), matrix.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["ids", "cutoffs", "matrix"])

    return stable(rows.repartition(partitions).mapInArrow(pack, "ids binary, cutoffs binary, matrix binary"))


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[side + "ids"], np.int64)
    return (ids, np.frombuffer(row[side + "cutoffs"], np.float64),
            np.frombuffer(row[side + "matrix"], np.int64).reshape(len(ids), -1))


def _slice_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products by slice: (slice, query, row).  Floating-point products are used where they are exact."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(width, 1)
    kind = np.float64 if bound < 2**53 else np.int64
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    return np.stack([queries[:, a:b].astype(kind) @ rows[:, a:b].T.astype(kind) for a, b in zip(cuts, cuts[1:])])


def _first_entries(lists: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the k best entries of each slice's list, leaving out a query's own row."""
    ranked = np.where(own, -np.inf, lists)
    k = min(k, lists.shape[2])
    rows = np.argpartition(-ranked, k - 1, axis=2)[:, :, :k].transpose(1, 0, 2).reshape(lists.shape[1], -1)
    rows.sort(axis=1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    query, place = np.nonzero(new)
    return query, rows[query, place]


def _reaching(lists: np.ndarray, own: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the entries that reach a uniform share of the query's cutoff in some slice's list."""
    return np.nonzero((lists.max(axis=0) * len(lists) >= cutoffs[:, None]) & ~own)


def _best(found: list[tuple], k: int) -> list[np.ndarray]:
    """The k best of each query among (query, row id, score) arrays, ties to the smaller id."""
    query, row, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, int)
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
    return [c[rank < k] for c in (query, row, score)]


def _entries(pairs: DataFrame, k: int, choose: Callable) -> DataFrame:
    """Run ``choose(slice scores, own row marks, cutoffs)`` over block pairs and keep each query's k best entries."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (query_ids, cutoffs, queries), (row_ids, _, rows) = _unpacked(pair, "q_"), _unpacked(pair, "")
                for a in range(0, len(query_ids), STEP):
                    found = [(np.zeros(0, np.int64),) * 3]
                    for b in range(0, len(row_ids), STEP):
                        lists = _slice_scores(queries[a:a + STEP], rows[b:b + STEP])
                        own = query_ids[a:a + STEP, None] == row_ids[b:b + STEP]
                        q, r = choose(lists, own, cutoffs[a:a + STEP])
                        exact = lists[:, q, r].sum(axis=0).astype(np.int64)
                        keep = ~own[q, r] & (exact >= cutoffs[a + q])
                        q, r, exact = q[keep], r[keep], exact[keep]
                        found = [_best([*found, (query_ids[a + q], row_ids[b + r], exact)], k)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found[0]], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(score, "query_id long, vec_id long, score long")


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` (array<long>); other columns are
    ignored.  The result is ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer than ``k`` other
    rows gets them all.  A query's own id is never among its results.

    Rows with a null id, a null vector or a null component take no part.  Of rows
    that repeat an id, the one with the smallest vector counts.  A vector that is
    shorter than another counts as ending in zeros.
    """
    def clean(t: DataFrame) -> DataFrame:
        ok = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        return t.filter(ok).groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("vector").alias("vector"))

    none = F.lit(float("-inf")).alias("cutoff")
    rows, queries = stable(clean(rows).select("id", "vector", none)), stable(clean(queries))
    blocks = _packed(rows, min(1000, rows.count() // BLOCK + 1))
    parts = min(10, queries.count() // BLOCK + 1)

    def pairs(q: DataFrame) -> DataFrame:
        packed = _packed(q, parts)
        return blocks.crossJoin(packed.select(*(F.col(c).alias("q_" + c) for c in packed.columns)))

    first = _entries(pairs(queries.select("id", "vector", none)), k, lambda lists, own, _: _first_entries(lists, own, k))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (first.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") == k)
               .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff")))

    known = queries.join(cutoffs, "id", "left").select("id", "vector", F.coalesce("cutoff", none).alias("cutoff"))
    return (_entries(pairs(known), k, _reaching).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
