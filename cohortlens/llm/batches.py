"""Helpers for code that works on many texts at once, and for tables with any columns."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)


def release_memory() -> None:
    """Give freed memory back to the system.  Workers outlive their tasks, and other processes share the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def sliced(batches: Iterator[Batch], rows: int = 500) -> Iterator[Batch]:
    """The batches in smaller ones, so that less is held at a time; memory is given back before and after."""
    release_memory()
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    release_memory()


def groups(texts: list[str], size: int) -> Iterator[list[str]]:
    """Runs of texts of about ``size`` characters each; a longer text has a run of its own."""
    group, total = [], 0
    for t in texts:
        if group and total + len(t) > size:
            yield group
            group, total = [], 0
        group.append(t)
        total += len(t)
    if group:
        yield group


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts in a row, and the text that each belongs to."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.repeat(np.arange(len(texts)), [len(t) for t in texts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range; equal values stay equal."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def dealt(parts: np.ndarray, n: int, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """Entries split into parts 0 to n - 1: a row for each part, with its entries as lists.

    Spark then moves a few long rows instead of many short ones.
    """
    order, sizes = np.argsort(parts, kind="stable"), np.bincount(parts, minlength=n)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, c.take(pa.array(order)) if isinstance(c, pa.Array) else pa.array(c[order]))
             for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(n)), *lists], ["part", *columns])


def entries(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """All entries of list columns made by ``dealt``."""
    return [table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in columns]


def hash_ranges(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which of n equal ranges each 64-bit hash lies in."""
    return ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def starts(x: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(x)), bool), x[1:] != x[:-1]]))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def class_sample(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` / 2 rows of each of two classes, chosen by a hash of ``key``; all, if a class has fewer.

    The new column ``weight`` says how many rows of its class a chosen row stands for.
    """
    counts = dict(rows.groupBy(label).count().collect())
    shares = {value: min(1.0, most / 2 / n) for value, n in counts.items()}
    share = F.coalesce(*(F.when(F.col(label) == value, F.lit(s)) for value, s in shares.items()), F.lit(1.0))
    return (rows.filter(F.pmod(F.xxhash64(key, F.lit(0)), F.lit(1_000_000)) < 1_000_000 * share)
            .withColumn("weight", 1 / share))
