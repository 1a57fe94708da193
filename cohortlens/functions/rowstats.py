"""Per-row statistics over a fixed list of item columns, as plain Column expressions.

Every expression is unrolled over the item list so it stays inside whole-stage
code generation (no Python, no higher-order functions).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def answered(items: list[str]) -> Column:
    """Number of non-null items."""
    return _sum([F.col(c).isNotNull().cast("int") for c in items])


def longstring_break(items: list[str]) -> Column:
    """Longest run of equal adjacent answers where a NULL equals nothing (all NULL gives 1)."""
    runs: list[Column] = []
    prev_run = None
    for j, c in enumerate(items):
        x = F.col(c)
        if j == 0:
            run = F.lit(1)
        else:
            p = F.col(items[j - 1])
            run = F.when(x.isNotNull() & p.isNotNull() & (x == p), prev_run + 1).otherwise(F.lit(1))
        runs.append(run)
        prev_run = run
    return F.greatest(*runs) if len(runs) > 1 else runs[0]


def longstring_skip(items: list[str]) -> Column:
    """Longest run of equal adjacent answers after dropping NULL answers (0 when all are NULL).

    One fold over the compacted answer array carrying (previous value, current
    run, best run), so the whole measure is a single expression.
    """
    arr = F.filter(F.array(*[F.col(c) for c in items]), lambda x: x.isNotNull())
    first = F.try_element_at(arr, F.lit(1))
    start = F.struct(first.alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc, x):
        run = F.when(x == acc["prev"], acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return F.when(F.size(arr) == 0, F.lit(0)).otherwise(F.aggregate(arr, start, step, lambda acc: acc["best"]))


def with_longstring_skip(df, items: list[str], out: str):
    """Add ``out`` = longest run of equal adjacent non-null answers."""
    return df.withColumn(out, longstring_skip(items))


def row_mean(items: list[str]) -> Column:
    n = answered(items)
    s = _sum([F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in items])
    return F.try_divide(s, n.cast("double"))


def row_sd(items: list[str], mean_col: Column | None = None) -> Column:
    """Sample SD of the non-null items; NULL when fewer than two are present."""
    n = answered(items)
    m = row_mean(items) if mean_col is None else mean_col
    ss = _sum([F.coalesce((F.col(c).cast("double") - m) * (F.col(c).cast("double") - m), F.lit(0.0))
               for c in items])
    return F.when(n >= 2, F.sqrt(ss / (n - 1).cast("double")))


def row_entropy(items: list[str]) -> Column:
    """Normalised Shannon entropy of a row's value shares, NULL counted as one value.

    sum_v f_v ln(f_v + eps) equals (1/p) * sum over positions j of
    ln(f_{v(j)} + eps), where f_{v(j)} is the share of positions equal to
    position j's value; that form needs no grouping.
    """
    p = len(items)
    terms = []
    for c in items:
        cnt = _sum([F.col(c).eqNullSafe(F.col(o)).cast("int") for o in items])
        terms.append(F.log(cnt.cast("double") / p + 1e-12))
    h = -_sum(terms) / p
    return h / math.log(p)


def attention_failures(checks: list[tuple[str, int]]) -> Column:
    """Checks not answered as instructed; a NULL answer counts as a failure."""
    return _sum([(~F.coalesce(F.col(c) == F.lit(v), F.lit(False))).cast("int") for c, v in checks])


def norm_level(c: Column | str, empty_as: str | None = "unknown") -> Column:
    """Level of a categorical: surrounding spaces trimmed and lower-cased.

    NULL or empty becomes ``empty_as`` (or stays NULL when ``empty_as`` is None).
    """
    col = F.col(c) if isinstance(c, str) else c
    v = F.lower(F.trim(col))
    if empty_as is None:
        return F.when(v != "", v)
    return F.when(v.isNull() | (v == ""), F.lit(empty_as)).otherwise(v)
