"""Which items explain an outcome most, per group of respondents."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _explained(r: np.ndarray, used: tuple[int, ...]) -> float:
    """Share of the variance of column 0 that a linear fit on the columns ``used`` explains; ``r`` holds correlations."""
    if not used:
        return 0.0
    with_outcome = r[0, list(used)]
    return float(with_outcome @ np.linalg.pinv(r[np.ix_(used, used)], rcond=1e-10, hermitian=True) @ with_outcome)


def _importances(r: np.ndarray) -> np.ndarray:
    """Rise in explained variance when a column joins those before it, averaged over all orders."""
    items = range(1, len(r))
    explained = {s: _explained(r, s) for n in range(len(r)) for s in combinations(items, n)}
    return np.array([sum((explained[tuple(sorted((*s, i)))] - explained[s]) / (len(items) * comb(len(items) - 1, len(s)))
                         for s in explained if i not in s) for i in items])


def driver_importance(df: DataFrame, outcome: str, items: list[str], keys: list[str]) -> DataFrame:
    """How much of the outcome's variance each item explains, per group: (keys..., item, n, r2, importance, direction, rank).

    The importances of a group add up to ``r2``, the explained share of a linear
    fit on all items.  Items that are constant or follow from others add
    nothing.  A constant outcome has nothing to explain, so its figures are NULL.
    Rows that lack an answer take no part.

    Spark adds up one row of sums for each group.  The work on it doubles with
    each further item, so this is for a handful of them.
    """
    cols = [outcome, *items]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    x = [F.col(c).cast("double") for c in cols]
    sums = df.dropna(subset=cols).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in x]).alias("_sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("_products"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            found = []
            for group in groups.to_dict("records"):
                s = [Fraction(v) for v in group["_sums"]]
                cov = np.zeros((len(cols), len(cols)))
                for (i, j), product in zip(pairs, group["_products"]):  # as fractions, so no correlation gives exactly 0
                    cov[i, j] = cov[j, i] = float(Fraction(product) / group["n"] - s[i] * s[j] / group["n"] ** 2)
                sd = np.sqrt(cov.diagonal())
                r = cov / np.outer(np.where(sd > 0, sd, 1), np.where(sd > 0, sd, 1))
                known = sd[0] > 0
                shares = _importances(r) if known else [None] * len(items)
                found += [{**{k: group[k] for k in keys}, "item": item, "n": group["n"],
                           "r2": _explained(r, tuple(range(1, len(cols)))) if known else None, "importance": share,
                           "direction": "UP" if c > 0 else "DOWN" if c < 0 else "NONE"}
                          for item, share, c in zip(items, shares, cov[0, 1:])]
            yield pd.DataFrame(found, columns=[*keys, "item", "n", "r2", "importance", "direction"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sums.select(*keys).schema)
    scored = sums.mapInPandas(score, f"{fields}, item string, n bigint, r2 double, importance double, direction string")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.round("importance", 9).desc(), "item"))
    return scored.withColumn("rank", F.when(F.col("importance").isNotNull(), rank))
