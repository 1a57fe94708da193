"""How many profiles do survey answers support?  A likelihood-ratio test with a parametric bootstrap.

Answers are whole numbers, so a table of respondents is no more than a count for
each pattern of answers.  A profile gives each item a normal distribution, and an
answer the probability of all values that round to it.  A simulated sample is one
multinomial draw of pattern counts, and its fits run in one task, whatever the
number of respondents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Patterns of answers that fit a task and the driver.
MOST_PATTERNS = 1_000_000
_erf = np.frompyfunc(math.erf, 1, 1)


@dataclass
class Profiles:
    """K profiles: their shares, and mean and spread of each item (K x items)."""

    shares: np.ndarray
    means: np.ndarray
    spreads: np.ndarray
    log_likelihood: float
    converged: bool


class Patterns:
    """All patterns of answers from 1 to ``high`` on some items."""

    def __init__(self, n_items: int, high: int = 5):
        if high**n_items > MOST_PATTERNS:
            raise ValueError(f"{high}**{n_items} patterns of answers are too many for this test")
        self.n_items, self.high = n_items, high
        self.answers = np.array(list(itertools.product(range(1, high + 1), repeat=n_items)))
        #: For each pattern, which answer each item has.
        self.given = (self.answers[:, :, None] == np.arange(1, high + 1)).reshape(len(self.answers), -1).astype(float)
        self.edges = np.array([-np.inf, *np.arange(1.5, high), np.inf])

    def counts(self, rows: DataFrame, items: list[str]) -> np.ndarray:
        """How many rows have each pattern; rows with a missing answer are left out."""
        found = rows.dropna(subset=items).groupBy(*items).count().collect()
        places = self.high ** np.arange(self.n_items)[::-1]
        counts = np.zeros(len(self.answers))
        for *answers, n in found:
            counts[int((np.array(answers) - 1) @ places)] = n
        return counts

    def _answers(self, means: np.ndarray, spreads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each answer, and the mean and mean square of the deviations that round to it."""
        z = (self.edges - means[..., None]) / spreads[..., None]
        below = (1 + _erf(z / math.sqrt(2)).astype(float)) / 2
        density = np.exp(-z**2 / 2) / math.sqrt(2 * math.pi)
        chance = np.maximum(np.diff(below), 1e-12)
        steep = np.where(np.isfinite(z), z, 0) * density
        first, second = -np.diff(density) / chance, 1 - np.diff(steep) / chance
        return chance, first * spreads[..., None], np.maximum(second, 0) * spreads[..., None] ** 2

    def chances(self, model: Profiles) -> np.ndarray:
        """Probability of each pattern under a model."""
        chance, _, _ = self._answers(model.means, model.spreads)
        return np.exp(self.given @ np.log(chance).reshape(len(model.shares), -1).T) @ model.shares

    def fit(self, counts: np.ndarray, k: int, starts: int, seed: int, max_iter: int = 1000, tol: float = 1e-6) -> Profiles:
        """The likeliest of ``starts`` fits by expectation-maximisation; those that converge go first."""
        used = counts > 0
        given, answers, n = self.given[used], self.answers[used], counts[used]
        total, draw = n.sum(), np.random.default_rng(seed)
        middle = n @ answers / total
        spread = np.sqrt(np.maximum(n @ (answers - middle) ** 2 / total, 0.05))
        means = answers[[draw.choice(len(n), k, p=n / total) for _ in range(starts)]] + draw.normal(0, 0.1, (starts, k, self.n_items))
        spreads, shares = np.tile(spread, (starts, k, 1)), np.full((starts, k), 1 / k)
        last, going = np.full(starts, -np.inf), np.arange(starts)
        for _ in range(max_iter):
            chance, first, second = self._answers(means[going], spreads[going])
            joint = (given @ np.log(chance).reshape(len(going) * k, -1).T).reshape(-1, len(going), k) + np.log(shares[going])
            top = joint.max(axis=2, keepdims=True)
            likely = np.exp(joint - top)
            sums = likely.sum(axis=2, keepdims=True)
            mean = n @ (top + np.log(sums))[:, :, 0] / total
            done, last[going] = mean - last[going] < tol, mean
            held = (given.T @ (likely / sums * n[:, None, None]).reshape(len(n), -1)).T.reshape(len(going), k, self.n_items, self.high)
            sizes = np.maximum(held[:, :, 0].sum(axis=2), 1e-9)
            step = (held * first).sum(axis=3) / sizes[:, :, None]
            square = (held * second).sum(axis=3) / sizes[:, :, None] - step**2
            stay = going[~done]
            shares[stay] = (sizes / total)[~done]
            means[stay] += step[~done]
            spreads[stay] = np.sqrt(np.maximum(square, 0.01))[~done]
            going = stay
            if not len(going):
                break
        ended = ~np.isin(np.arange(starts), going)
        best = max(range(starts), key=lambda i: (ended[i], last[i]))
        return Profiles(shares[best], means[best], spreads[best], float(last[best] * total), bool(ended[best]))


def profile_test(rows: DataFrame, items: list[str], max_k: int = 6, replicates: int = 100, alpha: float = 0.05,
                 starts: int = 5, high: int = 5, seed: int = 1) -> DataFrame:
    """Test K profiles against K - 1, for K = 2 and up, until p reaches ``alpha`` or K reaches ``max_k``.

    The ratio 2 (LL_K - LL_{K-1}) is compared with those of ``replicates`` samples
    drawn from the fitted K - 1 profiles.  Every fit, of real and of simulated
    answers, is the best of ``starts``.  Items are independent within a profile.
    ``replicates`` in the result counts the samples with converged fits, and
    ``failed`` the others.  ``items`` hold whole numbers from 1 to ``high``; rows
    that miss one are left out.  Without any row the result is empty.
    """
    spark = rows.sparkSession
    patterns = Patterns(len(items), high)
    counts = patterns.counts(rows, items)
    n, found = int(counts.sum()), []

    def in_tasks(jobs: int, run, schema: str) -> list:
        """Results of ``run(i)``, each in a task of its own."""
        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([run(int(i)) for i in batch["id"]], columns=[c.split()[0] for c in schema.split(", ")])

        return spark.range(0, jobs, 1, jobs).mapInPandas(each, schema).collect()

    if n:
        def fitted(i: int) -> tuple:
            model = patterns.fit(counts, i + 1, starts, seed)
            return i + 1, model.shares, model.means.ravel(), model.spreads.ravel(), model.log_likelihood, model.converged

        models = {}
        for k, shares, means, spreads, likelihood, converged in in_tasks(
                max_k, fitted, "k int, shares array<double>, means array<double>, spreads array<double>, ll double, converged boolean"):
            models[k] = Profiles(np.array(shares), np.reshape(means, (k, -1)), np.reshape(spreads, (k, -1)), likelihood, converged)
        for k in range(2, max_k + 1):
            low, high_model = models[k - 1], models[k]
            ratio = 2 * (high_model.log_likelihood - low.log_likelihood)
            chances = patterns.chances(low)

            def simulated(i: int) -> tuple:
                sample = np.random.default_rng([seed, k, i]).multinomial(n, chances / chances.sum()).astype(float)
                a, b = (patterns.fit(sample, j, starts, seed + i) for j in (k - 1, k))
                return 2 * (b.log_likelihood - a.log_likelihood), a.converged and b.converged

            ratios = [r for r, converged in in_tasks(replicates, simulated, "ratio double, converged boolean") if converged]
            p = (1 + sum(r >= ratio for r in ratios)) / (1 + len(ratios)) if ratios and low.converged and high_model.converged else None
            found.append((k, float(ratio), len(ratios), replicates - len(ratios), p, p is not None and p < alpha))
            if p is None or p >= alpha:
                break
    return spark.createDataFrame(found, "k int, lr double, replicates int, failed int, p double, k_supported boolean")
