"""Fits on small made-up tables: fixed-point properties of prototypes, EM behaviour, KS statistic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortlens.operators import longitudinal as L
from cohortlens.operators import prototypes as P
from cohortlens.operators.profile_test import Patterns, Profiles, profile_test
from tests.helpers import data_root

ITEMS = ["q1", "q2", "q3"]
CATS = ["g1", "g2"]
DATA = str(data_root() / "sf0.001")


def _made_up_rows(n=240, seed=3):
    """Three planted groups of 1-5 answers with two categoricals; some exact repeats and a case variant."""
    rng = random.Random(seed)
    centres = [(5, 4, 5), (1, 2, 1), (3, 5, 2)]
    levels = [("Ops", "Senior"), ("Sales", "Entry"), ("Tech", "Mid")]
    rows = []
    for i in range(n):
        g = i % 3
        vals = [min(5, max(1, c + rng.choice([-1, 0, 0, 1]))) for c in centres[g]]
        a, b = levels[g] if rng.random() < 0.8 else levels[rng.randrange(3)]
        rows.append((i + 1, *vals, a if i % 17 else a.upper() + " ", b))
    rows += rows[:5]  # exact repeats of whole rows
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_made_up_rows(), "rid long, q1 int, q2 int, q3 int, g1 string, g2 string")


def test_prototype_fit_is_a_fixed_point(spark, table):
    fit = P.fit_prototypes(table, ITEMS, CATS, 3, "rid", None, restarts=4, max_iter=50)
    assert fit.converged and sorted(fit.sizes.values(), reverse=True) == [fit.sizes[s] for s in sorted(fit.sizes)]
    z = P.label_rows(table, fit).toPandas()
    zcols = [f"z_{c}" for c in ITEMS]
    protos = {p.segment: p for p in fit.model.prototypes}
    for _, r in z.iterrows():
        costs = {}
        for s, p in protos.items():
            num = sum((r[zc] - c) ** 2 for zc, c in zip(zcols, p.centre))
            mis = sum(str(r[c]).strip().lower() != m for c, m in zip(CATS, p.modes))
            costs[s] = num + fit.model.gamma * mis
        assert costs[r["segment"]] <= min(costs.values()) + 1e-9
    for s, p in protos.items():
        members = z[z["segment"] == s]
        assert len(members) == fit.sizes[s] > 0
        assert np.allclose(members[zcols].mean().to_numpy(), p.centre, atol=1e-9)
        for c, m in zip(CATS, p.modes):
            counts = members[c].str.strip().str.lower().value_counts()
            top = counts.max()
            assert m == min(v for v, k in counts.items() if k == top)


def test_sweep_and_gamma_grid_share_scans(spark, table):
    prof, _ = P.prepare_profiles(table, ITEMS, CATS)
    best = P.sweep(prof, ITEMS, CATS, [(2, 1.0), (3, 1.0), (3, 2.0)], restarts=2)
    assert set(best) == {(2, 1.0), (3, 1.0), (3, 2.0)}
    assert best[(3, 1.0)].cost <= best[(2, 1.0)].cost
    assert all(c.converged for c in best.values())


def test_resamples_of_clear_groups_give_the_same_segments(spark):
    rows = [(i, *((5, 5, 4) if i % 2 else (1, 1, 2)), "a" if i % 2 else "b", "x") for i in range(120)]
    clear = spark.createDataFrame(rows, "rid long, q1 int, q2 int, q3 int, g1 string, g2 string")
    assert P.refit_agreement(clear, ITEMS, CATS, 2, 4) == [1.0] * 4


def test_rand_index_of_counts():
    assert P.rand_of_counts(np.array([[5, 0], [0, 5]])) == 1.0
    # Six rows make 15 pairs: 6 are together in each labelling, 2 in both.
    assert P.rand_of_counts(np.array([[1, 2], [2, 1]])) == pytest.approx((2 - 6 * 6 / 15) / (6 - 6 * 6 / 15))


def _fitted_by_hand(x, w, means, cov, rounds, ridge=1e-6):
    """EM for a mixture with one type of covariance, from unit covariances and equal weights."""
    n, p = x.shape
    k = len(means)
    shares, covs = np.full(k, 1 / k), np.array([np.eye(p)] * k)
    for step in range(rounds + 1):
        dens = np.stack([s * np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m)) / np.sqrt(np.linalg.det(2 * np.pi * c))
                         for s, m, c in zip(shares, means, covs)], axis=1)
        if step == rounds:
            return means, covs, float(w @ np.log(dens.sum(axis=1)))
        r = dens / dens.sum(axis=1, keepdims=True) * w[:, None]
        means = r.T @ x / r.sum(axis=0)[:, None]
        scatter = np.stack([(r[:, j, None] * (x - means[j])).T @ (x - means[j]) for j in range(k)])
        shares = r.sum(axis=0) / w.sum()
        if cov == "tied":
            covs = np.array([scatter.sum(axis=0) / w.sum()] * k)
        else:
            covs = scatter / r.sum(axis=0)[:, None, None]
        if cov == "diag":
            covs = np.array([np.diag(np.diag(c)) for c in covs])
        if cov == "spherical":
            covs = np.array([np.eye(p) * np.trace(c) / p for c in covs])
        covs = covs + ridge * np.eye(p)


def _answers(spark, n=1500, seed=4):
    """Made-up respondents of two kinds, with some missing answers."""
    rng = random.Random(seed)
    rows = [[min(5, max(1, round(rng.gauss(2 + 2 * (i % 3 == 0), 0.7)))) for _ in ITEMS] for i in range(n)]
    return spark.createDataFrame([*rows, [None, 1, 1], [None] * 3], ", ".join(f"{c} int" for c in ITEMS))


def test_two_kinds_of_respondents_are_two_profiles(spark):
    got = profile_test(_answers(spark), ITEMS, max_k=4, replicates=39).collect()
    assert [(r.k, r.k_supported) for r in got] == [(2, True), (3, False)]
    assert all(r.replicates + r.failed == 39 for r in got) and got[0].p == pytest.approx(1 / 40, abs=0.003) and got[1].p > 0.05
    assert profile_test(_answers(spark).limit(0), ITEMS).count() == 0


def test_profile_fits_recover_what_the_answers_were_drawn_from():
    patterns = Patterns(2)
    truth = Profiles(np.array([0.3, 0.7]), np.array([[1.5, 4.5], [4.0, 2.0]]), np.array([[0.8, 0.9], [0.7, 1.1]]), 0.0, True)
    chances = patterns.chances(truth)
    assert chances.sum() == pytest.approx(1)
    got = patterns.fit(chances * 1e6, 2, 5, seed=1, tol=1e-10)
    order = np.argsort(got.shares)
    assert got.shares[order] == pytest.approx(truth.shares, abs=0.01)
    assert np.allclose(got.means[order], truth.means, atol=0.05) and np.allclose(got.spreads[order], truth.spreads, atol=0.05)


def test_ks_statistic_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(1, rng.randint(1, 5)) for _ in range(200)] + [(2, rng.randint(2, 5)) for _ in range(150)] + [(2, None)]
    df = spark.createDataFrame(rows, "wave int, x int")
    got = L.ks_drift(df, ["x"], "wave", 1, 2).first()
    a = [v for w, v in rows if w == 1 and v is not None]
    b = [v for w, v in rows if w == 2 and v is not None]
    d = max(abs(sum(x <= t for x in a) / len(a) - sum(x <= t for x in b) / len(b)) for t in set(a + b))
    assert got["n1"] == len(a) and got["n2"] == len(b) and got["d"] == pytest.approx(d)
