"""Weights for the whole workforce, drivers of an outcome and approval gates, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

import numpy as np
import pytest

from cohortlens.operators import weighting as W
from cohortlens.operators.audit import gate_compliance
from cohortlens.operators.drivers import driver_importance
from cohortlens.plans import sharing
from tests.helpers import data_root

DATA = str(data_root() / "sf0.001")


def _explained(y, columns):
    x = np.column_stack([np.ones(len(y)), *columns])
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - (left @ left) / ((y - y.mean()) @ (y - y.mean()))


def test_drivers_match_fits_in_every_order(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        a, b, c = (rng.randint(1, 5) for _ in range(3))
        rows.append(("x", float(min(5, max(1, a - b + 2 + rng.randint(0, 1)))), float(a), float(b), float(c), 6.0 - a))
    rows += [("flat", 3.0, float(i), 1.0, 2.0, 5.0) for i in range(4)] + [("gap", None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, y double, a double, b double, c double, d double")
    got = {(r["g"], r["item"]): r for r in driver_importance(df, "y", ["a", "b", "c", "d"], ["g"]).collect()}
    assert len(got) == 8
    table = np.array([r[1:] for r in rows[:60]])
    y, x = table[:, 0], table[:, 1:].T
    want = np.zeros(4)
    for order in permutations(range(4)):
        before = 0.0
        for n, item in enumerate(order, 1):
            after = _explained(y, x[list(order[:n])])
            want[item] += (after - before) / 24
            before = after
    for item, share in zip("abcd", want):
        assert got["x", item]["importance"] == pytest.approx(share, abs=1e-9)
        assert got["x", item]["r2"] == pytest.approx(want.sum())
        assert [got["flat", item][c] for c in ("n", "r2", "importance", "direction", "rank")] == [4, None, None, "NONE", None]
    assert [got["x", i]["direction"] for i in "abd"] == ["UP", "DOWN", "DOWN"]
    assert got["x", "a"]["rank"] + 1 == got["x", "d"]["rank"]  # d is 6 - a: the same share, so the name decides


def test_no_correlation_has_no_direction(spark):
    rows = [(1, y, a, 7.0) for y in (0.5, 1.5, 2.5) for a in (1.0, 2.0, 4.0)]
    df = spark.createDataFrame(rows, "g int, y double, a double, b double")
    got = {r["item"]: (r["direction"], r["importance"], r["rank"]) for r in driver_importance(df, "y", ["a", "b"], ["g"]).collect()}
    assert got == {"a": ("NONE", 0.0, 1), "b": ("NONE", 0.0, 2)}


def test_weights_reach_every_target():
    rng = np.random.default_rng(1)
    codes = np.array([(a, b) for a in range(4) for b in range(3)])
    member = np.hstack([np.eye(4)[codes[:, 0]], np.eye(3)[codes[:, 1]]])
    n = rng.integers(1, 50, len(codes)).astype(float)
    target = np.array([0.4, 0.3, 0.2, 0.1, 0.7, 0.2, 0.1])
    weight = W.rake(n, member, target)
    assert (weight * n) @ member / n.sum() == pytest.approx(target, abs=1e-9)
    plain = np.ones(len(n))  # the usual way: match one column after the other, again and again
    for _ in range(500):
        for part in (slice(0, 4), slice(4, 7)):
            plain *= member[:, part] @ (target[part] * (plain @ n) / ((plain * n) @ member[:, part]))
    assert weight == pytest.approx(plain * n.sum() / (plain @ n))


def test_no_weights_if_targets_contradict():
    # Level 0 of one column always comes with level 0 of the other, but their targets differ.
    assert W.rake(np.array([5.0, 5.0]), np.array([[1.0, 0, 1, 0], [0, 1, 0, 1]]), np.array([0.5, 0.5, 0.9, 0.1])) is None


def test_estimates_follow_the_workforce(spark):
    rows = spark.createDataFrame([(1, "Ops ", 1.0)] * 3 + [(1, "tech", 5.0)] + [(1, "Unknown", 3.0)] * 2
                                 + [(2, "Unknown", 3.0)], "wave int, unit string, mood double")
    people = spark.createDataFrame([("Ops",)] * 5 + [("Tech",)] * 15 + [("Sales",)] * 9, "unit string")
    cells = W.weighted_cells(rows, people, ["unit"], ["mood"], "wave")
    got = {r["wave"]: r.asDict() for r in W.weighted_means(cells, ["mood"], "wave").collect()}
    # Weights are in a ratio of (0.25 / 3) to 0.75, so the mean is 0.25 * 1 + 0.75 * 5.
    assert got[1] == {"wave": 1, "item": "mood", "n": 4, "left_out": 2, "raw_mean": 2.0, "weighted_mean": pytest.approx(4.0),
                      "effective_n": pytest.approx(1 / (3 * (0.25 / 3) ** 2 + 0.75 ** 2))}
    assert got[2] == {"wave": 2, "item": "mood", "n": 0, "left_out": 1, "raw_mean": None, "weighted_mean": None, "effective_n": None}
    shares = {r["level"]: (r["target"], r["reached"]) for r in W.level_shares(cells, ["unit"], "wave").collect()}
    assert shares == {"ops": (0.25, pytest.approx(0.25)), "tech": (0.75, pytest.approx(0.75))}


def test_workforce_estimates_keep_weights_and_shares(spark):
    before = spark.sparkContext.getCheckpointDir() + "/workforce_estimates"
    rows = sharing.workforce_estimates(spark, DATA).collect()
    assert len(rows) == 10
    weights = spark.read.parquet(f"{before}/*/weights").groupBy("wave").count().collect()
    assert {(r["wave"], r["count"]) for r in weights} == {(r["wave"], r["n"]) for r in rows}
    shares = spark.read.parquet(f"{before}/*/level_shares")
    assert shares.filter("abs(target - reached) > 1e-9 or reached is null").count() == 0


def test_gates_look_at_the_latest_earlier_decision(spark):
    # Made-up log entries of one run: hours apart, at the same time, and of a phase without a gate.
    at = [dt.datetime(2026, 3, 1, h, m) for h, m in ((8, 0), (8, 5), (8, 9), (11, 0), (11, 0), (11, 0), (15, 0), (16, 0), (17, 0))]
    steps = [("discover", "fitted"), ("ingest", "approved"), ("Discover", "fitted"), ("discover", "loaded"), ("ingest", "rejected"),
             ("discover", "gated"), ("discover", "approved"), ("GROUND", "indexed"), ("report", "approved")]
    rows = [(i, t, "r", p, a) for i, (t, (p, a)) in enumerate(zip(at, steps))]
    log = spark.createDataFrame(rows + rows[:4], "entry_id long, logged_at timestamp, run_id string, phase string, action string")
    got = {r["phase"]: tuple(r)[2:] for r in gate_compliance(log).collect()}
    assert got == {"discover": (5, 3, at[0], "VIOLATION"), "ground": (1, 0, None, "OK")}
