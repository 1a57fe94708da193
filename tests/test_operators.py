"""Operators on small tables built in the test, checked against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import validation as V
from cohortlens.sources import upload as U

ITEMS = ["i1", "i2", "i3"]
CATS = ["c1", "c2"]

# Made-up respondents: repeated vectors, a singleton segment, a case variant of a level.
ROWS = [
    (1, 1, 5, 5, 5, "a", "x"), (2, 1, 5, 5, 5, "a", "x"), (3, 1, 4, 5, 5, "A ", "y"), (4, 1, 5, 4, 4, "b", "x"),
    (5, 2, 1, 1, 2, "b", "y"), (6, 2, 2, 1, 1, "b", "y"), (7, 2, 1, 2, 1, "a", "y"), (8, 2, 3, 3, 3, "b", "x"),
    (9, 3, 3, 3, 3, "c", "x"),
]
SCHEMA = "id long, seg int, i1 int, i2 int, i3 int, c1 string, c2 string"


def _brute_silhouette(dist, labels):
    n = len(labels)
    out = []
    segs = sorted(set(labels))
    for i in range(n):
        own = [dist(i, j) for j in range(n) if j != i and labels[j] == labels[i]]
        if not own or len(segs) < 2:
            out.append(0.0)
            continue
        a = sum(own) / len(own)
        b = min(np.mean([dist(i, j) for j in range(n) if labels[j] == s]) for s in segs if s != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return out


def test_euclidean_silhouette_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["id"]: r["s"] for r in V.euclidean_silhouette(df, "seg", ITEMS, ["id"]).collect()}
    x = np.array([r[2:5] for r in ROWS], dtype=float)
    want = _brute_silhouette(lambda i, j: float(np.linalg.norm(x[i] - x[j])), [r[1] for r in ROWS])
    for r, w in zip(ROWS, want):
        assert got[r[0]] == pytest.approx(w, abs=1e-9)


def test_euclidean_silhouette_blocks_agree_with_one_block(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    one = {r["id"]: r["s"] for r in V.euclidean_silhouette(df, "seg", ITEMS, ["id"]).collect()}
    many = {r["id"]: r["s"] for r in V.euclidean_silhouette(df, "seg", ITEMS, ["id"], block=2).collect()}
    assert one.keys() == many.keys()
    assert all(one[k] == pytest.approx(many[k], abs=1e-12) for k in one)


def test_gower_silhouette_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["id"]: r["s"] for r in V.gower_silhouette(df, "seg", ITEMS, CATS, ["id"]).collect()}
    x = np.array([r[2:5] for r in ROWS], dtype=float)
    rng = x.max(axis=0) - x.min(axis=0)
    cats = [tuple(v.strip().lower() for v in r[5:7]) for r in ROWS]

    def dist(i, j):
        num = sum(abs(x[i, f] - x[j, f]) / rng[f] for f in range(3) if rng[f] > 0)
        return (num + sum(a != b for a, b in zip(cats[i], cats[j]))) / 5

    want = _brute_silhouette(dist, [r[1] for r in ROWS])
    for r, w in zip(ROWS, want):
        assert got[r[0]] == pytest.approx(w, abs=1e-9)


def test_adjusted_rand_ignores_label_numbering(spark):
    df = spark.createDataFrame([(i, i % 3, (i // 2) % 3) for i in range(30)], "id long, a int, b int")
    ari = V.adjusted_rand(df, "a", "b").first()["ari"]
    relabelled = df.withColumn("b", (F.col("b") + 7) * 3)
    assert V.adjusted_rand(relabelled, "a", "b").first()["ari"] == pytest.approx(ari)
    same = V.adjusted_rand(df.withColumn("b", F.col("a")), "a", "b").first()
    assert same["ari"] == pytest.approx(1.0) and same["band"] == "STRONG"


def test_upload_parsing_quarantines_the_first_bad_field(spark):
    # Made-up export lines with the malformed values such files carry.
    cols = ["source_file", "line_no", "response_ref", "person_ref", "team_code", "submitted_at", "business_unit",
            "level", "flsa", "tenure", "cared_about", "excited", "helpful_info", "trust_leaders", "morale",
            "attention_check_1", "attention_check_2", "duration_s", "comments"]
    good = ["f", 2, "W3-1", "1000001", "T42", "2027-03-01T10:00:00Z", " Sales ", "Mid", "Exempt", "1 to 3 years",
            " 4 ", "5.0", "NA", "n/a", "", "4", "2", "300", '"quoted"']
    bad_item = ["f", 3, "", "P77", "X9", "05/03/2027 08:30", "Sales", "Mid", "Exempt", "1 to 3 years",
                "3", "five", "6", "3", "3", "4", "2", "300", "plain"]
    bad_time = ["f", 4, "W3-3", "", "T1", "31/02/2027 08:30", "Sales", "Mid", "Exempt", "1 to 3 years",
                "3", "3", "3", "3", "3", "4", "2", "300", ""]
    df = spark.createDataFrame([tuple(good), tuple(good), tuple(bad_item), tuple(bad_time)],
                               ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in cols))
    res = U.ingest(df)
    ok = res.responses.collect()
    assert len(ok) == 1
    r = ok[0]
    assert (r["person_id"], r["team_id"], r["business_unit"], r["cared_about"], r["excited"]) == (1000001, 42, "Sales", 4, 5)
    assert r["helpful_info"] is None and r["trust_leadership"] is None and r["comments"] == "quoted"
    q = {row["line_no"]: (row["reason"], row["bad_value"]) for row in res.quarantine.collect()}
    assert q == {3: ("excited", "five"), 4: ("submitted_at", "31/02/2027 08:30")}


def test_upload_missing_required_column_fails(spark):
    df = spark.createDataFrame([("f", 1)], "source_file string, line_no int")
    with pytest.raises(ValueError):
        U.harmonize(df)


def test_score_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(11)] + [(2, 5.0), (2, 5.0)], "seg int, d double")
    h = {(r["segment"], r["bin"]): r["n"] for r in V.score_histogram(df, "d", "seg", 10).collect()}
    assert h[(1, 10)] == 2 and sum(v for (s, _), v in h.items() if s == 1) == 11
    assert h[(2, 1)] == 2 and all(h[(2, b)] == 0 for b in range(2, 11))


def test_silhouettes_of_continuous_columns(spark):
    random_numbers = np.random.default_rng(4)
    x = np.round(random_numbers.normal(size=(150, 2)) ** 3, 3)
    x[20:40] = x[:20]
    labels = random_numbers.integers(0, 3, 150).tolist()
    df = spark.createDataFrame([(i, labels[i], *map(float, v), "a") for i, v in enumerate(x)], "id long, seg int, u double, v double, c string")
    span = np.ptp(x, axis=0)
    gower = _brute_silhouette(lambda i, j: (np.abs(x[i] - x[j]) / span).sum() / 3, labels)
    euclidean = _brute_silhouette(lambda i, j: float(np.linalg.norm(x[i] - x[j])), labels)
    for got, want in ((V.gower_silhouette(df, "seg", ["u", "v"], ["c"], ["id"]), gower),
                      (V.euclidean_silhouette(df, "seg", ["u", "v"], ["id"], block=40), euclidean)):
        assert {r["id"]: r["s"] for r in got.collect()} == pytest.approx(dict(enumerate(want)), abs=1e-9)


def test_silhouettes_leave_missing_answers_out(spark):
    df = spark.createDataFrame([*ROWS, (10, 1, None, 5, 5, None, "x")], SCHEMA)
    without = {r["id"]: r["s"] for r in V.euclidean_silhouette(df.filter("id < 10"), "seg", ITEMS, ["id"]).collect()}
    assert {r["id"]: r["s"] for r in V.euclidean_silhouette(df, "seg", ITEMS, ["id"]).collect()} == without
    assert V.gower_silhouette(df, "seg", ITEMS, CATS, ["id"]).filter("s between -1 and 1").count() == 10


def test_closest_overlaps(spark):
    rows = [(1, 1)] * 3 + [(1, 2)] + [(2, 2)] * 2 + [(None, 1)] * 2 + [(3, None)] + [(2, None)]
    got = dict(V.closest_overlaps(spark.createDataFrame(rows, "a int, b int"), "a", "b").collect())
    assert got == pytest.approx({1: 3 / 6, 2: 2 / 4, 3: 0.0})


@pytest.mark.parametrize("figures, fired", [
    ((0.51, 0.29, 20.0, 0.30, 0.20), [True, False, False, False]),
    ((0.50, 0.39, 20.1, 0.30, 0.20), [False, True, False, False]),
    ((0.51, 0.40, 50.0, 0.29, 0.20), [False, False, True, False]),
    ((0.51, 0.40, 50.0, 0.30, 0.19), [False, False, False, True]),
    ((None, None, None, None, None), [False] * 4),
])
def test_contradictions_fire_only_past_their_limits(figures, fired):
    assert [r[-1] for r in V.contradictions(*figures)] == fired


def test_mean_silhouette_of_profiles_counts_their_rows(spark):
    rows = [(1, 0.0, 0.0), (1, 0.0, 0.0), (1, 1.0, 0.5), (2, 4.0, 4.0), (2, 4.0, 5.0), (2, 4.0, 5.0), (2, 0.5, 0.0), (3, 9.0, 9.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, seg int, u double, v double")
    profiles = df.groupBy("seg", "u", "v").count()
    want = [r["s"] for r in V.euclidean_silhouette(df, "seg", ["u", "v"], ["id"]).collect()]
    assert V.mean_silhouette(profiles, "seg", ["u", "v"], "count") == pytest.approx(sum(want) / len(rows))
    assert V.mean_silhouette(profiles, "seg", ["u", "v"], "count", block=2) == pytest.approx(sum(want) / len(rows))
