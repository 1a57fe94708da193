"""Published reports, claim checks and the document reader on small made-up tables."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from cohortlens.operators import personas as PE
from cohortlens.operators import sharing as SH
from cohortlens.plans import alignment, longitudinal
from cohortlens.sources.tables import read_documents
from tests.helpers import data_root

DATA = str(data_root() / "sf0.001")


@pytest.fixture(scope="module")
def answers():
    rng = random.Random(4)
    return [(1 + i % 2, i % 9, rng.choice(["Ops", " ops", "Tech", None]), rng.choice(["a", "b", ""]),
             rng.choice([1, 2, 3, 4, 5, None])) for i in range(90)] + [(2, 3, "Sales", "c", 5)]


@pytest.fixture(scope="module")
def table(spark, answers):
    return spark.createDataFrame(answers, "wave int, team_id long, unit string, level string, mood int")


def _level(v):
    return (v or "").strip().lower() or "unknown"


def test_risk_counts_every_subset_of_columns(table, answers):
    got = {(r["wave"], r["columns_used"]): r for r in SH.reidentification_risk(table, ["unit", "level"]).collect()}
    assert len(got) == 6
    for wave, used in itertools.product((1, 2), (("unit",), ("level",), ("unit", "level"))):
        rows = [r for r in answers if r[0] == wave]
        cells = Counter(tuple(_level(r[2 if c == "unit" else 3]) for c in used) for r in rows)
        r = got[wave, ",".join(used)]
        small = [n for n in cells.values() if n < 5]
        assert (r["cells"], r["small_cells"], r["unique_cells"], r["at_risk"]) == \
            (len(cells), len(small), sum(n == 1 for n in cells.values()), sum(small))
        assert r["risk_share"] == pytest.approx(sum(small) / len(rows))


def test_departments_cover_all_teams_below_even_in_loops(spark, table, answers):
    # 0 <- 1 <- 2 <- 3 is a chain, 4 and 5 lead to each other, 6's parent is unknown; team 8 is not listed, 7 has no parent.
    parents = {0: None, 1: 0, 2: 1, 3: 2, 4: 5, 5: 4, 6: 99, 7: None, 20: 7}
    covered = {0: {0, 1, 2, 3}, 1: {1, 2, 3}, 2: {2, 3}, 3: {3}, 4: {4, 5}, 5: {4, 5}, 6: {6}, 7: {7, 20}, 20: {20}}
    teams = spark.createDataFrame([(t, f"team {t}", p) for t, p in parents.items()],
                                  "team_id long, team_name string, parent_team_id long")
    got = {(r["wave"], r["team_id"]): r for r in SH.department_scores(table, teams, ["mood"], [1, 2]).collect()}
    assert len(got) == 18
    for (wave, team), r in got.items():
        rows = [a for a in answers if a[0] == wave and a[1] in covered[team]]
        moods = [a[4] for a in rows if a[4] is not None]
        assert r["n_teams"] == len(covered[team])
        if len(rows) < 5:
            assert r["n"] is None and r["mood"] is None
        else:
            assert r["n"] == len(rows) and r["mood"] == pytest.approx(sum(moods) / len(moods))


def test_shift_parts_add_up(table, answers):
    rows = SH.shift_decomposition(table, ["mood"], ["unit", "level"], 1, 2).collect()
    means = [[a[4] for a in answers if a[0] == w and a[4] is not None] for w in (1, 2)]
    total = sum(means[1]) / len(means[1]) - sum(means[0]) / len(means[0])
    assert {r["column_name"] for r in rows} == {"unit", "level"}
    for r in rows:
        assert r["total"] == pytest.approx(total) == pytest.approx(r["composition"] + r["within"])


def test_shift_is_all_composition_when_only_the_mix_changes(spark):
    rows = [(1, "a", 1)] * 3 + [(1, "b", 5)] + [(2, "a", 1)] + [(2, "b", 5)] * 3
    df = spark.createDataFrame(rows, "wave int, unit string, mood int")
    r = SH.shift_decomposition(df, ["mood"], ["unit"], 1, 2).first()
    assert (r["total"], r["composition"], r["within"]) == (2.0, 2.0, 0.0)


def test_claims_are_checked_against_the_segments(spark):
    # Made-up persona claims: the first agrees up to rounding and case, the second invents figures, the third a segment.
    personas = spark.createDataFrame(
        [(1, 1, 10, 33.3, 0.512, "high", " ops "), (2, 1, 11, 40.0, 0.6, "Low", None), (3, 9, 5, None, None, None, "Ops")],
        "reply_id long, cluster_id int, size int, pct double, q_value double, q_direction string, mode_unit string")
    segments = spark.createDataFrame([(1, 10, 33.34, 0.5123, {"q": "High"}, "ops")],
                                     "segment int, n long, pct double, q double, directions map<string,string>, unit string")
    got = {(r["reply_id"], r["claim"]): r["status"] for r in PE.verify_claims(personas, segments, ["q"], ["unit"]).collect()}
    assert got == {**{(1, c): "SUPPORTED" for c in ("size", "pct", "q_value", "q_direction", "mode_unit")},
                   **{(2, c): "CONTRADICTED" for c in ("size", "pct", "q_value", "q_direction")},
                   **{(3, c): "UNKNOWN_SEGMENT" for c in ("size", "mode_unit")}}


def test_documents_are_read_from_any_depth_with_broken_bytes_replaced(spark, tmp_path):
    (tmp_path / "codebook" / "deep").mkdir(parents=True)
    (tmp_path / "codebook" / "deep" / "a b.md").write_bytes(" é\r\n x ".encode())
    (tmp_path / "codebook" / "empty.txt").write_bytes(b"")
    (tmp_path / "broken.txt").write_bytes(b"ok \xff!")
    (tmp_path / "table.csv").write_bytes(b"no document")
    got = {r["path"]: (r["name"], r["content"], r["size_chars"], r["source_type"])
           for r in read_documents(spark, str(tmp_path)).collect()}
    assert got == {"codebook/deep/a b.md": ("a b.md", " é\r\n x ", 7, "codebook"),
                   "codebook/empty.txt": ("empty.txt", "", 0, "codebook"),
                   "broken.txt": ("broken.txt", "ok �!", 5, "org")}


def test_calibrated_cut_marks_a_tenth_of_the_baseline(spark):
    rows = alignment.calibrate_weak_fit(spark, DATA).collect()
    overall = next(r for r in rows if r["segment"] is None)
    base = alignment.wave_aligned(spark, DATA, 1)
    assert base.filter(base["distance"] > overall["cut"]).count() / base.count() <= 0.1
    for c in ("n", "weak_n", "default_weak_n"):
        assert overall[c] == sum(r[c] for r in rows if r["segment"] is not None)


def test_trend_continues_the_two_wave_alignment(spark):
    rows = longitudinal.three_wave_trend(spark, DATA).collect()
    second = {r["segment"]: r["count"] for r in alignment.followup_aligned(spark, DATA).groupBy("segment").count().collect()}
    assert {r["segment"]: r["n"] for r in rows if r["wave"] == 2 and r["n"]} == second
    for w in (1, 2, 3):
        assert sum(r["share"] for r in rows if r["wave"] == w) == pytest.approx(1)
    assert all((r["share_change"] is None) == (r["wave"] == 1) for r in rows)
