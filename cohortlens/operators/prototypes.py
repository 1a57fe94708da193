"""Mixed-type prototype segmentation (k-prototypes) as batch iterations over Spark.

Rows are first collapsed to distinct (z vector, levels) profiles with a weight,
and that table is persisted once; every iteration scans it.  One scan serves
all candidate models at once (several restarts, several K or several gamma
values): the candidates' centres are broadcast as small arrays, each task
assigns its rows under every candidate with NumPy on Arrow batches and emits
only partial sums per candidate and segment (weighted count, cost, z sums,
level counts, farthest member).  Those few numbers reach the Spark driver, which
forms the next centres; nothing is recompiled between iterations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import rowstats as R
from cohortlens.operators import segments as SG
from cohortlens.operators.prepare import Scaler, apply_scaler, fit_scaler
from cohortlens.session import stable


@dataclass
class Candidate:
    """One model being fitted: K centres (z values and modal levels) under one gamma and one column of row weights."""

    cand_id: int
    k: int
    gamma: float
    centres: list[tuple[float, ...]]
    modes: list[tuple[str | None, ...]]
    cost: float = math.inf
    converged: bool = False
    iterations: int = 0
    sizes: list[float] = field(default_factory=list)
    weight: str = "_w"


@dataclass
class PrototypeFit:
    """A fitted model with the scaler that produced its z units."""

    model: SG.SegmentModel
    scaler: Scaler
    sizes: dict[int, int]
    total_cost: float
    iterations: int
    converged: bool

    def to_frame(self, spark) -> DataFrame:
        """One row per segment: n, centre, modes, gamma; plus the scaler as map columns."""
        rows = [(p.segment, int(self.sizes.get(p.segment, 0)), *p.centre, *p.modes) for p in self.model.prototypes]
        schema = ", ".join(["segment int", "n bigint", *[f"`{c}` double" for c in self.model.items],
                            *[f"`{c}` string" for c in self.model.cats]])
        df = spark.createDataFrame(rows, schema)
        return df.withColumns({
            "model_id": F.lit(self.model.model_id), "gamma": F.lit(self.model.gamma),
            "total_cost": F.lit(self.total_cost),
            "scaler_mean": F.create_map(*[x for c, m in zip(self.scaler.items, self.scaler.means)
                                          for x in (F.lit(c), F.lit(m))]),
            "scaler_sd": F.create_map(*[x for c, s in zip(self.scaler.items, self.scaler.sds)
                                        for x in (F.lit(c), F.lit(s))])})

    def save(self, spark, path: str) -> None:
        """Write the model table (Parquet) to a new folder so a later wave can be scored with it."""
        self.to_frame(spark).write.parquet(path)


def load_fit(spark, path: str, items: list[str], cats: list[str]) -> tuple[SG.SegmentModel, Scaler]:
    """Read a saved model table back: the model and its scaler (a K-row table)."""
    rows = spark.read.parquet(path).orderBy("segment").collect()
    protos = tuple(SG.Prototype(int(r["segment"]), tuple(float(r[c]) for c in items), tuple(r[c] for c in cats))
                   for r in rows)
    model = SG.SegmentModel(rows[0]["model_id"], tuple(items), tuple(cats), float(rows[0]["gamma"]), protos)
    sc = Scaler(tuple(items), tuple(rows[0]["scaler_mean"][c] for c in items),
                tuple(rows[0]["scaler_sd"][c] for c in items), 0)
    return model, sc


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def prepare_profiles(df: DataFrame, items: list[str], cats: list[str], ddof: int = 0) -> tuple[DataFrame, Scaler]:
    """z-scores (population SD by default) and lower-cased levels, collapsed to weighted profiles.

    Returns the persisted profile table (zcols, cats, ``_w``) and the scaler.
    """
    sc = fit_scaler(df, items, ddof)
    z = apply_scaler(df, sc, "z_", "zero")
    return weighted_profiles(z.withColumns({c: R.norm_level(c, None) for c in cats}), [f"z_{c}" for c in items], cats), sc


def weighted_profiles(z: DataFrame, zcols: list[str], cats: list[str]) -> DataFrame:
    """The distinct combinations of z-scores and levels, persisted, with their number of rows as ``_w``."""
    return stable(z.groupBy(*zcols, *cats).agg(F.count(F.lit(1)).cast("double").alias("_w")))


def weighted_gamma(prof: DataFrame, zcols: list[str]) -> float:
    """Mean sample SD of the z columns over the weighted profiles."""
    aggs = [F.sum("_w").alias("_n")]
    for c in zcols:
        aggs += [F.sum(F.col("_w") * F.col(c)).alias(f"s_{c}"), F.sum(F.col("_w") * F.col(c) * F.col(c)).alias(f"q_{c}")]
    r = prof.agg(*aggs).first()
    n = r["_n"] or 0.0
    sds = []
    for c in zcols:
        if n > 1:
            var = (r[f"q_{c}"] - r[f"s_{c}"] ** 2 / n) / (n - 1)
            sds.append(math.sqrt(max(var, 0.0)))
    return sum(sds) / len(sds) if sds else 1.0


def level_lists(prof: DataFrame, cats: list[str]) -> dict[str, list[str]]:
    """Distinct levels of each categorical (a few per column), sorted."""
    out: dict[str, list[str]] = {c: [] for c in cats}
    if not cats:
        return out
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cats]))
    for r in prof.select(pairs.alias("e")).select("e.c", "e.v").distinct().collect():
        if r["v"] is not None:
            out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def density_seed_rows(df: DataFrame, cats: list[str], k: int, id_col: str) -> list[dict]:
    """Cao initialisation on categorical profiles: densest first, then farthest weighted by density.

    Rows with the same levels are interchangeable, so the search runs over the
    distinct profiles (each keeping its smallest id for ties).
    """
    lv = df.select(id_col, *[R.norm_level(c, None).alias(c) for c in cats])
    n = lv.count()
    prof = lv.groupBy(*cats).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("_n"))
    dens = None
    for c in cats:
        freq = lv.groupBy(c).agg((F.count(F.lit(1)) / F.lit(float(n))).alias(f"_f_{c}"))
        prof = prof.join(F.broadcast(freq), c, "left")
    prof = prof.withColumn("_density", _sum([F.col(f"_f_{c}") for c in cats]) / F.lit(float(len(cats))))
    prof = stable(prof)
    seeds: list[dict] = []
    for _ in range(k):
        if not seeds:
            score = F.col("_density")
        else:
            mins = []
            for s in seeds:
                mis = _sum([F.when(F.col(c).eqNullSafe(F.lit(s[c])), 0).otherwise(1) for c in cats])
                mins.append(F.col("_density") * mis)
            score = F.least(*mins) if len(mins) > 1 else mins[0]
        best = prof.select(id_col, *cats, score.alias("_score")).orderBy(F.col("_score").desc(), F.col(id_col)).first()
        seeds.append({id_col: best[id_col], **{c: best[c] for c in cats}})
    return seeds


def _coded(prof: DataFrame, cats: list[str], levels: dict[str, list[str]]) -> DataFrame:
    """The profile table with each level replaced by its index in the sorted level list (-1 for NULL)."""
    codes = {f"_code_{c}": F.coalesce(F.array_position(F.array(*[F.lit(v) for v in levels[c]]), F.col(c)).cast("int") - 1,
                                      F.lit(-1)) for c in cats}
    return prof.withColumns(codes)


def _iterate(coded: DataFrame, zcols: list[str], cats: list[str], levels: dict[str, list[str]],
             cands: list[Candidate]) -> list[dict]:
    """One assignment scan for all candidates, reduced on the workers to per-(candidate, segment) sums.

    The centres are broadcast as small arrays, so the scan's code is the same
    on every iteration; each task assigns its rows with NumPy and emits only
    its partial sums (count, cost, z sums, level counts, farthest member).
    """
    spark = coded.sparkSession
    payload = []
    for c in cands:
        cent = np.array(c.centres, dtype="float64")
        modes = np.array([[levels[cc].index(m) if m in levels[cc] else -1 for cc, m in zip(cats, ms)]
                          for ms in c.modes], dtype="int64").reshape(c.k, len(cats))
        payload.append((c.cand_id, c.weight, float(c.gamma), cent, modes))
    bc = spark.sparkContext.broadcast(payload)
    nlev = [len(levels[c]) for c in cats]
    code_cols = [f"_code_{c}" for c in cats]
    schema = T.StructType([T.StructField("cand", T.IntegerType()), T.StructField("seg", T.IntegerType()),
                           T.StructField("n", T.DoubleType()), T.StructField("cost", T.DoubleType()),
                           T.StructField("sums", T.ArrayType(T.DoubleType())),
                           T.StructField("levels", T.ArrayType(T.DoubleType())),
                           T.StructField("far_cost", T.DoubleType()), T.StructField("far_z", T.ArrayType(T.DoubleType())),
                           T.StructField("far_codes", T.ArrayType(T.IntegerType()))])

    def run(batches):
        acc: dict[tuple[int, int], list] = {}
        offsets = np.cumsum([0] + nlev)
        for pdf in batches:
            z = pdf[zcols].to_numpy(dtype="float64")
            codes = pdf[code_cols].to_numpy(dtype="int64") if code_cols else np.zeros((len(pdf), 0), dtype="int64")
            for cand_id, weight, gamma, cent, modes in bc.value:
                w = pdf[weight].to_numpy(dtype="float64")
                d = ((z[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
                if code_cols:
                    d = d + gamma * (codes[:, None, :] != modes[None, :, :]).sum(axis=2)
                seg = d.argmin(axis=1)
                cost = d[np.arange(len(d)), seg]
                for j in np.unique(seg):
                    m = seg == j
                    key = (cand_id, int(j))
                    a = acc.get(key)
                    if a is None:
                        a = acc[key] = [0.0, 0.0, np.zeros(len(zcols)), np.zeros(int(offsets[-1])), -1.0, None, None]
                    wm = w[m]
                    a[0] += wm.sum()
                    a[1] += (wm * cost[m]).sum()
                    a[2] += (wm[:, None] * z[m]).sum(axis=0)
                    for ci in range(len(code_cols)):
                        valid = codes[m, ci] >= 0
                        np.add.at(a[3], offsets[ci] + codes[m, ci][valid], wm[valid])
                    i = int(np.argmax(cost[m]))
                    if cost[m][i] > a[4]:
                        a[4], a[5], a[6] = float(cost[m][i]), z[m][i].tolist(), codes[m][i].tolist()
        rows = [(k[0], k[1], v[0], v[1], v[2].tolist(), v[3].tolist(), v[4], v[5], v[6]) for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    parts = coded.select(*zcols, *code_cols, *sorted({c.weight for c in cands})).mapInPandas(run, schema).collect()
    bc.unpersist()
    merged: dict[tuple[int, int], dict] = {}
    for r in parts:
        key = (r["cand"], r["seg"])
        m = merged.get(key)
        if m is None:
            merged[key] = {"cand": r["cand"], "seg": r["seg"], "n": r["n"], "cost": r["cost"], "sums": list(r["sums"]),
                           "levels": list(r["levels"]), "far_cost": r["far_cost"], "far_z": r["far_z"],
                           "far_codes": r["far_codes"]}
            continue
        m["n"] += r["n"]
        m["cost"] += r["cost"]
        m["sums"] = [x + y for x, y in zip(m["sums"], r["sums"])]
        m["levels"] = [x + y for x, y in zip(m["levels"], r["levels"])]
        if r["far_cost"] > m["far_cost"]:
            m["far_cost"], m["far_z"], m["far_codes"] = r["far_cost"], r["far_z"], r["far_codes"]
    out = []
    for m in merged.values():
        rec = {"cand": m["cand"], "seg": m["seg"], "n": m["n"], "cost": m["cost"], "far_cost": m["far_cost"]}
        rec.update({f"s_{z}": v for z, v in zip(zcols, m["sums"])})
        pos = 0
        for c, nl in zip(cats, nlev):
            for i in range(nl):
                rec[f"l_{c}_{i}"] = m["levels"][pos + i]
            pos += nl
        rec["far"] = {**{z: v for z, v in zip(zcols, m["far_z"])},
                      **{c: (levels[c][code] if code >= 0 else None) for c, code in zip(cats, m["far_codes"])}}
        out.append(rec)
    return out


def fit_candidates(prof: DataFrame, zcols: list[str], cats: list[str], cands: list[Candidate],
                   max_iter: int = 100, tol: float = 1e-9) -> list[Candidate]:
    """Batch k-prototypes for all candidates until every one reaches a fixed point (or ``max_iter``)."""
    levels = level_lists(prof, cats)
    coded = _coded(prof, cats, levels)
    live = {c.cand_id: c for c in cands}
    for _ in range(max_iter):
        active = [c for c in live.values() if not c.converged]
        if not active:
            break
        rows = _iterate(coded, zcols, cats, levels, active)
        by_cand: dict[int, dict[int, object]] = {}
        for r in rows:
            by_cand.setdefault(r["cand"], {})[r["seg"]] = r
        for c in active:
            segs = by_cand.get(c.cand_id, {})
            new_centres, new_modes, sizes = [], [], []
            for j in range(c.k):
                r = segs.get(j)
                if r is None or r["n"] == 0:
                    # An empty segment restarts at the member farthest from its centre.
                    far = max((s for s in segs.values()), key=lambda s: s["far_cost"])["far"]
                    new_centres.append(tuple(float(far[z]) for z in zcols))
                    new_modes.append(tuple(far[cc] for cc in cats))
                    sizes.append(0.0)
                    continue
                n = r["n"]
                new_centres.append(tuple(r[f"s_{z}"] / n for z in zcols))
                modes = []
                for cc in cats:
                    counts = [(r[f"l_{cc}_{i}"], lvl) for i, lvl in enumerate(levels[cc])]
                    top = max((cnt for cnt, _ in counts), default=0)
                    # The most frequent level, ties to the alphabetically first.
                    modes.append(min((lvl for cnt, lvl in counts if cnt == top and cnt > 0), default=None))
                new_modes.append(tuple(modes))
                sizes.append(n)
            cost = sum(r["cost"] for r in segs.values())
            same = (new_modes == c.modes and all(abs(a - b) <= tol for x, y in zip(new_centres, c.centres)
                                                  for a, b in zip(x, y)) and all(s > 0 for s in sizes))
            c.centres, c.modes, c.sizes, c.cost = new_centres, new_modes, sizes, cost
            c.iterations += 1
            c.converged = same
    return list(live.values())


def hash_picks(df: DataFrame, order_cols: list[str], requests: list[tuple[int, int, int]]) -> dict[int, list]:
    """For each (request id, salt, k): the k rows of smallest salted hash (ties by ``order_cols``), in one job.

    Rows are repeated once per request and ranked per request; the rank filter
    lets Spark keep k rows per request on each partition before the shuffle.
    """
    if not requests:
        return {}
    tagged = F.explode(F.array(*[F.struct(F.lit(rid).alias("rid"), F.xxhash64(F.lit(salt), *order_cols).alias("h"),
                                          F.lit(k).alias("k")) for rid, salt, k in requests]))
    ex = df.select(*order_cols, tagged.alias("_req")).select(*order_cols, "_req.rid", "_req.h", "_req.k")
    w = Window.partitionBy("rid").orderBy("h", *order_cols)
    most = max(k for _, _, k in requests)  # Spark keeps few rows per partition only if the limit is a constant
    ranked = ex.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= most).filter("_rn <= k")
    out: dict[int, list] = {}
    for r in ranked.orderBy("rid", "_rn").collect():
        out.setdefault(r["rid"], []).append(r)
    return out


def initial_candidates(prof: DataFrame, zcols: list[str], cats: list[str], k: int, gamma: float,
                       restarts: int, seed_rows: list[dict] | None = None, first_id: int = 0) -> list[Candidate]:
    """Restart 0 from the given seed rows (if any); the others from hash-chosen distinct profiles."""
    return initial_candidates_grid(prof, zcols, cats, [(k, gamma, restarts, seed_rows, first_id)])


def initial_candidates_grid(prof: DataFrame, zcols: list[str], cats: list[str],
                            grid: list[tuple[int, float, int, list[dict] | None, int]]) -> list[Candidate]:
    """Starting candidates for every (k, gamma, restarts, seed rows, first id) of a grid, with one job for all hash picks."""
    requests, plan = [], []
    for k, gamma, restarts, seed_rows, first_id in grid:
        for r in range(restarts):
            cid = first_id + r
            if r == 0 and seed_rows:
                plan.append((cid, k, gamma, seed_rows))
            else:
                requests.append((cid, xxhash.xxh64_intdigest(f"restart-{k}-{r}") % (2 ** 31), k))
                plan.append((cid, k, gamma, None))
    picks = hash_picks(prof, [*zcols, *cats], requests)
    cands = []
    for cid, k, gamma, seed_rows in plan:
        if seed_rows:
            # Mean z of the profiles sharing each seed's levels, for all seeds in one aggregate.
            cond = reduce(lambda a, b: a | b, [reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.lit(s[c])) for c in cats])
                                               for s in seed_rows])
            means = {tuple(r[c] for c in cats): r for r in prof.filter(cond).groupBy(*cats).agg(
                *[(F.sum(F.col("_w") * F.col(z)) / F.sum("_w")).alias(z) for z in zcols]).collect()}
            pts = []
            for s in seed_rows:
                row = means.get(tuple(s[c] for c in cats))
                pts.append((tuple(float(row[z] or 0.0) if row is not None else 0.0 for z in zcols),
                            tuple(s[c] for c in cats)))
        else:
            pts = [(tuple(float(p[z]) for z in zcols), tuple(p[c] for c in cats)) for p in picks.get(cid, [])]
        if len(pts) < k:
            continue
        cands.append(Candidate(cid, k, gamma, [p[0] for p in pts], [p[1] for p in pts]))
    return cands


def best_fit(cands: list[Candidate]) -> Candidate:
    """The lowest-cost candidate with no empty segment (ties to the lower id)."""
    ok = [c for c in cands if all(s > 0 for s in c.sizes)] or cands
    return min(ok, key=lambda c: (c.cost, c.cand_id))


def to_model(c: Candidate, items: list[str], cats: list[str], model_id: str) -> tuple[SG.SegmentModel, dict[int, int]]:
    """Segments numbered 1..K by decreasing size, then by centre."""
    order = sorted(range(c.k), key=lambda j: (-c.sizes[j], c.centres[j]))
    protos = tuple(SG.Prototype(i + 1, c.centres[j], c.modes[j]) for i, j in enumerate(order))
    sizes = {i + 1: int(round(c.sizes[j])) for i, j in enumerate(order)}
    return SG.SegmentModel(model_id, tuple(items), tuple(cats), c.gamma, protos), sizes


def fit_prototypes(df: DataFrame, items: list[str], cats: list[str], k: int, id_col: str, gamma: float | None = None,
                   restarts: int = 10, max_iter: int = 100, model_id: str | None = None) -> PrototypeFit:
    """Fit K prototypes: restart 0 from density seeds, the others from hashed picks; keep the cheapest."""
    df = stable(df.select(id_col, *items, *cats))
    prof, sc = prepare_profiles(df, items, cats)
    zcols = [f"z_{c}" for c in items]
    g = weighted_gamma(prof, zcols) if gamma is None else gamma
    seeds = density_seed_rows(df, cats, k, id_col)
    cands = fit_candidates(prof, zcols, cats, initial_candidates(prof, zcols, cats, k, g, restarts, seeds), max_iter)
    best = best_fit(cands)
    model, sizes = to_model(best, items, cats, model_id or f"kproto-k{k}")
    prof.unpersist()
    return PrototypeFit(model, sc, sizes, best.cost, best.iterations, best.converged)


def label_rows(df: DataFrame, fit: PrototypeFit) -> DataFrame:
    """Every row's segment and cost under a fitted model (a projection)."""
    z = apply_scaler(df, fit.scaler, "z_", "zero")
    return SG.assign_by_cost(z, [f"z_{c}" for c in fit.model.items], fit.model)


def sweep(prof: DataFrame, items: list[str], cats: list[str], grid: list[tuple[int, float]], restarts: int = 5,
          max_iter: int = 100) -> dict[tuple[int, float], Candidate]:
    """Fit every (K, gamma) of the grid in shared scans; the best restart of each."""
    zcols = [f"z_{c}" for c in items]
    owner, specs = {}, []
    for i, (k, g) in enumerate(grid):
        specs.append((k, g, restarts, None, i * restarts))
        for r in range(restarts):
            owner[i * restarts + r] = (k, g)
    cands = initial_candidates_grid(prof, zcols, cats, specs)
    fitted = fit_candidates(prof, zcols, cats, cands, max_iter)
    out: dict[tuple[int, float], list[Candidate]] = {}
    for c in fitted:
        out.setdefault(owner[c.cand_id], []).append(c)
    return {key: best_fit(v) for key, v in out.items()}


def resampled(prof: DataFrame, replicates: int) -> DataFrame:
    """The profiles with weights ``_w0``, ``_w1``, ... of as many resamples of their rows.

    A row is drawn Poisson(1) times, so a profile of w rows is drawn Poisson(w)
    times. The generator starts from the profile itself: a rerun draws the same.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def draws(seed: pd.Series, weight: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng(s & 0x7FFFFFFFFFFFFFFF).poisson(w, replicates).astype("float64")
                          for s, w in zip(seed, weight)])

    keys = [c for c in prof.columns if c != "_w"]
    drawn = prof.withColumn("_draws", draws(F.xxhash64(*keys), F.col("_w")))
    return stable(drawn.select(*prof.columns, *[F.col("_draws")[b].alias(f"_w{b}") for b in range(replicates)]))


def refit_agreement(df: DataFrame, items: list[str], cats: list[str], k: int, replicates: int,
                    restarts: int = 5) -> list[float]:
    """Adjusted Rand index between the rows' segments in a fit of all rows and in a fit of every resample.

    All fits share the scaler and gamma of the full data and advance in the same scans.
    """
    prof, _ = prepare_profiles(df, items, cats)
    zcols = [f"z_{c}" for c in items]
    gamma = weighted_gamma(prof, zcols)
    drawn = resampled(prof, replicates)
    starts = initial_candidates(prof, zcols, cats, k, gamma, restarts)
    weights = ["_w", *[f"_w{b}" for b in range(replicates)]]
    cands = [replace(s, cand_id=i * restarts + r, weight=w) for i, w in enumerate(weights) for r, s in enumerate(starts)]
    fits: dict[str, list[Candidate]] = {}
    for c in fit_candidates(drawn, zcols, cats, cands):
        fits.setdefault(c.weight, []).append(c)
    return [rand_of_counts(c) for c in label_pairs(prof, zcols, cats, [best_fit(fits[w]) for w in weights])]


def label_pairs(prof: DataFrame, zcols: list[str], cats: list[str], cands: list[Candidate]) -> list[np.ndarray]:
    """For every candidate after the first: rows per pair of the first one's segment and its own, in one scan."""
    levels, k = level_lists(prof, cats), cands[0].k
    fits = [(np.array(c.centres), np.array([[levels[n].index(m) if m in levels[n] else -1 for n, m in zip(cats, modes)]
                                            for modes in c.modes]), c.gamma) for c in cands]

    def run(batches):
        for pdf in batches:
            z, codes = pdf[zcols].to_numpy(dtype="float64"), pdf[[f"_code_{c}" for c in cats]].to_numpy()
            segs = [(((z[:, None] - centres) ** 2).sum(axis=2)
                     + gamma * (codes[:, None] != modes).sum(axis=2)).argmin(axis=1) for centres, modes, gamma in fits]
            yield pd.DataFrame({"fit": range(len(segs) - 1), "n": [
                np.bincount(segs[0] * k + seg, weights=pdf["_w"], minlength=k * k) for seg in segs[1:]]})

    counts = [np.zeros((k, k)) for _ in cands[1:]]
    for r in _coded(prof, cats, levels).mapInPandas(run, "fit int, n array<double>").collect():
        counts[r["fit"]] += np.reshape(r["n"], (k, k))
    return counts


def rand_of_counts(counts: np.ndarray) -> float:
    """Adjusted Rand index of two labellings from the counts of their label pairs."""
    def pairs(x: np.ndarray) -> float:
        return float((x * (x - 1) / 2).sum())

    a, b, total = pairs(counts.sum(axis=1)), pairs(counts.sum(axis=0)), pairs(counts.sum())
    expected, most = (a * b / total if total else 0.0), (a + b) / 2
    return 1.0 if most == expected else (pairs(counts) - expected) / (most - expected)


def elbow(ks: list[int], costs: list[float]) -> int | None:
    """K two places past the pair of cost drops with the smallest ratio of successive drops."""
    if len(ks) < 3:
        return None
    drops = [costs[i] - costs[i + 1] for i in range(len(costs) - 1)]
    ratios = [abs(drops[i + 1] / drops[i]) if drops[i] != 0 else math.inf for i in range(len(drops) - 1)]
    i = min(range(len(ratios)), key=lambda j: ratios[j])
    return ks[min(i + 2, len(ks) - 1)]
