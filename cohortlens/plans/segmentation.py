"""Segmentation jobs: prototype fits and sweeps, profiles and fingerprints of segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import rowstats as R
from cohortlens.operators import prototypes as P
from cohortlens.operators import segments as SG
from cohortlens.operators import validation as V
from cohortlens.operators.prepare import Scaler
from cohortlens.plans.alignment import CATS, ITEMS, ZCOLS, baseline_assigned, baseline_kept, baseline_scope, saved_model
from cohortlens.session import new_run_folder
from cohortlens.sources.outputs import write_outputs

HIGH, LOW = 0.5, -0.5


def density_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three deterministic seeds from the densest categorical profiles (Cao initialisation)."""
    seeds = P.density_seed_rows(baseline_scope(spark, data_dir), CATS, 3, "response_id")
    rows = [(i + 1, s["response_id"], *[s[c] for c in CATS]) for i, s in enumerate(seeds)]
    return spark.createDataFrame(rows, "seed_rank int, response_id bigint, " + ", ".join(f"{c} string" for c in CATS))


def fitted_prototypes(spark: SparkSession, data_dir: str, k: int = 3, restarts: int = 10) -> P.PrototypeFit:
    return P.fit_prototypes(baseline_scope(spark, data_dir), ITEMS, CATS, k, "response_id", None, restarts, 100,
                            f"baseline-kproto-k{k}")


def fit_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """K = 3 mixed-type prototypes of the complete baseline (best of 10 restarts).

    The run's folder keeps the model with its scaler and categorical weight, and
    every respondent's segment and cost.
    """
    fit = fitted_prototypes(spark, data_dir, 3, 10)
    folder = new_run_folder(spark, "fit_prototypes")
    fit.save(spark, f"{folder}/model")
    labels = P.label_rows(baseline_scope(spark, data_dir), fit).select("response_id", "segment", "cost")
    write_outputs({"labels": labels}, folder, run_id=folder)
    return fit.to_frame(spark).select("segment", "n", *ITEMS, *CATS, "total_cost")


def swept(prof: DataFrame, scaler: Scaler, ks: tuple[int, ...], name: str) -> dict[int, tuple[P.PrototypeFit, float]]:
    """The best fit of every K to a table of weighted profiles, and its mean silhouette on the z-scores."""
    gamma = P.weighted_gamma(prof, ZCOLS)
    best = P.sweep(prof, ITEMS, CATS, [(k, gamma) for k in ks], restarts=10)
    found = {}
    for k in ks:
        c = best.get((k, gamma))
        if c is None:  # fewer distinct profiles than segments
            continue
        model, sizes = P.to_model(c, ITEMS, CATS, f"{name}-k{k}")
        labelled = SG.assign_by_cost(prof, ZCOLS, model)
        found[k] = (P.PrototypeFit(model, scaler, sizes, c.cost, c.iterations, c.converged),
                    V.mean_silhouette(labelled, "segment", ZCOLS, "_w"))
    return found


def choose_k(found: dict[int, tuple[P.PrototypeFit, float]]) -> int:
    """The K with the highest silhouette, ties to the lower."""
    return max(found, key=lambda k: (found[k][1], -k))


def sweep_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7)) -> DataFrame:
    """Prototype fits for each K in one set of shared scans: cost, z silhouette, sizes, elbow and choice."""
    prof, sc = P.prepare_profiles(baseline_scope(spark, data_dir), ITEMS, CATS)
    found = swept(prof, sc, ks, "sweep")
    prof.unpersist()
    el, chosen = P.elbow(list(found), [fit.total_cost for fit, _ in found.values()]), choose_k(found)
    out = [(k, float(fit.total_cost), float(s), [fit.sizes[j] for j in sorted(fit.sizes)], fit.iterations, fit.converged,
            k == el, k == chosen) for k, (fit, s) in found.items()]
    return spark.createDataFrame(out, "k int, cost double, silhouette double, sizes array<bigint>, iterations int, "
                                      "converged boolean, elbow boolean, chosen boolean")


def sweep_gamma(spark: SparkSession, data_dir: str, gammas: tuple[float, ...] = (0.5, 1.0, 2.0), k: int = 3) -> DataFrame:
    """Prototype fits at several categorical weights, scored by the exact Gower silhouette."""
    scope = baseline_scope(spark, data_dir)
    prof, sc = P.prepare_profiles(scope, ITEMS, CATS)
    best = P.sweep(prof, ITEMS, CATS, [(k, g) for g in gammas], restarts=10)
    rows = []
    for g in gammas:
        c = best[(k, g)]
        model, sizes = P.to_model(c, ITEMS, CATS, f"sweep-gamma{g}")
        labelled = P.label_rows(scope, P.PrototypeFit(model, sc, sizes, c.cost, c.iterations, c.converged))
        sil = V.gower_silhouette(labelled, "segment", ZCOLS, CATS, ["response_id"])
        rows.append((g, k, float(c.cost), float(sil.agg(F.avg("s")).first()[0]), [sizes[s] for s in sorted(sizes)]))
    prof.unpersist()
    chosen = max(rows, key=lambda r: (r[3], -r[0]))[0]
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows],
                                 "gamma double, k int, cost double, gower_silhouette double, sizes array<bigint>, "
                                 "chosen boolean")


def segment_profiles(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Size, share, mean z per item and modal level per demographic of each saved segment."""
    base = base if base is not None else baseline_kept(spark, data_dir)
    df = base.withColumns({c: R.norm_level(c, None) for c in CATS})
    total = df.count()
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(z).alias(c) for z, c in zip(ZCOLS, ITEMS)]
    g = df.groupBy("segment").agg(*aggs)
    for c in CATS:
        counts = df.groupBy("segment", c).agg(F.count(F.lit(1)).alias("_c"))
        mode = counts.groupBy("segment").agg(F.min_by(F.col(c), F.struct(-F.col("_c"), F.col(c))).alias(c))
        g = g.join(mode, "segment", "left")
    return g.select("segment", "n", (100.0 * F.col("n") / F.lit(float(total))).alias("pct"), *ITEMS, *CATS)


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """High / Low / Moderate direction of each item per saved segment and a label from them."""
    model = saved_model(spark, data_dir)
    df = baseline_assigned(spark, data_dir, model)
    g = df.groupBy("segment").agg(*[F.avg(z).alias(c) for z, c in zip(ZCOLS, ITEMS)])
    segs = spark.createDataFrame([(s,) for s in model.segments], "segment int")
    j = segs.join(g, "segment", "left")
    dirs = {c: F.when(F.col(c) > HIGH, "High").when(F.col(c) < LOW, "Low").when(F.col(c).isNotNull(), "Moderate")
            for c in ITEMS}
    parts = F.array_compact(F.array(*[F.when(dirs[c] != "Moderate", F.concat(dirs[c], F.lit("-" + c))) for c in ITEMS]))
    empty = F.col(ITEMS[0]).isNull()
    label = F.when(empty, "Empty profile").when(F.size(parts) == 0, "Moderate-All").otherwise(F.array_join(parts, " / "))
    n_high = sum((F.coalesce(dirs[c] == "High", F.lit(False))).cast("int") for c in ITEMS)
    n_low = sum((F.coalesce(dirs[c] == "Low", F.lit(False))).cast("int") for c in ITEMS)
    dmap = F.when(~empty, F.map_from_arrays(F.array(*[F.lit(c) for c in ITEMS]), F.array(*[dirs[c] for c in ITEMS])))
    return j.select("segment", label.alias("label"), n_high.cast("int").alias("n_high"),
                    n_low.cast("int").alias("n_low"), dmap.alias("directions"))


def project_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each baseline respondent on the first two principal components of the z-scores."""
    import numpy as np
    from cohortlens.operators.prepare import apply_scaler, fit_scaler
    scope = baseline_scope(spark, data_dir)
    z = apply_scaler(scope, fit_scaler(scope, ITEMS, 0), "z_", "zero")
    # One aggregate of the p x p covariance; the eigen-decomposition runs on those few numbers.
    pairs = [(i, j) for i in range(len(ZCOLS)) for j in range(i, len(ZCOLS))]
    r = z.agg(*[F.covar_samp(ZCOLS[i], ZCOLS[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(ZCOLS), len(ZCOLS)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    comps = []
    for idx in order[:2]:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    total = float(vals.sum())
    pcs = [sum(F.col(c) * F.lit(float(w)) for c, w in zip(ZCOLS, v)) for v in comps]
    return z.select("response_id", pcs[0].alias("pc1"), pcs[1].alias("pc2"),
                    F.lit(float(vals[order[0]]) / total).alias("explained_1"),
                    F.lit(float(vals[order[1]]) / total).alias("explained_2"))
