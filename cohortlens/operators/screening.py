"""Careless-response screening: row predicates over the item answers.

Each ``with_*`` function adds the measure of one hurdle to every row without
changing the row count.  Only the Mahalanobis and speeder hurdles need a
statistic of the whole wave; that statistic is a tiny per-wave aggregate that
is broadcast back onto the rows, so no respondent rows cross a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import rowstats as R
from cohortlens.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, SurveySpec, Thresholds

FIVE_HURDLES = ("attention", "longstring", "variability", "mahalanobis", "entropy")
TWO_HURDLES = ("longstring_skip", "variability")


def longstring_cut(n_items: int, th: Thresholds = DEFAULT_THRESHOLDS) -> float:
    """A run is flagged when it exceeds max(p / 2, 3)."""
    return max(n_items / 2, th.longstring_min_run)


def with_attention(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC, out: str = "failures") -> DataFrame:
    return df.withColumn(out, R.attention_failures(list(spec.checks)))


def with_longstring(df: DataFrame, items: list[str], skip_col: str = "run_skip",
                    break_col: str = "run_break") -> DataFrame:
    """Longest run of equal adjacent answers, NULLs skipped and NULLs breaking runs."""
    if skip_col:
        df = R.with_longstring_skip(df, items, skip_col)
    if break_col:
        df = df.withColumn(break_col, R.longstring_break(items))
    return df


def with_variability(df: DataFrame, items: list[str], sd_col: str = "sd",
                     answered_col: str = "answered") -> DataFrame:
    df = df.withColumn(answered_col, R.answered(items))
    return df.withColumn(sd_col, R.row_sd(items))


def with_entropy(df: DataFrame, items: list[str], out: str = "entropy_value") -> DataFrame:
    return df.withColumn(out, R.row_entropy(items))


def mahalanobis_model(df: DataFrame, items: list[str], by: str | None = "wave",
                      ridge: float = DEFAULT_THRESHOLDS.mahalanobis_ridge) -> DataFrame:
    """Per group: mean vector and pseudo-inverse of (sample covariance + ridge * I).

    Fitted on rows with every item present.  The aggregate is one row per
    group with p + p(p+1)/2 moments; the p x p inverse is computed on those
    few numbers and returned as a small table (one row per group).
    """
    p = len(items)
    complete = df.filter(R.answered(items) == p)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(items)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_samp(F.col(items[i]).cast("double"), F.col(items[j]).cast("double"))
                        .alias(f"_c{i}_{j}"))
    keys = [by] if by else []
    rows = (complete.groupBy(*keys).agg(*aggs) if keys else complete.agg(*aggs)).collect()
    out = []
    for r in rows:
        n = r["_n"]
        means = [r[f"_m{i}"] for i in range(p)]
        inv = None
        if n >= 2:
            S = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    S[i, j] = S[j, i] = float(r[f"_c{i}_{j}"])
            inv = np.linalg.pinv(S + ridge * np.eye(p))
        rec = {"_group": r[by] if by else 0}
        for i in range(p):
            rec[f"_m{i}"] = float(means[i]) if means[i] is not None else None
            for j in range(p):
                rec[f"_M{i}_{j}"] = float(inv[i, j]) if inv is not None else None
        out.append(rec)
    fields = [T.StructField("_group", df.schema[by].dataType if by else T.IntegerType())]
    fields += [T.StructField(f"_m{i}", T.DoubleType()) for i in range(p)]
    fields += [T.StructField(f"_M{i}_{j}", T.DoubleType()) for i in range(p) for j in range(p)]
    return df.sparkSession.createDataFrame(out, T.StructType(fields))


def with_mahalanobis(df: DataFrame, items: list[str], by: str | None = "wave", out: str = "distance",
                     model: DataFrame | None = None,
                     ridge: float = DEFAULT_THRESHOLDS.mahalanobis_ridge) -> DataFrame:
    """Distance from the group mean under the fitted inverse; 0 for incomplete rows."""
    p = len(items)
    model = model if model is not None else mahalanobis_model(df, items, by, ridge)
    if by:
        joined = df.join(F.broadcast(model), df[by].eqNullSafe(model["_group"]), "left")
    else:
        joined = df.withColumn("_group", F.lit(0)).join(F.broadcast(model), "_group", "left")
    d = [F.col(c).cast("double") - F.col(f"_m{i}") for i, c in enumerate(items)]
    q = None
    for i in range(p):
        for j in range(p):
            t = F.col(f"_M{i}_{j}") * d[i] * d[j]
            q = t if q is None else q + t
    complete = R.answered(items) == p
    dist = F.when(~complete, F.lit(0.0)).otherwise(F.sqrt(F.greatest(q, F.lit(0.0))))
    return joined.withColumn(out, dist).drop(*model.columns)


def with_speeders(df: DataFrame, duration: str = "duration_s", by: str | None = "wave",
                  median_col: str = "wave_median", out: str = "speeder",
                  fraction: float = DEFAULT_THRESHOLDS.speeder_fraction) -> DataFrame:
    """Flag durations under a fraction of the group median (exact median)."""
    keys = [by] if by else []
    med = (df.groupBy(*keys) if keys else df.groupBy()).agg(
        F.median(F.col(duration).cast("double")).alias(median_col))
    if not keys:
        df, med, keys = df.withColumn("_g", F.lit(0)), med.withColumn("_g", F.lit(0)), ["_g"]
    joined = df.join(F.broadcast(med), keys, "left").drop("_g")
    flag = F.coalesce(F.col(duration) < F.col(median_col) * fraction, F.lit(False))
    return joined.withColumn(out, flag)


def flag_careless(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS,
                  hurdles: tuple[str, ...] = FIVE_HURDLES, by: str | None = "wave",
                  min_flags: int | None = None, min_failures: int = 1) -> DataFrame:
    """Add one boolean per hurdle, ``n_flags`` and ``removed`` (n_flags >= min_flags).

    Hurdles: attention (min_failures or more checks wrong), longstring (NULL
    breaks runs), longstring_skip (NULLs dropped), variability, mahalanobis,
    entropy, speeder.  Every flag is false when its measure is undefined.
    """
    items = list(spec.items)
    cut = longstring_cut(len(items), th)
    min_flags = th.min_flags if min_flags is None else min_flags
    flags = []
    if "attention" in hurdles:
        df = with_attention(df, spec, "_failures")
        df = df.withColumn("attention", F.col("_failures") >= min_failures)
        flags.append("attention")
    if "longstring" in hurdles:
        df = df.withColumn("longstring", R.longstring_break(items) > cut)
        flags.append("longstring")
    if "longstring_skip" in hurdles:
        df = R.with_longstring_skip(df, items, "_run_skip")
        df = df.withColumn("longstring_skip", F.col("_run_skip") > cut)
        flags.append("longstring_skip")
    if "variability" in hurdles:
        df = df.withColumn("variability", F.coalesce(R.row_sd(items) < th.variability_min_sd, F.lit(False)))
        flags.append("variability")
    if "mahalanobis" in hurdles:
        df = with_mahalanobis(df, items, by, "_mdist", ridge=th.mahalanobis_ridge)
        df = df.withColumn("mahalanobis", F.coalesce(F.col("_mdist") > th.mahalanobis_cut, F.lit(False)))
        flags.append("mahalanobis")
    if "entropy" in hurdles:
        df = df.withColumn("entropy", F.coalesce(R.row_entropy(items) < th.entropy_min, F.lit(False)))
        flags.append("entropy")
    if "speeder" in hurdles:
        df = with_speeders(df, spec.duration_col, by, "_wave_median", "speeder", th.speeder_fraction)
        df = df.drop("_wave_median")
        flags.append("speeder")
    n = None
    for f in flags:
        t = F.col(f).cast("int")
        n = t if n is None else n + t
    df = df.withColumn("n_flags", n).withColumn("removed", F.col("n_flags") >= min_flags)
    return df.drop(*[c for c in ("_failures", "_run_skip", "_mdist") if c in df.columns])


def screening_summary(flagged: DataFrame, spec: SurveySpec = DEFAULT_SPEC,
                      hurdles: tuple[str, ...] = FIVE_HURDLES, by: str = "wave") -> DataFrame:
    """Per group: count per hurdle, removals, removal % band and check pass rates."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(h)).alias(f"n_{h}") for h in hurdles]
    aggs.append(F.count_if(F.col("removed")).alias("removed"))
    for i, (c, v) in enumerate(spec.checks, start=1):
        aggs.append(F.avg(F.coalesce(F.col(c) == v, F.lit(False)).cast("double")).alias(f"check{i}_pass_rate"))
    s = flagged.groupBy(by).agg(*aggs)
    s = s.withColumn("removal_pct", 100.0 * F.col("removed") / F.col("n"))
    s = s.withColumn("band", F.when(F.col("removal_pct") < 5, "OK")
                     .when(F.col("removal_pct") < 15, "REVIEW").otherwise("HIGH"))
    cols = [by, "n"] + [f"n_{h}" for h in hurdles] + ["removed", "removal_pct"]
    cols += [f"check{i}_pass_rate" for i in range(1, len(spec.checks) + 1)] + ["band"]
    return s.select(*cols)


def flag_count_histogram(flagged: DataFrame, by: str = "wave") -> DataFrame:
    """How many rows carry 0, 1, 2, ... flags, per group."""
    return flagged.groupBy(by, "n_flags").count()


@dataclass
class Screened:
    kept: DataFrame
    removed: DataFrame
    marked: DataFrame


def split_screened(flagged: DataFrame) -> Screened:
    """Kept rows, removed rows (with their flags) and the full table with a ``retained`` marker."""
    marked = flagged.withColumn("retained", ~F.col("removed"))
    return Screened(kept=flagged.filter(~F.col("removed")), removed=flagged.filter(F.col("removed")),
                    marked=marked)
