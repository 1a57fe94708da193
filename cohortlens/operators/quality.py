"""Column quality gates and descriptive statistics per wave.

Per-item statistics start from a value histogram: one row per (group, item,
value) with its count.  Likert items have at most a handful of values, so the
histogram is tiny whatever the row count, and every statistic after it
(moments, exact percentiles, fences, outlier counts) runs on that small table.
Continuous items still work; their histogram is just larger.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import rowstats as R
from cohortlens.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, SurveySpec, Thresholds

BLANK = r"^[ \t\n\r\f]*$"


def is_missing(df: DataFrame, col: str) -> F.Column:
    """NULL, or a string that is empty after trimming white space."""
    c = F.col(col)
    if df.schema[col].dataType.typeName() == "string":
        return c.isNull() | c.rlike(BLANK)
    return c.isNull()


def unpivot_items(df: DataFrame, items: list[str], keys: list[str], name: str = "item",
                  value: str = "value", cast: str = "double") -> DataFrame:
    """Long form (keys..., item, value) of the item columns."""
    base = df.select(*keys, *[F.col(c).cast(cast).alias(c) for c in items])
    return base.unpivot(keys, items, name, value)


def item_histogram(df: DataFrame, items: list[str], by: list[str]) -> DataFrame:
    """(by..., item, value, n): counts of each non-null value of each item."""
    long = unpivot_items(df, items, by)
    return long.filter(F.col("value").isNotNull()).groupBy(*by, "item", "value").agg(
        F.count(F.lit(1)).alias("n"))


def histogram_stats(hist: DataFrame, by: list[str]) -> DataFrame:
    """Count, mean, sample SD, central moments, min, max, quartiles from a histogram."""
    keys = [*by, "item"]
    w = Window.partitionBy(*keys)
    h = hist.withColumn("_mean", F.sum(F.col("value") * F.col("n")).over(w) / F.sum("n").over(w))
    h = h.withColumn("_d", F.col("value") - F.col("_mean"))
    return h.groupBy(*keys).agg(
        F.sum("n").alias("count"),
        F.first("_mean").alias("mean"),
        (F.sum(F.col("n") * F.pow("_d", 2)) / F.sum("n")).alias("m2"),
        (F.sum(F.col("n") * F.pow("_d", 3)) / F.sum("n")).alias("m3"),
        (F.sum(F.col("n") * F.pow("_d", 4)) / F.sum("n")).alias("m4"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.percentile("value", F.lit(0.25), F.col("n")).alias("q1"),
        F.percentile("value", F.lit(0.5), F.col("n")).alias("median"),
        F.percentile("value", F.lit(0.75), F.col("n")).alias("q3"),
    ).withColumn("sd", F.when(F.col("count") >= 2,
                              F.sqrt(F.col("m2") * F.col("count") / (F.col("count") - 1))))


def sparsity_gate(df: DataFrame, cols: list[str], by: str = "wave",
                  max_share: float = DEFAULT_THRESHOLDS.sparsity_max) -> DataFrame:
    """Missing share per (group, column); sparse above ``max_share``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(is_missing(df, c)).alias(c) for c in cols]
    wide = df.groupBy(by).agg(*aggs)
    long = wide.unpivot([by, "n"], cols, "column_name", "missing")
    return (long.withColumn("missing_share", F.col("missing") / F.col("n"))
            .withColumn("sparse", F.col("missing_share") > max_share)
            .select(by, "column_name", "n", "missing", "missing_share", "sparse"))


def missingness_probe(df: DataFrame, items: list[str], by: str = "wave",
                      max_gap: float = DEFAULT_THRESHOLDS.missing_gap) -> DataFrame:
    """For each ordered item pair: mean of b where a is missing against where a is present."""
    aggs = []
    pairs = list(permutations(items, 2))
    for i, (a, b) in enumerate(pairs):
        aggs.append(F.avg(F.when(F.col(a).isNull(), F.col(b).cast("double"))).alias(f"_mm{i}"))
        aggs.append(F.avg(F.when(F.col(a).isNotNull(), F.col(b).cast("double"))).alias(f"_mp{i}"))
    wide = df.groupBy(by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("item_a"), F.lit(b).alias("item_b"),
                              F.col(f"_mm{i}").alias("mean_when_missing"),
                              F.col(f"_mp{i}").alias("mean_when_present"))
                     for i, (a, b) in enumerate(pairs)])
    long = wide.select(by, F.inline(rows))
    gap = F.abs(F.col("mean_when_missing") - F.col("mean_when_present"))
    return long.withColumn("gap", gap).withColumn("flagged", F.coalesce(F.col("gap") > max_gap, F.lit(False)))


@dataclass
class Imputed:
    table: DataFrame          # values filled, with <item>_imputed markers beside them
    medians: DataFrame        # (group, item medians)
    counts: DataFrame         # (group, column_name, n_imputed)


def impute(df: DataFrame, items: list[str], cats: list[str], by: str | None = "wave",
           medians: DataFrame | None = None, unknown: str = "Unknown") -> Imputed:
    """Median for items, ``unknown`` for categoricals, a marker per filled cell.

    Medians are exact (middle two averaged) and computed per group unless a
    table of medians is passed, e.g. from a kept subset or a baseline wave.
    """
    keys = [by] if by else []
    if medians is None:
        g = df.groupBy(*keys) if keys else df.groupBy()
        medians = g.agg(*[F.median(F.col(c).cast("double")).alias(f"_med_{c}") for c in items])
    if keys:
        joined = df.join(F.broadcast(medians), keys, "left")
    else:
        joined = (df.withColumn("_g", F.lit(0))
                  .join(F.broadcast(medians.withColumn("_g", F.lit(0))), "_g", "left").drop("_g"))
    out = joined
    for c in items:
        out = out.withColumn(f"{c}_imputed", F.col(c).isNull() & F.col(f"_med_{c}").isNotNull())
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")))
    for c in cats:
        out = out.withColumn(f"{c}_imputed", F.col(c).isNull())
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(unknown)))
    n = None
    for c in [*items, *cats]:
        t = F.col(f"{c}_imputed").cast("int")
        n = t if n is None else n + t
    out = out.withColumn("n_imputed", n).drop(*[f"_med_{c}" for c in items])
    g = out.groupBy(*keys) if keys else out.groupBy()
    counts = g.agg(*[F.count_if(F.col(f"{c}_imputed")).alias(c) for c in [*items, *cats]])
    counts = counts.unpivot(keys, [*items, *cats], "column_name", "n_imputed") if keys else \
        counts.unpivot([], [*items, *cats], "column_name", "n_imputed")
    return Imputed(table=out, medians=medians, counts=counts)


def variance_gate(df: DataFrame, items: list[str], by: str = "wave",
                  min_sd: float = DEFAULT_THRESHOLDS.variance_min_sd) -> DataFrame:
    """Sample SD, range and distinct count per item; exclude when SD (4 places) < min_sd.

    An item that nobody answered in a wave has no SD and is excluded, too.
    """
    every = df.select(by).distinct().select(by, F.explode(F.array(*map(F.lit, items))).alias("item"))
    st = every.join(histogram_stats(item_histogram(df, items, [by]), [by]), [by, "item"], "left")
    return st.select(
        by, "item", "sd", F.col("min").cast("int").alias("min"), F.col("max").cast("int").alias("max"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce(F.round("sd", 4) < min_sd, F.lit(True)).alias("excluded"))


def distribution_screen(df: DataFrame, items: list[str], by: str = "wave",
                        th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Biased skew and excess kurtosis, 1.5 IQR fences, outlier share and flags."""
    keys = [by, "item"]
    hist = item_histogram(df, items, [by])
    st = histogram_stats(hist, [by])
    iqr = F.col("q3") - F.col("q1")
    fences = st.select(*keys, "count", "m2", "m3", "m4", "q1", "q3",
                       (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    outl = (hist.join(fences.select(*keys, "_lo", "_hi"), keys)
            .groupBy(*keys).agg(F.sum(F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")),
                                             F.col("n")).otherwise(0)).alias("outliers")))
    r = fences.join(outl, keys)
    pos = F.col("m2") > 0
    skew = F.when(pos, F.col("m3") / F.pow("m2", 1.5))
    kurt = F.when(pos, F.col("m4") / F.pow("m2", 2) - 3)
    r = r.select(*keys, skew.alias("skew"), kurt.alias("kurtosis"), "q1", "q3",
                 F.col("outliers").cast("bigint").alias("outliers"),
                 (100.0 * F.col("outliers") / F.col("count")).alias("outlier_pct"), pos.alias("_pos"))
    return r.select(
        *keys, "skew", "kurtosis", "q1", "q3", "outliers", "outlier_pct",
        F.coalesce(F.abs("skew") > th.skew_max, F.lit(False)).alias("skew_flag"),
        F.coalesce(F.abs("kurtosis") > th.kurtosis_max, F.lit(False)).alias("kurtosis_flag"),
        F.coalesce(F.col("_pos") & (F.col("outlier_pct") > th.outlier_pct_max), F.lit(False)).alias("outlier_flag"))


def item_descriptives(df: DataFrame, items: list[str], by: str = "wave") -> DataFrame:
    """Count, mean, SD, five-number summary and position against the scale midpoint."""
    st = histogram_stats(item_histogram(df, items, [by]), [by])
    w = Window.partitionBy(by)
    return st.select(
        by, "item", "count", "mean", "sd", "min", "q1", "median", "q3", "max",
        F.when(F.col("mean") > 3.1, "above").when(F.col("mean") < 2.9, "below").otherwise("near").alias("position"),
        (F.col("mean") == F.min("mean").over(w)).alias("lowest"))


def collinear_pairs(df: DataFrame, items: list[str], by: str = "wave",
                    max_r: float = DEFAULT_THRESHOLDS.collinear_r) -> DataFrame:
    """Pairwise-complete Pearson r for each item pair; collinear above ``max_r``."""
    pairs = list(combinations(items, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"_n{i}"), F.corr(x, y).alias(f"_r{i}"),
                 F.var_pop(x).alias(f"_va{i}"), F.var_pop(y).alias(f"_vb{i}")]
    wide = df.groupBy(by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("item_a"), F.lit(b).alias("item_b"), F.col(f"_n{i}").alias("n"),
                              F.when((F.col(f"_n{i}") >= 2) & (F.col(f"_va{i}") > 0) & (F.col(f"_vb{i}") > 0),
                                     F.col(f"_r{i}")).alias("r"))
                     for i, (a, b) in enumerate(pairs)])
    long = wide.select(by, F.inline(rows))
    return long.withColumn("collinear", F.coalesce(F.abs("r") > max_r, F.lit(False)))


def sample_readiness(df: DataFrame, items: list[str], n_cats: int, by: str = "wave", max_k: int = 6) -> DataFrame:
    """Sample size tier, rows per feature, rows per full-covariance parameter, completeness band."""
    p = len(items)
    n_params = max_k * p + max_k - 1 + max_k * p * (p + 1) // 2
    s = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(R.answered(items) == p).alias("complete"))
    tier = F.when(F.col("n") >= 500, 500).when(F.col("n") >= 300, 300).when(F.col("n") >= 200, 200) \
        .when(F.col("n") >= 100, 100).otherwise(0)
    inc = 100.0 * (F.col("n") - F.col("complete")) / F.col("n")
    return s.select(
        by, "n", "complete", tier.alias("tier"),
        (F.col("n") / float(p + n_cats)).alias("per_feature"),
        (F.col("n") / float(p + n_cats) < 10).alias("low_per_feature"),
        (F.col("complete") / float(n_params)).alias("per_param"),
        (F.col("complete") / float(n_params) < 5).alias("low_per_param"),
        inc.alias("incomplete_pct"),
        F.when(inc <= 5, "OK").when(inc <= 20, "WARN").otherwise("HIGH").alias("incomplete_band"))


def profile_schema(df: DataFrame, expected: list[tuple[str, str]], cat_role: str = "categorical",
                   min_levels: int = 2, max_levels: int = 20) -> DataFrame:
    """Per expected column: present, role, NULL count, exact distinct count, level flag."""
    spark = df.sparkSession
    present = [c for c, _ in expected if c in df.columns]
    if present:
        long = df.select(*[F.col(c).cast("string").alias(c) for c in present]).unpivot(
            [], present, "column_name", "v")
        counts = long.groupBy("column_name").agg(F.count_if(F.col("v").isNull()).alias("null_count"),
                                                 F.count_distinct("v").alias("distinct_count"))
    else:
        counts = spark.createDataFrame([], "column_name string, null_count bigint, distinct_count bigint")
    exp = spark.createDataFrame([(c, r, c in df.columns) for c, r in expected],
                                "column_name string, role string, present boolean")
    out = exp.join(F.broadcast(counts), "column_name", "left")
    flag = F.when(F.col("role") == cat_role,
                  F.coalesce((F.col("distinct_count") < min_levels) | (F.col("distinct_count") > max_levels),
                             F.lit(False))).otherwise(F.lit(False))
    return out.select("column_name", "role", "present", "null_count", "distinct_count", flag.alias("level_flag"))


def unseen_levels(df: DataFrame, cats: list[str], wave_col: str = "wave", baseline: int = 1,
                  followup: int = 2) -> DataFrame:
    """Levels (trimmed, case-insensitive) of the follow-up wave that the baseline never has."""
    long = (df.filter(F.col(wave_col).isin(baseline, followup))
            .select(wave_col, *[R.norm_level(c, None).alias(c) for c in cats])
            .unpivot([wave_col], cats, "column_name", "level")
            .filter(F.col("level").isNotNull()))
    base = long.filter(F.col(wave_col) == baseline).select("column_name", "level").distinct()
    fol = long.filter(F.col(wave_col) == followup).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n_followup"))
    return fol.join(base, ["column_name", "level"], "left_anti")


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=list(cols))
