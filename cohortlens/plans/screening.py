"""Screening jobs: per-response careless-response measures and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import rowstats as R
from cohortlens.operators import cleaning as C
from cohortlens.operators import quality as Q
from cohortlens.operators import screening as S
from cohortlens.operators.prepare import apply_scaler, fit_scaler
from cohortlens.session import new_run_folder
from cohortlens.sources.tables import responses
from cohortlens.spec import DEFAULT_SPEC as SPEC, DEFAULT_THRESHOLDS as TH

ITEMS = list(SPEC.items)
CATS = list(SPEC.cats)


def attention_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attention checks per response (NULL counts as failed); flagged on any failure."""
    df = S.with_attention(responses(spark, data_dir), SPEC, "failures")
    return df.select("response_id", "wave", "failures", (F.col("failures") >= 1).alias("flagged"))


def longstring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of equal adjacent answers with NULLs skipped and with NULLs breaking runs."""
    cut = S.longstring_cut(len(ITEMS), TH)
    df = S.with_longstring(responses(spark, data_dir), ITEMS)
    return df.select("response_id", "run_skip", "run_break", (F.col("run_skip") > cut).alias("flagged_skip"),
                     (F.col("run_break") > cut).alias("flagged_break"))


def response_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-response sample SD of the answered items; flagged below 0.2."""
    df = S.with_variability(responses(spark, data_dir), ITEMS)
    return df.select("response_id", "answered", "sd",
                     F.coalesce(F.col("sd") < TH.variability_min_sd, F.lit(False)).alias("flagged"))


def mahalanobis_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mahalanobis distance from the wave's mean pattern; flagged above sqrt(chi2 0.99, p)."""
    df = S.with_mahalanobis(responses(spark, data_dir), ITEMS, "wave", "distance")
    return df.select("response_id", "wave", "distance",
                     F.coalesce(F.col("distance") > TH.mahalanobis_cut, F.lit(False)).alias("flagged"))


def response_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised entropy of each response's answer shares; flagged below 0.28."""
    df = S.with_entropy(responses(spark, data_dir), ITEMS, "entropy")
    return df.select("response_id", "entropy", (F.col("entropy") < TH.entropy_min).alias("flagged"))


def speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses faster than a third of their wave's median duration."""
    df = S.with_speeders(responses(spark, data_dir), SPEC.duration_col, "wave", "wave_median", "flagged")
    return df.select("response_id", "wave", "duration_s", "wave_median", "flagged")


def careless_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five careless-response hurdles per response; removed when two or more fire."""
    df = S.flag_careless(responses(spark, data_dir), SPEC, TH, S.FIVE_HURDLES, "wave")
    return df.select("response_id", "wave", *S.FIVE_HURDLES, "n_flags", "removed")


def screening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave: hurdle counts, removals, removal rate band and check pass rates."""
    df = S.flag_careless(responses(spark, data_dir), SPEC, TH, S.FIVE_HURDLES, "wave")
    return S.screening_summary(df, SPEC, S.FIVE_HURDLES, "wave")


def removal_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal rate per demographic level against the wave rate."""
    df = S.flag_careless(responses(spark, data_dir), SPEC, TH, S.FIVE_HURDLES, "wave")
    return C.removal_disparity(df, CATS, "wave")


def composition_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic level shares before and after removal, with a review flag per column."""
    df = S.flag_careless(responses(spark, data_dir), SPEC, TH, S.FIVE_HURDLES, "wave")
    return C.composition_shift(df, CATS, "wave", TH.composition_shift_max)


def clean_wave_result(spark: SparkSession, data_dir: str, wave: int = 1, run_id: str = "clean") -> C.CleanResult:
    df = responses(spark, data_dir, wave)
    return C.clean_survey(df, SPEC, TH, S.FIVE_HURDLES, run_id, "wave")


def clean_wave(spark: SparkSession, data_dir: str, wave: int = 1) -> DataFrame:
    """The clean respondent table of one wave: careless rows removed, gaps imputed.

    The run's folder also gets the removed rows with their flags, the screening,
    gate and composition reports, the confidence score and the audit entries.
    """
    folder = new_run_folder(spark, "clean_wave")
    result = clean_wave_result(spark, data_dir, wave, folder)
    result.write(folder, folder)
    return spark.read.parquet(f"{folder}/clean").select(*result.clean.columns)


def two_hurdle_flags(df: DataFrame) -> DataFrame:
    """Rows with the flags of the two-hurdle screen; ``removed`` where both hold (straight run of 4+, SD under 0.2)."""
    return S.flag_careless(df, SPEC, TH, S.TWO_HURDLES, None, min_flags=2)


def two_hurdle_kept(df: DataFrame) -> DataFrame:
    """Rows kept by the two-hurdle screen."""
    f = two_hurdle_flags(df)
    return f.filter(~F.col("removed")).drop(*S.TWO_HURDLES, "n_flags", "removed")


def unit_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-unit mean z-score per item on the screened, imputed baseline wave.

    Everything follows from one histogram of (unit, item, value) counts over the
    kept rows: the item medians (for imputation), the imputed sums per unit,
    the wave mean and population SD, and each unit's mean z, which is
    (unit mean - wave mean) / SD.  The respondent rows are scanned once and
    only that small histogram is shuffled.
    """
    base = responses(spark, data_dir, 1)
    kept = two_hurdle_kept(base).withColumn("business_unit", R.norm_level("business_unit"))
    hist = (kept.select("business_unit", *[F.col(c).cast("double").alias(c) for c in ITEMS])
            .unpivot(["business_unit"], ITEMS, "item", "value")
            .groupBy("business_unit", "item", "value").agg(F.count(F.lit(1)).alias("n")))
    med = (hist.filter(F.col("value").isNotNull()).groupBy("item", "value").agg(F.sum("n").alias("n"))
           .groupBy("item").agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("med")))
    unit = hist.groupBy("business_unit", "item").agg(
        F.sum("n").alias("nt"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nn"),
        F.sum(F.coalesce(F.col("value") * F.col("n"), F.lit(0.0))).alias("s1"),
        F.sum(F.coalesce(F.col("value") * F.col("value") * F.col("n"), F.lit(0.0))).alias("s2"))
    unit = unit.join(F.broadcast(med), "item", "left")
    med_c = F.coalesce(F.col("med"), F.lit(0.0))
    unit = unit.withColumns({"S1": F.col("s1") + F.col("nn") * med_c,
                             "S2": F.col("s2") + F.col("nn") * med_c * med_c})
    w = Window.partitionBy("item")
    total = F.sum("nt").over(w)
    mean = F.sum("S1").over(w) / total
    var = F.greatest(F.sum("S2").over(w) / total - mean * mean, F.lit(0.0))
    unit = unit.withColumns({"_mean": mean, "_sd": F.sqrt(var), "_total": total})
    z = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col("S1") / F.col("nt") - F.col("_mean")) / F.col("_sd"))
    out = unit.groupBy("business_unit").agg(
        F.first("nt").alias("n"), F.first("_total").alias("_total"),
        *[F.max(F.when(F.col("item") == c, z)).alias(f"z_{c}") for c in ITEMS])
    return out.select("business_unit", F.col("n").cast("bigint").alias("n"),
                      (100.0 * F.col("n") / F.col("_total")).alias("pct"), *[f"z_{c}" for c in ITEMS])


def screening_flag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave, how many responses carry 0, 1, 2, ... careless flags (five hurdles)."""
    df = S.flag_careless(responses(spark, data_dir), SPEC, TH, S.FIVE_HURDLES, "wave")
    return S.flag_count_histogram(df, "wave").select("wave", F.col("n_flags").cast("int").alias("n_flags"),
                                                     F.col("count").alias("n"))


def clean_wave_governance(spark: SparkSession, data_dir: str, wave: int = 1) -> DataFrame:
    """Rows in and out, items kept, confidence and PASS / HALT status of cleaning one wave."""
    return clean_wave_result(spark, data_dir, wave).governance.select(
        "wave", "rows_in", "rows_out", F.col("items_kept").cast("bigint").alias("items_kept"), "items_total",
        "confidence", "status")
