"""Jobs comparing the follow-up wave with the baseline: drift, weak-fit pool, construct change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import distributions as D
from cohortlens.functions import rowstats as R
from cohortlens.operators import fairness as FA
from cohortlens.operators import longitudinal as L
from cohortlens.operators import segments as SG
from cohortlens.operators.audit import step_entries
from cohortlens.plans.alignment import ZCOLS, aligned, followup_aligned, kept_scaler, saved_model
from cohortlens.plans.screening import two_hurdle_kept
from cohortlens.session import new_run_folder
from cohortlens.sources import upload as U
from cohortlens.sources.outputs import write_outputs
from cohortlens.sources.tables import read_table, responses
from cohortlens.spec import DEFAULT_SPEC as SPEC

ITEMS = list(SPEC.items)
CATS = list(SPEC.cats)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of each item between waves 1 and 2."""
    return L.ks_drift(responses(spark, data_dir, (1, 2)), ITEMS, "wave", 1, 2)


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each demographic's level mix between waves; warn when most variables drift."""
    resp = responses(spark, data_dir, (1, 2))
    chi = FA.association_test(resp, "wave", CATS, alpha=0.01)
    chi = chi.select("column_name", "chi2", "dof", "p", F.coalesce(F.col("p") < 0.01, F.lit(False)).alias("drift"))
    num = L.ks_drift(resp, ITEMS, "wave", 1, 2).select(F.col("drift"))
    n_vars = len(CATS) + len(ITEMS)
    drifting = chi.select("drift").unionByName(num).agg(F.count_if("drift").alias("_nd"))
    out = chi.withColumn("_k", F.lit(1)).join(drifting.withColumn("_k", F.lit(1)), "_k")
    return out.select("column_name", "chi2", "dof", "p", "drift", (F.col("_nd") > n_vars / 2).alias("many_drift"))


def weak_fit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, item means and SDs of the weak-fit pool, and its mean distance to each prototype."""
    model = saved_model(spark, data_dir)
    al = followup_aligned(spark, data_dir, model)
    dist = [SG.composite_distance_expr(ZCOLS, model, p) for p in model.prototypes]
    pool = F.col("weak_fit")
    agg = al.agg(
        F.count_if(pool).alias("pool_n"), F.count(F.lit(1)).alias("_kept"),
        *[F.avg(F.when(pool, F.col(c))).alias(f"_m_{c}") for c in ITEMS],
        *[F.stddev_samp(F.when(pool, F.col(c))).alias(f"_s_{c}") for c in ITEMS],
        *[F.avg(F.when(pool, d)).alias(f"_d{i}") for i, d in enumerate(dist)])
    has = F.col("pool_n") > 0

    def as_map(prefix):
        return F.when(has, F.map_from_arrays(F.array(*[F.lit(c) for c in ITEMS]),
                                             F.array(*[F.col(f"{prefix}{c}") for c in ITEMS])))

    return agg.select(
        F.col("pool_n").cast("bigint").alias("pool_n"),
        F.when(has, F.try_divide(F.col("pool_n"), F.col("_kept"))).alias("pool_share"),
        as_map("_m_").alias("item_means"), as_map("_s_").alias("item_sds"),
        F.when(has, F.array(*[F.col(f"_d{i}") for i in range(len(dist))])).alias("mean_distance"))


def pool_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic shares of the weak-fit pool against the baseline wave, where the difference is significant."""
    al = followup_aligned(spark, data_dir).filter(F.col("weak_fit")).select(*CATS, F.lit("pool").alias("_grp"))
    base = responses(spark, data_dir, 1).select(*CATS, F.lit("baseline").alias("_grp"))
    both = al.unionByName(base)
    chi = FA.association_test(both, "_grp", CATS, alpha=0.01).select("column_name", "p")
    counts = FA.crosstab(both, "_grp", CATS)
    g = counts.groupBy("column_name", "level").agg(
        F.sum(F.when(F.col("_grp") == "pool", F.col("n"))).alias("_np"),
        F.sum(F.when(F.col("_grp") == "baseline", F.col("n"))).alias("_nb"))
    w = Window.partitionBy("column_name")
    g = g.select("column_name", "level",
                 F.coalesce(F.try_divide(F.col("_np"), F.sum("_np").over(w)), F.lit(0.0)).alias("pool_share"),
                 F.coalesce(F.try_divide(F.col("_nb"), F.sum("_nb").over(w)), F.lit(0.0)).alias("baseline_share"))
    g = g.join(F.broadcast(chi), "column_name", "left")
    sig = F.coalesce(F.col("p") < 0.01, F.lit(False))
    ratio = F.when(F.col("baseline_share") > 0, F.col("pool_share") / F.col("baseline_share"))
    return g.select("column_name", "level", "pool_share", "baseline_share", "p", sig.alias("significant"),
                    ratio.alias("ratio"), F.coalesce(sig & (ratio > 1.5), F.lit(False)).alias("over"))


def construct_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of each codebook construct between waves, banded and ranked by magnitude."""
    return L.construct_shift(responses(spark, data_dir, (1, 2)), read_table(spark, data_dir, "codebook"), ITEMS, "wave", 1, 2)


def unit_wave_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each item per business unit in each wave and the change between them."""
    df = responses(spark, data_dir, (1, 2)).withColumn(
        "business_unit", R.norm_level("business_unit"))
    long = df.select("business_unit", "wave", *[F.col(c).cast("double").alias(c) for c in ITEMS]).unpivot(
        ["business_unit", "wave"], ITEMS, "item", "value")
    g = long.groupBy("business_unit", "item").agg(
        F.count(F.when(F.col("wave") == 1, F.col("value"))).alias("n1"),
        F.count(F.when(F.col("wave") == 2, F.col("value"))).alias("n2"),
        F.avg(F.when(F.col("wave") == 1, F.col("value"))).alias("mean_1"),
        F.avg(F.when(F.col("wave") == 2, F.col("value"))).alias("mean_2"))
    return g.withColumn("change", F.col("mean_2") - F.col("mean_1"))


def three_wave_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, fit and item means of every saved segment in waves 1, 2 and the raw third-wave export.

    The run's folder keeps the invalid lines of the export, the aligned responses
    of all waves and an audit entry per wave.
    """
    folder = new_run_folder(spark, "three_wave_trend")
    model, scaler = saved_model(spark, data_dir), kept_scaler(spark, data_dir)
    upload = U.ingest(read_table(spark, data_dir, "followup_upload"))
    waves = {1: responses(spark, data_dir, 1), 2: responses(spark, data_dir, 2), 3: upload.responses}
    columns = ["segment", "distance", "weak_fit", *ITEMS]
    rows, read = [], []
    for wave, df in waves.items():
        row_id = F.concat_ws(":", "source_file", "line_no") if wave == 3 else F.col("response_id").cast("string")
        rows.append(aligned(two_hurdle_kept(df), scaler, model).select(
            F.lit(wave).alias("wave"), row_id.alias("response"), *columns))
        read.append(df.agg(F.lit(wave).alias("wave"), F.count(F.lit(1)).alias("rows_in")))
    write_outputs({"quarantine": upload.quarantine, "aligned": reduce(DataFrame.unionByName, rows)}, folder, run_id=folder)
    done = spark.read.parquet(f"{folder}/aligned")

    frame = spark.createDataFrame([(w, s) for w in waves for s in model.segments], "wave int, segment int")
    sizes = frame.join(done.groupBy("wave", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.round("distance", 9)).alias("mean_distance"),
        *[F.avg(c).alias(c) for c in ITEMS]), ["wave", "segment"], "left").fillna(0, ["n"])
    counts = reduce(DataFrame.unionByName, read).join(sizes.groupBy("wave").agg(F.sum("n").alias("rows_out")), "wave")
    write_outputs({"audit": step_entries(folder, "trend", {"alignment": (counts, {
        "rows_in": F.col("rows_in"), "rows_out": F.col("rows_out"),
        "metric": F.concat(F.lit("removed="), (F.col("rows_in") - F.col("rows_out")).cast("string")),
        "note": F.concat(F.lit("wave="), F.col("wave").cast("string"))})})}, folder, run_id=folder)
    shares = sizes.withColumn("share", F.try_divide("n", F.sum("n").over(Window.partitionBy("wave"))))
    change = F.col("share") - F.lag("share").over(Window.partitionBy("segment").orderBy("wave"))
    return shares.select("wave", "segment", "n", "share", change.alias("share_change"), "mean_distance", *ITEMS)
