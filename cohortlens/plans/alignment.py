"""Jobs that score respondents against the saved segment model.

The baseline wave is assigned by prototype cost; the follow-up wave is
screened, put into baseline standard units and aligned by composite distance.
The model and the baseline statistics are a few numbers computed once, so
scoring itself is a projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import fairness as FA
from cohortlens.operators import quality as Q
from cohortlens.operators import segments as SG
from cohortlens.operators import screening as S
from cohortlens.operators.audit import step_entries
from cohortlens.operators.prepare import Scaler, apply_scaler, fit_scaler
from cohortlens.plans.screening import two_hurdle_flags, two_hurdle_kept
from cohortlens.session import new_run_folder, written
from cohortlens.sources.outputs import write_outputs
from cohortlens.sources.tables import read_table, responses
from cohortlens.spec import DEFAULT_SPEC as SPEC, DEFAULT_THRESHOLDS as TH

ITEMS = list(SPEC.items)
CATS = list(SPEC.cats)
ZCOLS = [f"z_{c}" for c in ITEMS]


def saved_model(spark: SparkSession, data_dir: str) -> SG.SegmentModel:
    """The latest saved prototype model."""
    return SG.latest_model(read_table(spark, data_dir, "prototypes"), ITEMS, CATS)


def baseline_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave-1 responses with every item and categorical present."""
    base = responses(spark, data_dir, 1)
    return SG.complete_rows(base, ITEMS + CATS)


def baseline_assigned(spark: SparkSession, data_dir: str, model: SG.SegmentModel | None = None) -> DataFrame:
    """Baseline rows in scope with z-scores (population SD), nearest prototype and its cost."""
    return _assigned(baseline_scope(spark, data_dir), model or saved_model(spark, data_dir))


def _assigned(scope: DataFrame, model: SG.SegmentModel) -> DataFrame:
    z = apply_scaler(scope, fit_scaler(scope, ITEMS, 0), "z_", "zero")
    return SG.assign_by_cost(z, ZCOLS, model)


def baseline_kept(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The rows of ``baseline_assigned`` for jobs that use them several times; each is read and assigned only once.

    Besides the id, items, levels and what is computed from them, only the columns ``more`` are kept.
    """
    scope = written(baseline_scope(spark, data_dir).select("response_id", *ITEMS, *CATS, *more), "baseline")
    return written(_assigned(scope, saved_model(spark, data_dir)), "baseline")


def assign_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved prototype of each complete baseline response under the mixed cost."""
    return baseline_assigned(spark, data_dir).select("response_id", "segment", "cost")


def baseline_scaler_raw(spark: SparkSession, data_dir: str):
    """Mean and sample SD of each item over all wave-1 values."""
    base = responses(spark, data_dir, 1)
    return fit_scaler(base, ITEMS, 1)


def standardize_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave-2 answers in wave-1 standard units (sample SD; raw value when the SD is 0)."""
    sc = baseline_scaler_raw(spark, data_dir)
    fol = responses(spark, data_dir, 2)
    return apply_scaler(fol, sc, "z_", "raw").select("response_id", *ZCOLS)


def _followup_complete_z(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = baseline_scaler_raw(spark, data_dir)
    fol = SG.complete_rows(responses(spark, data_dir, 2), ITEMS)
    return apply_scaler(fol, sc, "z_", "raw")


def composite_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed distance of each complete wave-2 response to every saved prototype."""
    model = saved_model(spark, data_dir)
    return SG.distances_long(_followup_complete_z(spark, data_dir), ["response_id"], ZCOLS, model, "composite")


def shape_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon answer-shape distance plus categorical mismatches to every prototype."""
    model = saved_model(spark, data_dir)
    return SG.distances_long(_followup_complete_z(spark, data_dir), ["response_id"], ZCOLS, model, "shape")


def kept_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    """Mean and sample SD of each item over the baseline rows that pass the two-hurdle screen."""
    return fit_scaler(two_hurdle_kept(responses(spark, data_dir, 1)), ITEMS, 1)


def aligned(kept: DataFrame, scaler: Scaler, model: SG.SegmentModel) -> DataFrame:
    """One wave's screened rows aligned to the model; gaps take the median of these rows."""
    filled = Q.impute(kept, ITEMS, [], None).table
    return SG.align(apply_scaler(filled, scaler, "z_", "raw"), ZCOLS, model, TH.weak_fit_distance)


def wave_aligned(spark: SparkSession, data_dir: str, wave: int, model: SG.SegmentModel | None = None) -> DataFrame:
    """A wave's kept rows in kept-baseline units, each with its nearest saved segment."""
    return aligned(two_hurdle_kept(responses(spark, data_dir, wave)), kept_scaler(spark, data_dir),
                   model or saved_model(spark, data_dir))


def followup_aligned(spark: SparkSession, data_dir: str, model: SG.SegmentModel | None = None) -> DataFrame:
    """Kept follow-up rows aligned to the saved model."""
    return wave_aligned(spark, data_dir, 2, model)


def align_followup_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved segment of each kept follow-up response, its distance and weak-fit flag.

    The run's folder also gets the careless rows with their flags, the weak fits
    with their answers, the segments' share shift and the audit entries.
    """
    folder = new_run_folder(spark, "align_followup_wave")
    model = saved_model(spark, data_dir)
    flagged = two_hurdle_flags(responses(spark, data_dir, 2))
    columns = ["response_id", "segment", "distance", "weak_fit"]
    answers = [*ITEMS, *CATS]
    write_outputs({"aligned": followup_aligned(spark, data_dir, model).select(*columns, *answers),
                   "quarantine": flagged.filter("removed").select("response_id", *S.TWO_HURDLES, *answers)},
                  folder, run_id=folder)
    done = spark.read.parquet(f"{folder}/aligned")
    removed = spark.read.parquet(f"{folder}/quarantine")
    counts = done.agg(F.count(F.lit(1)).alias("kept"), F.count_if("weak_fit").alias("weak")) \
        .crossJoin(removed.agg(F.count(F.lit(1)).alias("removed")))
    write_outputs({
        "weak_fit_pool": done.filter("weak_fit").select(*columns, *answers),
        "share_shift": shares_compared(baseline_assigned(spark, data_dir, model), done, model),
        "audit": step_entries(folder, "align", {
            "screening": (counts, {"rows_in": F.col("kept") + F.col("removed"), "rows_out": F.col("kept")}),
            "alignment": (counts, {"rows_in": F.col("kept"), "threshold": F.lit(TH.weak_fit_distance),
                                   "metric": F.concat(F.lit("weak_fits="), F.col("weak").cast("string"))})})},
        folder, run_id=folder)
    return done.select(*columns)


def calibrate_weak_fit(spark: SparkSession, data_dir: str, percentile: float = 0.90) -> DataFrame:
    """A weak-fit cut taken from the baseline's own distances, and what it changes for the follow-up wave.

    Per segment and overall (segment NULL): follow-up rows, and weak fits under
    this cut and under the default one. Distances are compared at nine decimals.
    """
    model = saved_model(spark, data_dir)
    near = F.round("distance", 9)
    cut = wave_aligned(spark, data_dir, 1, model).agg(F.round(F.percentile(near, F.lit(percentile)), 9).alias("cut"))
    counts = (wave_aligned(spark, data_dir, 2, model).crossJoin(F.broadcast(cut)).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(near > F.col("cut")).alias("weak_n"),
        F.count_if(near > TH.weak_fit_distance).alias("default_weak_n")))
    segments = spark.createDataFrame([(s,) for s in model.segments], "segment int")
    rows = segments.join(counts, "segment", "left").rollup("segment").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "weak_n", "default_weak_n")])
    return rows.crossJoin(F.broadcast(cut)).select(
        "segment", "cut", "n", "weak_n", F.try_divide(100.0 * F.col("weak_n"), F.col("n")).alias("weak_pct"),
        "default_weak_n")


def alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak-fit counts and rates, mean distance and size moves per segment and overall."""
    model = saved_model(spark, data_dir)
    al = followup_aligned(spark, data_dir, model)
    base = baseline_assigned(spark, data_dir, model)
    segs = spark.createDataFrame([(s, 0) for s in model.segments] + [(None, 1)], "segment int, _all int")
    fol = al.rollup("segment").agg(F.count(F.lit(1)).alias("n"), F.count_if("weak_fit").alias("weak_n"),
                                   F.avg("distance").alias("mean_distance"),
                                   F.grouping("segment").cast("int").alias("_all"))
    bas = base.rollup("segment").agg(F.count(F.lit(1)).alias("baseline_n"),
                                     F.grouping("segment").cast("int").alias("_all"))
    # Both rollups are a few rows; joining on (segment, grouping level) keeps the overall row apart.
    keys = ["_all", "_seg"]
    rows = (segs.withColumn("_seg", F.coalesce("segment", F.lit(-1)))
            .join(fol.withColumn("_seg", F.coalesce("segment", F.lit(-1))).drop("segment"), keys, "left")
            .join(bas.withColumn("_seg", F.coalesce("segment", F.lit(-1))).drop("segment"), keys, "left"))
    rows = rows.withColumns({"n": F.coalesce("n", F.lit(0)).cast("bigint"),
                             "weak_n": F.coalesce("weak_n", F.lit(0)).cast("bigint"),
                             "baseline_n": F.coalesce("baseline_n", F.lit(0)).cast("bigint")})
    w = Window.partitionBy()
    tot_f = F.max(F.when(F.col("_all") == 1, F.col("n"))).over(w)
    tot_b = F.max(F.when(F.col("_all") == 1, F.col("baseline_n"))).over(w)
    weak_pct = F.when(F.col("n") > 0, 100.0 * F.col("weak_n") / F.col("n"))
    base_share = F.try_divide(F.col("baseline_n"), tot_b)
    moved = F.try_divide(F.abs(F.try_divide(F.col("n"), tot_f) - base_share), base_share) > 0.30
    halt = F.max(F.when(F.col("_all") == 1, weak_pct)).over(w) > 40
    return rows.select("segment", "n", "weak_n", weak_pct.alias("weak_pct"), "mean_distance", "baseline_n",
                       F.coalesce(moved, F.lit(False)).alias("moved"), F.coalesce(halt, F.lit(False)).alias("halt"))


def _round_half_up_1(c):
    return F.round(c, 1)


def share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment share per wave (one decimal, halves away from zero) and its change."""
    model = saved_model(spark, data_dir)
    return shares_compared(baseline_assigned(spark, data_dir, model), followup_aligned(spark, data_dir, model), model)


def shares_compared(baseline: DataFrame, followup: DataFrame, model: SG.SegmentModel) -> DataFrame:
    """Per segment of the model, its share in two tables of assigned rows and the difference."""
    spark = baseline.sparkSession
    b = baseline.groupBy("segment").agg(F.count(F.lit(1)).alias("nb"))
    f = followup.groupBy("segment").agg(F.count(F.lit(1)).alias("nf"))
    segs = spark.createDataFrame([(s,) for s in model.segments], "segment int")
    j = segs.join(b, "segment", "full").join(f, "segment", "full")
    w = Window.partitionBy()
    bp = F.coalesce(_round_half_up_1(100.0 * F.col("nb") / F.sum("nb").over(w)), F.lit(0.0))
    fp = F.coalesce(_round_half_up_1(100.0 * F.col("nf") / F.sum("nf").over(w)), F.lit(0.0))
    return j.select("segment", bp.alias("baseline_pct"), fp.alias("followup_pct")) \
        .withColumn("change", F.col("followup_pct") - F.col("baseline_pct"))


def latest_per_person(df: DataFrame) -> DataFrame:
    """(person_id, wave, response_id) of each person's latest response per wave."""
    g = df.filter(F.col("person_id").isNotNull()).groupBy("person_id", "wave").agg(
        F.max(F.struct("submitted_at", "response_id")).alias("_last"))
    return g.select("person_id", "wave", F.col("_last.response_id").alias("response_id"))


def panel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """From-to segment counts of people who answered both waves, with stay rates."""
    model = saved_model(spark, data_dir)
    latest = latest_per_person(responses(spark, data_dir))
    b = baseline_assigned(spark, data_dir, model).select("response_id", F.col("segment").alias("from_segment"))
    f = followup_aligned(spark, data_dir, model).select("response_id", F.col("segment").alias("to_segment"))
    fr = latest.filter(F.col("wave") == 1).join(b, "response_id").select("person_id", "from_segment")
    to = latest.filter(F.col("wave") == 2).join(f, "response_id").select("person_id", "to_segment")
    pairs = fr.join(to, "person_id")
    g = pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("from_segment")
    stay = F.coalesce(F.sum(F.when(F.col("from_segment") == F.col("to_segment"), F.col("n"))).over(w), F.lit(0)) \
        / F.sum("n").over(w)
    out = g.select("from_segment", "to_segment", "n", (F.col("n") / F.sum("n").over(w)).alias("share"),
                   stay.alias("stay_rate"))
    return out.withColumn("band", F.when(F.col("stay_rate") >= 0.70, "HIGH")
                          .when(F.col("stay_rate") >= 0.50, "MEDIUM").otherwise("LOW"))


def representation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each demographic level among weak fits against its share among kept follow-up rows."""
    al = followup_aligned(spark, data_dir)
    return FA.representation_ratio(al, "weak_fit", CATS, 1.5)


def suppress_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable segment x level counts: cells under 5 masked, segments under 30 marked."""
    return FA.suppress_small_cells(baseline_assigned(spark, data_dir), "segment", CATS, 5, 30)


def association_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramer's V of baseline segment against each demographic column."""
    return FA.association_test(baseline_assigned(spark, data_dir), "segment", CATS)


def covariate_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of completion time across baseline segments."""
    return FA.anova(baseline_assigned(spark, data_dir), "segment", [SPEC.duration_col], 10)


def assignment_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level shares per segment, marked over or under 1/K where the column is associated."""
    model = saved_model(spark, data_dir)
    assigned = baseline_assigned(spark, data_dir, model)
    sig = FA.association_test(assigned, "segment", CATS)
    return FA.assignment_skew(assigned, "segment", CATS, model.segments, sig)


def response_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate per wave and roster level against the active workforce; low below 70%."""
    resp = read_table(spark, data_dir, "responses").select("person_id", "wave")
    waves = [r[0] for r in resp.select("wave").distinct().collect()]
    roster = read_table(spark, data_dir, "roster")
    return FA.response_coverage(resp, roster, CATS, sorted(waves))


def deidentify_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed pseudonyms for person ids and comments with e-mails, phones and badges redacted."""
    key = FA.pseudonym_key(spark)
    return FA.deidentify(responses(spark, data_dir), "person_id", SPEC.text_col, key, ["response_id"])
