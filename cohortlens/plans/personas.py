"""Persona jobs: readiness, quotes, comment codes, policy gaps and flattened persona replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import meaning as ME
from cohortlens.operators import personas as PE
from cohortlens.operators import validation as V
from cohortlens.plans.alignment import ITEMS, ZCOLS, baseline_assigned, baseline_kept
from cohortlens.plans.evidence import ground_constructs, parse_model_replies
from cohortlens.plans.retrieval import document_chunks, search_dense
from cohortlens.plans.segmentation import fingerprints, segment_profiles
from cohortlens.plans.validation import _pilot_labelled
from cohortlens.session import stable
from cohortlens.sources.tables import read_table, responses

PERSONA_MODES = ["business_unit", "job_level"]


def _typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline rows in scope with outlier flag (raw-item distance) and z distance to their segment centre."""
    df = baseline_kept(spark, data_dir, "person_id", "comments").filter("response_id IS NOT NULL")
    return V.flag_outliers(V.centroid_distance(V.centroid_distance(df, "segment", ITEMS), "segment", ZCOLS, "zdist"), "distance", 0.90, 9)


def representative_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three verbatim comments per segment from typical respondents, one per person."""
    typ = _typical(spark, data_dir)
    pool = typ.filter(~F.col("outlier"))
    q = stable(PE.representative_quotes(pool, "segment", "response_id", "person_id", "comments", "zdist", 15, 3, 20))
    segs = typ.select("segment").distinct()
    counts = q.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    status = segs.join(counts, "segment", "left").select(
        "segment", F.when(F.coalesce(F.col("_n"), F.lit(0)) >= 3, "OK").otherwise("SHORTFALL").alias("status"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("_n"))
    found = q.join(status, "segment").select("segment", "rank", "response_id", "quote", "status")
    none = status.filter(F.col("_n") == 0).select("segment", F.lit(0).alias("rank"),
                                                   F.lit(None).cast("bigint").alias("response_id"),
                                                   F.lit(None).cast("string").alias("quote"), "status")
    return found.unionByName(none)


def persona_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """FAIL on poor separation, tiny cores or thin comments; WARN on disagreement with the pilot; else OK."""
    df = baseline_assigned(spark, data_dir)
    sil = V.euclidean_silhouette(df, "segment", ITEMS, ["response_id"]).agg(F.avg("s").alias("overall_s"))
    outl = V.flag_outliers(V.centroid_distance(df, "segment", ITEMS), "distance", 0.90, 9)
    core = outl.groupBy("segment").agg(F.count_if(~F.col("outlier")).alias("_c")).agg(F.min("_c").alias("min_core"))
    chars = df.agg(F.avg(F.length(PE.written(F.col("comments")))).alias("mean_comment_chars"))
    ari = V.adjusted_rand(_pilot_labelled(spark, data_dir), "segment", "pilot_segment").select("ari")
    k = F.lit(1)
    j = sil.withColumn("_k", k).join(core.withColumn("_k", k), "_k").join(chars.withColumn("_k", k), "_k") \
        .join(ari.withColumn("_k", k), "_k")
    fail = (F.col("overall_s") < -0.2) | (F.col("min_core") < 5) | F.coalesce(F.col("mean_comment_chars") <= 50, F.lit(True))
    status = F.when(fail, "FAIL").when(F.col("ari") < 0, "WARN").otherwise("OK")
    return j.select("overall_s", F.col("min_core").cast("bigint").alias("min_core"), "mean_comment_chars", "ari",
                    status.alias("status"))


def comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring comment terms per segment (segments with 10+ comments) with support and quotes."""
    return PE.comment_codes(baseline_kept(spark, data_dir, "comments"), "segment", "response_id", "comments", 10, 3, 3)


def policy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each low item of a segment and construct it leads: policy-experience gap or coverage gap."""
    fp = fingerprints(spark, data_dir).select("segment", F.explode("directions").alias("item", "direction"))
    lows = fp.filter(F.col("direction") == "Low").select("segment", "item")
    cb = read_table(spark, data_dir, "codebook").filter(F.col("is_primary")).select("construct_id", "item").distinct()
    top = ground_constructs(spark, data_dir).filter(F.col("rank") <= 1).select("construct_id", "grounded", "chunk_id")
    text = document_chunks(spark, data_dir).select("chunk_id", F.substring("text", 1, 200).alias("excerpt"))
    j = lows.join(F.broadcast(cb), "item").join(top, "construct_id", "left").join(text, "chunk_id", "left")
    grounded = F.coalesce(F.col("grounded"), F.lit(False))
    return j.select("segment", "item", "construct_id",
                    F.when(grounded, "POLICY_EXPERIENCE_GAP").otherwise("COVERAGE_GAP").alias("gap_type"),
                    F.when(grounded, "HIGH").otherwise("MEDIUM").alias("severity"),
                    F.when(grounded, F.col("chunk_id")).alias("chunk_id"), F.when(grounded, F.col("excerpt")).alias("excerpt"))


def flatten_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per parsed persona reply: identity, item values and directions, modes, mismatches."""
    p = parse_model_replies(spark, data_dir).filter((F.col("kind") == "persona") & (F.col("value_type") == "object"))
    return p.select("reply_id", *PE.flatten_persona(F.col("parsed"), ITEMS, PERSONA_MODES))


def verify_persona_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure and label that generated personas state, beside the survey's own value and a verdict."""
    segments = segment_profiles(spark, data_dir).join(fingerprints(spark, data_dir).select("segment", "directions"),
                                                      "segment", "left")
    return PE.verify_claims(flatten_personas(spark, data_dir), segments, ITEMS, PERSONA_MODES)


def theme_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment codes pooled over segments: total mentions (support) and number of segments (sources)."""
    t = comment_themes(spark, data_dir)
    return t.groupBy(F.col("code").alias("theme")).agg(F.sum("mentions").alias("support"),
                                                       F.count(F.lit(1)).alias("sources"))


def classify_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate theme as a VARIANT of a codebook construct, a NEW theme or NOISE, with class counts.

    Words are compared by their neighbours in all comments and policy documents.
    """
    texts = responses(spark, data_dir).select("comments").union(read_table(spark, data_dir, "policy_docs").select("body"))
    constructs = read_table(spark, data_dir, "codebook").groupBy("construct_id").agg(
        F.concat_ws(" ", F.first("construct_name"), F.first("definition")).alias("text"))
    themes = stable(theme_candidates(spark, data_dir))
    closest = ME.closest_construct(themes, constructs, stable(ME.word_vectors(texts, "comments")))
    return ME.classify_themes(themes, closest)


def sentiment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constructs on which the tone of policy passages and a segment's answers contradict each other.

    A construct's passages are the best hits of the topic queries written for it.
    """
    topics = read_table(spark, data_dir, "topic_queries").filter("construct_id IS NOT NULL").select("query_id", "construct_id")
    tone = read_table(spark, data_dir, "passage_sentiment").select("vec_id", "sentiment")
    passages = search_dense(spark, data_dir).join(topics, "query_id").select("construct_id", "vec_id").distinct().join(tone, "vec_id")
    primary = read_table(spark, data_dir, "codebook").filter("is_primary").select("construct_id", "item").distinct()
    means = baseline_assigned(spark, data_dir).groupBy("segment").agg(*(F.avg(c).alias(c) for c in ITEMS)).unpivot(["segment"], ITEMS, "item", "mean")
    return PE.sentiment_gaps(passages, means.join(primary, "item"))
