"""Evidence jobs: construct scores, segment patterns and pairwise dynamics, topic coverage and grounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import retrieval as RT
from cohortlens.operators import validation as V
from cohortlens.operators.audit import step_entries
from cohortlens.operators.replies import parse_replies
from cohortlens.plans.alignment import CATS, ITEMS, ZCOLS, baseline_assigned, baseline_kept
from cohortlens.plans.retrieval import document_chunks, saved_index, vocabulary
from cohortlens.plans.segmentation import HIGH, LOW, segment_profiles
from cohortlens.plans.validation import segment_scorecard
from cohortlens.sources.outputs import write_outputs
from cohortlens.sources.tables import read_table


def construct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's score on each codebook construct (mean of its items' mean z), plus unused items."""
    prof = segment_profiles(spark, data_dir).select("segment", *ITEMS)
    long = prof.unpivot(["segment"], ITEMS, "item", "z")
    cb = read_table(spark, data_dir, "codebook").filter(F.col("item").isin(*ITEMS)) \
        .select("construct_id", "construct_name", "item").dropDuplicates(["construct_id", "item"])
    scored = long.join(F.broadcast(cb), "item").groupBy("segment", "construct_id").agg(
        F.first("construct_name").alias("construct_name"), F.count(F.lit(1)).cast("int").alias("n_items"),
        F.avg("z").alias("score"))
    unused = long.join(F.broadcast(cb.select("item").distinct()), "item", "left_anti").select(
        "segment", F.lit(None).cast("string").alias("construct_id"), F.col("item").alias("construct_name"),
        F.lit(1).alias("n_items"), F.col("z").alias("score"))
    return scored.unionByName(unused)


def _directional(prof: DataFrame, test) -> F.Column:
    return F.array_compact(F.array(*[F.when(test(F.col(c)), F.lit(c)) for c in ITEMS]))


def mixed_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with at least one clearly high and one clearly low item."""
    prof = segment_profiles(spark, data_dir)
    out = prof.select("segment", _directional(prof, lambda z: z > HIGH).alias("highs"),
                      _directional(prof, lambda z: z < LOW).alias("lows"))
    out = out.filter((F.size("highs") > 0) & (F.size("lows") > 0))
    return out.withColumn("pattern", F.concat(F.lit("High: "), F.array_join("highs", ", "), F.lit(" + Low: "),
                                              F.array_join("lows", ", ")))


def segment_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of segments: polarised items, attitude and demographic distances, convergence."""
    prof = segment_profiles(spark, data_dir)
    a = prof.select(*[F.col(c).alias(f"a_{c}") for c in ["segment", *ITEMS, *CATS]])
    b = prof.select(*[F.col(c).alias(f"b_{c}") for c in ["segment", *ITEMS, *CATS]])
    # One row per segment (K rows), so the pair join is K x K / 2 rows.
    j = a.join(b, F.col("a_segment") < F.col("b_segment"))
    pol = F.array_compact(F.array(*[F.when(F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) > 1.5, F.lit(c)) for c in ITEMS]))
    att = F.sqrt(sum((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in ITEMS) / len(ITEMS))
    dem = sum(F.when(F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), 0.0).otherwise(1.0) for c in CATS) / len(CATS)
    out = j.select(F.col("a_segment").alias("segment_a"), F.col("b_segment").alias("segment_b"),
                   pol.alias("polarised_items"), att.alias("attitude_distance"), dem.alias("demographic_distance"))
    return out.select("segment_a", "segment_b", "polarised_items", (F.size("polarised_items") > 0).alias("polarised"),
                      "attitude_distance", "demographic_distance",
                      ((F.col("demographic_distance") > 0.5) & (F.col("attitude_distance") < 0.1)).alias("convergent"))


def _scores(spark: SparkSession, data_dir: str, min_score: float | None) -> DataFrame:
    return RT.cosine_scores(read_table(spark, data_dir, "passage_vectors"), read_table(spark, data_dir, "topic_queries"),
                            ["vec_id", "doc_id", "source_type"], "query_id", "vector", min_score)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics whose best passage scores under 0.28, with the overall coverage rate."""
    best = _scores(spark, data_dir, None).groupBy("query_id").agg(F.max("score").alias("best_score"))
    q = read_table(spark, data_dir, "topic_queries").select("query_id", "topic")
    j = q.join(best, "query_id", "left")
    gap = F.coalesce(F.col("best_score") < 0.28, F.lit(True))
    w = Window.partitionBy()
    return j.select("query_id", "topic", "best_score", gap.alias("gap"),
                    F.avg((~gap).cast("double")).over(w).alias("coverage_rate"))


def multi_source_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics whose five strongest passages (cosine >= 0.40) span two or more documents."""
    top = RT.top_k(_scores(spark, data_dir, 0.40), "query_id", [F.col("score").desc(), F.col("vec_id")], 5)
    g = top.groupBy("query_id").agg(F.count(F.lit(1)).cast("int").alias("n_hits"),
                                    F.sort_array(F.collect_set("doc_id")).alias("doc_ids"))
    q = read_table(spark, data_dir, "topic_queries").select("query_id")
    j = q.join(g, "query_id", "left")
    return j.select("query_id", F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                    F.coalesce("doc_ids", F.array().cast("array<bigint>")).alias("doc_ids"),
                    F.coalesce(F.size("doc_ids") >= 2, F.lit(False)).alias("candidate"))


def search_by_source(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Passages per topic preferring organisation documents plus one codebook passage."""
    cand = RT.top_k(_scores(spark, data_dir, 0.30), "query_id", [F.col("score").desc(), F.col("vec_id")], 3 * k)
    w = Window.partitionBy("query_id")
    cand = cand.withColumn("_has_org", F.max((F.col("source_type") == "org").cast("int")).over(w) == 1)
    src_rank = F.row_number().over(Window.partitionBy("query_id", "source_type").orderBy(F.col("score").desc(), "vec_id"))
    cand = cand.withColumn("_sr", src_rank)
    n_org = max(1, k - 1)
    keep = F.when(F.col("_has_org"), ((F.col("source_type") == "org") & (F.col("_sr") <= n_org))
                  | ((F.col("source_type") == "codebook") & (F.col("_sr") == 1))) \
        .otherwise((F.col("source_type") == "codebook") & (F.col("_sr") <= k))
    kept = cand.filter(keep)
    order = F.row_number().over(w.orderBy(F.when(F.col("source_type") == "org", 0).otherwise(1), F.col("score").desc(),
                                          "vec_id"))
    out = kept.withColumn("_r", order).filter(F.col("_r") <= k)
    return out.select("query_id", F.col("_r").cast("int").alias("rank"), "vec_id", "source_type", "score",
                      F.col("_has_org").alias("grounded"))


def ground_constructs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three chunks per codebook construct by tf-idf cosine; unsupported constructs get one rank-0 row.

    The search runs on a saved index. The passages, the constructs without
    support and an audit entry are written beside it.
    """
    folder = saved_index(spark, data_dir)
    chunks, vocab, index = RT.load_index(spark, folder)
    cb = read_table(spark, data_dir, "codebook").groupBy("construct_id").agg(
        F.concat(F.first("construct_name"), F.lit(" "), F.first("definition")).alias("query_text"))
    hits = RT.search_sparse(index, cb, vocab, 3, "construct_id", "query_text")
    hits = hits.join(chunks.select("chunk_id", "doc_id", "section"), "chunk_id")
    found = hits.select("construct_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "doc_id", "section",
                        "score", F.lit(True).alias("grounded"))
    missing = cb.join(hits.select("construct_id").distinct(), "construct_id", "left_anti").select(
        "construct_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("chunk_id"),
        F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("string").alias("section"),
        F.lit(None).cast("double").alias("score"), F.lit(False).alias("grounded"))
    write_outputs({"passages": found.unionByName(missing)}, f"{folder}/grounding", run_id=folder)
    passages = spark.read.parquet(f"{folder}/grounding/passages").select(*found.columns)
    counts = passages.agg(F.count_distinct(F.when(F.col("grounded"), F.col("construct_id"))).alias("grounded"),
                          F.count_if(~F.col("grounded")).alias("ungrounded"))
    write_outputs({"ungrounded": passages.filter("not grounded").select("construct_id"),
                   "audit": step_entries(folder, "grounding", {"constructs": (counts, {
                       "rows_in": F.col("grounded") + F.col("ungrounded"), "rows_out": F.col("grounded"),
                       "metric": F.concat(F.lit("ungrounded="), F.col("ungrounded").cast("string"))})})},
                  f"{folder}/grounding", run_id=folder)
    return passages


def segment_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic queries to ask for each segment of the saved model: ``segment, query_id``.

    These are the queries on constructs whose primary item lies clearly above or
    below the average in the segment, and those on no construct, which concern all.
    """
    saved = read_table(spark, data_dir, "prototypes")
    model = saved.join(saved.agg(F.max("saved_at").alias("saved_at")), "saved_at").dropDuplicates(["segment"])
    marked = model.unpivot(["segment"], ITEMS, "item", "z").filter((F.col("z") > HIGH) | (F.col("z") < LOW))
    primary = read_table(spark, data_dir, "codebook").filter("is_primary").select("construct_id", "item").distinct()
    queries = read_table(spark, data_dir, "topic_queries").select("query_id", "construct_id")
    on_construct = marked.join(primary, "item").join(queries, "construct_id").select("segment", "query_id")
    return on_construct.union(model.select("segment").join(queries.filter("construct_id IS NULL").select("query_id"))).distinct()


def segment_passages(spark: SparkSession, data_dir: str, per_segment: int = 6, best: int = 3) -> DataFrame:
    """The hits of all of a segment's queries merged: its first six distinct passages, the best three marked for personas.

    A passage keeps its first hit in (query, rank) order.
    """
    chunks = document_chunks(spark, data_dir)
    vocab = vocabulary(spark, data_dir, chunks)
    hits = RT.search_sparse(RT.build_index(chunks, vocab), read_table(spark, data_dir, "topic_queries"), vocab, 3, "query_id", "topic")
    first = hits.join(segment_queries(spark, data_dir), "query_id").groupBy("segment", "chunk_id").agg(
        F.min(F.struct("query_id", "rank", "score")).alias("_h"))
    w = Window.partitionBy("segment")
    kept = first.withColumn("_pos", F.row_number().over(w.orderBy("_h.query_id", "_h.rank"))).filter(F.col("_pos") <= per_segment)
    place = F.row_number().over(w.orderBy(F.col("_h.score").desc(), "chunk_id"))
    return kept.select("segment", F.col("_pos").cast("int").alias("position"), "chunk_id", "_h.query_id", "_h.score",
                       (place <= best).alias("for_persona"))


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON recovered from each raw text-model reply, its type, and whether parsing failed."""
    r = read_table(spark, data_dir, "model_replies").select("reply_id", "kind", parse_replies(F.col("raw_text")).alias("_p"))
    return r.select("reply_id", "kind", F.col("_p.parsed").alias("parsed"), F.col("_p.value_type").alias("value_type"),
                    F.col("_p.parsed").isNull().alias("parse_error"))


def persona_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence row per segment: size, ranked high and low items, modal levels, grade and outlier share."""
    base = baseline_kept(spark, data_dir)
    prof = segment_profiles(spark, data_dir, base)
    card = segment_scorecard(spark, data_dir, base).select("segment", "grade", "outlier_pct")
    pairs = F.array(*[F.struct(F.col(c).alias("z"), F.lit(i).alias("pos"), F.lit(c).alias("item"))
                      for i, c in enumerate(ITEMS)])
    highs = F.transform(F.array_sort(F.filter(pairs, lambda e: e["z"] > HIGH),
                                     lambda a, b: F.when(a["z"] > b["z"], -1).when(a["z"] < b["z"], 1)
                                     .otherwise(a["pos"] - b["pos"])), lambda e: e["item"])
    lows = F.transform(F.array_sort(F.filter(pairs, lambda e: e["z"] < LOW),
                                    lambda a, b: F.when(a["z"] < b["z"], -1).when(a["z"] > b["z"], 1)
                                    .otherwise(a["pos"] - b["pos"])), lambda e: e["item"])
    modes = F.map_from_arrays(F.array(*[F.lit(c) for c in CATS]), F.array(*[F.col(c) for c in CATS]))
    out = prof.select("segment", "n", "pct", highs.alias("high_items"), lows.alias("low_items"), modes.alias("modes"))
    return out.join(card, "segment", "left")


def exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three non-outlying respondents nearest their segment's mean z vector."""
    df = baseline_assigned(spark, data_dir)
    out = V.flag_outliers(V.centroid_distance(df, "segment", ITEMS), "distance", 0.90, 9).select("response_id", "outlier")
    zd = V.centroid_distance(df, "segment", ZCOLS, "zdist").join(out, "response_id")
    top = RT.top_k(zd.filter(~F.col("outlier")), "segment", [F.col("zdist"), F.col("response_id")], 3)
    return top.select("segment", F.col("rank").cast("int").alias("rank"), "response_id", F.col("zdist").alias("distance"))


def evidence_prompts(spark: SparkSession, data_dir: str, max_passage_chars: int = 2000) -> DataFrame:
    """One evidence text per segment: item z-values with direction, modal levels and grounded passages.

    Passages are the rank-1 chunks of the constructs whose primary item is
    clearly high or low in the segment, joined in construct order and capped
    at ``max_passage_chars`` characters.
    """
    prof = segment_profiles(spark, data_dir)
    item_lines = F.concat_ws("\n", *[F.format_string(f"{c}=%.3f (%s)", F.col(c),
                                                     F.when(F.col(c) > HIGH, "high").when(F.col(c) < LOW, "low")
                                                     .otherwise("moderate")) for c in ITEMS])
    mode_lines = F.concat_ws("\n", *[F.concat(F.lit(f"{c}: "), F.coalesce(F.col(c), F.lit("unknown"))) for c in CATS])
    base = prof.select("segment", "n", "pct", *ITEMS, item_lines.alias("_items"), mode_lines.alias("_modes"))
    long = prof.select("segment", *ITEMS).unpivot(["segment"], ITEMS, "item", "z").filter(
        (F.col("z") > HIGH) | (F.col("z") < LOW))
    cb = read_table(spark, data_dir, "codebook").filter(F.col("is_primary")).select("construct_id", "item").distinct()
    top = ground_constructs(spark, data_dir).filter(F.col("rank") == 1).select("construct_id", "chunk_id")
    chunks = document_chunks(spark, data_dir).select("chunk_id", "text")
    passages = long.join(F.broadcast(cb), "item").join(top, "construct_id").join(chunks, "chunk_id")
    joined = passages.groupBy("segment").agg(F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("construct_id", "text"))), lambda e: e["text"]),
        "\n---\n").alias("_passages"))
    out = base.join(joined, "segment", "left")
    text = F.concat(F.lit("Segment "), F.col("segment").cast("string"), F.lit(" ("), F.col("n").cast("string"),
                    F.lit(" respondents, "), F.format_number("pct", 1), F.lit("%)\nItems (z):\n"), F.col("_items"),
                    F.lit("\nTypical respondent:\n"), F.col("_modes"), F.lit("\nPolicy passages:\n"),
                    F.coalesce(F.substring("_passages", 1, max_passage_chars), F.lit("(none)")))
    return out.select("segment", text.alias("prompt"))
