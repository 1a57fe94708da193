"""Persona evidence: typed fields of parsed persona replies, quotes and comment codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.retrieval import ENGLISH_STOP_WORDS, tokens
from cohortlens.session import stable

INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
WHITE_SPACE = " \t\n\r\f\v"


def written(text: Column) -> Column:
    """A comment without white space around it; NULL if nothing else is in it."""
    return F.nullif(F.trim(text, F.lit(WHITE_SPACE)), F.lit(""))


def _kind(v: Column, path: str) -> Column:
    """Variant type name of the value at ``path`` (NULL when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def typed_field(v: Column, path: str, target: str) -> Column:
    """The value at ``path`` when its JSON type fits ``target`` (int, double or string), else NULL."""
    k = _kind(v, path)
    if target == "int":
        ok = k.isin(*INTEGRAL) | k.rlike(r"^DECIMAL\(\d+,0\)$")
        cast = "bigint"
    elif target == "double":
        ok = k.isin(*INTEGRAL, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
        cast = "double"
    else:
        ok = k == "STRING"
        cast = "string"
    return F.when(ok, F.try_variant_get(v, path, cast))


def flatten_persona(parsed: Column, items: list[str], mode_cols: list[str]) -> list[Column]:
    """Wide persona columns from a JSON object: identity, per-item value and direction, modes, mismatches."""
    v = F.try_parse_json(parsed)
    cols = [typed_field(v, "$.cluster_id", "int").cast("int").alias("cluster_id"),
            typed_field(v, "$.persona_name", "string").alias("persona_name"),
            typed_field(v, "$.size", "int").alias("size"), typed_field(v, "$.pct", "double").alias("pct")]
    for c in items:
        cols.append(typed_field(v, f"$.statistical_fingerprint.{c}.value", "double").alias(f"{c}_value"))
        cols.append(typed_field(v, f"$.statistical_fingerprint.{c}.direction", "string").alias(f"{c}_direction"))
    for c in mode_cols:
        cols.append(typed_field(v, f"$.demographic_mode.{c}", "string").alias(f"mode_{c}"))
    k = _kind(v, "$.policy_mismatches")
    arr = F.try_variant_get(v, "$.policy_mismatches", "array<string>")
    absent = k.isNull()
    is_strings = k == "ARRAY<STRING>"
    empty_arr = k.startswith("ARRAY") & (F.size(arr) == 0)
    cols.append(F.when(absent | empty_arr, F.lit("")).when(is_strings, F.array_join(arr, "; ")).alias("mismatches"))
    cols.append(F.when(absent | empty_arr, F.lit(0)).when(is_strings, F.size(arr)).cast("int").alias("n_mismatches"))
    return cols


def verify_claims(personas: DataFrame, segments: DataFrame, items: list[str], mode_cols: list[str]) -> DataFrame:
    """One row per persona and stated claim: what it says, the segment's value and whether they agree.

    Sizes must be equal, shares may differ by 0.05 and item values by 0.0005;
    texts are compared trimmed and without case. ``segments`` has a row per
    segment with the facts and a map of item ``directions``.
    """
    numbers = [("size", F.col("n"), 0.0), ("pct", F.col("s.pct"), 0.05),
               *[(f"{c}_value", F.col(f"s.{c}"), 0.0005) for c in items]]
    texts = [*[(f"{c}_direction", F.col("directions")[c]) for c in items],
             *[(f"mode_{c}", F.col(f"s.{c}")) for c in mode_cols]]

    def claim(name: str, number: Column, actual: Column, text: Column, actual_text: Column, tolerance: float) -> Column:
        return F.struct(F.lit(name).alias("claim"), number.cast("double").alias("stated_number"),
                        actual.cast("double").alias("actual_number"), text.cast("string").alias("stated_text"),
                        actual_text.cast("string").alias("actual_text"), F.lit(tolerance).alias("_tolerance"))

    none = F.lit(None)
    claims = [claim(name, F.col(f"p.{name}"), fact, none, none, tol) for name, fact, tol in numbers]
    claims += [claim(name, none, none, F.col(f"p.{name}"), fact, 0.0) for name, fact in texts]
    joined = personas.alias("p").join(segments.alias("s"), F.col("p.cluster_id") == F.col("s.segment"), "left")
    rows = joined.select("p.reply_id", F.col("s.segment").isNotNull().alias("_known"), F.inline(F.array(*claims))) \
        .filter("stated_number is not null or stated_text is not null")
    gap = F.round(F.abs(F.col("stated_number") - F.col("actual_number")), 9)
    agrees = F.coalesce(gap <= F.col("_tolerance"),
                        F.lower(F.trim("stated_text")) == F.lower(F.trim("actual_text")), F.lit(False))
    return rows.withColumn("status", F.when(~F.col("_known"), "UNKNOWN_SEGMENT").when(agrees, "SUPPORTED")
                           .otherwise("CONTRADICTED")).drop("_known", "_tolerance")


def _mentions(most: int):
    """Counts how often each group mentions each code, batch by batch, and keeps the ``most`` smallest keys that do.

    Columns are group, key and list of codes; the count stands in the row of the smallest key.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, keys, codes = batch.columns
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(codes).to_numpy(zero_copy_only=False))
            words = codes.flatten().dictionary_encode()
            group = groups.dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64)[owner]
            group = group * max(1, len(words.dictionary)) + words.indices.to_numpy()
            order = np.lexsort((pc.rank(keys, null_placement="at_start", tiebreaker="first").to_numpy()[owner], group))
            _, first, sizes = np.unique(group[order], return_index=True, return_counts=True)
            place = np.arange(len(order)) - np.repeat(first, sizes)
            n, kept = np.where(place == 0, np.repeat(sizes, sizes), 0)[place < most], order[place < most]
            rows = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays([groups.take(rows), keys.take(rows), words.dictionary.take(words.indices.take(pa.array(kept))),
                                              pa.array(n, pa.int64())], [*batch.schema.names[:2], "code", "n"])

    return count


def comment_codes(df: DataFrame, label: str, key: str, text: str, min_comments: int = 10, min_mentions: int = 3,
                  n_quotes: int = 3, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Recurring tokens of each segment's comments with mentions, support and the earliest quotes.

    White space around a comment is removed, and one of white space alone does
    not count.  ``key`` is unique.  Quotes come from a per-(segment, code) top-k of
    keys, so no group's comments are gathered whole or copied to every token.
    """
    c = df.select(label, key, written(F.col(text)).alias("_t")).filter(F.col("_t").isNotNull())
    sizes = c.groupBy(label).agg(F.count(F.lit(1)).alias("_nc")).filter(F.col("_nc") >= min_comments)
    schema = T.StructType([df.schema[label], df.schema[key], T.StructField("code", T.StringType()), T.StructField("n", T.LongType())])
    codes = stable(c.select(label, key, F.array_distinct(tokens(F.col("_t"), stop_words)).alias("codes"))
                   .mapInArrow(_mentions(n_quotes), schema))
    counts = codes.groupBy(label, "code").agg(F.sum("n").alias("mentions")).join(sizes, label)
    counts = counts.filter(F.col("mentions") >= min_mentions)
    w = Window.partitionBy(label, "code").orderBy(key)
    first = codes.drop("n").withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n_quotes).join(counts.select(label, "code"), [label, "code"])
    quotes = first.join(c.select(key, "_t"), key).groupBy(label, "code").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "_t"))), lambda e: e["_t"]).alias("quotes"))
    out = counts.join(quotes, [label, "code"])
    return out.select(F.col(label).cast("int").alias("segment"), "code", F.col("mentions").cast("bigint").alias("mentions"),
                      (F.col("mentions") / F.col("_nc")).alias("support"), "quotes")


def representative_quotes(pool: DataFrame, label: str, key: str, person: str, text: str, dist: str,
                          pool_size: int = 15, n: int = 3, min_chars: int = 20) -> DataFrame:
    """Up to ``n`` verbatim comments per segment from the nearest non-outliers, one per person."""
    w = Window.partitionBy(label).orderBy(dist, key)
    p = pool.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= pool_size)
    p = p.filter(F.length(F.trim(F.col(text))) > min_chars)
    wp = Window.partitionBy(label, F.coalesce(F.col(person).cast("string"), F.concat(F.lit("#"), F.col(key).cast("string"))))
    p = p.withColumn("_first", F.row_number().over(wp.orderBy("_pos"))).filter(F.col("_first") == 1)
    p = p.withColumn("rank", F.row_number().over(Window.partitionBy(label).orderBy("_pos"))).filter(F.col("rank") <= n)
    return p.select(F.col(label).alias("segment"), F.col("rank").cast("int").alias("rank"), key, F.col(text).alias("quote"))


def sentiment_gaps(passages: DataFrame, scores: DataFrame, high: float = 0.6, low: float = 0.4,
                   low_mean: float = 2.5, high_mean: float = 3.5) -> DataFrame:
    """Constructs whose policy passages sound positive while the segment scores low, or the reverse.

    ``passages`` holds (construct_id, sentiment from 0 to 1, null if never scored);
    ``scores`` holds (segment, construct_id, mean) with the raw mean of the
    construct's primary item.  ``gap`` is null where the two agree.
    """
    policy = passages.groupBy("construct_id").agg(F.avg("sentiment").alias("policy_sentiment"), F.count("sentiment").alias("n_passages"))
    gap = (F.when((F.col("policy_sentiment") > high) & (F.col("mean") < low_mean), "POSITIVE_POLICY_LOW_EXPERIENCE")
           .when((F.col("policy_sentiment") < low) & (F.col("mean") > high_mean), "NEGATIVE_POLICY_HIGH_EXPERIENCE"))
    return scores.join(policy, "construct_id").select("segment", "construct_id", "mean", "policy_sentiment", "n_passages", gap.alias("gap"))
