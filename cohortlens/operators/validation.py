"""Validating a segmentation: distances to centres, outliers, silhouettes, agreement.

Silhouettes are exact.  Respondents with the same answers and segment are
collapsed to one weighted row first, so the pairwise work is over distinct
answer vectors, not respondents (five 5-point items allow at most 3,125 of
them per segment).  The Gower silhouette needs no pairs at all, because each
feature's total distance to a segment follows from that segment's value counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import rowstats as R
from cohortlens.session import stable, written


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def segment_means(df: DataFrame, label: str, items: list[str]) -> DataFrame:
    return df.groupBy(label).agg(*[F.avg(F.col(c).cast("double")).alias(f"_c_{c}") for c in items])


def centroid_distance(df: DataFrame, label: str, items: list[str], out: str = "distance") -> DataFrame:
    """Euclidean distance of each row to the mean of its own segment (K-row table, broadcast)."""
    cent = segment_means(df, label, items)
    j = df.join(F.broadcast(cent), label)
    d = F.sqrt(_sum([(F.col(c).cast("double") - F.col(f"_c_{c}")) ** 2 for c in items]))
    return j.withColumn(out, d).drop(*[f"_c_{c}" for c in items])


def exact_percentile(df: DataFrame, col: str, q: float) -> DataFrame:
    """One-row table with the linearly interpolated ``q`` quantile of ``col``.

    The values are first reduced to (value, count) pairs, so the exact
    percentile runs over distinct values only.
    """
    hist = df.groupBy(col).agg(F.count(F.lit(1)).alias("_w"))
    return hist.agg(F.percentile(F.col(col), F.lit(q), F.col("_w")).alias("cut"))


def flag_outliers(df: DataFrame, dist: str = "distance", q: float = 0.90, digits: int = 9) -> DataFrame:
    """Distance rounded to ``digits``; outlier when strictly above the global ``q`` quantile."""
    df = df.withColumn(dist, F.round(F.col(dist), digits))
    cut = exact_percentile(df, dist, q)
    j = df.withColumn("_k", F.lit(1)).join(F.broadcast(cut.withColumn("_k", F.lit(1))), "_k").drop("_k")
    return j.withColumn("outlier", F.coalesce(F.col(dist) > F.col("cut"), F.lit(False)))


def item_ranges(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """max - min of each column over the table (a few numbers)."""
    r = df.agg(*[(F.max(c) - F.min(c)).alias(c) for c in cols]).first()
    return {c: (float(r[c]) if r[c] is not None else 0.0) for c in cols}


def gower_to_point(num: list[tuple[str, Column, float]], cats: list[tuple[str, Column]]) -> Column:
    """Gower distance of a row to one point: range-scaled numeric gaps plus categorical mismatches."""
    terms = [F.abs(F.col(c) - v) / F.lit(r) if r > 0 else F.lit(0.0) for c, v, r in num]
    terms += [F.when(F.coalesce(F.lower(F.trim(F.col(c))) == F.lower(F.trim(v)), F.lit(False)), 0.0).otherwise(1.0)
              for c, v in cats]
    return _sum(terms) / F.lit(float(len(num) + len(cats)))


# --- Silhouettes ---------------------------------------------------------------------------

def _silhouettes(sums: DataFrame, label: str, sizes: dict[int, int]) -> DataFrame:
    """Add a, b and s to rows whose ``_sums`` holds the total distance to every segment, in the order of ``sizes``."""
    segments = F.array(*[F.lit(s) for s in sizes])
    counts = F.array(*[F.lit(float(n)) for n in sizes.values()])
    own = F.array_position(segments, F.col(label)).cast("int")
    others = F.filter(F.arrays_zip(segments.alias("seg"), counts.alias("n"), F.col("_sums").alias("t")),
                      lambda e: e["seg"] != F.col(label))
    alone = F.element_at(counts, own) <= 1
    scored = sums.withColumns({
        "a": F.when(alone, 0.0).otherwise(F.element_at("_sums", own) / (F.element_at(counts, own) - 1)),
        "b": F.array_min(F.transform(others, lambda e: e["t"] / e["n"]))})
    larger = F.greatest("a", "b")
    return scored.withColumn("s", F.when(alone | F.col("b").isNull() | (larger == 0), 0.0)
                             .otherwise((F.col("b") - F.col("a")) / larger)).drop("_sums")


def _segment_sizes(df: DataFrame, label: str, weight: str = "1") -> dict[int, int]:
    return dict(sorted(map(tuple, df.groupBy(label).agg(F.sum(F.expr(weight))).collect())))


def euclidean_silhouette(df: DataFrame, label: str, items: list[str], keys: list[str], block: int = 5_000) -> DataFrame:
    """Exact Euclidean silhouette of every row: (keys..., label, a, b, s).

    Rows with equal answers and segment become one weighted vector.  The vectors
    are dealt into blocks of about ``block`` by hash, and a task adds up the
    distances between two blocks.  Rows that lack an item or the label take no part.
    """
    df = stable(df.select(*keys, label, *[F.col(c).cast("double").alias(c) for c in items]).dropna(subset=[label, *items]))
    vectors = stable(df.groupBy(label, *items).agg(F.count(F.lit(1)).alias("_w")))
    scored = written(_vector_silhouettes(vectors, label, items, block), "silhouettes")
    return df.join(scored, [label, *items]).select(*keys, label, "a", "b", "s")


def mean_silhouette(profiles: DataFrame, label: str, items: list[str], weight: str, block: int = 5_000) -> float | None:
    """Mean Euclidean silhouette of the rows behind a table of profiles, each of which stands for ``weight`` rows."""
    vectors = stable(profiles.groupBy(label, *items).agg(F.sum(weight).alias("_w")))
    scored = _vector_silhouettes(vectors, label, items, block).join(vectors, [label, *items])
    return scored.agg(F.try_divide(F.sum(F.col("s") * F.col("_w")), F.sum("_w"))).first()[0]


def _vector_silhouettes(vectors: DataFrame, label: str, items: list[str], block: int) -> DataFrame:
    """(label, items..., a, b, s) of distinct vectors that stand for ``_w`` rows each."""
    sizes = _segment_sizes(vectors, label, "_w")
    blocks = math.ceil(vectors.count() / block) or 1
    own, each = F.pmod(F.xxhash64(label, *items), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    place = {s: i for i, s in enumerate(sizes)}

    def add_up(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        x, y = rows[items].to_numpy(), others[items].to_numpy()
        weights = np.zeros((len(y), len(place)))
        weights[np.arange(len(y)), others[label].map(place).to_numpy(int)] = others["_w"]
        sums, step = np.zeros((len(x), len(place))), max(1, 2_000_000 // max(1, len(y)))
        for at in range(0, len(x), step):
            squares = sum((x[at:at + step, i, None] - y[:, i]) ** 2 for i in range(len(items)))
            sums[at:at + step] = np.sqrt(squares) @ weights
        return rows[[label, *items]].assign(_sums=pd.Series(list(sums), rows.index, object))

    rows = vectors.select("*", own.cast("int").alias("_row"), each.alias("_column")).groupBy("_row", "_column")
    others = vectors.select("*", own.cast("int").alias("_column"), each.alias("_row")).groupBy("_row", "_column")
    schema = T.StructType([*vectors.select(label, *items).schema, T.StructField("_sums", T.ArrayType(T.DoubleType()))])
    sums = rows.cogroup(others).applyInPandas(add_up, schema).groupBy(label, *items).agg(
        F.array(*[F.sum(F.col("_sums")[i]) for i in range(len(sizes))]).alias("_sums"))
    return _silhouettes(sums, label, sizes)


def gower_silhouette(df: DataFrame, label: str, zcols: list[str], cats: list[str], keys: list[str]) -> DataFrame:
    """Exact silhouette under Gower distance with table-wide z ranges: (keys..., label, a, b, s).

    Gower distance is a sum over features, so a row's total distance to a segment
    is the sum of its features' totals.  Those follow from the segment's value
    counts; no pairs of rows are formed.  A missing number adds no distance, and
    missing levels equal each other.
    """
    df = stable(df.select(*keys, label, *[F.col(c).cast("double").alias(c) for c in zcols],
                          *[R.norm_level(c, None).alias(c) for c in cats]))
    sizes, ranges = _segment_sizes(df, label), item_ranges(df, zcols)
    totals = [_numeric_totals(df, label, c, ranges[c], sizes) for c in zcols] + [
        _categorical_totals(df, label, c, sizes) for c in cats]
    features = [*zcols, *cats]
    totals = written(reduce(DataFrame.unionByName, [t.withColumn("_f", F.lit(i)) for i, t in enumerate(totals)]), "silhouettes")
    for i, c in enumerate(features):
        one = totals.filter(F.col("_f") == i).select(F.col("_x" if c in zcols else "_v").alias("_key"), F.col("_t").alias(f"_t{i}"))
        df = df.join(one, F.col(c).eqNullSafe(F.col("_key")), "left").drop("_key")
    sums = F.array(*[_sum([F.coalesce(F.col(f"_t{i}")[s], F.lit(0.0)) for i in range(len(features))]) / float(len(features))
                     for s in range(len(sizes))])
    return _silhouettes(df.select(*keys, label, sums.alias("_sums")), label, sizes)


def _value_counts(df: DataFrame, label: str, col: str, segments: Iterable[int]) -> DataFrame:
    """(v, _n0, _n1, ...): how often each value occurs in each segment."""
    return df.groupBy(F.col(col).alias("v")).agg(
        *[F.count_if(F.col(label) == s).alias(f"_n{i}") for i, s in enumerate(segments)])


def _numeric_totals(df: DataFrame, label: str, col: str, span: float, sizes: dict[int, int], bins: int = 1_000) -> DataFrame:
    """(_x, _v, _t): for each value of ``col``, the sum of |value - x| / span over each segment's members.

    Running counts and sums over the sorted values give the totals.  They run
    within ``bins`` equal intervals and start from the sums of the intervals before.
    """
    values = _value_counts(df.dropna(subset=[col]), label, col, sizes)
    low = values.agg(F.min("v")).first()[0] or 0.0
    parts = {f"_n{i}": F.col(f"_n{i}") for i in range(len(sizes))} | {f"_s{i}": F.col(f"_n{i}") * F.col("v") for i in range(len(sizes))}
    values = values.withColumns(parts | {"_bin": F.floor((F.col("v") - low) / (span or 1.0) * bins)})
    before, everything = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    intervals = values.groupBy("_bin").agg(*[F.sum(p).alias(p) for p in parts]).select(
        "_bin", *[F.coalesce(F.sum(p).over(before), F.lit(0)).alias(f"{p}_before") for p in parts],
        *[F.sum(p).over(everything).alias(f"{p}_all") for p in parts])
    within = Window.partitionBy("_bin").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = values.select("v", "_bin", *[F.sum(p).over(within).alias(p) for p in parts]).join(F.broadcast(intervals), "_bin")

    def total(i: int) -> Column:
        n, s = (F.col(f"{p}{i}") + F.col(f"{p}{i}_before") for p in ("_n", "_s"))
        return (F.col("v") * (2 * n - F.col(f"_n{i}_all")) + F.col(f"_s{i}_all") - 2 * s) / (span or 1.0)

    return running.select(F.col("v").alias("_x"), F.lit(None).cast("string").alias("_v"), F.array(*map(total, range(len(sizes)))).alias("_t"))


def _categorical_totals(df: DataFrame, label: str, col: str, sizes: dict[int, int]) -> DataFrame:
    """(_x, _v, _t): for each level of ``col``, the members of each segment that have another level."""
    others = F.array(*[(F.lit(n) - F.col(f"_n{i}")).cast("double") for i, n in enumerate(sizes.values())])
    return _value_counts(df, label, col, sizes).select(F.lit(None).cast("double").alias("_x"), F.col("v").alias("_v"), others.alias("_t"))


def silhouette_band(mean_s: Column) -> Column:
    return (F.when(mean_s > 0.70, "EXCELLENT").when(mean_s > 0.50, "GOOD").when(mean_s > 0.25, "FAIR")
            .otherwise("POOR"))


def silhouette_summary(scored: DataFrame, label: str, metric: str) -> DataFrame:
    """Mean silhouette and negative share per segment and overall (segment NULL)."""
    g = scored.rollup(label).agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_s"),
                                 (100.0 * F.avg((F.col("s") < 0).cast("double"))).alias("pct_negative"),
                                 F.grouping(label).alias("_g"))
    return g.select(F.when(F.col("_g") == 0, F.col(label)).cast("int").alias("segment"), "n", "mean_s",
                    "pct_negative", silhouette_band(F.col("mean_s")).alias("band"), F.lit(metric).alias("metric"))


def adjusted_rand(df: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of two labellings from their contingency table (one row)."""
    def c2(x):
        return x.cast("double") * (x.cast("double") - 1) / 2
    cont = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_n"))
    ra = cont.groupBy(a).agg(F.sum("_n").alias("_m")).agg(F.sum(c2(F.col("_m"))).alias("_sa"))
    rb = cont.groupBy(b).agg(F.sum("_n").alias("_m")).agg(F.sum(c2(F.col("_m"))).alias("_sb"))
    ix = cont.agg(F.sum(c2(F.col("_n"))).alias("_ix"), F.sum("_n").alias("n"))
    k = F.lit(1)
    j = ix.withColumn("_k", k).join(ra.withColumn("_k", k), "_k").join(rb.withColumn("_k", k), "_k")
    expected = F.col("_sa") * F.col("_sb") / c2(F.col("n"))
    maximum = (F.col("_sa") + F.col("_sb")) / 2
    ari = F.when(maximum - expected == 0, F.lit(1.0)).otherwise((F.col("_ix") - expected) / (maximum - expected))
    j = j.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), ari.alias("ari"))
    return j.withColumn("band", F.when(F.col("ari") > 0.65, "STRONG").when(F.col("ari") > 0.30, "MODERATE")
                        .otherwise("WEAK"))


def label_crosswalk(df: DataFrame, a: str, b: str, out_a: str = "segment", out_b: str = "pilot_segment") -> DataFrame:
    """Contingency of two labellings with row shares and each row label's dominant counterpart."""
    cont = df.groupBy(F.col(a).alias(out_a), F.col(b).alias(out_b)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(out_a)
    rank = F.row_number().over(w.orderBy(F.col("n").desc(), F.col(out_b)))
    c = cont.select(out_a, out_b, "n", (F.col("n") / F.sum("n").over(w)).alias("row_share"), (rank == 1).alias("dominant"))
    dom_share = F.max(F.when(F.col("dominant"), F.col("row_share"))).over(w)
    return c.withColumn("alignment", F.when(dom_share >= 0.5, "STRONG").otherwise("WEAK"))


def grade(mean_s: Column) -> Column:
    return F.when(mean_s > 0.50, "A").when(mean_s > 0.25, "B").when(mean_s > 0, "C").otherwise("D")


def outlier_contrast(df: DataFrame, flag: str, items: list[str]) -> DataFrame:
    """Mean of each item for flagged rows and the rest, and their difference."""
    long = df.select(flag, *[F.col(c).cast("double").alias(c) for c in items]).unpivot([flag], items, "item", "v")
    g = long.groupBy("item").agg(F.avg(F.when(F.col(flag), F.col("v"))).alias("mean_outlier"),
                                 F.avg(F.when(~F.col(flag), F.col("v"))).alias("mean_rest"))
    return g.withColumn("difference", F.col("mean_outlier") - F.col("mean_rest"))


def score_histogram(df: DataFrame, col: str, by: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of ``col`` per group, the maximum in the last bin, empty bins with n = 0."""
    rng = df.groupBy(by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    j = df.join(F.broadcast(rng), by)
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(col) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = j.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    g = grid.join(counts, [by, "bin"], "left")
    return g.select(F.col(by).cast("int").alias("segment"), F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("_lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def closest_overlaps(df: DataFrame, group: str, other: str) -> DataFrame:
    """(group, overlap): the highest Jaccard overlap of each group's rows with those of any group of ``other``.

    A row may lack either label.  A group without shared rows has an overlap of 0.
    """
    pairs = df.groupBy(group, other).agg(F.count(F.lit(1)).alias("_n"))
    own, others = (F.sum("_n").over(Window.partitionBy(c)) for c in (group, other))
    share = F.when(F.col(other).isNull(), 0.0).otherwise(F.col("_n") / (F.col("_own") + F.col("_others") - F.col("_n")))
    return (pairs.withColumns({"_own": own, "_others": others}).filter(F.col(group).isNotNull())
            .groupBy(group).agg(F.max(share).alias("overlap")))


def contradictions(silhouette: float | None, ari: float | None, ambiguous_pct: float | None, new_overlap: float | None,
                   weak_overlap: float | None) -> list[tuple]:
    """(severity, check, value, other value, fired) for each way in which segments and mixture profiles can disagree.

    ``new_overlap`` is the closest overlap of a new segment with a profile, and
    ``weak_overlap`` that of weak fits with ambiguous respondents.  A check
    without its figures does not fire.
    """
    def under(x: float | None, limit: float) -> bool:
        return x is not None and x < limit

    def over(x: float | None, limit: float) -> bool:
        return x is not None and x > limit

    return [
        ("HIGH", "silhouette above 0.50 with ARI under 0.30", silhouette, ari, over(silhouette, 0.50) and under(ari, 0.30)),
        ("MEDIUM", "ARI under 0.40 with over 20% ambiguous", ari, ambiguous_pct, under(ari, 0.40) and over(ambiguous_pct, 20)),
        ("MEDIUM", "a new segment overlaps every profile by under 0.30", new_overlap, None, under(new_overlap, 0.30)),
        ("LOW", "weak-fit and ambiguous sets overlap under 0.20", weak_overlap, None, under(weak_overlap, 0.20)),
    ]
