"""Comparing two waves: distribution drift and construct-level change.

Both tests start from per-(item, wave, value) counts, which stay tiny for
Likert items whatever the number of respondents; the ECDFs and moments are
computed on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import distributions as D


def ks_drift(df: DataFrame, items: list[str], wave: str = "wave", a: int = 1, b: int = 2,
             alpha: float = 0.01) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov D and asymptotic p per item between waves ``a`` and ``b``."""
    long = (df.filter(F.col(wave).isin(a, b))
            .select(wave, *[F.col(c).cast("double").alias(c) for c in items])
            .unpivot([wave], items, "item", "value").filter(F.col("value").isNotNull()))
    counts = long.groupBy("item", "value").agg(F.count_if(F.col(wave) == a).alias("_ca"),
                                               F.count_if(F.col(wave) == b).alias("_cb"))
    w_all = Window.partitionBy("item")
    w_cum = w_all.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = counts.select("item", F.sum("_ca").over(w_all).alias("n1"), F.sum("_cb").over(w_all).alias("n2"),
                      F.sum("_ca").over(w_cum).alias("_fa"), F.sum("_cb").over(w_cum).alias("_fb"))
    gap = F.abs(F.try_divide(F.col("_fa"), F.col("n1")) - F.try_divide(F.col("_fb"), F.col("n2")))
    d = e.groupBy("item").agg(F.first("n1").alias("n1"), F.first("n2").alias("n2"), F.max(gap).alias("d"))
    lam = F.col("d") * F.sqrt(F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")))
    d = d.withColumn("p", F.when((F.col("n1") > 0) & (F.col("n2") > 0), D.kolmogorov_pvalue(lam)))
    return d.select("item", F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"), "d", "p",
                    F.coalesce(F.col("p") < alpha, F.lit(False)).alias("drift"))


def construct_shift(df: DataFrame, codebook: DataFrame, items: list[str], wave: str = "wave", a: int = 1,
                    b: int = 2) -> DataFrame:
    """Cohen's d of each construct: change of the mean item mean over the pooled mean item SD."""
    long = (df.filter(F.col(wave).isin(a, b))
            .select(wave, *[F.col(c).cast("double").alias(c) for c in items])
            .unpivot([wave], items, "item", "value"))
    st = long.groupBy("item").agg(
        F.avg(F.when(F.col(wave) == a, F.col("value"))).alias("_m1"),
        F.avg(F.when(F.col(wave) == b, F.col("value"))).alias("_m2"),
        F.stddev_samp(F.when(F.col(wave) == a, F.col("value"))).alias("_s1"),
        F.stddev_samp(F.when(F.col(wave) == b, F.col("value"))).alias("_s2"))
    cb = codebook.select("construct_id", "construct_name", "item").dropDuplicates(["construct_id", "item"])
    j = cb.join(F.broadcast(st), "item", "left")
    c = j.groupBy("construct_id").agg(F.first("construct_name").alias("construct_name"),
                                      F.avg("_m1").alias("mean_1"), F.avg("_m2").alias("mean_2"),
                                      F.avg("_s1").alias("_s1"), F.avg("_s2").alias("_s2"))
    pooled = F.sqrt((F.col("_s1") * F.col("_s1") + F.col("_s2") * F.col("_s2")) / 2)
    d = F.when(pooled == 0, F.lit(0.0)).otherwise((F.col("mean_2") - F.col("mean_1")) / pooled)
    c = c.withColumn("d", d)
    band = (F.when(F.abs("d") < 0.2, "negligible").when(F.abs("d") < 0.5, "small")
            .when(F.abs("d") < 0.8, "medium").otherwise("large"))
    rank = F.row_number().over(Window.orderBy(F.abs("d").desc_nulls_last(), "construct_id"))
    return c.select("construct_id", "construct_name", "mean_1", "mean_2", "d", band.alias("band"),
                    rank.cast("int").alias("rank"))
