"""Aligning follow-up responses as they arrive, and daily segment shares over them.

Everything a row needs is frozen before the stream starts: the saved model,
the kept baseline's means and sample SDs, and the kept baseline's medians
(a stream cannot know its own wave's median).  Screening, imputation and
alignment are then stateless projections; the only state is the set of recent
response ids (to drop repeats) and one counter row per open day window.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import quality as Q
from cohortlens.operators import screening as S
from cohortlens.operators import segments as SG
from cohortlens.operators.prepare import Scaler, apply_scaler, fit_scaler
from cohortlens.session import new_run_folder
from cohortlens.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, SurveySpec, Thresholds

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class FrozenBaseline:
    """Statistics of the kept baseline rows that scoring a new row needs."""

    scaler: Scaler
    medians: dict[str, float | None]
    model: SG.SegmentModel


def two_hurdle_kept(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rows not removed by the two-hurdle screen (long straight run and tiny spread together)."""
    f = S.flag_careless(df, spec, th, S.TWO_HURDLES, None, min_flags=2)
    return f.filter(~F.col("removed")).drop(*S.TWO_HURDLES, "n_flags", "removed")


def freeze_baseline(baseline: DataFrame, model: SG.SegmentModel, spec: SurveySpec = DEFAULT_SPEC,
                    th: Thresholds = DEFAULT_THRESHOLDS) -> FrozenBaseline:
    """Scaler (mean, sample SD) and medians of the kept baseline rows: one small aggregate each."""
    items = list(spec.items)
    kept = two_hurdle_kept(baseline, spec, th)
    sc = fit_scaler(kept, items, 1)
    row = kept.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in items]).first()
    return FrozenBaseline(sc, {c: row[c] for c in items}, model)


def align_rows(df: DataFrame, frozen: FrozenBaseline, spec: SurveySpec = DEFAULT_SPEC,
               th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Screen, impute with the frozen medians, standardise and align (stateless; batch or stream)."""
    items = list(spec.items)
    kept = two_hurdle_kept(df, spec, th)
    filled = kept.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(frozen.medians[c]))
                               for c in items})
    z = apply_scaler(filled, frozen.scaler, "z_", "raw")
    return SG.align(z, [f"z_{c}" for c in items], frozen.model, th.weak_fit_distance)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the data folder (a Parquet file or a folder of them) read as a file stream."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def aligned_stream(stream: DataFrame, frozen: FrozenBaseline, wave: int = 2,
                   spec: SurveySpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Aligned follow-up rows of a response stream, repeats of a response id dropped.

    Files may arrive in any order and any time late, so no watermark applies:
    the state keeps the id of every response of the wave, and no row is lost.
    """
    rows = stream.filter(F.col(spec.wave_col) == wave)
    rows = rows.dropDuplicates([spec.id_col])
    out = align_rows(rows, frozen, spec, th)
    return out.select(spec.id_col, spec.time_col, spec.arrival_col, "segment", "distance", "weak_fit")


def run_available(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Process everything available now into an append-only sink, resuming from the checkpoint.

    A new stream keeps its state on disk (RocksDB), so that it may outgrow the
    executors' memory.  A resumed one keeps the store it began with.
    """
    conf, store = df.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(store)
    conf.set(store, ROCKSDB)
    try:
        q = (df.writeStream.format(fmt).outputMode("append").option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        conf.set(store, before)


def daily_share_counts(aligned: DataFrame, segments: list[int], delay: str = "21 days",
                       time_col: str = "submitted_at") -> DataFrame:
    """Per UTC day window: total aligned rows and, per segment, rows and weak fits (one state row per day)."""
    g = aligned.withWatermark(time_col, delay).groupBy(F.window(time_col, "1 day").alias("w"))
    aggs = [F.count(F.lit(1)).alias("total")]
    for s in segments:
        aggs += [F.count_if(F.col("segment") == s).alias(f"n_{s}"),
                 F.count_if((F.col("segment") == s) & F.col("weak_fit")).alias(f"w_{s}")]
    return g.agg(*aggs)


def shares_long(counts: DataFrame, segments: list[int]) -> DataFrame:
    """(window_start, segment, n, share, weak_fit_n) for segments with rows in the window."""
    rows = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(f"n_{s}").alias("n"), F.col(f"w_{s}").alias("weak_fit_n"))
                     for s in segments])
    out = counts.select(F.col("w.start").alias("window_start"), "total", F.inline(rows))
    out = out.filter(F.col("n") > 0)
    return out.select("window_start", F.col("segment").cast("int").alias("segment"), F.col("n").cast("bigint").alias("n"),
                      (F.col("n") / F.col("total")).alias("share"), F.col("weak_fit_n").cast("bigint").alias("weak_fit_n"))


def new_run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """(sink, checkpoint) folders for a fresh run of the named stream."""
    base = new_run_folder(spark, f"streams/{name}")
    return f"{base}/sink", f"{base}/checkpoint"
