"""Streaming jobs over arriving follow-up responses.

Each job runs its stream over everything available (resuming from its
checkpoint), then returns the sink it wrote as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.alignment import saved_model
from cohortlens.sources.tables import responses
from cohortlens.streaming import align as ST


def frozen_baseline(spark: SparkSession, data_dir: str) -> ST.FrozenBaseline:
    base = responses(spark, data_dir, 1)
    return ST.freeze_baseline(base, saved_model(spark, data_dir))


def run_align_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Align the arriving wave-2 responses into the sink (append, exactly once per response id)."""
    frozen = frozen_baseline(spark, data_dir)
    stream = ST.read_table_stream(spark, data_dir, "responses", max_files)
    ST.run_available(ST.aligned_stream(stream, frozen), sink, checkpoint)


def stream_align_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up responses aligned as they arrive, with frozen baseline statistics."""
    sink, ck = ST.new_run_dirs(spark, "align")
    run_align_stream(spark, data_dir, sink, ck)
    return spark.read.parquet(sink).select("response_id", "segment", "distance", "weak_fit")


def run_share_stream(spark: SparkSession, aligned_sink: str, sink: str, checkpoint: str,
                     segments: list[int], input_ended: bool = False) -> None:
    """Daily segment counts over the aligned sink, read as a stream, with 21 days of allowed lateness.

    A window is written once, when it closes. Windows that are still open when
    the input ends are closed by a last row without a segment, so far ahead in
    time that their lateness has passed; its own window never closes.
    """
    rows = spark.read.parquet(aligned_sink).select("submitted_at", "segment", "weak_fit")
    ends = f"{checkpoint}-input-end"
    rows.limit(0).write.mode("append").parquet(ends)
    if input_ended:
        rows.agg((F.max("submitted_at") + F.expr("INTERVAL 23 DAYS")).alias("submitted_at")).select(
            "submitted_at", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("boolean").alias("weak_fit")) \
            .filter("submitted_at is not null").write.mode("append").parquet(ends)
    aligned = spark.readStream.schema(spark.read.parquet(aligned_sink).schema).parquet(aligned_sink).select(*rows.columns)
    stream = aligned.unionByName(spark.readStream.schema(rows.schema).parquet(ends))
    ST.run_available(ST.daily_share_counts(stream, segments, "21 days"), sink, checkpoint)


def stream_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily segment counts, shares and weak fits of arriving follow-up responses by event time."""
    model = saved_model(spark, data_dir)
    a_sink, a_ck = ST.new_run_dirs(spark, "align")
    run_align_stream(spark, data_dir, a_sink, a_ck)
    s_sink, s_ck = ST.new_run_dirs(spark, "shares")
    run_share_stream(spark, a_sink, s_sink, s_ck, model.segments, input_ended=True)
    return ST.shares_long(spark.read.parquet(s_sink), model.segments)
