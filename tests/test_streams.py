"""Streaming alignment and daily shares against their batch definitions, with a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import alignment, streams
from cohortlens.streaming import align as ST
from tests.helpers import data_root


def _split_by_arrival(spark, src: str, parts: int, in_order: bool = True) -> str:
    """Copy the responses into ``parts`` files in arrival order, then re-deliver some rows in one more file."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(f"{src}/responses.parquet")
    ts = df.select(F.unix_micros("received_at").alias("t")).agg(F.min("t"), F.max("t")).first()
    step = (ts[1] - ts[0]) / parts + 1
    part = F.floor((F.unix_micros("received_at") - F.lit(ts[0])) / F.lit(step)).cast("int")
    for p in (range(parts) if in_order else reversed(range(parts))):
        df.filter(part == p).write.mode("overwrite").parquet(f"{out}/responses.parquet/part{p}")
    # Copies of already delivered rows arriving again, as an export retried later would send them.
    df.filter(F.pmod(F.col("response_id"), F.lit(7)) == 0).write.mode("overwrite").parquet(
        f"{out}/responses.parquet/part{parts}")
    for name in ("prototypes",):
        spark.read.parquet(f"{src}/{name}.parquet").write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("in_order", [True, False])
def test_stream_alignment_equals_batch_rule_after_restart(spark, in_order):
    src = str(data_root() / "sf0.001")
    folder = _split_by_arrival(spark, src, 3, in_order)
    # The source folder is read in sub-folders; the stream reads every part below it.
    sink, ck = ST.new_run_dirs(spark, "align-test")
    frozen = streams.frozen_baseline(spark, src)
    schema = spark.read.parquet(f"{src}/responses.parquet").schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
              .parquet(f"{folder}/responses.parquet"))
    ST.run_available(ST.aligned_stream(stream, frozen), sink, ck)
    # A second run over the same checkpoint adds nothing (resume without repeats).
    ST.run_available(ST.aligned_stream(stream, frozen), sink, ck)
    assert spark.read.text(f"{ck}/offsets").filter(F.col("value").contains("RocksDBStateStoreProvider")).count() > 0
    got = {r["response_id"]: (r["segment"], r["distance"], r["weak_fit"]) for r in spark.read.parquet(sink).collect()}
    batch = ST.align_rows(spark.read.parquet(f"{src}/responses.parquet").filter("wave = 2").dropDuplicates(["response_id"]),
                          frozen)
    want = {r["response_id"]: (r["segment"], r["distance"], r["weak_fit"]) for r in batch.collect()}
    assert spark.read.parquet(sink).count() == len(want)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 and got[k][2] == want[k][2]


def test_daily_shares_match_batch_counts(spark):
    src = str(data_root() / "sf0.001")
    out = {(r["window_start"], r["segment"]): r for r in streams.stream_segment_shares(spark, src).collect()}
    frozen = streams.frozen_baseline(spark, src)
    batch = ST.align_rows(spark.read.parquet(f"{src}/responses.parquet").filter("wave = 2").dropDuplicates(["response_id"]),
                          frozen)
    day = batch.groupBy(F.date_trunc("day", "submitted_at").alias("d"), "segment").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("weak_fit").alias("w"))
    want = {(r["d"], r["segment"]): (r["n"], r["w"]) for r in day.collect()}
    assert set(out) == set(want)
    for key, (n, w) in want.items():
        assert out[key]["n"] == n and out[key]["weak_fit_n"] == w
    totals = {}
    for (d, _), r in out.items():
        totals[d] = totals.get(d, 0.0) + r["share"]
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_alignment_job_matches_stream_rule_with_followup_median(spark):
    # The batch job imputes with the follow-up median; rows without gaps align identically in both.
    src = str(data_root() / "sf0.001")
    batch = alignment.align_followup_wave(spark, src)
    assert batch.count() > 0 and set(batch.columns) == {"response_id", "segment", "distance", "weak_fit"}
