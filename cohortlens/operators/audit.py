"""Audit trail: append-only entries per step, with summary and flat export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIT_SCHEMA = ("entry_id bigint, logged_at timestamp, run_id string, phase string, agent string, "
                "action string, details map<string,string>")


def entries_from(summary: DataFrame, run_id: str, phase: str, agent: str,
                 details: dict[str, F.Column], action: str | None = None) -> DataFrame:
    """One audit entry per row of a (small) summary table, details as a string map."""
    kv = []
    for k, v in details.items():
        kv += [F.lit(k), v.cast("string")]
    return summary.select(
        F.xxhash64(F.lit(run_id), F.lit(phase), F.lit(agent), *[v.cast("string") for v in details.values()])
        .alias("entry_id"),
        F.current_timestamp().alias("logged_at"), F.lit(run_id).alias("run_id"), F.lit(phase).alias("phase"),
        F.lit(agent).alias("agent"), F.lit(action or f"{phase}:{agent}").alias("action"),
        F.map_from_arrays(F.array(*kv[0::2]), F.array(*kv[1::2])).alias("details"))


def step_entries(run_id: str, phase: str, steps: dict[str, tuple[DataFrame, dict[str, F.Column]]]) -> DataFrame:
    """The entries of several steps: for each step's name, its small summary table and the details to keep."""
    return reduce(DataFrame.unionByName,
                  [entries_from(summary, run_id, phase, step, details) for step, (summary, details) in steps.items()])


def append_entries(entries: DataFrame, path: str) -> None:
    """Append entries to the audit table at ``path`` (Parquet)."""
    entries.write.mode("append").parquet(path)


def audit_summary(log: DataFrame) -> DataFrame:
    """Entries per lower-cased phase and overall (phase NULL), with agents, runs and time span."""
    log = log.dropDuplicates(["entry_id"]).withColumn("phase", F.lower("phase"))
    g = log.rollup("phase").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sort_array(F.collect_set("agent")).alias("agents"),
        F.count_distinct("run_id").alias("n_runs"), F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"), F.sort_array(F.collect_set("phase")).alias("phases"),
        F.grouping("phase").alias("_overall"))
    return g.select(
        F.when(F.col("_overall") == 0, F.col("phase")).alias("phase"), "n_entries", "agents", "n_runs",
        "first_at", "last_at", "phases")


# Detail keys the pipeline writes, in the order their columns are exported.
DETAIL_KEYS = ["rows_in", "rows_out", "threshold", "decision", "reviewer", "note", "k", "metric"]


def audit_wide(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One ``detail_<key>`` column per details key.

    Keys are found from the data when not given (a distinct set of map keys,
    small whatever the log size): the standard keys first in their usual order,
    any others after them alphabetically.
    """
    log = log.dropDuplicates(["entry_id"])
    if keys is None:
        found = {r[0] for r in log.select(F.explode(F.map_keys("details"))).distinct().collect()}
        keys = [k for k in DETAIL_KEYS if k in found] + sorted(found - set(DETAIL_KEYS))
    base = ["entry_id", "logged_at", "run_id", "phase", "agent", "action"]
    return log.select(*base, *[F.col("details").getItem(k).alias(f"detail_{k}") for k in keys])


# The phases of a run, in order; a person has to approve each one before the next begins.
PHASES = ("ingest", "discover", "ground", "narrate")
DECISIONS = ("approved", "rejected", "halted")


def gate_compliance(log: DataFrame, phases: tuple[str, ...] = PHASES) -> DataFrame:
    """Per run and gated phase: entries logged while the phase before it was not approved.

    What counts for an entry is the latest earlier decision on the phase before
    its own.  The first phase has no gate.  Entries are compared within an hour
    of their run, and each hour starts from the decisions that stood before it,
    so one long run is shared out over many tasks.
    """
    phase, hour = F.lower("phase"), F.date_trunc("hour", "logged_at")
    log = (log.select("entry_id", "logged_at", "run_id", phase.alias("phase"), "action", hour.alias("_hour"))
           .filter(F.col("phase").isin(*phases)).repartition("run_id", "_hour").dropDuplicates(["run_id", "_hour", "entry_id"]))
    decided = {p: F.when((F.col("phase") == p) & F.col("action").isin(*DECISIONS), F.col("action")) for p in phases[:-1]}
    place = F.struct("logged_at", "entry_id", "action")
    hours = log.groupBy("run_id", "_hour").agg(*[F.max(F.when(d.isNotNull(), place))["action"].alias(p) for p, d in decided.items()])

    def latest(value: F.Column, window: Window) -> F.Column:
        return F.last(value, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    before = hours.select("run_id", "_hour", *[latest(F.col(p), Window.partitionBy("run_id").orderBy("_hour")).alias(f"_before_{p}")
                                               for p in decided])
    within = Window.partitionBy("run_id", "_hour").orderBy("logged_at", "entry_id")
    entries = log.withColumns({f"_{p}": latest(d, within) for p, d in decided.items()}).join(before, ["run_id", "_hour"], "left")
    gate = F.coalesce(*[F.when(F.col("phase") == after, F.coalesce(f"_{p}", f"_before_{p}", F.lit("none")))
                        for p, after in zip(phases, phases[1:])])
    uncovered = gate != "approved"
    return entries.filter(gate.isNotNull()).groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(uncovered).alias("n_uncovered"),
        F.min(F.when(uncovered, F.col("logged_at"))).alias("first_uncovered_at")).withColumn(
        "status", F.when(F.col("n_uncovered") == 0, "OK").otherwise("VIOLATION"))
