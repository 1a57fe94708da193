"""Loading a raw survey export in which every field arrives as text.

``parse_upload`` harmonises column names, parses every field and marks the
first invalid one per line; ``ingest`` splits the lines into typed responses
and a quarantine, and ``append_new`` adds typed rows to a response store
without repeating lines already stored, so re-running over the same files adds
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Export names that differ from the survey's standard names.
EXPORT_ALIASES = {"trust_leaders": "trust_leadership", "level": "job_level"}

ITEM_FIELDS = ["cared_about", "excited", "helpful_info", "trust_leadership", "morale"]
CHECK_FIELDS = ["attention_check_1", "attention_check_2"]
CAT_FIELDS = ["business_unit", "job_level", "flsa", "tenure"]
LINE_KEYS = ["source_file", "line_no"]
REQUIRED = [*LINE_KEYS, "response_ref", "person_ref", "team_code", "submitted_at", *CAT_FIELDS, *ITEM_FIELDS,
            *CHECK_FIELDS, "duration_s", "comments"]

# Order in which fields are validated; a quarantined line reports the first failing one
# under its export name.
VALIDATION_ORDER = ["submitted_at", *ITEM_FIELDS, *CHECK_FIELDS, "duration_s"]

# Accepted timestamp layouts (read as UTC): the regular expression each must match and its pattern.
TIMESTAMP_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", "yyyy-MM-dd HH:mm"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "dd/MM/yyyy HH:mm"),
]
WHOLE_NUMBER = r"^[0-9]+(\.0)?$"
NULL_TOKENS = ["", "na", "n/a"]


def harmonize(df: DataFrame, aliases: dict[str, str] = EXPORT_ALIASES, required: list[str] = REQUIRED) -> DataFrame:
    """Rename export aliases to standard names; fail when a required column is missing."""
    ren = {a: s for a, s in aliases.items() if a in df.columns and s not in df.columns}
    out = df.withColumnsRenamed(ren) if ren else df
    missing = [c for c in required if c not in out.columns]
    if missing:
        raise ValueError(f"export lacks required columns: {missing}")
    return out


def clean_text(c: Column) -> Column:
    """Trimmed text; empty, 'NA' and 'n/a' (any case) become NULL."""
    t = F.trim(c)
    return F.when(t.isNull() | F.lower(t).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def parse_timestamp(c: Column) -> Column:
    cases = None
    for rx, fmt in TIMESTAMP_FORMATS:
        parsed = F.try_to_timestamp(c, F.lit(fmt))
        cases = F.when(c.rlike(rx), parsed) if cases is None else cases.when(c.rlike(rx), parsed)
    return cases


def parse_whole(c: Column, lo: int | None = None, hi: int | None = None) -> tuple[Column, Column]:
    """(value, valid): NULL is valid; otherwise digits with an optional '.0', within [lo, hi]."""
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    v = F.when(c.rlike(WHOLE_NUMBER), digits.try_cast("int"))
    ok = c.isNull() | v.isNotNull()
    if lo is not None:
        ok = c.isNull() | (v.isNotNull() & (v >= lo) & (v <= hi))
    return v, ok


def parse_upload(raw: DataFrame) -> DataFrame:
    """One row per distinct line with typed fields, ``reason`` (first invalid field) and ``bad_value``."""
    export_name = {v: k for k, v in EXPORT_ALIASES.items()}
    df = harmonize(raw).dropDuplicates(LINE_KEYS)
    cleaned = {c: clean_text(F.col(c)) for c in REQUIRED if c not in LINE_KEYS}
    out = df.select(*LINE_KEYS, *[F.col(c).alias(f"_raw_{c}") for c in VALIDATION_ORDER],
                    *[v.alias(c) for c, v in cleaned.items()])
    typed, valid = {}, {}
    ts = parse_timestamp(F.col("submitted_at"))
    typed["submitted_at"], valid["submitted_at"] = ts, ts.isNotNull()
    for c in ITEM_FIELDS + CHECK_FIELDS:
        typed[c], valid[c] = parse_whole(F.col(c), 1, 5)
    typed["duration_s"], valid["duration_s"] = parse_whole(F.col("duration_s"))
    reason, bad = None, None
    for c in VALIDATION_ORDER:
        bad_now = ~F.coalesce(valid[c], F.lit(False))
        name = F.lit(export_name.get(c, c))
        reason = F.when(bad_now, name) if reason is None else reason.when(bad_now, name)
        bad = F.when(bad_now, F.col(f"_raw_{c}")) if bad is None else bad.when(bad_now, F.col(f"_raw_{c}"))
    comments = F.col("comments")
    unquoted = F.when((F.length(comments) >= 2) & comments.startswith('"') & comments.endswith('"'),
                      F.expr("substring(comments, 2, length(comments) - 2)")).otherwise(comments)
    return out.select(
        *LINE_KEYS, F.col("response_ref"),
        F.when(F.col("person_ref").rlike(r"^[0-9]+$"), F.col("person_ref").try_cast("bigint")).alias("person_id"),
        F.regexp_extract("team_code", r"^T([0-9]+)$", 1).try_cast("bigint").alias("team_id"),
        F.lit(3).alias("wave"), typed["submitted_at"].alias("submitted_at"), *CAT_FIELDS,
        *[typed[c].alias(c) for c in ITEM_FIELDS + CHECK_FIELDS], typed["duration_s"].alias("duration_s"),
        unquoted.alias("comments"), reason.alias("reason"), bad.alias("bad_value"))


@dataclass
class Ingested:
    responses: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest(raw: DataFrame) -> Ingested:
    """Typed rows of valid lines, the quarantine of invalid ones and (read, kept, quarantined) counts."""
    parsed = parse_upload(raw)
    ok = parsed.filter(F.col("reason").isNull()).drop("reason", "bad_value")
    bad = parsed.filter(F.col("reason").isNotNull()).select(*LINE_KEYS, "reason", "bad_value")
    counts = parsed.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("reason").isNull()).alias("rows_kept"),
                        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"))
    return Ingested(ok, bad, counts)


def append_new(rows: DataFrame, store_path: str, keys: list[str] = LINE_KEYS) -> None:
    """Append to the Parquet store at ``store_path`` only the lines it does not hold yet.

    The new lines are found with an anti join on the line keys, so running the
    load twice over the same files leaves the store unchanged.
    """
    spark = rows.sparkSession
    try:
        existing = spark.read.parquet(store_path).select(*keys)
    except AnalysisException:
        existing = None
    # The store's file list is fixed when the plan is made, so the files being
    # appended are not read back; an append commits only when the job succeeds.
    new = rows if existing is None else rows.join(existing, keys, "left_anti")
    new.write.mode("append").parquet(store_path)
