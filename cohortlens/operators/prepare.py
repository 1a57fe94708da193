"""Schema harmonisation and standardisation.

Standardisation is split into ``fit_scaler`` (one aggregate: a mean and SD per
item, a few numbers) and ``apply_scaler`` (a projection with those numbers as
literals), so the same frozen statistics serve a batch, a later wave or a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    items: tuple[str, ...]
    means: tuple[float | None, ...]
    sds: tuple[float | None, ...]
    ddof: int

    def as_rows(self) -> list[tuple]:
        return [(c, m, s, self.ddof) for c, m, s in zip(self.items, self.means, self.sds)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.as_rows(), "item string, mean double, sd double, ddof int")

    @staticmethod
    def from_frame(df: DataFrame, items: list[str] | None = None) -> "Scaler":
        rows = {r["item"]: r for r in df.collect()}
        order = items or sorted(rows)
        return Scaler(tuple(order), tuple(rows[c]["mean"] for c in order), tuple(rows[c]["sd"] for c in order),
                      int(next(iter(rows.values()))["ddof"]) if rows else 0)


def fit_scaler(df: DataFrame, items: list[str], ddof: int = 0) -> Scaler:
    """Mean and SD (population when ddof = 0, sample when 1) per item, NULLs ignored."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for c in items:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), sd(F.col(c).cast("double")).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    return Scaler(tuple(items), tuple(r[f"m_{c}"] for c in items), tuple(r[f"s_{c}"] for c in items), ddof)


def z_expr(col: str, mean: float | None, sd: float | None, zero_sd: str = "zero") -> F.Column:
    """(x - mean) / sd; when sd is 0 (or undefined) the value is 0 or the raw x."""
    x = F.col(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if sd is None or sd == 0:
        return F.when(x.isNotNull(), F.lit(0.0)) if zero_sd == "zero" else x
    return (x - F.lit(float(mean))) / F.lit(float(sd))


def apply_scaler(df: DataFrame, scaler: Scaler, prefix: str = "z_", zero_sd: str = "zero",
                 replace: bool = False) -> DataFrame:
    """Add (or replace) z-score columns."""
    cols = {}
    for c, m, s in zip(scaler.items, scaler.means, scaler.sds):
        cols[c if replace else f"{prefix}{c}"] = z_expr(c, m, s, zero_sd)
    return df.withColumns(cols)


def standardize(df: DataFrame, items: list[str], ddof: int = 0, prefix: str = "z_",
                skip_if_standard: bool = True) -> DataFrame:
    """z-scores from the table's own statistics.

    When every item already has |mean| < 0.01 and |sample SD - 1| < 0.01 the
    values are copied unchanged.
    """
    sc = fit_scaler(df, items, ddof)
    if skip_if_standard:
        samp = fit_scaler(df, items, 1)
        if all(m is not None and abs(m) < 0.01 and s is not None and abs(s - 1) < 0.01
               for m, s in zip(samp.means, samp.sds)):
            return df.withColumns({f"{prefix}{c}": F.col(c).cast("double") for c in items})
    return apply_scaler(df, sc, prefix)


def harmonize_wave(df: DataFrame, required: list[str], aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename aliased columns to their standard names and fail when a required one is missing."""
    aliases = aliases or {}
    ren = {a: s for a, s in aliases.items() if a in df.columns and s not in df.columns}
    out = df.withColumnsRenamed(ren) if ren else df
    missing = [c for c in required if c not in out.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return out
