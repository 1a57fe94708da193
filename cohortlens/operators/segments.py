"""Saved segment models and scoring respondents against them.

A segment model is a handful of prototypes: per segment a centre in z units
for each item, a modal level for each categorical, and one categorical weight
(gamma).  It is model-sized (K rows), so it is read once and its numbers enter
the plan as literals; scoring a row is then a pure projection that runs inside
whole-stage code generation with no shuffle, in batch or in a stream.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import rowstats as R


@dataclass(frozen=True)
class Prototype:
    segment: int
    centre: tuple[float, ...]
    modes: tuple[str | None, ...]


@dataclass(frozen=True)
class SegmentModel:
    model_id: str
    items: tuple[str, ...]
    cats: tuple[str, ...]
    gamma: float
    prototypes: tuple[Prototype, ...]

    @property
    def k(self) -> int:
        return len(self.prototypes)

    @property
    def segments(self) -> list[int]:
        return [p.segment for p in self.prototypes]

    def to_frame(self, spark) -> DataFrame:
        """The model as a table: one row per segment with its centre and modes."""
        rows = [(self.model_id, p.segment, self.gamma, *p.centre, *p.modes) for p in self.prototypes]
        schema = ", ".join(["model_id string", "segment int", "gamma double",
                            *[f"`{c}` double" for c in self.items], *[f"`{c}` string" for c in self.cats]])
        return spark.createDataFrame(rows, schema)


def latest_model(prototypes: DataFrame, items: list[str], cats: list[str], model_id: str | None = None,
                 earliest: bool = False) -> SegmentModel:
    """The saved model with the latest ``saved_at`` (the earliest, or the one named), as a K-row model.

    Only the chosen model's rows reach the Spark driver: the filter runs in Spark and
    the result is one row per segment.
    """
    df = prototypes
    if model_id is None:
        latest = df.agg(F.min("saved_at") if earliest else F.max("saved_at")).first()[0]
        df = df.filter(F.col("saved_at") == F.lit(latest))
    else:
        df = df.filter(F.col("model_id") == model_id)
    rows = df.dropDuplicates(["model_id", "segment"]).orderBy("segment").collect()
    if not rows:
        raise ValueError("no saved segment model found")
    protos = tuple(Prototype(int(r["segment"]), tuple(float(r[c]) for c in items),
                             tuple(r[c] for c in cats)) for r in rows)
    return SegmentModel(rows[0]["model_id"], tuple(items), tuple(cats), float(rows[0]["gamma"]), protos)


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def mismatches(cats: list[str] | tuple[str, ...], modes: tuple[str | None, ...], null_differs: bool = True) -> Column:
    """Number of categoricals whose trimmed, lower-cased value differs from the mode."""
    terms = []
    for c, m in zip(cats, modes):
        v = F.lower(F.trim(F.col(c)))
        mode = None if m is None else m.strip().lower()
        same = v == F.lit(mode) if mode is not None else F.lit(False)
        terms.append(F.when(F.coalesce(same, F.lit(not null_differs)), 0).otherwise(1))
    return _sum(terms) if terms else F.lit(0)


def squared_gap(zcols: list[str], centre: tuple[float, ...]) -> Column:
    return _sum([(F.col(z) - F.lit(c)) * (F.col(z) - F.lit(c)) for z, c in zip(zcols, centre)])


def nearest(candidates: list[tuple[Column, int]], value_name: str) -> Column:
    """struct(value, segment) of the smallest value, ties to the lower segment."""
    arr = F.array(*[F.struct(v.cast("double").alias(value_name), F.lit(s).alias("segment"))
                    for v, s in candidates])
    return F.array_min(arr)


def prototype_cost(zcols: list[str], model: SegmentModel, p: Prototype) -> Column:
    """Squared z distance plus gamma times categorical mismatches."""
    return squared_gap(zcols, p.centre) + F.lit(model.gamma) * mismatches(model.cats, p.modes)


def assign_by_cost(df: DataFrame, zcols: list[str], model: SegmentModel) -> DataFrame:
    """Add ``segment`` and ``cost`` of the nearest prototype."""
    best = nearest([(prototype_cost(zcols, model, p), p.segment) for p in model.prototypes], "cost")
    return df.withColumn("_best", best).withColumns(
        {"segment": F.col("_best.segment"), "cost": F.col("_best.cost")}).drop("_best")


def composite_distance_expr(zcols: list[str], model: SegmentModel, p: Prototype) -> Column:
    """p/(p+c) * Euclidean/sqrt(p) + c/(p+c) * mismatch share; a NULL categorical differs."""
    np_, nc = len(zcols), len(model.cats)
    euclid = F.sqrt(squared_gap(zcols, p.centre)) / F.lit(math.sqrt(np_))
    mis = mismatches(model.cats, p.modes).cast("double") / F.lit(float(nc)) if nc else F.lit(0.0)
    return F.lit(np_ / (np_ + nc)) * euclid + F.lit(nc / (np_ + nc)) * mis


def _distribution(values: list[Column]) -> list[Column]:
    """Shift a vector by its minimum, add 1e-10 and scale to sum 1."""
    lo = F.least(*values)
    shifted = [v - lo + F.lit(1e-10) for v in values]
    total = _sum(shifted)
    return [s / total for s in shifted]


def jensen_shannon(a: list[Column], b: list[Column]) -> Column:
    """Jensen-Shannon distance (natural log) between two vectors turned into distributions."""
    P, Q = _distribution(a), _distribution(b)
    terms = []
    for p, q in zip(P, Q):
        m = (p + q) / 2
        terms.append(p * F.log(p / m) + q * F.log(q / m))
    inner = _sum(terms) / 2
    return F.sqrt(F.greatest(inner, F.lit(0.0)))


def _distribution_of(values: tuple[float, ...]) -> list[float]:
    lo = min(values)
    shifted = [v - lo + 1e-10 for v in values]
    total = sum(shifted)
    return [x / total for x in shifted]


def shape_distance_expr(zcols: list[str], model: SegmentModel, p: Prototype,
                        dist_cols: list[str] | None = None) -> tuple[Column, Column]:
    """(jsd, distance) with the Jensen-Shannon distance as the numeric part.

    With ``dist_cols`` naming columns that already hold the row's distribution,
    the prototype side is folded to constants and the expression stays small.
    """
    np_, nc = len(zcols), len(model.cats)
    if dist_cols is None:
        jsd = jensen_shannon([F.col(z) for z in zcols], [F.lit(float(c)) for c in p.centre])
    else:
        q = _distribution_of(p.centre)
        terms = []
        for pc, qv in zip(dist_cols, q):
            pcol = F.col(pc)
            m = (pcol + F.lit(qv)) / 2
            terms.append(pcol * F.log(pcol / m) + F.lit(qv) * F.log(F.lit(qv) / m))
        jsd = F.sqrt(F.greatest(_sum(terms) / 2, F.lit(0.0)))
    mis = mismatches(model.cats, p.modes).cast("double") / F.lit(float(nc)) if nc else F.lit(0.0)
    return jsd, F.lit(np_ / (np_ + nc)) * jsd + F.lit(nc / (np_ + nc)) * mis


def distances_long(df: DataFrame, keys: list[str], zcols: list[str], model: SegmentModel,
                   kind: str = "composite") -> DataFrame:
    """One row per (keys, segment) with the distance to that segment's prototype."""
    structs = []
    dist_cols = None
    if kind == "shape":
        dist_cols = [f"_p{i}" for i in range(len(zcols))]
        df = df.withColumns({c: v for c, v in zip(dist_cols, _distribution([F.col(z) for z in zcols]))})
    for p in model.prototypes:
        if kind == "shape":
            jsd, d = shape_distance_expr(zcols, model, p, dist_cols)
            structs.append(F.struct(F.lit(p.segment).alias("segment"), jsd.alias("jsd"), d.alias("distance")))
        else:
            structs.append(F.struct(F.lit(p.segment).alias("segment"),
                                    composite_distance_expr(zcols, model, p).alias("distance")))
    return df.select(*keys, F.inline(F.array(*structs)))


def align(df: DataFrame, zcols: list[str], model: SegmentModel, max_distance: float = 0.35) -> DataFrame:
    """Nearest prototype by composite distance (ties to the lower segment), runner-up margin and weak fit."""
    cands = [(composite_distance_expr(zcols, model, p), p.segment) for p in model.prototypes]
    arr = F.sort_array(F.array(*[F.struct(v.alias("distance"), F.lit(s).alias("segment")) for v, s in cands]))
    out = df.withColumn("_ranked", arr)
    out = out.withColumns({
        "segment": F.col("_ranked")[0]["segment"],
        "distance": F.col("_ranked")[0]["distance"],
        "margin": (F.try_element_at("_ranked", F.lit(2))["distance"] - F.col("_ranked")[0]["distance"])
        if model.k > 1 else F.lit(None).cast("double"),
    }).drop("_ranked")
    return out.withColumn("weak_fit", F.col("distance") > F.lit(max_distance))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every listed column present."""
    return df.filter(R.answered(cols) == len(cols)) if cols else df
