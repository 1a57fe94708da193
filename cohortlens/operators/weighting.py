"""Weights that give respondents the demographic mix of the whole workforce."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import rowstats as R
from cohortlens.session import written

TOLERANCE = 1e-9  # the largest gap between a level's share and its target


def rake(n: np.ndarray, member: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray | None:
    """A weight for the rows of each cell, so that every level reaches its target share; None if no weights do.

    ``n`` is the number of rows in each cell, ``member`` says with 0 and 1 which
    levels a cell has.  The weight is the product of one positive factor for
    each of these.  The logs of the factors minimise a convex function, found by
    Newton steps that are halved until they go down.
    """
    def at(logs: np.ndarray) -> tuple[float, np.ndarray]:
        each = member @ logs + np.log(n)
        top = each.max()
        shares = np.exp(each - top)
        return top + np.log(shares.sum()) - target @ logs, shares / shares.sum()

    logs = np.zeros(len(target))
    value, shares = at(logs)
    best, least = shares, np.inf
    for _ in range(steps):
        reached = shares @ member
        gap = target - reached
        if np.abs(gap).max() < least:
            best, least = shares, np.abs(gap).max()
        if least < TOLERANCE / 1e5:
            break
        curve = (member * shares[:, None]).T @ member - np.outer(reached, reached)
        step = np.linalg.lstsq(curve, gap, rcond=1e-14)[0]
        for _ in range(40):
            new, new_shares = at(logs + step)
            if new <= value + 1e-15 * abs(value):
                break
            step = step / 2
        else:
            break
        logs, value, shares = logs + step, new, new_shares
    return best / n * n.sum() if least <= TOLERANCE else None


def weighted_cells(rows: DataFrame, people: DataFrame, cols: list[str], items: list[str], by: str) -> DataFrame:
    """Respondents by combination of levels, with their weight: (by, cols..., n, usable, weight, one sum per item, _people).

    A combination is usable if there are people with each of its levels; only
    these get weights.  ``_people`` counts the people with each level.  The
    weights of a group are found in one task, over combinations of levels that
    people have, never over respondents.
    """
    levels = [R.norm_level(c, "").alias(c) for c in cols]
    cells = rows.select(by, *levels, *items).groupBy(by, *cols).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(i).cast("double")).alias(i) for i in items])
    sizes = written(people.select(*levels).unpivot([], cols, "column_name", "level").filter("level != ''")
                    .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("people")), "workforce")
    for c in cols:
        one = sizes.filter(F.col("column_name") == c).select(F.col("level").alias(c), F.col("people").alias(f"_{c}"))
        cells = cells.join(one, c, "left")
    known = F.array(*[F.col(f"_{c}") for c in cols])
    cells = written(cells.select(by, *cols, "n", *items, known.alias("_people"), (~F.exists(known, F.isnull)).alias("usable")), "workforce")

    def weigh(group: pd.DataFrame) -> pd.DataFrame:
        people = np.stack(group["_people"].to_list())
        member, target = [], []
        for i, c in enumerate(cols):
            codes, found = pd.factorize(group[c])
            size = np.zeros(len(found))
            size[codes] = people[:, i]
            member.append(np.eye(len(found))[codes])
            target.append(size / size.sum())
        weight = rake(group["n"].to_numpy(float), np.hstack(member), np.concatenate(target))
        return group[[by, *cols]].assign(weight=np.nan if weight is None else weight)

    schema = ", ".join([f"`{by}` {dict(cells.dtypes)[by]}", *[f"`{c}` string" for c in cols], "weight double"])
    weights = cells.filter("usable").groupBy(by).applyInPandas(weigh, schema).withColumn("weight", F.nanvl("weight", F.lit(None)))
    return written(cells.join(weights, [by, *cols], "left"), "workforce")


def level_shares(cells: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Share of every level among the people, and the share that the weighted respondents reach."""
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"), F.col("_people")[i].alias("people"))
                              for i, c in enumerate(cols)]))
    levels = cells.filter("usable").select(by, (F.col("weight") * F.col("n")).alias("_w"), each).groupBy(by, "column_name", "level").agg(
        F.first("people").alias("_p"), F.sum("_w").alias("_w"))
    whole = Window.partitionBy(by, "column_name")
    return levels.select(by, "column_name", "level", (F.col("_p") / F.sum("_p").over(whole)).alias("target"),
                         (F.col("_w") / F.sum("_w").over(whole)).alias("reached"))


def weighted_means(cells: DataFrame, items: list[str], by: str) -> DataFrame:
    """Plain and weighted mean of every item per group, with the number of equally weighted rows that would be as exact."""
    usable, w, n = F.col("usable"), F.col("weight"), F.col("n")
    sums = cells.groupBy(by).agg(
        F.coalesce(F.sum(F.when(usable, n)), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(~usable, n)), F.lit(0)).alias("left_out"),
        F.sum(w * n).alias("_w"), F.sum(w * w * n).alias("_ww"),
        *[F.struct(F.sum(F.when(usable, F.col(i))).alias("plain"), F.sum(w * F.col(i)).alias("weighted")).alias(i) for i in items])
    return sums.select(by, "n", "left_out", "_w", "_ww", F.inline(F.array(*[
        F.struct(F.lit(i).alias("item"), F.col(i)["plain"].alias("_plain"), F.col(i)["weighted"].alias("_weighted")) for i in items]))).select(
        by, "item", "n", "left_out", F.try_divide("_plain", "n").alias("raw_mean"), F.try_divide("_weighted", "_w").alias("weighted_mean"),
        F.try_divide(F.col("_w") * F.col("_w"), F.col("_ww")).alias("effective_n"))
