"""Reports that leave the survey team: re-identification risk, scores per department, and shifts by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import rowstats as R
from cohortlens.session import stable


def reidentification_risk(df: DataFrame, cats: list[str], by: str = "wave", min_cell: int = 5) -> DataFrame:
    """Per group and non-empty subset of ``cats``: how many level combinations, and rows, are rare or unique.

    The rows are counted once per full combination; all subsets follow from those counts.
    """
    full = df.groupBy(by, *[R.norm_level(c).alias(c) for c in cats]).agg(F.count(F.lit(1)).alias("_n"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in cats])
    cells = full.cube(by, *cats).agg(F.sum("_n").alias("n"), names.alias("columns_used"),
                                     F.grouping(by).alias("_all")).filter("_all = 0 and columns_used != ''")
    small = F.col("n") < min_cell
    out = cells.groupBy(by, "columns_used").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(small).alias("small_cells"),
        F.count_if(F.col("n") == 1).alias("unique_cells"),
        F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).alias("at_risk"), F.sum("n").alias("_rows"))
    return out.withColumn("risk_share", F.col("at_risk") / F.col("_rows")).drop("_rows")


def covered_teams(teams: DataFrame) -> DataFrame:
    """(team_id, covered_id): every team with itself and all teams below it, at any depth, each once.

    Every round joins the known pairs with themselves, so the depth they reach
    doubles; parent links that form a loop add no new pairs and end the search.
    """
    ids = teams.select("team_id").distinct()
    links = teams.select(F.col("parent_team_id").alias("team_id"), F.col("team_id").alias("covered_id"))
    pairs = stable(ids.select("team_id", F.col("team_id").alias("covered_id"))
                   .union(links.join(ids, "team_id", "left_semi").select("team_id", "covered_id")).distinct())
    known, found = 0, pairs.count()
    while found > known:
        below = pairs.select(F.col("team_id").alias("covered_id"), F.col("covered_id").alias("_below"))
        pairs = stable(pairs.join(below, "covered_id").select("team_id", F.col("_below").alias("covered_id")).distinct())
        known, found = found, pairs.count()
    return pairs


def department_scores(df: DataFrame, teams: DataFrame, items: list[str], waves: list[int],
                      min_rows: int = 5) -> DataFrame:
    """Per wave and team: rows and item means over all teams it covers; NULL below ``min_rows`` rows.

    Rows are summed per team first, so only those sums are repeated for the teams above.
    """
    sums = df.groupBy("wave", F.col("team_id").alias("covered_id")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"_s_{c}") for c in items],
        *[F.count(c).alias(f"_n_{c}") for c in items])
    pairs = covered_teams(teams)
    totals = pairs.join(sums, "covered_id").groupBy("wave", "team_id").agg(
        *[F.sum(c).alias(c) for c in sums.columns if c not in ("wave", "covered_id")])
    frame = (teams.select("team_id", "team_name").dropDuplicates(["team_id"])
             .join(pairs.groupBy("team_id").agg(F.count(F.lit(1)).alias("n_teams")), "team_id")
             .withColumn("wave", F.explode(F.array(*[F.lit(w) for w in waves]))))
    shown = F.col("n") >= min_rows
    return frame.join(totals, ["wave", "team_id"], "left").select(
        "wave", "team_id", "team_name", "n_teams", F.when(shown, F.col("n")).alias("n"),
        *[F.when(shown, F.try_divide(F.col(f"_s_{c}"), F.col(f"_n_{c}"))).alias(c) for c in items])


def shift_decomposition(df: DataFrame, items: list[str], cats: list[str], before: int, after: int,
                        by: str = "wave") -> DataFrame:
    """Each item's change of mean, split into change within groups and change of the groups' shares.

    For every column's groups: the means' changes weighted by the average share,
    and the shares' changes weighted by the average mean. A group without
    answers in one wave takes its mean of the other.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cats]))
    answers = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(f"_s_{c}").alias("s"),
                                           F.col(f"_n_{c}").alias("n")) for c in items]))
    cells = df.filter(F.col(by).isin(before, after)).groupBy(by, *[R.norm_level(c).alias(c) for c in cats]).agg(
        *[F.sum(F.col(c).cast("double")).alias(f"_s_{c}") for c in items], *[F.count(c).alias(f"_n_{c}") for c in items])
    long = cells.select(by, levels.alias("l"), *[c for c in cells.columns if c.startswith("_")]) \
        .select(by, "l.*", answers.alias("a")).select(by, "column_name", "level", "a.*")

    def of(wave: int, c: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(by) == wave, F.col(c))), F.lit(0))

    groups = long.groupBy("item", "column_name", "level").agg(
        of(before, "s").alias("s1"), of(before, "n").alias("n1"), of(after, "s").alias("s2"), of(after, "n").alias("n2"))
    w = Window.partitionBy("item", "column_name")
    m1, m2 = F.try_divide("s1", "n1"), F.try_divide("s2", "n2")
    groups = groups.select("item", "column_name", "s1", "n1", "s2", "n2",
                           F.coalesce(m1, m2, F.lit(0.0)).alias("m1"), F.coalesce(m2, m1, F.lit(0.0)).alias("m2"),
                           F.try_divide("n1", F.sum("n1").over(w)).alias("p1"),
                           F.try_divide("n2", F.sum("n2").over(w)).alias("p2"))
    total = F.try_divide(F.sum("s2"), F.sum("n2")) - F.try_divide(F.sum("s1"), F.sum("n1"))
    return groups.groupBy("item", "column_name").agg(
        total.alias("total"), F.sum((F.col("p2") - F.col("p1")) * (F.col("m1") + F.col("m2")) / 2).alias("composition"),
        F.sum((F.col("m2") - F.col("m1")) * (F.col("p1") + F.col("p2")) / 2).alias("within"))
