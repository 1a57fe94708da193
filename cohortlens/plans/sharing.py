"""Jobs behind what is published: who could be identified, department and workforce scores, what moves and drives an item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import rowstats as R
from cohortlens.operators import drivers as DR
from cohortlens.operators import sharing as SH
from cohortlens.operators import weighting as W
from cohortlens.plans.screening import CATS, ITEMS, clean_wave_result
from cohortlens.session import new_run_folder
from cohortlens.sources.outputs import write_outputs
from cohortlens.sources.tables import read_table, responses


def clean_waves(spark: SparkSession, data_dir: str, waves: tuple[int, ...] = (1, 2)) -> DataFrame:
    """The clean rows of several waves, each screened and filled by itself."""
    return reduce(DataFrame.unionByName,
                  [clean_wave_result(spark, data_dir, w).clean.withColumn("wave", F.lit(w)) for w in waves])


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which combinations of demographic columns single out respondents, per wave."""
    return SH.reidentification_risk(responses(spark, data_dir), CATS)


def department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item means of every team with all teams below it, per clean wave; hidden below five responses."""
    return SH.department_scores(clean_waves(spark, data_dir), read_table(spark, data_dir, "teams"), ITEMS, [1, 2])


def shift_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's change between the waves: within groups, and through who answered."""
    return SH.shift_decomposition(responses(spark, data_dir, (1, 2)), ITEMS, CATS, 1, 2)


def morale_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the differences in morale each other item explains, per clean wave and business unit."""
    clean = clean_waves(spark, data_dir).withColumn("business_unit", R.norm_level("business_unit", ""))
    return DR.driver_importance(clean, "morale", [i for i in ITEMS if i != "morale"], ["wave", "business_unit"])


def workforce_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item means of each clean wave, weighted so that respondents match the active workforce on every demographic column.

    The run's folder gets the weight of every response that has one, and the
    target and reached share of every level.
    """
    clean = clean_waves(spark, data_dir)
    cells = W.weighted_cells(clean, read_table(spark, data_dir, "roster").filter("active"), CATS, ITEMS, "wave")
    folder = new_run_folder(spark, "workforce_estimates")
    weights = clean.select("response_id", "wave", *[R.norm_level(c, "").alias(c) for c in CATS]).join(
        cells.filter("usable").select("wave", *CATS, "weight"), ["wave", *CATS]).select("response_id", "wave", "weight")
    write_outputs({"weights": weights, "level_shares": W.level_shares(cells, CATS, "wave")}, folder, run_id=folder)
    return W.weighted_means(cells, ITEMS, "wave")
