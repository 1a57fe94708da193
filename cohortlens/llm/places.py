"""Number the rows of each group, however large the group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stable


def places(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``place``, each row's position in its group from 0, and ``of``, the size of the group.

    All rows are sorted across the cluster by group and order, so a group that
    holds most rows spans many tasks.  Each task's share of a group then starts
    where the shares before it end.  Rows that tie come in any order.
    """
    keys = [group, *order, "tie"]
    # Equal rows need a tie-breaker as well, or they would all go to one task.
    rows = stable(df.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .drop("tie").withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)))
    earlier = Window.partitionBy(group).orderBy("task")
    shares = (rows.groupBy(group, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select(group, "task", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                      F.sum("n").over(Window.partitionBy(group)).alias("of")))
    return rows.join(shares, [group, "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")
