"""Spark session settings and lineage helpers used by the jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "cohortlens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC time, AQE, Arrow."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Path of a fresh folder for what one run of ``job`` writes, on storage that all executors share.

    It lies in the session's checkpoint folder, or in the warehouse if there is none.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{job}/{uuid4().hex}"


def stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that iterative fits scan many times.

    With a shared checkpoint folder the table is written there (it survives
    executor loss without recomputation); otherwise it is persisted to memory
    and disk, which Spark can rebuild from lineage if an executor is lost.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder and read it back.

    Spark then knows its size, so it broadcasts the table in a join only if it is small.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
