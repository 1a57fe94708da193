"""Readers for the Parquet tables a survey project keeps in one folder."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def one_per_key(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop repeated rows of a key whose repeats are exact copies (one shuffle on the key)."""
    return df.dropDuplicates(list(keys))


def responses(spark: SparkSession, data_dir: str, waves: int | tuple[int, ...] | None = None) -> DataFrame:
    """Survey responses, one row per response_id (export repeats removed), optionally of some waves only.

    Repeats of an id are exact copies, so the wave filter is applied before the
    de-duplication: it reaches the Parquet scan and only those waves are shuffled.
    """
    df = read_table(spark, data_dir, "responses")
    if waves is not None:
        ws = (waves,) if isinstance(waves, int) else tuple(waves)
        df = df.filter(F.col("wave").isin(*ws))
    return one_per_key(df, ["response_id"])


def wave(df: DataFrame, w: int, wave_col: str = "wave") -> DataFrame:
    return df.filter(df[wave_col] == w)


def read_survey(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "csv") -> DataFrame:
    """A survey export with a header row: CSV with an explicit schema (empty cells read as NULL), or Parquet.

    Multi-line quoted fields are not enabled, because that stops Spark from
    splitting large files across tasks; pass ``fmt="csv-multiline"`` for exports
    that need them.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", True).option("escape", '"')
    if fmt == "csv-multiline":
        reader = reader.option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The Markdown and text files at any depth below an absolute ``folder``: name, path in it, text, size and source.

    Bytes that are not UTF-8 become U+FFFD; files that cannot be read are skipped.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{md,txt}").option("ignoreCorruptFiles", "true").load(folder))
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    path = F.substring(F.regexp_replace("path", scheme, ""), len(re.sub(scheme, "", folder).rstrip("/")) + 2, 1 << 30)
    texts = files.select(path.alias("path"), F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
    # Spark lists empty files but leaves them out when it reads, so they are the listed ones that have no row.
    listed = spark.createDataFrame([(unquote(p),) for p in files.inputFiles()], "path string").select(path.alias("path"))
    empty = listed.join(files.select(path.alias("path")), "path", "left_anti").withColumn("content", F.lit(""))
    return texts.union(empty).select(
        F.element_at(F.split("path", "/"), -1).alias("name"), "path", "content",
        F.length("content").cast("bigint").alias("size_chars"),
        F.when(F.col("path").contains("codebook"), "codebook").otherwise("org").alias("source_type"))
