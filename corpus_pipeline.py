"""Turn raw documents into training sequences, in four stages.

Toxic documents go first, then those of poor quality; one document of each group
of near duplicates stays; and the rest is packed into sequences.

Every stage takes a null text as empty, treats repeated rows alike, and returns an
empty table for an empty one.  Columns other than those of documents are kept,
whatever their names, up to the last stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import jaccard_join, packing, quality, toxicity
from cohortlens.llm.batches import unused_name
from cohortlens.llm.jobs import tokenizer_file
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import read_table


def _keep(docs: DataFrame, scored: DataFrame, condition: str) -> DataFrame:
    return scored.filter(condition).select(*(F.col(f"`{c}`") for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not; all of them if there are too few labels to tell."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model, name = toxicity.fit(docs, labels), unused_name(docs, "toxicity")
    return _keep(docs, toxicity.score(docs, model, name), f"{name} < 0.5") if model.trees else docs


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are at least as likely good as poor; all of them if there are too few labels to tell."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model, name = quality.fit(docs, labels), unused_name(docs, "quality")
    return _keep(docs, quality.score(docs, model, name), f"{name} >= 0.5") if model.views else docs


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word n-grams overlap by 80% or more."""
    return jaccard_join.one_of_each(docs, width=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces.

    What each stage but the last keeps is written as Parquet to the shared
    checkpoint folder, or to the warehouse if the session names none.
    """
    folder = f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
