"""Count the tokens of each text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.codec import bulk_encoder


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The result
    has a row per input row, repeats included: ``doc_id``, ``n_bytes``,
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A null text
    counts as empty, with no tokens.  ``tokenizer_json`` is the content of a
    ``tokenizers`` BPE file; counts equal those of that library without added
    special tokens.
    """
    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = bulk_encoder(tokenizer_json)  # looked up once a task, as the key is long
        for batch in texts:
            for _, sizes in tokens.encode(batch.to_pylist()):
                yield pa.array(sizes, pa.int64())

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
