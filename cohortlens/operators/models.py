"""Applying caller-supplied models to tables: text models on prompts, encoders on chunks, file extraction.

Models run inside Arrow-batched Python tasks.  A text model is called once per
distinct prompt (the prompts are de-duplicated by a shuffle first) and the
replies are joined back; an encoder is built once per task and applied in
batches.  Callers should persist or write the result, because a retried task
calls its model again.  Replies of a text model can also be kept in a store.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_SCHEMA = T.StructType([T.StructField("_prompt_key", T.StringType()), T.StructField("reply", T.StringType()),
                             T.StructField("error", T.StringType())])


def annotate(df: DataFrame, prompt_col: str, model: Callable[[str], str], out: str = "reply", store: str | None = None) -> DataFrame:
    """Call ``model`` once per distinct prompt; add its reply (or NULL) and the error text (or NULL).

    ``store`` is the path of a Parquet table that keeps replies by the hash of
    their prompt.  With it the model is called at once, only for prompts that
    the table has no reply to, and the result is read from the table, however
    often it is computed.  Prompts that failed are tried again by the next call.
    A store serves one model.
    """
    prompts = df.select(F.sha2(F.col(prompt_col), 256).alias("_prompt_key"), F.col(prompt_col).alias("_prompt")) \
        .filter(F.col("_prompt").isNotNull()).dropDuplicates(["_prompt_key"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for p in pdf["_prompt"]:
                try:
                    replies.append(model(p))
                    errors.append(None)
                except Exception as e:  # a failing call is reported per prompt, not raised
                    replies.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"_prompt_key": pdf["_prompt_key"], "reply": replies, "error": errors})

    if store is None:
        answered = prompts.mapInPandas(run, REPLY_SCHEMA)
    else:
        spark = df.sparkSession
        spark.createDataFrame([], REPLY_SCHEMA).write.mode("append").parquet(store)  # a new store starts empty
        known = spark.read.schema(REPLY_SCHEMA).parquet(store).filter("error is null")
        prompts.join(known, "_prompt_key", "left_anti").mapInPandas(run, REPLY_SCHEMA).write.mode("append").parquet(store)
        best = F.min(F.struct(F.col("error").isNotNull().alias("failed"), "reply", "error"))  # a reply goes before failures
        answered = (spark.read.schema(REPLY_SCHEMA).parquet(store).groupBy("_prompt_key").agg(best.alias("_best"))
                    .select("_prompt_key", "_best.reply", "_best.error"))
    answered = answered.withColumnRenamed("reply", out)
    keyed = df.withColumn("_prompt_key", F.sha2(F.col(prompt_col), 256))
    return keyed.join(answered, "_prompt_key", "left").drop("_prompt_key")


def embed(df: DataFrame, text_col: str, make_encoder: Callable[[], Callable[[list[str]], list[list[float]]]],
          batch: int = 64, out: str = "embedding") -> DataFrame:
    """One float vector per row from an encoder built once per task and applied ``batch`` texts at a time."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = make_encoder()
        for texts in batches:
            vals = texts.fillna("").tolist()
            vecs: list = []
            for i in range(0, len(vals), batch):
                vecs.extend(encoder(vals[i:i + batch]))
            yield pd.Series([list(map(float, v)) for v in vecs])

    return df.withColumn(out, encode(F.col(text_col)))


_WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def _docx_text(data: bytes) -> str:
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        root = ElementTree.fromstring(z.read("word/document.xml"))
    paras = []
    for p in root.iter(f"{_WORD_NS}p"):
        paras.append("".join(t.text or "" for t in p.iter(f"{_WORD_NS}t")))
    return "\n".join(paras)


def extract_text(name: str, data: bytes) -> str:
    """Plain text of one file by its extension: UTF-8 text (bad bytes replaced) or DOCX paragraphs."""
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    if ext in ("md", "txt", "csv", "json", "html", "htm"):
        return data.decode("utf-8", errors="replace")
    if ext == "docx":
        return _docx_text(data)
    raise ValueError(f"unsupported file type: .{ext}")


EXTRACT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("text", T.StringType()),
                               T.StructField("n_chars", T.IntegerType()), T.StructField("error", T.StringType())])


def extract_documents(files: DataFrame) -> DataFrame:
    """(path, text, n_chars, error) for every file of a ``binaryFile`` table; a failure is one row's error."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    text = extract_text(path, bytes(content))
                    rows.append((path, text, len(text), None))
                except Exception as e:  # reported per file so one bad file does not stop the job
                    rows.append((path, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=[f.name for f in EXTRACT_SCHEMA.fields])

    return files.select("path", "content").mapInPandas(run, EXTRACT_SCHEMA)


def read_files(spark, folder: str, glob: str = "*") -> DataFrame:
    """All files under ``folder`` (recursively) matching ``glob`` as a binary table."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .load(folder))


def slug(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")
