"""Exact round trips: saved segment models, survey CSV exports and the retrieval index."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cohortlens.operators import prototypes as P
from cohortlens.operators import retrieval as RT
from cohortlens.sources.tables import read_survey

# Made-up respondents: two clear groups and one odd row with a blank level.
ROWS = [(i, 5 - (i % 2) * 4, 4 - (i % 2) * 3, 5 - (i % 2) * 3, "a" if i % 2 else "b", "x") for i in range(1, 41)]
ROWS.append((41, 3, 3, 3, " ", "y"))


def test_saved_model_scores_rows_like_the_fitted_one(spark):
    df = spark.createDataFrame(ROWS, "rid long, q1 int, q2 int, q3 int, g1 string, g2 string")
    fit = P.fit_prototypes(df, ["q1", "q2", "q3"], ["g1", "g2"], 2, "rid", None, restarts=2, max_iter=30)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    fit.save(spark, path)
    model, scaler = P.load_fit(spark, path, ["q1", "q2", "q3"], ["g1", "g2"])
    assert model == fit.model and scaler.means == fit.scaler.means and scaler.sds == fit.scaler.sds
    reloaded = P.PrototypeFit(model, scaler, fit.sizes, fit.total_cost, fit.iterations, fit.converged)
    a = {r["rid"]: (r["segment"], r["cost"]) for r in P.label_rows(df, fit).collect()}
    b = {r["rid"]: (r["segment"], r["cost"]) for r in P.label_rows(df, reloaded).collect()}
    assert a == b


def test_survey_csv_round_trip_with_schema(spark):
    df = spark.createDataFrame(ROWS, "rid long, q1 int, q2 int, q3 int, g1 string, g2 string")
    folder = tempfile.mkdtemp(prefix="csv-") + "/export"
    df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    back = read_survey(spark, folder, "rid long, q1 int, q2 int, q3 int, g1 string, g2 string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_index_save_and_load_round_trip(spark):
    docs = spark.createDataFrame([(1, "# Pay\n\nPay reviews happen every spring. " * 20), (2, "Short note on leave.")],
                                 "doc_id long, body string")
    chunks = RT.chunk_documents(docs)
    vocab = RT.build_vocabulary(chunks, 50)
    postings = RT.build_index(chunks, vocab)
    path = tempfile.mkdtemp(prefix="index-")
    RT.save_index(chunks, vocab, postings, path)
    c2, v2, p2 = RT.load_index(spark, path)
    assert sorted(c2.drop("offset").collect()) == sorted(chunks.drop("offset").collect())
    assert sorted(v2.collect()) == sorted(vocab.collect())
    assert p2.count() == postings.count()
    norms = p2.groupBy("chunk_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n")).collect()
    assert all(abs(r["n"] - 1.0) < 1e-9 for r in norms)
