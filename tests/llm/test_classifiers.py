"""Language, toxicity and quality on held-out rows, and the pipeline.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import language_id, quality, toxicity
from cohortlens.llm.batches import class_sample

SYLLABLES = {"aa": "ka lo mi ren tu sha".split(), "bb": "zow prk qui fyn dex vum".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic int, quality int, score double"


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages; toxic texts hold insults with a common stem, poor ones repeat themselves."""
    choose, rows = random.Random(4), []
    for i in range(600):
        lang = choose.choice(["aa", "bb"])
        words = ["".join(choose.choices(SYLLABLES[lang], k=choose.randint(1, 4))) for _ in range(choose.randint(20, 60))]
        toxic, poor = i % 5 == 0, i % 7 == 0
        if poor:
            words = [w for w in words[:8] for _ in range(6)]
        if toxic:
            for _ in range(4):
                words.insert(choose.randrange(len(words)), "grumb" + choose.choice(SYLLABLES[lang]))
        rows.append((i, " ".join(words), lang, f"s{i % 3}", len(words), int(toxic), int(not poor), 0.5))
    rows += [(600, None, None, None, None, None, None, None), (601, "", "aa", "s", 0, 0, 1, 0.0), (602, "123 !!", "bb", "s", 6, 0, 1, 0.0), rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_languages(docs):
    model = language_id.fit(docs.filter("doc_id % 4 != 1"))
    got = language_id.predict(docs, model).join(docs.select("doc_id", "lang", "text").distinct(), "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 600)
    assert all((r.lang_pred, r.score) == ("und", 0) for r in got if r.doc_id >= 600)
    strict = language_id.predict(docs, model, least=1.1)
    assert strict.filter("lang_pred != 'und'").count() == 0
    unknown = language_id.predict(docs, language_id.fit(docs.limit(0)))
    assert unknown.filter("lang_pred != 'und'").count() == 0


def test_toxicity(docs):
    labels = docs.select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels.filter("doc_id % 3 != 1")), "toxicity")
    rows = scored.filter("doc_id % 3 = 1 and doc_id < 600").collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in rows) / len(rows) > 0.95
    assert scored.columns == [*docs.columns, "toxicity"] and scored.filter("toxicity between 0 and 1").count() == docs.count()
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0)), "t").filter("t != 0").count() == 0


def test_disguised_insults():
    near = dict(zip(toxicity.FEATURES, toxicity.text_features("You are an 1d10t, s.t.u.p.i.d! Nice day 2024".encode())))
    assert near["insults"] == 2 and near["disguised words"] == 2 and near["insults near a second person"] > 0
    assert toxicity.text_features(b"") == [0.0] * len(toxicity.FEATURES)


def test_quality(docs):
    labels = docs.select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.fit(docs, labels.filter("doc_id % 3 != 1")), "good")
    rows = scored.filter("doc_id % 3 = 1 and doc_id < 600").collect()
    assert sum((r.good >= 0.5) == r.quality for r in rows) / len(rows) > 0.95
    assert scored.columns == [*docs.columns, "good"] and scored.filter("good between 0 and 1").count() == docs.count()
    assert quality.score(docs, quality.fit(docs, labels.limit(0)), "g").filter("g != 1").count() == 0


def test_quality_features_take_one_python_worker_a_task(docs):
    plan = docs.select(*quality._views(docs))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars", "score").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    clean = docs.filter("toxic = 0 and quality = 1 and doc_id < 600").select("doc_id")
    kept = packed.select("doc_id").distinct()
    assert kept.join(clean, "doc_id").count() > 0.95 * clean.count()
    assert kept.filter("doc_id < 600").join(clean, "doc_id", "left_anti").count() < 0.05 * clean.count()


def test_stages_without_enough_labels_keep_every_document(spark, docs, tmp_path):
    docs.filter("doc_id in (0, 1, 2)").select("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.of_good_quality):
        assert stage(spark, docs, str(tmp_path)).count() == docs.count()
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_a_language_of_few_copied_texts_is_learned(spark):
    choose = random.Random(9)
    texts = {lang: [" ".join("".join(choose.choices(s, k=3)) for _ in range(30)) for _ in range(4)] for lang, s in SYLLABLES.items()}
    rows = [(texts["aa"][i % 4], "aa") for i in range(4000)] + [(t, "bb") for t in texts["bb"]]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=40)
    assert sorted(set(model.languages)) == ["aa", "bb"]


def test_samples_hold_both_classes(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000 == 0).cast("int").alias("label"))
    got = {r.label: (r.n, r.stands_for) for r in class_sample(rows, "label", 1000).groupBy("label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("stands_for")).collect()}
    assert got[1] == (20, 20) and 400 < got[0][0] < 600 and got[0][1] == pytest.approx(19_980, rel=0.2)
