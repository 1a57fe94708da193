"""Toxicity scores from gradient-boosted trees over a few dense features of the text.

Insults are found with a lexicon: a general list, and stems learned from the
labels, which cover other languages and inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import class_sample, release_memory
from cohortlens.llm.bpe import Remembered
from cohortlens.session import stable

#: Insults, looked for in any inflected text once digits and signs that stand for letters are undone.
INSULTS = frozenset("""
    arrogant awful bastard bitch brainless bullshit clown coward crap creep cretin damn deadbeat degenerate despicable
    dimwit disgrace disgusting dumb dumbass dumbo failure fool freak garbage gross hate hypocrite idiot idiotic idiots
    ignorant imbecile incompetent jerk kill lazy liar loser losers lunatic miserable moron moronic morons nasty parasite
    pathetic pig psycho rat repulsive retard rotten rubbish scum scumbag shit sick slob stupid sucker sucks thug trash
    traitor troll ugly useless vermin vile weasel worthless wretch
    abruti connard crétin débile idiote imbécile minable ordure stupide
    abschaum arschloch blöd dumm dummkopf idioten trottel versager widerlich wertlos
    asqueroso basura estúpido idiota imbécil inútil patético payaso perdedor
""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton vous votre du dich dir dein ihr euch tú ti usted vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
INSULT, PERSON, DISGUISED, SHOUTED = 1, 2, 4, 8
#: Words between an insult and the person it is aimed at.
NEAR = 5
FEATURES = ("insults a word", "insults", "different insults", "insults near a second person", "second persons a word",
            "disguised words", "shouted words", "capitals", "exclamation and question marks", "other signs", "words")


def _plain(word: bytes) -> str:
    return re.sub(r"^\W+|\W+$", "", word.decode(errors="replace")).lower()


def _stems(plain: str) -> set[str]:
    """The word and its beginnings of three to six characters; a beginning is marked with a hyphen."""
    return {plain, *(plain[:n] + "-" for n in range(3, min(7, len(plain))))}


def _marks(word: bytes, learned: frozenset[str]) -> int:
    """What a word is: an insult, a second person, disguised, or shouted, as a sum of flags."""
    text, plain = word.decode(errors="replace"), _plain(word)
    found = PERSON if plain in SECOND_PERSON else 0
    if plain in INSULTS or not learned.isdisjoint(_stems(plain)):
        found |= INSULT
    elif not plain.isalpha():
        bare = re.sub(r"[\W\d_]+", "", text.lower().rstrip("!?.,").translate(DISGUISES))
        if bare in INSULTS and not plain.isdigit():
            found |= INSULT | DISGUISED
    return found | (SHOUTED if len(plain) > 2 and text.isupper() else 0)


@lru_cache(maxsize=2)
def _known_marks(learned: frozenset[str]) -> Remembered:
    return Remembered(lambda word: _marks(word, learned))


def text_features(text: bytes, learned: frozenset[str] = frozenset()) -> list[float]:
    """The features of one text in UTF-8, in the order of ``FEATURES``."""
    words = text.split()
    marks = np.fromiter(map(_known_marks(learned).__getitem__, words), np.uint8, len(words))
    n, size = max(len(words), 1), max(len(text), 1)
    insults, persons = np.flatnonzero(marks & INSULT), np.flatnonzero(marks & PERSON)
    near = 0
    if len(insults) and len(persons):
        at = np.searchsorted(persons, insults)
        gap = np.minimum(abs(persons[np.minimum(at, len(persons) - 1)] - insults), abs(persons[np.maximum(at - 1, 0)] - insults))
        near = int((gap <= NEAR).sum())
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    signs = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    marked = kinds[ord("!")] + kinds[ord("?")]
    return [len(insults) / n, float(len(insults)), float(len({words[i].lower() for i in insults})), near / n, len(persons) / n,
            float((marks & DISGUISED > 0).sum()), (marks & SHOUTED > 0).sum() / n, kinds[65:91].sum() / size,
            marked / size, (signs - marked - kinds[ord(".")] - kinds[ord(",")]) / size, float(np.log1p(len(words)))]


def features(text: Column | str, learned: frozenset[str]) -> Column:
    """Features of a text column as array<double>; a null text counts as empty."""
    @F.arrow_udf("array<double>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_features(t.as_py(), learned) for t in batch.cast(pa.binary())], pa.list_(pa.float64()))
        release_memory()

    return found(F.coalesce(text, F.lit("")))


def learn_stems(rows: DataFrame) -> frozenset[str]:
    """Words and beginnings of words that mark toxic texts among ``text, label``.

    A stem counts once a text.  It is taken if at least four in five texts that
    hold it are toxic, and if chance would not give any stem at all so many toxic
    texts (by Chernoff's bound on the binomial tail).  ``rows`` is a sample of
    bounded size, and so are the stems.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        Remembered().make_room()
        for batch in batches:
            for text, label in zip(batch["text"].cast(pa.binary()), batch["label"].to_pylist()):
                found[label].update(set().union(*map(_stems, map(_plain, set(text.as_py().split())))))
        for label, counts in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array([label] * len(counts), pa.int64()),
                                              pa.array(counts.values(), pa.int64())], ["stem", "label", "texts"])

    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return frozenset()
    counts = stable(rows.mapInArrow(count, "stem string, label long, texts long").groupBy("stem")
                    .agg(F.sum("texts").alias("texts"), F.sum(F.expr("texts * label")).alias("toxic")))
    share, held = F.lit(toxic / n), F.col("toxic") / F.col("texts")
    surprise = F.col("toxic") * F.log(held / share) + F.when(held < 1, (F.col("texts") - F.col("toxic")) * F.log((1 - held) / (1 - share))).otherwise(0)
    telling = counts.filter((held >= 0.8) & (held > share)).withColumn("surprise", surprise)
    best = telling.filter(F.col("surprise") > float(np.log(max(counts.count(), 1))))
    return frozenset(r.stem for r in best.select("stem").collect())


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems and fitted trees with their calibration; only the share of toxic texts if labels are too few."""

    share: float
    learned: frozenset[str] = frozenset()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and the ``label`` (0 or 1) that ``labels`` gives for a ``doc_id``.

    Rows with a null in either are left out, and equal texts count once.  The
    model is fitted to a bounded sample of about ``most`` / 2 labelled documents of
    each class, chosen by hash and weighted for its class.  A fifth of them is kept
    for the calibration.
    """
    labels = labels.select("doc_id", F.col("label").cast("long").alias("label")).filter("doc_id is not null and label in (0, 1)")
    sample = class_sample(labels, "label", most).groupBy("doc_id").agg(F.max("label").alias("label"), F.max("weight").alias("weight"))
    rows = stable(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id")
                  .groupBy(F.xxhash64("text").alias("chosen")).agg(F.first("text").alias("text"), F.max("label").alias("label"), F.max("weight").alias("weight")))
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if min(toxic, n - toxic) < 10:
        return ToxicityModel(toxic / n if n else 0.0)
    unseen = F.pmod("chosen", F.lit(5)) == 0
    learned = learn_stems(rows.filter(~unseen).select("text", "label"))
    rows = stable(rows.select("chosen", features("text", learned).alias("features"), F.col("label").cast("double").alias("y"), "weight")
                  .repartition(6)).withColumn("x", array_to_vector("features")).cache()
    trees = GBTClassifier(featuresCol="x", labelCol="y", weightCol="weight", maxIter=15, maxDepth=4, stepSize=0.3, seed=7).fit(rows.filter(~unseen))
    checked = trees.transform(rows.filter(unseen)).select(vector_to_array("probability")[1].alias("p"), "y", "weight")
    calibration = IsotonicRegression(featuresCol="p", labelCol="y", weightCol="weight").fit(checked)
    rows.unpersist()
    return ToxicityModel(toxic / n, learned, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with one more column: the calibrated probability, from 0 to 1, that the ``text`` is toxic.

    All other columns stay as they are; ``name`` must not be one of them.  A null
    text counts as empty.  Without enough labels every text gets the same score.
    """
    if model.trees is None:
        return docs.withColumn(name, F.lit(float(model.share)))
    # The models see only their own columns; the document's travel in a struct, whatever their names.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       array_to_vector(features("text", model.learned)).alias("x"))
    trees = model.trees.copy().setPredictionCol("").setRawPredictionCol("")
    scored = trees.transform(rows).select("row", vector_to_array("probability")[1].alias("p"))
    calibrated = model.calibration.copy().setPredictionCol("q").transform(scored)
    # A little of the trees' own score orders texts within a step of the calibration.
    return calibrated.select("row.*", (F.col("q") * 0.998 + F.col("p") * 0.002).alias(name))
