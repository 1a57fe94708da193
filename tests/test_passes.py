"""Jobs and operators that use a table several times, but read and prepare it only once."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from cohortlens.operators import meaning as ME
from cohortlens.operators import prototypes as P
from cohortlens.plans.alignment import CATS, ITEMS


def counted(df):
    """``df``, and a counter of the rows that jobs have taken from it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInArrow(count, df.schema), seen


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    """Two waves of answers and a model of two segments, made up for the tests."""
    folder, choose = str(tmp_path_factory.mktemp("survey")), random.Random(3)
    rows = []
    for i in range(400):
        middle = choose.choice([2, 4])
        answers = [min(5, max(1, middle + choose.choice([-1, 0, 0, 1]))) for _ in ITEMS]
        rows.append((i, i // 2, 1 + i % 2, datetime(2026, 1, 1 + i % 28), *answers, *[choose.choice("ab") for _ in CATS],
                     choose.choice(["parking is full every morning", "our leaders explain every plan"])))
    names = [*[f"{c} int" for c in ITEMS], *[f"{c} string" for c in CATS]]
    spark.createDataFrame(rows, f"response_id long, person_id long, wave int, submitted_at timestamp, {', '.join(names)}, comments string") \
        .write.parquet(f"{folder}/responses.parquet")
    model = [("m", s, 0.5, datetime(2026, 1, 1), *[z] * len(ITEMS), *["a"] * len(CATS)) for s, z in ((1, -1.0), (2, 1.0))]
    spark.createDataFrame(model, f"model_id string, segment int, gamma double, saved_at timestamp, {', '.join(names).replace(' int', ' double')}") \
        .write.parquet(f"{folder}/prototypes.parquet")
    return folder


def test_texts_are_read_once_for_word_vectors(spark):
    table, seen = counted(spark.createDataFrame([("red apple pie",), ("red car",), (None,)], "said string"))
    assert ME.word_vectors(table, "said", min_pairs=1).count() > 0
    assert seen.value == 3


def test_picks_keep_as_many_rows_as_each_request_asks_for(spark):
    picks = P.hash_picks(spark.range(50), ["id"], [(0, 7, 2), (1, 8, 5), (2, 8, 3)])
    assert [len(picks[i]) for i in range(3)] == [2, 5, 3]
    assert [r["id"] for r in picks[2]] == [r["id"] for r in picks[1]][:3]
