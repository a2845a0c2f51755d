from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hourglass.llm.quality import QualityModel
from hourglass.llm.toxicity import ToxicityModel

WORDS = "tea cake road river stone cloud paper garden window lamp music winter travel market".split()


def rows(bad: str, n: int = 400) -> list[tuple[int, str, int]]:
    """Made-up texts, half of them marked by a few bad words."""
    r = random.Random(3)
    out = []
    for i in range(n):
        words = r.choices(WORDS, k=r.randint(8, 60))
        if i % 2:
            for _ in range(4):
                words.insert(r.randrange(len(words)), bad)
        out.append((i, " ".join(words), i % 2))
    return out


@pytest.mark.parametrize(("model", "bad", "label"), [(QualityModel, "$$$", "quality"), (ToxicityModel, "wretch", "toxic")])
def test_held_out_documents_are_told_apart(spark, model, bad, label):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows(bad)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows(bad)] + [(None, 1), (5, None), (3, 1)], f"doc_id long, {label} int")
    fitted = model.fit(docs, labels.where("doc_id % 4 <> 0 AND doc_id % 4 <> 3"))
    right = docs.withColumn("score", fitted.score(F.col("text"))).join(labels.dropDuplicates(["doc_id"]), "doc_id").where("doc_id % 4 IN (0, 3)")
    assert right.where((F.col("score") >= 0.3) == (F.col(label) == 1)).count() >= 0.97 * right.count()
    odd = spark.createDataFrame([(None,), ("",), ("word " * 100_000,)], "text string")
    scores = [r[0] for r in odd.select(fitted.score(F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_without_labels_every_score_is_one_half(spark, model):
    docs = spark.createDataFrame([(1, "tea"), (2, None)], "doc_id long, text string")
    fitted = model.fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert [r[0] for r in docs.select(fitted.score(F.col("text"))).collect()] == [0.5, 0.5]
