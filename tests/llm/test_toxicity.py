"""The toxicity model on texts whose label a few made-up words decide."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.llm import toxicity


def test_held_out_accuracy(documents, spark):
    rng = random.Random(10)
    texts, labels = [], []
    for i in range(600):
        words = [rng.choice("abcdefgh") + str(rng.randrange(200)) for _ in range(rng.randrange(5, 80))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Badword", "NASTY", "vile"])
        texts.append(" ".join(words))
        labels.append((i, int(i % 3 == 0)))
    docs = documents([*texts, None, "", "vile " * 50_000])
    known = spark.createDataFrame([*labels, (None, 1), (5, None), (4, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, known.filter("doc_id < 400 OR doc_id IS NULL"))
    assert len(model[0]) < 1000
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(t) for i, t in labels[400:])
    assert right >= 190
    assert scores[600] == scores[601] and scores[602] > 0.5


def test_without_labels_and_rows(documents, spark):
    docs = documents(["a", None]).withColumn("score", F.lit("old"))
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(docs, model).collect()} == {0.5}
    assert toxicity.score(docs.filter("false"), model).count() == 0
