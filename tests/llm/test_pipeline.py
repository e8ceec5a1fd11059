"""Decisions of the corpus pipeline's stages on documents with null, repeated and clashing values."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

LEAK = "one two three four five six seven eight nine ten"
TEXT = "a quiet river runs past the old mill and on to the sea where boats wait for the tide"
OTHER = "nobody in this town remembers who first painted the long wall behind the station"


def test_stages_tell_documents_by_id_and_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("b1", LEAK)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    make = lambda rows: spark.createDataFrame([(i, t, 7.0) for i, t in rows], "doc_id long, text string, score double")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)

    docs = make([(None, f"x {LEAK} y"), (None, TEXT), (1, LEAK), (1, OTHER), (2, None)])
    assert rows(pipeline.drop_leaks(spark, docs, folder)) == rows(make([(None, TEXT), (1, OTHER), (2, None)]))

    docs = make([(None, TEXT), (3, TEXT), (4, TEXT), (4, OTHER), (4, OTHER), (5, OTHER), (6, LEAK)])
    assert rows(pipeline.keep_one_of_each_group(spark, docs, folder)) == rows(
        make([(None, TEXT), (4, OTHER), (6, LEAK)]))


def test_own_score_column_stays(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    toxic = F.when(F.col("doc_id") == 2, 0.5).otherwise(0.1)
    monkeypatch.setattr(pipeline.queries, "with_toxicity", lambda docs, labels: docs.withColumn("score", toxic))
    docs = spark.createDataFrame([(1, TEXT, 7.0), (2, TEXT, 0.0), (None, None, None)], "doc_id long, text string, score double")
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, TEXT, 7.0), (None, None, None)}
