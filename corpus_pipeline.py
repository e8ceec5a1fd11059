"""A training corpus from raw documents, in stages that are written and read again.

``run(spark, sf_dir)`` drops toxic documents, cuts repeated lines, keeps one document of each
near-duplicate group, drops those that hold benchmark passages, and encodes the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, lines, queries, simhash
from marquee.sources.lake import run_folder
from marquee.sources.tables import read_table


def identified(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` under an id that also holds the text's hash, as ids can be null or repeat."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def matching(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined (semi or anti) with the ids of :func:`identified` that ``found`` holds."""
    found = found.select(F.col("doc_id.doc_id").alias("found_id"), F.col("doc_id.text_hash").alias("found_hash"))
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return docs.join(found, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half; a ``score`` of their own stays as it is."""
    own = docs.withColumnRenamed("score", "own score")
    scored = queries.with_toxicity(own, read_table(spark, sf_dir, "labels")).filter("score < 0.5")
    return scored.drop("score").withColumnRenamed("own score", "score").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one; ``n_chars`` follows the text."""
    return lines.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; a null id is the smallest."""
    groups = simhash.near_duplicates(identified(docs), 4, 4)
    return matching(docs.dropDuplicates(["doc_id", "text"]), groups.filter("doc_id = component_id"), "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words of a benchmark item."""
    found = decontaminate.find_benchmark(identified(docs), read_table(spark, sf_dir, "benchmark"), 10)
    return matching(docs, found.filter(F.size("words") > 0), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count of each document, with hashes of its ids and of their text."""
    return queries.bpe_round_trip(docs, queries.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a lake folder and return what the last one wrote."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{run_folder(spark, sf_dir, 'corpus')}-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
