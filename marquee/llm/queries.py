"""The text operators applied to the tables of a lake folder.

Each function takes (spark, lake folder) and covers whole tables.  Results carry hashes of
texts rather than the texts, so they can be compared at any size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontaminate, embeddings, infill, lines, mixing, secrets, simhash, substrings,
               suffix_sort, tokenize, toxicity)

VOCABULARY = "byte_bpe_50k.json"


def sha(column: str) -> F.Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def bpe_round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Token count of each text, with hashes of its ids and of the text that they decode to."""
    tokens = tokenize.round_trip(docs, path)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         sha("ids").alias("ids_sha256"), sha("decoded").alias("decoded_sha256"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document with the public 50k byte-level vocabulary, and their text again."""
    return bpe_round_trip(read_table(spark, sf_dir, "documents"), vocabulary_path())


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one or are one character away from it."""
    return lines.remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left in each document when passages of 35 words that repeat are removed."""
    kept = substrings.remove_repeated_passages(read_table(spark, sf_dir, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", sha("kept").alias("kept_sha256"))


def deduplicate_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes left in each document when strings of 400 bytes that repeat are removed."""
    kept = suffix_sort.remove_repeated_bytes(read_table(spark, sf_dir, "documents"), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", sha("kept").alias("kept_sha256"))


def find_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in a passage of ten words of a benchmark item."""
    found = decontaminate.find_benchmark(read_table(spark, sf_dir, "documents"),
                                         read_table(spark, sf_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", F.size("words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("words") > 0).alias("contaminated"), "longest")


def held_out() -> F.Column:
    """A fifth of the documents, whose labels are kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a toxicity ``score`` learnt from the labels that are not held out."""
    return toxicity.score(docs, toxicity.train(docs, labels.filter(~held_out())))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the rows marked that took no part in training."""
    scored = with_toxicity(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                           read_table(spark, sf_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.FORMS), F.sha2(text(base), 256).alias("base_sha256"),
                        text(F.col("secrets")).alias("spans"))


def group_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and representative of every vector at a cosine of 0.9 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"), 0.9)


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), 4, 4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of half as many words again as all documents hold, with sources weighing 5, 2 and 1 in turn."""
    mixed = mixing.mix(read_table(spark, sf_dir, "documents"), (5, 2, 1), 1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def rearrange_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document prepared for learning to fill in the middle, with hashes of the output and of its text."""
    made = infill.infill(read_table(spark, sf_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha("output").alias("output_sha256"),
                       F.sha2(infill.restored().cast("binary"), 256).alias("restored_sha256"))
