"""A ranked full-text index as a table, for searching films by words without a search server.

The index holds one row (a *posting*) per field, term and film with a BM25 weight.  It is written in
shards by term, sorted inside, so that looking up a few terms opens a few files only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{M}\p{Nd}]+"
SATURATION, LENGTH_SHARE = 1.2, 0.75  # how soon repeats stop to count, and how much a field's length does


def terms(text) -> Column:
    """Runs of letters, marks and decimal digits in lower case, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def text_postings(rows: DataFrame, fields: Sequence[str], key: str = "tmdb_id") -> DataFrame:
    """``field_name``, ``term``, ``key``, ``occurrences`` and ``weight`` of every term of the text ``fields``.

    A film's score for some words is the sum of their weights.  Rare terms weigh more, repeats
    count less and less, and so do terms of long fields.  ``rows`` has one row per ``key``.
    """
    texts = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f).alias("text")) for f in fields])
    words = (rows.select(key, F.explode(texts).alias("t")).select(key, "t.field_name", terms("t.text").alias("terms"))
             .withColumn("length", F.size("terms")).where(F.col("length") > 0))
    sizes = words.groupBy("field_name").agg(F.count(F.lit(1)).alias("films"), F.avg("length").alias("mean_length"))
    found = (words.select(key, "field_name", "length", F.explode("terms").alias("term"))
             .groupBy("field_name", "term", key).agg(F.count(F.lit(1)).alias("occurrences"), F.first("length").alias("length")))
    holders = found.groupBy("field_name", "term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.col("films") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damped = F.col("occurrences") + SATURATION * (
        1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    return (found.join(holders, ["field_name", "term"]).join(sizes, "field_name")
            .select("field_name", "term", key, "occurrences",
                    (rarity * (SATURATION + 1) * F.col("occurrences") / damped).alias("weight")))


def shard_of(term: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(shards)).cast("int")


def write_index(postings: DataFrame, path: str, shards: int = 64) -> DataFrame:
    """Write ``postings`` in ``shards`` folders, sorted by term, and return them read back.

    Rows are dealt by range, so a term that most films hold is written by several tasks.
    """
    order = ["shard", "term", "field_name"]
    (postings.withColumn("shard", shard_of(F.col("term"), shards)).repartitionByRange(*order, postings.columns[2])
     .sortWithinPartitions(*order).write.mode("overwrite").partitionBy("shard").parquet(path))
    schema = postings.schema.simpleString()[7:-1].replace(":", " ") + ", shard int"
    return postings.sparkSession.read.schema(schema).parquet(path).select(*postings.columns)


def search(spark: SparkSession, path: str, words: str, shards: int = 64, fields: Sequence[str] = (),
           key: str = "tmdb_id", k: int = 10) -> DataFrame:
    """The ``k`` films with the highest ``score`` for ``words``, in all fields or in ``fields``.

    ``shards`` is the number the index was written with.  Only the words' shards are read.
    """
    row = spark.range(1).select(terms(F.lit(words)).alias("t")).select("t", F.transform(
        "t", lambda t: shard_of(t, shards)).alias("s")).first()
    found = spark.read.parquet(path).where(F.col("shard").isin(row["s"]) & F.col("term").isin(row["t"]))
    if fields:
        found = found.where(F.col("field_name").isin(list(fields)))
    return found.groupBy(key).agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), key).limit(k)
