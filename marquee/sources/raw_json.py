"""Readers of the feeds' raw JSON files, whose names end in their date.

A catalog file holds one object with a ``results`` array; a details file holds one array
of ``{tmdb_id, imdb_id, omdb}`` objects.  The schemas are fixed, so an empty file, or a
member that no file has, still gives its column.  Each file is parsed whole by one task.
Files may be compressed (``.json.gz``); one that can't be unpacked stops the load with its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import DETAILS_RECORD_SCHEMA

FILM_SCHEMA = (
    T.StructType().add("id", "long").add("title", "string").add("name", "string")
    .add("original_title", "string").add("overview", "string").add("release_date", "string")
    .add("vote_average", "double").add("vote_count", "long").add("popularity", "double")
    .add("genre_ids", T.ArrayType(T.LongType())).add("original_language", "string")
    .add("media_type", "string").add("adult", "boolean"))
PAGE_SCHEMA = T.StructType().add("results", T.ArrayType(FILM_SCHEMA))


def read_dated_files(spark: SparkSession, folder: str, files: str, schema: T.StructType) -> DataFrame:
    """The records of the JSON files matching ``files``, with ``snapshot_date`` and ``file``.

    ``_invalid`` holds the text of what could not be parsed, and is null for good records.
    """
    name = F.col("_metadata.file_name")
    day = F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})\.json(\.gz)?$", 1).try_cast("date")
    return (spark.read.schema(T.StructType([*schema.fields, T.StructField("_invalid", T.StringType())]))
            .option("multiLine", True).option("columnNameOfCorruptRecord", "_invalid")
            .option("pathGlobFilter", files).json(folder)
            .select(day.alias("snapshot_date"), name.alias("file"), "*"))


def read_catalog_files(spark: SparkSession, folder: str, files: str = "trending_*.json{,.gz}") -> DataFrame:
    return read_dated_files(spark, folder, files, PAGE_SCHEMA)


def read_details_files(spark: SparkSession, folder: str, files: str = "details_*.json{,.gz}") -> DataFrame:
    return read_dated_files(spark, folder, files, DETAILS_RECORD_SCHEMA)


def valid(records: DataFrame) -> DataFrame:
    """The records that were parsed."""
    return records.where(F.col("_invalid").isNull()).drop("_invalid", "file")


def faulty_files(records: DataFrame, column: str) -> DataFrame:
    """Files with invalid JSON: their invalid records, and the records that have ``column``."""
    return (records.groupBy("file")
            .agg(F.count("_invalid").alias("invalid_records"), F.count(column).alias("records"))
            .where(F.col("invalid_records") > 0))
