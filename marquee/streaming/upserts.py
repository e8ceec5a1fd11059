"""Keyed upserts of the details and crosswalk tables, in batch and as streams.

A merge only adds rows: the newest of each key in its input.  A reader picks, per key, the
row with the greatest order (``max_by``).  Stored rows are never replaced, so a merge that
stops half way loses nothing, and merging the same input again, in another batch split or
after a restart, changes nothing.  What ``merge_*`` returns can be written elsewhere as a
compact table that later merges add to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import lookups as L
from marquee.operators.formatting import typed_detail_fields
from marquee.sources import lake
from marquee.sources.tables import BODY_SCHEMA

RESPONSE_SCHEMA = "response_id bigint, imdb_id string, requested_at timestamp, landed_date date"
LINK_SCHEMA = "tmdb_id bigint, imdb_id string, looked_up_at timestamp, http_status int"


def merge_into(spark: SparkSession, updates: DataFrame, path: str, key: Sequence[str],
               order: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into the table at ``path`` and return the table."""
    L.last_write_wins(updates, key, order).write.mode("append").parquet(path)
    return read_merged(spark, path, updates, key, order)


def read_merged(spark: SparkSession, path: str, like: DataFrame, key: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key; without any merge, no rows.

    ``like`` has the table's columns.
    """
    return L.last_write_wins(lake.read_or_empty(spark, path, like.schema), key, order)


# -- details ---------------------------------------------------------------

DETAILS_KEY, DETAILS_ORDER = ["imdb_id"], ["requested_at", "response_id"]
DETAILS_COLUMNS = ("imdb_id", "response_id", "requested_at", "Title", "Genre", "imdbRating",
                   "imdbVotes", "Runtime", "BoxOffice", "Year", "Released")


def typed_successes(responses: DataFrame) -> DataFrame:
    """Usable responses as rows of the details table (parsed fields typed)."""
    typed = typed_detail_fields("body")
    return responses.where(L.usable_payload()).select(
        "imdb_id", "response_id", "requested_at", F.col("body.Title").alias("Title"),
        F.col("body.Genre").alias("Genre"), *[typed[f].alias(f) for f in DETAILS_COLUMNS[5:]])


def merge_details(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Merge detail responses into the details table at ``path``; return the table.

    Failures never overwrite or delete; the newest success per id wins.
    """
    return merge_into(spark, typed_successes(responses), path, DETAILS_KEY, DETAILS_ORDER)


def stream_details(spark: SparkSession, folder: str, out: str,
                   files: str = "*.parquet") -> DataFrame:
    """Stream detail responses (files ``files`` in ``folder``) into the details table under ``out``.

    Progress lives in ``out/_progress``, so a restart resumes where it stopped;
    a replayed batch merges to the same state.
    """
    table = f"{out}/table"
    schema = f"{RESPONSE_SCHEMA}, body {BODY_SCHEMA.simpleString()}"
    stream = lake.stream_table(spark, schema, folder, files)
    query = (stream.writeStream
             .foreachBatch(lambda batch, _id: merge_details(spark, batch, table))
             .option("checkpointLocation", f"{out}/_progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_merged(spark, table, typed_successes(stream), DETAILS_KEY, DETAILS_ORDER)


# -- crosswalk -------------------------------------------------------------

CROSSWALK_KEY, CROSSWALK_ORDER = ["tmdb_id"], ["resolved_at", "imdb_id"]


def crosswalk_rows(links: DataFrame) -> DataFrame:
    """Lookups that found an external id, as rows of the crosswalk table."""
    return (links.where(L.nonempty_text("imdb_id"))
            .select("tmdb_id", "imdb_id", F.col("looked_up_at").alias("resolved_at")))


def merge_crosswalk(spark: SparkSession, links: DataFrame, path: str) -> DataFrame:
    """Merge crosswalk lookups into the table at ``path``; return the table.

    A failed or empty lookup never erases a known id; the latest lookup wins,
    ties going to the greatest id.
    """
    return merge_into(spark, crosswalk_rows(links), path, CROSSWALK_KEY, CROSSWALK_ORDER)


def stream_crosswalk(spark: SparkSession, folder: str, out: str,
                     files: str = "*.parquet") -> DataFrame:
    """Stream crosswalk lookups (files ``files`` in ``folder``) into the crosswalk table under ``out``."""
    table = f"{out}/table"
    stream = lake.stream_table(spark, LINK_SCHEMA, folder, files)
    query = (stream.writeStream
             .foreachBatch(lambda batch, _id: merge_crosswalk(spark, batch, table))
             .option("checkpointLocation", f"{out}/_progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_merged(spark, table, crosswalk_rows(stream), CROSSWALK_KEY, CROSSWALK_ORDER)
