"""Versions and latest known values of records that are landed again and again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.lookups import usable_payload

# Descriptive fields; votes and ratings change all the time and never start a version.
TRACKED_FIELDS = ("Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer", "Actors",
                  "Plot", "Language", "Country", "Type")


def details_versions(responses: DataFrame, fields: Sequence[str] = TRACKED_FIELDS) -> DataFrame:
    """Each film's details as dated versions: longest runs of responses equal in all ``fields``.

    Responses are read in order of time.  Each task shortens a range of them to one row per run,
    so an id with a large share of all responses is spread over tasks, and only its runs
    meet.  Runs that a border between tasks cut in two are joined again.
    """
    tracked = F.struct(*[F.col("body").getField(f).alias(f) for f in fields])
    # Null members are written out, or values that moved to the next field would look equal.
    state = F.md5(F.to_json(tracked, {"ignoreNullFields": "false"}))
    at = F.struct("requested_at", "response_id")
    slim = responses.where(usable_payload()).select("imdb_id", at.alias("at"), state.alias("state"))

    placed = slim.repartitionByRange("imdb_id", "at").withColumn("block", F.spark_partition_id())
    inside = Window.partitionBy("imdb_id", "block").orderBy("at")
    begins = lambda window: (~F.lag("state").over(window).eqNullSafe(F.col("state"))).cast("int")
    runs = (placed.withColumn("begins", begins(inside)).withColumn("run", F.sum("begins").over(inside))
            .groupBy("imdb_id", "block", "run")
            .agg(F.min("at").alias("at"), F.first("state").alias("state"), F.count(F.lit(1)).alias("responses")))

    across = Window.partitionBy("imdb_id").orderBy("at")
    versions = (runs.withColumn("begins", begins(across)).withColumn("version", F.sum("begins").over(across).cast("int"))
                .groupBy("imdb_id", "version").agg(F.min("at").alias("at"), F.sum("responses").alias("responses"))
                .select("imdb_id", "version", F.col("at.requested_at").alias("valid_from"),
                        F.lead("at.requested_at").over(Window.partitionBy("imdb_id").orderBy("version")).alias("valid_to"),
                        "responses", F.col("at.response_id").alias("response_id")))
    values = responses.select("response_id", tracked.alias("fields"))
    return versions.join(values, "response_id").drop("response_id").select("*", "fields.*").drop("fields")


def latest_known(rows: DataFrame, key: Sequence[str], order: Sequence[str], unknown: Sequence[str] = ("",)) -> DataFrame:
    """One row per ``key``, in which each other column has its own latest known value by ``order``.

    Null, empty arrays and texts in ``unknown`` are not known values.  A column without a known
    value is null.  Values are compared where they lie first, so a key with many rows isn't gathered.
    """
    def last(c: str):
        kind = rows.schema[c].dataType
        known = F.col(c).isNotNull()
        if isinstance(kind, T.StringType):
            known &= ~F.col(c).isin(*unknown)
        elif isinstance(kind, T.ArrayType):
            known &= F.size(c) > 0
        return F.max(F.when(known, F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
                                            F.col(c).alias("value"))))["value"].alias(c)

    return rows.groupBy(*key).agg(*[last(c) for c in rows.columns if c not in {*key, *order}])
