"""What newly landed rows change: the dates they can affect, and how stored rows differ from new ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.landing import current_landing, with_element_fields
from marquee.operators.lookups import HORIZON


def end_of_day(day: dt.date) -> Column:
    """The midnight UTC that ends ``day``."""
    days = (day - dt.date(1970, 1, 1)).days + 1
    return F.timestamp_micros(F.lit(days * 86_400_000_000))


def followed(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
             horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Rows of ``left`` with a row of ``right`` of equal ``key`` at most ``horizon`` after them.

    Time is cut into spans as long as the horizon, so a follower lies in a row's own span or the next.
    The last time of the one and the first of the other decide, and each task finds these
    for its rows before they are shuffled.  So a key with many rows adds few.
    """
    width = int(horizon.total_seconds() * 1_000_000)
    at = F.unix_micros(right_time)
    span = F.floor(at / width)
    near = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
            .select(F.col(key).alias("_key"), at.alias("_at"),
                    F.explode(F.array(span, span - 1)).alias("_span"), span.alias("_own"))
            .groupBy("_key", "_span").agg(F.max(F.when(F.col("_own") == F.col("_span"), F.col("_at"))).alias("_last"),
                                          F.min(F.when(F.col("_own") != F.col("_span"), F.col("_at"))).alias("_next")))
    time = F.unix_micros(left_time)
    return left.join(near, (F.col(key) == F.col("_key")) & (F.floor(time / width) == F.col("_span"))
                     & ((F.col("_last") >= time) | (F.col("_next") <= time + width)), "left_semi")


def affected_dates(pages: DataFrame, links: DataFrame, responses: DataFrame, known: dt.date) -> DataFrame:
    """The snapshot dates whose enriched rows can depend on rows that landed after the day ``known``.

    These are dates with a new page, and dates that list a film whose lookup, or the response to it, is new.
    """
    new_pages = pages.where(F.col("fetched_at") >= end_of_day(known)).select("snapshot_date")
    new_responses = responses.where(F.col("landed_date") > F.lit(known)).select("imdb_id", "requested_at")
    # Nothing that precedes the first new response by more than the horizon is read.
    first = new_responses.agg(F.unix_micros(F.min("requested_at"))).first()[0]
    lookups = links.select("tmdb_id", "imdb_id", "looked_up_at")
    changed = lookups.where(F.col("looked_up_at") >= end_of_day(known))
    if first is not None:
        since = first - int(HORIZON.total_seconds() * 1_000_000)
        recent = lookups.where(F.col("looked_up_at") >= F.timestamp_micros(F.lit(since)))
        changed = changed.unionByName(followed(recent, new_responses, "imdb_id", "looked_up_at", "requested_at"))
    listed = (current_landing(with_element_fields(pages, ("id",)))
              .select("snapshot_date", "fetched_at", F.explode("results.id").alias("tmdb_id")))
    by_lookup = followed(listed, changed.select("tmdb_id", "looked_up_at"), "tmdb_id", "fetched_at", "looked_up_at")
    return new_pages.unionByName(by_lookup.select("snapshot_date")).distinct()


def row_changes(before: DataFrame, after: DataFrame, part: str = "snapshot_date") -> DataFrame:
    """Per ``part``, the rows before and after, and how many of them are ``removed`` and ``added``.

    Rows are equal if all columns are, nulls included, and repeated rows count as often as they occur.
    Parts without a difference are left out.
    """
    sides = before.withColumn("_new", F.lit(0)).unionByName(after.withColumn("_new", F.lit(1)))
    counts = (sides.groupBy(*before.columns)
              .agg(F.sum(1 - F.col("_new")).alias("_before"), F.sum("_new").alias("_after")))
    gone = F.col("_before") - F.col("_after")
    return (counts.groupBy(part)
            .agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
                 F.sum(F.greatest(gone, F.lit(0))).alias("removed"), F.sum(F.greatest(-gone, F.lit(0))).alias("added"))
            .where("removed + added > 0"))
