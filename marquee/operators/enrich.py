"""Joining the two typed feeds and adding the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import kpis
from marquee.sources.tables import JOINED_COLUMNS


def join_sources(catalog: DataFrame, details: DataFrame, key: str = "tmdb_id",
                 columns=JOINED_COLUMNS) -> DataFrame:
    """Inner equi-join of catalog and details on ``key``, in ``columns`` order.

    The details ``Title`` is dropped before the join, since Spark compares
    names without case and it would collide with the catalog ``title``.  Null
    keys never match; duplicate keys multiply.  Spark chooses the strategy
    (broadcast below the size threshold, sort-merge above, AQE skew splits).
    """
    right = details.drop("Title")
    return catalog.join(right, on=key, how="inner").select(*columns)


def add_kpis(joined: DataFrame) -> DataFrame:
    """Adds ``rating_diff``, ``box_office_per_vote`` and ``popularity_score``."""
    return joined.withColumns({
        "rating_diff": kpis.rating_difference("vote_average", "imdbRating"),
        "box_office_per_vote": kpis.box_office_per_vote("BoxOffice", "imdbVotes"),
        "popularity_score": kpis.weighted_score("vote_average", "popularity", "imdbRating"),
    })


def kpi_report(enriched: DataFrame) -> DataFrame:
    """Every enriched row's id, title, ratings, KPIs and box office, for review."""
    return enriched.select("tmdb_id", "title", "vote_average", "imdbRating", "rating_diff",
                           "popularity_score", "BoxOffice")


def stage_count(df: DataFrame, stage: str) -> DataFrame:
    """One row (stage, rows) counting ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")
