"""Operators over landed trending pages: current landings and unnesting.

A page of a snapshot date can be landed several times (reruns, stopped runs,
late runs, exact copies).  Its *current landing* is the row with the greatest
``fetched_at``, ties broken by the greater ``run_id``.  Choosing it is one
``groupBy(snapshot_date, page)`` with ``max_by``: a map-side partial aggregate,
so repeated landings collapse before the shuffle and the shuffle is keyed by
page, which spreads evenly however popular a film is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a results element, in feed order.
ELEMENT_FIELDS = (
    "id", "title", "name", "original_title", "overview", "release_date", "vote_average",
    "vote_count", "popularity", "genre_ids", "original_language", "media_type", "adult",
)


def for_date(pages: DataFrame, day: dt.date | None, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of one snapshot date (a filter Spark pushes into the Parquet scan)."""
    if day is None:
        return pages
    return pages.where(F.col(date_col) == F.lit(day))


def current_landing(pages: DataFrame, key=("snapshot_date", "page"),
                    order=("fetched_at", "run_id")) -> DataFrame:
    """One row per page: its latest landing by ``order``; exact copies count once.

    Pages that are already dealt to tasks by some of ``key`` stay so.
    """
    latest = F.max_by(F.struct(*[c for c in pages.columns if c not in key]), F.struct(*order)).alias("_row")
    return pages.groupBy(*key).agg(latest).select(
        *[c if c in key else F.col("_row").getField(c).alias(c) for c in pages.columns])


def with_element_fields(pages: DataFrame, fields, keep=("snapshot_date", "page", "run_id",
                                                       "fetched_at")) -> DataFrame:
    """Pages with ``results`` cut to the element ``fields``; the scan reads only those.

    A null or empty ``results`` stays null or empty, so page sizes are kept.
    """
    zipped = F.arrays_zip(*[F.col(f"results.{f}").alias(f) for f in fields])
    return pages.select(*keep, zipped.alias("results"))


def explode_results(pages: DataFrame, keep=("snapshot_date", "run_id", "page", "fetched_at"),
                    outer: bool = False) -> DataFrame:
    """One row per results element with its 1-based ``position``.

    With ``outer`` a page whose results is null or empty still gives one row,
    with null position and fields.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return (pages.select(*keep, explode("results").alias("_pos", "_el"))
            .select(*keep, F.when(F.col("_el").isNotNull() | F.col("_pos").isNotNull(),
                                  (F.col("_pos") + 1).cast("int")).alias("position"),
                    "_el"))


def element_columns(fields=ELEMENT_FIELDS, rename: dict | None = None) -> list[Column]:
    rename = rename or {}
    return [F.col("_el").getField(f).alias(rename.get(f, f)) for f in fields]


def unnest_entries(pages: DataFrame) -> DataFrame:
    """Every landed row (all runs, repeats kept) as one row per listed film."""
    fields = [f for f in ELEMENT_FIELDS if f not in ("name", "original_title", "adult")]
    return (explode_results(pages)
            .select("snapshot_date", "run_id", "page", "fetched_at", "position",
                    *element_columns(fields, {"id": "tmdb_id"})))


def landed_elements(pages: DataFrame) -> DataFrame:
    """The current landing of every page, one row per element (empty pages kept).

    This is the landed state of the feed: rerunning it over the same input gives
    the same rows, and a newer landing of a page replaces only that page.
    """
    current = current_landing(pages)
    return (explode_results(current, keep=("snapshot_date", "page", "run_id", "fetched_at",
                                           "total_results"), outer=True)
            .select("snapshot_date", "page", "run_id", "fetched_at", "total_results",
                    "position", *element_columns()))


def current_entries(pages: DataFrame, day: dt.date | None) -> DataFrame:
    """Elements of a date's current landing with their page coordinates.

    Columns: snapshot_date, page, fetched_at, position, then the element fields.
    """
    current = current_landing(for_date(pages, day))
    return (explode_results(current, keep=("snapshot_date", "page", "fetched_at"))
            .select("snapshot_date", "page", "fetched_at", "position", *element_columns()))


def listed_titles(pages: DataFrame) -> DataFrame:
    """``snapshot_date``, ``tmdb_id`` and ``title`` of every current entry; no other field is read."""
    current = current_landing(with_element_fields(pages, ("id", "title")))
    return explode_results(current, keep=("snapshot_date",)).select(
        "snapshot_date", *element_columns(("id", "title"), {"id": "tmdb_id"}))


def valid_film_id(c) -> Column:
    """A film id usable as a key: neither null nor 0."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != 0)
