"""Typing of the two feeds: the ten-column catalog and the seventeen-column details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import parsers as P
from marquee.operators.landing import current_entries


def format_catalog(pages: DataFrame, day: dt.date | None, keep_date: bool = False) -> DataFrame:
    """The current landing of ``day`` as a typed catalog, one row per listed film.

    Nothing is filtered or deduplicated; ``release_date`` becomes midnight UTC
    of a valid ``yyyy-MM-dd`` date and null otherwise.  With ``day`` None every
    date is formatted, and ``keep_date`` keeps ``snapshot_date`` first.
    """
    return type_entries(current_entries(pages, day), ["snapshot_date"] if keep_date else [])


def type_entries(entries: DataFrame, keep=()) -> DataFrame:
    """Listed films with the feed's element fields as the typed catalog, after ``keep`` columns."""
    return entries.select(
        *keep,
        F.col("id").alias("tmdb_id"), "title", "overview",
        P.parse_release_date("release_date").alias("release_date"),
        "vote_average", "vote_count", "popularity", "genre_ids", "original_language",
        "media_type",
    )


# The six details fields parsed into numbers and dates, with their parser.
DETAIL_PARSERS = {
    "imdbRating": P.parse_rating,
    "imdbVotes": P.parse_votes,
    "Runtime": P.parse_runtime,
    "BoxOffice": P.parse_box_office,
    "Year": P.parse_year,
    "Released": P.parse_released,
}


def typed_detail_fields(body: str = "omdb") -> dict:
    """The six parsed details columns from a payload struct, each parsed independently."""
    return {name: parse(F.col(body).getField(name)) for name, parse in DETAIL_PARSERS.items()}


def format_details(records: DataFrame, body: str = "omdb") -> DataFrame:
    """Details records as the typed seventeen-column details table.

    Text fields keep their ``N/A``; the six parsed fields give null for null,
    ``N/A`` and anything unparseable.
    """
    typed = typed_detail_fields(body)
    b = F.col(body)
    return records.select(
        "tmdb_id", "imdb_id", b.getField("Title").alias("Title"),
        typed["Year"].alias("Year"), b.getField("Rated").alias("Rated"),
        typed["Released"].alias("Released"), typed["Runtime"].alias("Runtime"),
        *[b.getField(f).alias(f) for f in ("Genre", "Director", "Actors", "Plot", "Language",
                                          "Country")],
        typed["imdbRating"].alias("imdbRating"), typed["imdbVotes"].alias("imdbVotes"),
        typed["BoxOffice"].alias("BoxOffice"), b.getField("Metascore").alias("Metascore"),
    )


def clean_detail_columns(responses: DataFrame) -> DataFrame:
    """The six parsed details fields of every response, in one projection."""
    typed = typed_detail_fields("body")
    return responses.select("response_id", *[c.alias(n) for n, c in typed.items()])
