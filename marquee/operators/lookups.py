"""Time-bounded lookups through the crosswalk and the details landings.

Each listed film is resolved through the lookup that followed its page fetch
(within a horizon, ten minutes by default), and each resolved id through the
response that followed its lookup.  Both hops are the same operator,
:func:`latest_within`: an as-of join that, for every left row, finds the latest
right row of the same key whose time lies in ``[t, t + horizon]``.

The latest row up to ``t + horizon`` comes from :func:`marquee.operators.asof.latest_before`, which
spreads the rows of a very popular film over tasks; a match before ``t`` doesn't count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.asof import latest_before
from marquee.operators.landing import (current_landing, explode_results, for_date,
                                       valid_film_id, with_element_fields)
from marquee.functions.parsers import label_fallback
from marquee.sources.tables import BODY_FIELDS

HORIZON = dt.timedelta(minutes=10)


def latest_within(
    left: DataFrame, right: DataFrame, *, left_key: str, right_key: str, left_time: str,
    right_time: str, tie_order: Sequence[str] = (), horizon: dt.timedelta = HORIZON,
    prune_right: bool = True, match: str = "_match", bounds: tuple | None = None,
) -> DataFrame:
    """Attach to each left row the latest right row within ``horizon`` after it.

    The match is the right row of equal key with the greatest ``right_time`` in
    ``[left_time, left_time + horizon]``; ties go to the greatest ``tie_order``
    (nulls lowest).  Left rows keep every column and gain ``match``, a struct of
    all right columns, null when nothing matches.  With ``prune_right`` the
    right side is first cut to the left side's time span, a filter that reaches
    the Parquet scan.  ``bounds`` gives that span (least and greatest left
    time, or any wider range, in UTC microseconds) when the caller knows it;
    otherwise a one-row aggregate over ``left`` finds it.
    """
    width = int(horizon.total_seconds() * 1_000_000)
    if prune_right:
        lo, hi = bounds if bounds is not None else (
            left.agg(F.unix_micros(F.min(left_time)), F.unix_micros(F.max(left_time))).first())
        if lo is None:
            right = right.limit(0)
        else:
            right = right.where(F.col(right_time).between(F.timestamp_micros(F.lit(lo)),
                                                          F.timestamp_micros(F.lit(hi + width))))

    found = latest_before(left, right, left_key=left_key, right_key=right_key, right_time=right_time,
                          until=F.unix_micros(left_time) + F.lit(width), tie_order=tie_order, match="_seen")
    in_window = F.unix_micros(F.col("_seen").getField(right_time)) >= F.unix_micros(left_time)
    return found.select(*left.columns, F.when(in_window, F.col("_seen")).alias(match))


def nonempty_text(c) -> Column:
    """Text that is neither null nor exactly empty."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def valid_key_filter(links: DataFrame) -> DataFrame:
    """Crosswalk lookups usable for a detail request: id not 0, external id non-empty."""
    return links.where((F.col("tmdb_id") != 0) & nonempty_text("imdb_id"))


def usable_payload(body: str = "body", fields: Sequence[str] = BODY_FIELDS) -> Column:
    """A payload that exists, has a non-null field, and is not a failure.

    A failure has ``Response`` exactly ``'False'``; a null ``Response`` passes.
    """
    b = F.col(body)
    any_field = F.coalesce(*[b.getField(f) for f in fields]).isNotNull()
    return b.isNotNull() & any_field & ~b.getField("Response").eqNullSafe(F.lit("False"))


def body_columns(body: str = "body", fields: Sequence[str] = BODY_FIELDS) -> list[Column]:
    return [F.col(body).getField(f).alias(f) for f in fields]


def error_payload_filter(responses: DataFrame) -> DataFrame:
    """Detail responses with a usable payload, flattened; every response kept."""
    return (responses.where(usable_payload())
            .select("response_id", "imdb_id", "requested_at", "landed_date", *body_columns()))


def last_write_wins(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (nulls lowest).

    A grouped ``max_by``: partial aggregation collapses a hot key on the map
    side, so a key holding a large share of the rows never lands in one task.
    """
    cols = df.columns
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
            .select("_row.*"))


def fetch_span(pages: DataFrame, day: dt.date | None) -> tuple | None:
    """Least and greatest ``fetched_at`` over every landing of ``day``, in UTC microseconds.

    Every current entry of the date was fetched inside this span, so it bounds
    the times both lookup hops can match.  One aggregate over a scan with the
    date filter pushed down; None (no pruning) when ``day`` is None, since all
    dates span the whole table anyway.
    """
    return None if day is None else time_span(for_date(pages, day))


def time_span(pages: DataFrame) -> tuple:
    """Least and greatest ``fetched_at`` of the given pages, in UTC microseconds."""
    return tuple(pages.agg(F.unix_micros(F.min("fetched_at")),
                           F.unix_micros(F.max("fetched_at"))).first())


def with_payloads(found: DataFrame, responses: DataFrame) -> DataFrame:
    """Adds the ``body`` of the response whose unique ``response_id`` each row holds, or null.

    Matching by time moves ids only; each payload moves once, under its own key, so an
    id that holds a large share of the responses does not gather them in one task.
    """
    return found.join(responses.select("response_id", "body"), "response_id", "left")


def resolve_ids(pages: DataFrame, links: DataFrame, day: dt.date | None,
                horizon: dt.timedelta = HORIZON, span: tuple | None = None) -> DataFrame:
    """Listed films of one date with the external id their page's lookup found.

    Films with a null or 0 id are left out; an unresolved film keeps a null id.
    ``span`` is the date's fetch span (see :func:`fetch_span`), found when not given.
    """
    # Only the id and the two label fields are read and shuffled with each page.
    slim = with_element_fields(for_date(pages, day), ("id", "title", "name"))
    entries = (explode_results(current_landing(slim), keep=("snapshot_date", "page", "fetched_at"))
               .where(valid_film_id("_el.id"))
               .select("snapshot_date", "page", "position", F.col("_el.id").alias("tmdb_id"),
                       label_fallback("_el.title", "_el.name").alias("label"), "fetched_at"))
    lookups = links.select("tmdb_id", "imdb_id", "looked_up_at")
    span = span if span is not None else fetch_span(pages, day)
    found = latest_within(entries, lookups, left_key="tmdb_id", right_key="tmdb_id",
                          left_time="fetched_at", right_time="looked_up_at",
                          tie_order=("imdb_id",), horizon=horizon, match="_lookup",
                          prune_right=span is not None, bounds=span)
    ext = F.col("_lookup.imdb_id")
    return found.select("snapshot_date", "page", "position", "tmdb_id", "label",
                        F.col("_lookup.looked_up_at").alias("looked_up_at"),
                        F.when(nonempty_text(ext), ext).alias("imdb_id"))


def lookup_details(resolved: DataFrame, responses: DataFrame,
                   horizon: dt.timedelta = HORIZON, span: tuple | None = None) -> DataFrame:
    """Resolved films with the response that followed their lookup, as landed.

    Adds ``response_id`` and ``body`` (null when there is no response).  With
    the date's fetch ``span`` the responses are pruned to it (lookups follow
    fetches within ``horizon``) without evaluating ``resolved`` first; without
    it every response is a candidate.
    """
    wanted = resolved.where(F.col("imdb_id").isNotNull())
    landed = responses.select("imdb_id", "requested_at", "response_id")
    bounds = None
    if span is not None and span[0] is not None:
        width = int(horizon.total_seconds() * 1_000_000)
        bounds = (span[0], span[1] + width)
        responses = responses.where(F.col("requested_at").between(
            F.timestamp_micros(F.lit(span[0])), F.timestamp_micros(F.lit(span[1] + 2 * width))))
    found = latest_within(wanted, landed, left_key="imdb_id", right_key="imdb_id",
                          left_time="looked_up_at", right_time="requested_at",
                          tie_order=("response_id",), horizon=horizon, match="_resp",
                          prune_right=bounds is not None, bounds=bounds)
    found = found.select(*resolved.columns, F.col("_resp.response_id").alias("response_id"))
    return with_payloads(found, responses).select(*resolved.columns, "response_id", "body")


def details_records(pages: DataFrame, links: DataFrame, responses: DataFrame,
                    day: dt.date, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """One date's details records: listed films whose lookup found a usable payload.

    Columns: snapshot_date, tmdb_id, imdb_id and the payload as ``omdb``.  A
    film listed twice gives two records.
    """
    span = fetch_span(pages, day)
    found = lookup_details(resolve_ids(pages, links, day, horizon, span), responses, horizon,
                           span)
    return (found.where(usable_payload("body"))
            .select(F.lit(day).cast("date").alias("snapshot_date"), "tmdb_id", "imdb_id",
                    F.col("body").alias("omdb")))


def nest_detail_records(links: DataFrame, responses: DataFrame,
                        horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Every usable crosswalk lookup paired with the usable response that followed it."""
    usable = valid_key_filter(links).select("tmdb_id", "imdb_id", "looked_up_at")
    landed = responses.select("imdb_id", "requested_at", "response_id")
    found = latest_within(usable, landed, left_key="imdb_id", right_key="imdb_id",
                          left_time="looked_up_at", right_time="requested_at",
                          tie_order=("response_id",), horizon=horizon, prune_right=False,
                          match="_resp")
    found = found.select("tmdb_id", "imdb_id", F.col("_resp.response_id").alias("response_id"))
    return (with_payloads(found, responses).where(usable_payload("body"))
            .select("tmdb_id", "imdb_id", F.col("body").alias("omdb")))
