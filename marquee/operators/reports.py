"""Reports over the landings and the run: history, freshness, quality and counts.

All reports are grouped aggregates (partial aggregation before the shuffle)
or joins of such aggregates.  Per-date list ranks come from a running sum
over page sizes, so no window ever sorts a whole date's listed films.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import parsers as P
from marquee.functions.tags import genre_tags, without_tags
from marquee.operators import lookups as L
from marquee.operators.asof import latest_before
from marquee.operators.formatting import DETAIL_PARSERS, format_details
from marquee.operators.landing import (current_entries, current_landing, explode_results,
                                       for_date, valid_film_id, with_element_fields)


def results_size(c: str = "results") -> Column:
    """Number of elements of an array column, 0 when it is null."""
    return F.coalesce(F.size(F.col(c)), F.lit(0))


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def latest_snapshot_dates(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Per feed, the greatest landed date (by value) and the last fetch of that date."""
    catalog = pages.agg(F.max(F.struct("snapshot_date", "fetched_at")).alias("m"))
    details = responses.agg(F.max(F.struct(F.col("landed_date").alias("snapshot_date"),
                                           F.col("requested_at").alias("fetched_at"))).alias("m"))
    return (catalog.select(F.lit("catalog").alias("feed"), "m")
            .unionByName(details.select(F.lit("details").alias("feed"), "m"))
            .select("feed", F.col("m.snapshot_date").alias("snapshot_date"),
                    F.col("m.fetched_at").alias("last_fetched_at")))


def duplicate_keys(catalog: DataFrame, details: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """Keys present in both inputs whose join gives more than one row."""
    c = catalog.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("catalog_rows"))
    d = details.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("details_rows"))
    return (c.join(d, key)
            .withColumn("joined_rows", F.col("catalog_rows") * F.col("details_rows"))
            .where(F.col("joined_rows") > 1))


def genre_tag_counts(joined: DataFrame) -> DataFrame:
    """Distinct films, and rated films, per normalised genre tag."""
    tagged = joined.select("tmdb_id", F.col("imdbRating").isNotNull().alias("rated"),
                           F.explode(genre_tags("Genre")).alias("tag"))
    per_film = tagged.groupBy("tag", "tmdb_id").agg(F.max("rated").alias("rated"))
    return per_film.groupBy("tag").agg(F.count(F.lit(1)).alias("films"),
                                       F.count_if("rated").alias("rated_films"))


def stage_counts(counts: DataFrame, enriched: DataFrame, flagged: DataFrame,
                 serving: DataFrame) -> DataFrame:
    """Row counts per stage: catalog, details, joined, enriched, accepted, rejected, stored."""
    split = flagged.agg(F.count_if("accepted").alias("accepted"),
                        F.count_if(~F.col("accepted")).alias("rejected"))
    split_rows = split.select(F.explode(F.array(
        F.struct(F.lit("accepted").alias("stage"), F.col("accepted").alias("rows")),
        F.struct(F.lit("rejected").alias("stage"), F.col("rejected").alias("rows")))).alias("s")
    ).select("s.*")
    return (counts
            .unionByName(enriched.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("enriched").alias("stage"), "rows"))
            .unionByName(split_rows)
            .unionByName(serving.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("stored").alias("stage"), "rows")))


def typed_preview(details: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` formatted details rows with the smallest ids (a top-n, not a sort)."""
    rest = [c for c in details.columns if c not in ("tmdb_id", "imdb_id")]
    return (details.orderBy("tmdb_id", "imdb_id", *rest).limit(n)
            .select("tmdb_id", "imdb_id", "Title", "imdbRating", "imdbVotes", "Runtime",
                    "BoxOffice"))


def reject_sample(rejected: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rejected rows by id (nulls first), failed fields and title."""
    return (rejected.orderBy(F.asc_nulls_first("tmdb_id"), "failed_fields", "title")
            .limit(n).select("tmdb_id", "title", "failed_fields"))


def top_by_score(serving: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the highest popularity score, ties to the smaller id."""
    order = [F.desc_nulls_last("popularity_score"), F.asc("tmdb_id")]
    top = serving.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "tmdb_id", "title", "popularity_score", "vote_average", "imdbRating")


PAGE_BLOCK = 1024


def page_offsets(current: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Per landed page, the number of elements on the date's earlier pages.

    A two-level running sum over small ``(date, page, size)`` rows: offsets
    within blocks of ``block`` consecutive page numbers, plus the sizes of the
    date's earlier blocks.  No window holds more than ``block`` pages or one
    row per block, so a date with most of the pages never sorts in one task.
    """
    before = (Window.unboundedPreceding, -1)
    sizes = current.select("snapshot_date", "page", results_size().alias("_size"),
                           F.floor(F.col("page") / F.lit(block)).alias("_block"))
    in_block = sizes.select(
        "snapshot_date", "page", "_block",
        F.coalesce(F.sum("_size").over(Window.partitionBy("snapshot_date", "_block")
                                       .orderBy("page").rowsBetween(*before)),
                   F.lit(0)).alias("_in_block"))
    blocks = sizes.groupBy("snapshot_date", "_block").agg(F.sum("_size").alias("_block_size"))
    block_start = blocks.select(
        "snapshot_date", "_block",
        F.coalesce(F.sum("_block_size").over(Window.partitionBy("snapshot_date")
                                             .orderBy("_block").rowsBetween(*before)),
                   F.lit(0)).alias("_block_start"))
    return (in_block.join(block_start, ["snapshot_date", "_block"])
            .select("snapshot_date", "page",
                    (F.col("_block_start") + F.col("_in_block")).alias("_offset")))


def ranked_entries(pages: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Elements of every date's current landing with their 1-based list rank.

    The rank orders a date's elements by page, then position.  It is the
    element's position plus the sizes of the date's earlier pages
    (``page_offsets``), joined back on the landing key that the current-landing
    aggregate already partitions by, so the page rows shuffle once.  Landed
    pages always carry their date and page number.
    """
    # Only the element ids are ranked, so the scan reads results.id alone.
    current = current_landing(with_element_fields(pages, ("id",)))
    offsets = current.join(page_offsets(current, block), ["snapshot_date", "page"])
    return (explode_results(offsets, keep=("snapshot_date", "page", "_offset"))
            .select("snapshot_date", "page", "position",
                    (F.col("_offset") + F.col("position")).cast("int").alias("list_rank"),
                    F.col("_el.id").alias("tmdb_id")))


def trending_history(pages: DataFrame) -> DataFrame:
    """Per film: days listed, first and last date, best rank and entries."""
    ranked = ranked_entries(pages).where(valid_film_id("tmdb_id"))
    return ranked.groupBy("tmdb_id").agg(
        F.count_distinct("snapshot_date").alias("days_listed"),
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.min("list_rank").cast("int").alias("best_rank"), F.count(F.lit(1)).alias("entries"))


def trending_changes(pages: DataFrame) -> DataFrame:
    """Films entering or leaving the list between the two newest snapshot dates."""
    newest = pages.agg(F.max("snapshot_date")).first()[0]
    if newest is None:
        return current_entries(pages.limit(0), None).select(
            F.col("id").alias("tmdb_id"), F.lit("").alias("change"))
    previous = pages.where(F.col("snapshot_date") < F.lit(newest)).agg(
        F.max("snapshot_date")).first()[0]
    days = [newest] + ([previous] if previous is not None else [])
    ids = with_element_fields(pages.where(F.col("snapshot_date").isin(days)), ("id",))
    listed = (explode_results(current_landing(ids), keep=("snapshot_date",))
              .select("snapshot_date", F.col("_el.id").alias("id"))
              .where(valid_film_id("id"))
              .groupBy(F.col("id").alias("tmdb_id"))
              .agg(F.max(F.col("snapshot_date") == F.lit(newest)).alias("on_new"),
                   F.max(F.col("snapshot_date") != F.lit(newest)).alias("on_old")))
    return (listed.where(F.col("on_new") != F.col("on_old"))
            .select("tmdb_id", F.when(F.col("on_new"), F.lit("entered"))
                    .otherwise(F.lit("left")).alias("change")))


def rank_movement(pages: DataFrame) -> DataFrame:
    """Per film, its best list rank on the two newest dates and how far it moved.

    ``movement`` is the previous rank minus the newest (positive: the film rose);
    ``status`` is 'rose', 'fell', 'held', 'entered' (newest date only) or 'left'
    (previous date only).  Ranks are those of ``ranked_entries``.  Only the two
    dates are read; with a single landed date every film has 'entered'.
    """
    newest = pages.agg(F.max("snapshot_date")).first()[0]
    previous = None
    if newest is not None:
        previous = pages.where(F.col("snapshot_date") < F.lit(newest)).agg(
            F.max("snapshot_date")).first()[0]
    days = [d for d in (newest, previous) if d is not None]
    ranked = (ranked_entries(pages.where(F.col("snapshot_date").isin(days)))
              .where(valid_film_id("tmdb_id")))
    is_new = F.col("snapshot_date") == F.lit(newest)
    best = ranked.groupBy("tmdb_id").agg(
        F.min(F.when(~is_new, F.col("list_rank"))).cast("int").alias("previous_rank"),
        F.min(F.when(is_new, F.col("list_rank"))).cast("int").alias("newest_rank"))
    movement = F.col("previous_rank") - F.col("newest_rank")
    status = (F.when(F.col("previous_rank").isNull(), F.lit("entered"))
              .when(F.col("newest_rank").isNull(), F.lit("left"))
              .when(movement > 0, F.lit("rose"))
              .when(movement < 0, F.lit("fell"))
              .otherwise(F.lit("held")))
    return best.select("tmdb_id", "previous_rank", "newest_rank",
                       movement.cast("int").alias("movement"), status.alias("status"))


def approx_distinct_films_daily(pages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct film ids per snapshot date, over every landed row.

    A mergeable HLL sketch per date (``hll_sketch_agg``): the sketch keeps exact
    hashes while small, so small counts come out exact, and ``lg_k = 14`` keeps
    the relative error near 0.8%.  Sketches could be stored per day and merged.
    """
    ids = (pages.select("snapshot_date", F.explode("results.id").alias("id"))
           .where(valid_film_id("id")))
    all_dates = pages.select("snapshot_date").distinct()
    est = ids.groupBy("snapshot_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("approx_films"))
    return (all_dates.join(est, "snapshot_date", "left")
            .select("snapshot_date", F.coalesce("approx_films", F.lit(0.0)).alias("approx_films")))


def detail_field_quality(responses: DataFrame) -> DataFrame:
    """Per landing day and parsed field: null, sentinel, unparseable and parsed counts."""
    usable = responses.where(L.usable_payload())
    aggs = [F.count(F.lit(1)).alias("responses")]
    for name, parse in DETAIL_PARSERS.items():
        raw = F.col("body").getField(name)
        aggs += [
            F.count_if(raw.isNull()).alias(f"{name}__null"),
            F.count_if(raw == F.lit(P.UNKNOWN)).alias(f"{name}__na"),
            F.count_if(raw.isNotNull() & (raw != F.lit(P.UNKNOWN)) & parse(raw).isNull())
            .alias(f"{name}__bad"),
            F.count_if(parse(raw).isNotNull()).alias(f"{name}__parsed"),
        ]
    per_day = usable.groupBy("landed_date").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"{name}__null").alias("null_count"),
                 F.col(f"{name}__na").alias("na_count"), F.col(f"{name}__bad").alias("bad_count"),
                 F.col(f"{name}__parsed").alias("parsed_count"))
        for name in DETAIL_PARSERS])
    return (per_day.select("landed_date", "responses", F.explode(rows).alias("f"))
            .select("landed_date", "f.field", "responses", "f.null_count", "f.na_count",
                    "f.bad_count", "f.parsed_count"))


def dropped_entries(pages: DataFrame, links: DataFrame, responses: DataFrame,
                    day: dt.date | None) -> DataFrame:
    """Listed films without a details record, of ``day`` or of all dates, with the first reason.

    Columns: snapshot_date, page, position, fetched_at, tmdb_id, the imdb_id found by the page's
    lookup, and reason.
    """
    key = ["snapshot_date", "page", "position"]
    ids = with_element_fields(for_date(pages, day), ("id",))
    entries = (explode_results(current_landing(ids), keep=("snapshot_date", "page", "fetched_at"))
               .select(*key, "fetched_at", F.col("_el.id").alias("tmdb_id")))
    span = L.fetch_span(pages, day)
    resolved = L.resolve_ids(pages, links, day, span=span)
    found = L.lookup_details(resolved, responses, span=span)
    status = (resolved.select(*key, "imdb_id")
              .join(found.select(*key, "response_id", L.usable_payload("body").alias("usable")), key, "left"))
    joined = entries.join(status, key, "left")
    reason = (F.when(~valid_film_id("tmdb_id"), F.lit("no_id"))
              .when(F.col("imdb_id").isNull(), F.lit("no_external_id"))
              .when(F.col("response_id").isNull(), F.lit("no_response"))
              .when(~F.col("usable"), F.lit("failed_response")))
    return (joined.select(*key, "fetched_at", "tmdb_id", "imdb_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unmatched_entries(pages: DataFrame, links: DataFrame, responses: DataFrame,
                      day: dt.date) -> DataFrame:
    """Listed films of ``day`` without a details record, with the first reason."""
    return dropped_entries(pages, links, responses, day).select("page", "position", "tmdb_id", "reason")


def recover_dropped_films(pages: DataFrame, links: DataFrame, responses: DataFrame,
                          day: dt.date | None = None) -> DataFrame:
    """Listed films that a failed lookup or response dropped, with the details known before.

    An entry without an external id takes the film's last one looked up before its page was
    fetched.  Its details are the last usable response requested before then, of any age.
    Entries without either are left out.
    """
    dropped = dropped_entries(pages, links, responses, day).where(F.col("reason") != "no_id")
    known = links.where(L.nonempty_text("imdb_id")).select("tmdb_id", "imdb_id", "looked_up_at")
    before = F.unix_micros("fetched_at")
    found = latest_before(dropped, known, left_key="tmdb_id", right_key="tmdb_id", until=before,
                          right_time="looked_up_at", tie_order=("imdb_id",), inclusive=False, match="_known")
    found = found.withColumn("imdb_id", F.coalesce("imdb_id", "_known.imdb_id")).drop("_known")
    usable = responses.where(L.usable_payload()).select("imdb_id", "requested_at", "response_id")
    found = (latest_before(found, usable, left_key="imdb_id", right_key="imdb_id", until=before,
                           right_time="requested_at", tie_order=("response_id",), inclusive=False, match="_last")
             .where(F.col("_last").isNotNull())
             .select("snapshot_date", "page", "position", "reason", "tmdb_id", "imdb_id",
                     "_last.response_id", "_last.requested_at"))
    origin = F.struct("snapshot_date", "page", "position", "reason", "response_id", "requested_at", "tmdb_id")
    typed = format_details(L.with_payloads(found, responses).withColumn("tmdb_id", origin), "body")
    return typed.select("tmdb_id.*", *typed.columns[1:])


def lookup_failure_summary(responses: DataFrame) -> DataFrame:
    """Responses and distinct ids per landing day and outcome."""
    body = F.col("body")
    any_field = F.coalesce(*[body.getField(f) for f in L.BODY_FIELDS]).isNotNull()
    outcome = (F.when(L.usable_payload(), F.lit("ok"))
               .when(body.isNull(), F.lit("no_payload"))
               .when(~any_field, F.lit("empty"))
               .otherwise(F.coalesce(body.getField("Error"), F.lit("False"))))
    return (responses.select("landed_date", "imdb_id", outcome.alias("outcome"))
            .groupBy("landed_date", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct("imdb_id").alias("distinct_ids")))


def crosswalk_changes(links: DataFrame) -> DataFrame:
    """Per film with two or more external ids: when each id was seen, and how often."""
    seen = (links.where(L.nonempty_text("imdb_id"))
            .groupBy("tmdb_id", "imdb_id")
            .agg(F.min("looked_up_at").alias("first_seen"), F.max("looked_up_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("lookups")))
    ids_per_film = F.count(F.lit(1)).over(Window.partitionBy("tmdb_id"))
    return seen.withColumn("_ids", ids_per_film).where(F.col("_ids") >= 2).drop("_ids")


def late_landings(pages: DataFrame) -> DataFrame:
    """Runs first fetched on a UTC day after their snapshot date, and if they were replaced."""
    runs = pages.groupBy("run_id").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count_distinct("page").alias("pages"))
    late = (runs.withColumn("days_late", F.datediff(utc_day("first_fetched_at"),
                                                    F.col("snapshot_date")).cast("int"))
            .where(F.col("days_late") >= 1))
    current_runs = (current_landing(pages.select("snapshot_date", "page", "fetched_at", "run_id"))
                    .select("run_id").distinct().withColumn("_current", F.lit(True)))
    return (late.join(current_runs, "run_id", "left")
            .select("run_id", "snapshot_date", "first_fetched_at", "days_late", "pages",
                    F.col("_current").isNull().alias("superseded")))


def complete_snapshot_dates(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Per date in either feed: current entries, responses, and whether both exist."""
    entries = (current_landing(with_element_fields(pages, ("id",)))
               .groupBy("snapshot_date").agg(F.sum(results_size()).alias("entries")))
    landed = (responses.groupBy(F.col("landed_date").alias("snapshot_date"))
              .agg(F.count(F.lit(1)).alias("responses")))
    both = entries.join(landed, "snapshot_date", "full")
    e = F.coalesce("entries", F.lit(0)).cast("bigint")
    r = F.coalesce("responses", F.lit(0)).cast("bigint")
    return both.select("snapshot_date", e.alias("entries"), r.alias("responses"),
                       ((e > 0) & (r > 0)).alias("complete"))


def daily_catalog_counts(pages: DataFrame) -> DataFrame:
    """Per date: runs landed, and size and cleanliness of the current landing."""
    runs = pages.groupBy("snapshot_date").agg(F.count_distinct("run_id").alias("runs"))
    current = current_landing(with_element_fields(pages, ("id",)))
    per_page = current.groupBy("snapshot_date").agg(
        F.count_distinct("run_id").alias("current_runs"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(results_size()).alias("entries"),
        F.count_if(results_size() == 0).alias("empty_pages"))
    ids = (explode_results(current, keep=("snapshot_date",))
           .select("snapshot_date", F.col("_el.id").alias("id")))
    per_id = ids.groupBy("snapshot_date").agg(
        F.count_distinct(F.when(valid_film_id("id"), F.col("id"))).alias("distinct_films"),
        F.count_if(~valid_film_id("id")).alias("bad_ids"))
    return (runs.join(per_page, "snapshot_date").join(per_id, "snapshot_date", "left")
            .select("snapshot_date", "runs", "current_runs", "pages",
                    F.col("entries").cast("bigint").alias("entries"),
                    F.coalesce("distinct_films", F.lit(0)).cast("bigint").alias("distinct_films"),
                    F.coalesce("bad_ids", F.lit(0)).cast("bigint").alias("bad_ids"),
                    "empty_pages"))


def daily_landing_counts(pages: DataFrame) -> DataFrame:
    """Per date, over every landed row: rows, elements and last fetch time."""
    return pages.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.sum(results_size()).cast("bigint").alias("entries_landed"),
        F.max("fetched_at").alias("last_fetched_at"))



def rating_drift(responses: DataFrame) -> DataFrame:
    """Per external id, how its rating and vote count moved across usable responses.

    First and last values are taken in request order (ties to the smaller
    response id) among the responses where the value parses.  Every column is a
    mergeable aggregate, so each task combines its rows per id before the
    shuffle and an id with a large share of the responses costs one row per task.
    """
    rating = P.parse_rating(F.col("body").getField("imdbRating"))
    votes = P.parse_votes(F.col("body").getField("imdbVotes"))
    usable = responses.where(L.usable_payload()).select(
        "imdb_id", "requested_at", "response_id", rating.alias("rating"), votes.alias("votes"))

    def ordered(value: str) -> Column:
        return F.when(F.col(value).isNotNull(),
                      F.struct("requested_at", "response_id", F.col(value).alias("v")))

    per_id = usable.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("rating").alias("rated_responses"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.min(ordered("rating")).getField("v").alias("first_rating"),
        F.max(ordered("rating")).getField("v").alias("last_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count_distinct("rating").alias("distinct_ratings"),
        F.min(ordered("votes")).getField("v").alias("first_votes"),
        F.max(ordered("votes")).getField("v").alias("last_votes"))
    return per_id.select(
        "imdb_id", "responses", "rated_responses", "first_requested_at", "last_requested_at",
        "first_rating", "last_rating",
        (F.col("last_rating") - F.col("first_rating")).cast(P.RATING_TYPE).alias("rating_change"),
        "min_rating", "max_rating", "distinct_ratings",
        "first_votes", "last_votes",
        (F.col("last_votes") - F.col("first_votes")).alias("vote_growth"),
        (F.col("distinct_ratings") > 1).alias("rating_corrected"))


# The error text the details service returns when it refuses a request for its rate limit.
RATE_LIMITED = "Request limit reached!"


def retry_storms(responses: DataFrame, links: DataFrame) -> DataFrame:
    """Per external id and UTC request day: responses, refusals and crosswalk lookups.

    ``responses_per_lookup`` compares how often an id was requested with how
    often a listing led to it; a high value with many rate-limited responses
    marks a retry storm.  Both sides are aggregated before the full join, so a
    hot id reaches the join as one row per day.
    """
    error = F.col("body").getField("Error")
    asked = (responses.select("imdb_id", utc_day("requested_at").alias("request_day"),
                              L.usable_payload().alias("_ok"), error.alias("_error"))
             .groupBy("imdb_id", "request_day")
             .agg(F.count(F.lit(1)).alias("responses"),
                  F.count_if(~F.col("_ok")).alias("failed"),
                  F.count_if(F.col("_error") == F.lit(RATE_LIMITED)).alias("rate_limited")))
    looked = (links.where(L.nonempty_text("imdb_id"))
              .groupBy("imdb_id", utc_day("looked_up_at").alias("request_day"))
              .agg(F.count(F.lit(1)).alias("lookups")))
    both = asked.join(looked, ["imdb_id", "request_day"], "full")
    n = F.coalesce("responses", F.lit(0)).cast("bigint")
    limited = F.coalesce("rate_limited", F.lit(0)).cast("bigint")
    lookups = F.coalesce("lookups", F.lit(0)).cast("bigint")
    return both.select(
        "imdb_id", "request_day", n.alias("responses"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        limited.alias("rate_limited"),
        F.when(n > 0, limited / n).alias("rate_limited_share"),
        lookups.alias("lookups"),
        F.when(lookups > 0, n / lookups).alias("responses_per_lookup"))


def genre_id_text_mismatch(joined: DataFrame) -> DataFrame:
    """Joined films whose catalog genre ids and details genre text name different counts.

    The catalog count is of distinct non-null ids; the details count is of the
    normalised tags the recommender uses (the unknown tag left out).  ``side``
    says which source is empty or names more genres.  A projection and filter
    of the joined rows, so it adds no shuffle.
    """
    raw = F.col("genre_ids")
    ids = F.when(raw.isNull(), F.lit(0)).otherwise(
        F.size(F.array_distinct(F.filter(raw, lambda x: x.isNotNull()))))
    tags = F.size(without_tags(genre_tags("Genre")))
    n_ids, n_tags = F.col("genre_id_count"), F.col("genre_tag_count")
    side = (F.when(n_ids == 0, F.lit("no_ids"))
            .when(n_tags == 0, F.lit("no_text"))
            .when(n_ids > n_tags, F.lit("more_ids"))
            .otherwise(F.lit("more_text")))
    return (joined.select("tmdb_id", "imdb_id", "title", ids.cast("int").alias("genre_id_count"),
                          tags.cast("int").alias("genre_tag_count"))
            .where(n_ids != n_tags)
            .select("tmdb_id", "imdb_id", "title", "genre_id_count", "genre_tag_count",
                    (n_ids - n_tags).alias("difference"), side.alias("side")))


def enriched_day_changes(history: DataFrame, newest: dt.date, previous: dt.date) -> DataFrame:
    """Films enriched on both dates whose KPIs or similar-titles list differ between them.

    A film's state on a date is the set of distinct values its rows take, so
    repeated rows never count as a change.  Each state is grouped with the
    dates it appears on; a state seen on only one date is a change.  Every
    step is a grouped aggregate keyed by film and value, so no film's rows are
    gathered into one list and a film with many rows stays cheap.
    """
    two = history.where(F.col("snapshot_date").isin([previous, newest]))
    kpis = F.struct(*[F.col(c) for c in ("rating_diff", "box_office_per_vote", "popularity_score")])

    def changed(state: Column, name: str) -> DataFrame:
        per_state = (two.select("tmdb_id", "snapshot_date", state.alias("_state"))
                     .groupBy("tmdb_id", "_state")
                     .agg(F.count_distinct("snapshot_date").alias("_dates")))
        return per_state.groupBy("tmdb_id").agg(F.max(F.col("_dates") < 2).alias(name))

    is_new = F.col("snapshot_date") == F.lit(newest)
    films = (two.groupBy("tmdb_id")
             .agg(F.count_distinct("snapshot_date").alias("_dates"),
                  F.max(F.when(~is_new, F.col("popularity_score"))).alias("previous_score"),
                  F.max(F.when(is_new, F.col("popularity_score"))).alias("newest_score"))
             .where(F.col("_dates") == 2).drop("_dates"))
    out = (films.join(changed(kpis, "kpis_changed"), "tmdb_id")
           .join(changed(F.col("recommended_similar"), "similar_changed"), "tmdb_id"))
    return (out.where(F.col("kpis_changed") | F.col("similar_changed"))
            .select("tmdb_id", F.lit(previous).cast("date").alias("previous_date"),
                    F.lit(newest).cast("date").alias("newest_date"), "previous_score", "newest_score",
                    "kpis_changed", "similar_changed"))


def vote_velocity(pages: DataFrame) -> DataFrame:
    """Per film and listed date: catalog votes and popularity, and growth since its last listing.

    The current landings are first reduced to one row per film and date (the
    greatest vote count and popularity the film shows that day), a partial
    aggregate, so a film listed on many pages adds one row per task.  The
    lag then runs over each film's dates only, bounded by the days landed.
    """
    # Only the three element fields reach the scan; the landing is chosen on them.
    current = current_landing(with_element_fields(pages, ("id", "vote_count", "popularity")))
    films = (explode_results(current, keep=("snapshot_date",))
             .select("snapshot_date", F.col("_el.id").alias("tmdb_id"),
                     F.col("_el.vote_count").alias("vote_count"),
                     F.col("_el.popularity").alias("popularity"))
             .where(valid_film_id("tmdb_id"))
             .groupBy("tmdb_id", "snapshot_date")
             .agg(F.max("vote_count").alias("vote_count"), F.max("popularity").alias("popularity")))
    w = Window.partitionBy("tmdb_id").orderBy("snapshot_date")
    prev_date, prev_votes = F.lag("snapshot_date").over(w), F.lag("vote_count").over(w)
    prev_pop = F.lag("popularity").over(w)
    with_prev = films.select("tmdb_id", "snapshot_date", "vote_count", "popularity",
                             prev_date.alias("previous_date"), prev_votes.alias("_pv"),
                             prev_pop.alias("_pp"))
    days = F.datediff("snapshot_date", "previous_date")
    gain = F.col("vote_count") - F.col("_pv")
    return with_prev.select(
        "tmdb_id", "snapshot_date", "vote_count", "popularity", "previous_date",
        days.cast("int").alias("days_since"), gain.alias("vote_gain"),
        (gain / days).alias("votes_per_day"),
        (F.col("popularity") - F.col("_pp")).alias("popularity_change"))


def field_coverage(serving: DataFrame) -> DataFrame:
    """Per serving field: documents, documents with a non-null value, and their share.

    One global aggregate of per-field counts (each task counts its rows before
    the single-row merge), then one output row per field in the serving order.
    """
    names = serving.columns
    counts = serving.agg(F.count(F.lit(1)).alias("_docs"),
                         *[F.count(serving[c]).alias(f"_c{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("field"),
                              F.col(f"_c{i}").alias("present"))
                     for i, c in enumerate(names)])
    docs = F.col("_docs")
    return (counts.select(docs, F.explode(rows).alias("f"))
            .select("f.position", "f.field", docs.alias("documents"), "f.present",
                    F.when(docs > 0, F.col("f.present") / docs).alias("coverage")))


def coverage_history(history: DataFrame, fields: list[str]) -> DataFrame:
    """Per date and serving field: rows, rows with a non-null value, and their share.

    Shows when a field stopped arriving.  A field that the history lacks has share 0.
    """
    filled = [F.count(F.col(f) if f in history.columns else F.lit(None)).alias(f"_c{i}")
              for i, f in enumerate(fields)]
    per_day = history.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("enriched_rows"), *filled)
    rows = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f"_c{i}").alias("filled_rows"))
                     for i, f in enumerate(fields)])
    return (per_day.select("snapshot_date", "enriched_rows", F.explode(rows).alias("f"))
            .select("snapshot_date", "f.field_name", "enriched_rows", "f.filled_rows",
                    (F.col("f.filled_rows") / F.col("enriched_rows")).alias("share")))


# The credit field behind each role.
ROLES = {"directed": "Director", "written": "Writer", "acted": "Actors"}


def credited_names(c: Column) -> Column:
    """The distinct names of a comma-separated credit field; none for null."""
    names = F.transform(F.split(c, ","), lambda n: F.trim(n))
    named = F.filter(names, lambda n: ~n.isin("", P.UNKNOWN))
    return F.coalesce(F.array_distinct(named), F.array().cast("array<string>"))


def person_profiles(responses: DataFrame) -> DataFrame:
    """Career of every credited person over the newest usable response of each film.

    A film counts once per person and role.  Ratings, revenue and years leave out films
    without them.  Each task sums up a prolific person's films before the shuffle.
    """
    measures = {f: DETAIL_PARSERS[f](F.col("body").getField(f)).alias(f)
                for f in ("imdbRating", "BoxOffice", "Year")}
    usable = responses.where(L.usable_payload()).select(
        "imdb_id", "requested_at", "response_id", *measures.values(),
        *[credited_names(F.col("body").getField(f)).alias(role) for role, f in ROLES.items()])
    films = L.last_write_wins(usable, ["imdb_id"], ["requested_at", "response_id"])
    credits = films.select(*measures, *ROLES, F.explode(F.array_distinct(F.concat(*ROLES))).alias("person"))
    return credits.groupBy("person").agg(
        F.count(F.lit(1)).alias("films"),
        *[F.count_if(F.array_contains(role, F.col("person"))).alias(role) for role in ROLES],
        F.try_divide(F.sum("imdbRating").cast("double"), F.count("imdbRating")).alias("mean_rating"),
        F.sum(F.col("BoxOffice").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total_box_office"),
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"))
