"""Every query of the library as a function of ``(spark, data_dir)``.

``data_dir`` is a lake folder holding the landed tables (``trending_pages``,
``id_links``, ``detail_responses``, ``index_fields``) as Parquet.  Queries
that need written tables (formatted feeds, the enriched table, the serving
table) run the jobs of :mod:`marquee.plans.jobs` into their own folder under
the session's shared work root and read the results back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import parsers as P
from marquee.functions.tags import genre_tags
from marquee.operators import enrich as E
from marquee.operators import facets as FACETS
from marquee.operators import formatting as FMT
from marquee.operators import history as HISTORY
from marquee.operators import landing as LD
from marquee.operators import lookups as L
from marquee.operators import reports as R
from marquee.operators import serving as S
from marquee.operators import similar as SIM
from marquee.plans import jobs
from marquee.sources import lake
from marquee.sources.tables import BODY_FIELDS, JOINED_COLUMNS, read_table


def _land(spark: SparkSession, data_dir: str) -> jobs.Landings:
    return jobs.Landings.read(spark, data_dir)


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    return lake.run_folder(spark, data_dir, job)


def _date(land: jobs.Landings, day: dt.date | None = None) -> dt.date | None:
    return jobs.choose_date(land.pages, day)


def formatted(spark: SparkSession, data_dir: str, job: str, day: dt.date | None = None):
    """``(catalog, details)`` of one date, written by the format jobs and read back."""
    land = _land(spark, data_dir)
    day = _date(land, day)
    out = _out(spark, data_dir, job)
    records = jobs.assemble_details_snapshot(spark, land, day, out)
    catalog = jobs.format_catalog_table(spark, land.pages, day, out)
    details = jobs.format_details_table(records, out)
    return catalog, details


def joined(spark: SparkSession, data_dir: str, job: str, day: dt.date | None = None) -> DataFrame:
    catalog, details = formatted(spark, data_dir, job, day)
    return E.join_sources(catalog, details)


def enriched(spark: SparkSession, data_dir: str, job: str, day: dt.date | None = None):
    catalog, details = formatted(spark, data_dir, job, day)
    table, counts = jobs.enrich_table(catalog, details, _out(spark, data_dir, job))
    return table, counts


def published(spark: SparkSession, data_dir: str, job: str,
              day: dt.date | None = None) -> jobs.Published:
    table, _ = enriched(spark, data_dir, job, day)
    return jobs.publish(spark, table, _land(spark, data_dir).index_fields,
                        _out(spark, data_dir, job))


def stored(spark: SparkSession, data_dir: str, job: str) -> jobs.Stored:
    """The newest date's serving table, without documents and bulk lines."""
    table, _ = enriched(spark, data_dir, job)
    return jobs.store_serving(table, _land(spark, data_dir).index_fields, _out(spark, data_dir, job))


# -- landings and lookups --------------------------------------------------

def valid_key_filter(spark, data_dir):
    """Crosswalk lookups usable for a detail request."""
    return L.valid_key_filter(read_table(spark, data_dir, "id_links"))


def error_payload_filter(spark, data_dir):
    """Detail responses with a usable payload."""
    return L.error_payload_filter(read_table(spark, data_dir, "detail_responses"))


def nest_detail_record(spark, data_dir):
    """Every usable lookup with the usable response that followed it, flattened."""
    land = _land(spark, data_dir)
    nested = L.nest_detail_records(land.links, land.responses)
    return nested.select("tmdb_id", "imdb_id", *L.body_columns("omdb"))


def last_write_wins(spark, data_dir):
    """The latest detail response per external id."""
    responses = read_table(spark, data_dir, "detail_responses")
    latest = L.last_write_wins(responses, ["imdb_id"], ["requested_at", "response_id"])
    return latest.select("response_id", "imdb_id", "requested_at", "landed_date",
                         *L.body_columns())


def label_fallback(spark, data_dir):
    """Display labels of the newest date's listed films."""
    land = _land(spark, data_dir)
    entries = LD.current_entries(land.pages, _date(land))
    return entries.select("page", "position", F.col("id").alias("tmdb_id"),
                          P.label_fallback("title", "name").alias("label"))


def latest_snapshot_date(spark, data_dir):
    """The date jobs read per feed, chosen by value, with its last fetch time."""
    land = _land(spark, data_dir)
    return R.latest_snapshot_dates(land.pages, land.responses)


def unnest_catalog_entries(spark, data_dir):
    """Every landed page as one row per listed film."""
    return LD.unnest_entries(read_table(spark, data_dir, "trending_pages"))


def flatten_detail_records(spark, data_dir):
    """Every detail response with the fifteen used payload fields as columns."""
    responses = read_table(spark, data_dir, "detail_responses")
    from marquee.sources.tables import FLAT_DETAIL_FIELDS
    return responses.select("response_id", "imdb_id", "requested_at",
                            *L.body_columns("body", FLAT_DETAIL_FIELDS))


def land_catalog_snapshots(spark, data_dir):
    """The landed state of the feed, written partitioned by date and read back."""
    from marquee.streaming import landing as SL
    pages = read_table(spark, data_dir, "trending_pages")
    path = f"{_out(spark, data_dir, 'land_catalog_snapshots')}/landed"
    return SL.land_pages(spark, pages, path)


def resolve_ids(spark, data_dir):
    """The newest date's listed films resolved to external ids."""
    land = _land(spark, data_dir)
    return (L.resolve_ids(land.pages, land.links, _date(land))
            .select("page", "position", "tmdb_id", "label", "looked_up_at", "imdb_id"))


def lookup_details(spark, data_dir):
    """Resolved films of the newest date with their detail response, as landed."""
    land = _land(spark, data_dir)
    day = _date(land)
    span = L.fetch_span(land.pages, day)
    resolved = L.resolve_ids(land.pages, land.links, day, span=span)
    found = L.lookup_details(resolved, land.responses, span=span)
    return found.where(F.col("imdb_id").isNotNull()).select(
        "page", "position", "tmdb_id", "imdb_id", "response_id", *L.body_columns("body"))


def assemble_details(spark, data_dir):
    """The newest date's details records, written as its dated snapshot."""
    land = _land(spark, data_dir)
    day = _date(land)
    snap = jobs.assemble_details_snapshot(spark, land, day, _out(spark, data_dir,
                                                                 "assemble_details"))
    return snap.select("snapshot_date", "tmdb_id", "imdb_id", *L.body_columns("omdb"))


# -- formatting ------------------------------------------------------------

def format_catalog(spark, data_dir):
    """The newest snapshot as the typed catalog table."""
    land = _land(spark, data_dir)
    return jobs.format_catalog_table(spark, land.pages, None,
                                     _out(spark, data_dir, "format_catalog"))


def format_details(spark, data_dir):
    """The newest date's details records as the typed details table."""
    return formatted(spark, data_dir, "format_details")[1]


def sentinel_to_null(spark, data_dir):
    """The six parsed details fields with the unknown sentinel as null."""
    responses = read_table(spark, data_dir, "detail_responses")
    fields = ("imdbRating", "imdbVotes", "Runtime", "BoxOffice", "Year", "Released")
    return responses.select("response_id", *[
        P.sentinel_to_null(F.col("body").getField(f)).alias(f) for f in fields])


def _parsed(spark, data_dir, field, parse, out):
    raw = F.col("body").getField(field)
    return read_table(spark, data_dir, "detail_responses").select(
        "response_id", raw.alias("raw"), parse(raw).alias(out))


def parse_rating(spark, data_dir):
    """Details ratings as exact decimals."""
    return _parsed(spark, data_dir, "imdbRating", P.parse_rating, "rating")


def parse_votes(spark, data_dir):
    """Details vote counts as integers."""
    return _parsed(spark, data_dir, "imdbVotes", P.parse_votes, "votes")


def parse_runtime(spark, data_dir):
    """Details runtimes as whole minutes."""
    return _parsed(spark, data_dir, "Runtime", P.parse_runtime, "runtime")


def parse_box_office(spark, data_dir):
    """Details box office as 64-bit dollar amounts."""
    return _parsed(spark, data_dir, "BoxOffice", P.parse_box_office, "box_office")


def parse_year(spark, data_dir):
    """Details years as integers."""
    return _parsed(spark, data_dir, "Year", P.parse_year, "year")


def parse_release_date(spark, data_dir):
    """Distinct catalog release-date texts and their midnight-UTC timestamps."""
    pages = read_table(spark, data_dir, "trending_pages")
    raw = (pages.select(F.explode("results").alias("_el"))
           .select(F.col("_el.release_date").alias("raw")).distinct())
    return raw.select("raw", P.parse_release_date("raw").alias("release_ts"))


def parse_released(spark, data_dir):
    """Distinct details release-date texts and their midnight-UTC timestamps."""
    raw = (read_table(spark, data_dir, "detail_responses")
           .select(F.col("body.Released").alias("raw")).distinct())
    return raw.select("raw", P.parse_released("raw").alias("released_ts"))


def clean_detail_columns(spark, data_dir):
    """The six parsed details fields of every response, in one pass."""
    return FMT.clean_detail_columns(read_table(spark, data_dir, "detail_responses"))


def genre_tag_sets(spark, data_dir):
    """Every response's genre text as a normalised tag set."""
    raw = F.col("body.Genre")
    return read_table(spark, data_dir, "detail_responses").select(
        "response_id", raw.alias("raw"), genre_tags(raw).alias("tags"))


def genre_id_elements(spark, data_dir):
    """Distinct catalog genre id arrays with 32-bit elements."""
    pages = read_table(spark, data_dir, "trending_pages")
    raw = (pages.select(F.explode("results").alias("_el"))
           .select(F.col("_el.genre_ids").alias("raw")).distinct())
    return raw.select("raw", P.int32_elements("raw").alias("ids"))


# -- join and KPIs ---------------------------------------------------------

def join_sources(spark, data_dir):
    """The newest date's catalog and details joined on the film id."""
    return joined(spark, data_dir, "join_sources")


def rating_difference(spark, data_dir):
    """Average vote minus details rating for every joined row."""
    j = joined(spark, data_dir, "rating_difference")
    return E.add_kpis(j).select("tmdb_id", "vote_average", "imdbRating", "rating_diff")


def box_office_per_vote(spark, data_dir):
    """Box office per details vote for every joined row."""
    j = joined(spark, data_dir, "box_office_per_vote")
    return E.add_kpis(j).select("tmdb_id", "BoxOffice", "imdbVotes", "box_office_per_vote")


def weighted_score(spark, data_dir):
    """The weighted popularity score of every joined row."""
    j = joined(spark, data_dir, "weighted_score")
    return E.add_kpis(j).select("tmdb_id", "vote_average", "popularity", "imdbRating",
                                "popularity_score")


def duplicate_key_report(spark, data_dir):
    """Film ids that repeat in the newest date's feeds and multiply in the join."""
    catalog, details = formatted(spark, data_dir, "duplicate_key_report")
    return R.duplicate_keys(catalog, details)


def genre_tag_counts(spark, data_dir):
    """Films per normalised genre tag among the newest date's joined rows."""
    return R.genre_tag_counts(joined(spark, data_dir, "genre_tag_counts"))



def genre_id_text_mismatch(spark, data_dir):
    """Newest-date joined films whose catalog genre ids and details genre text disagree in count."""
    return R.genre_id_text_mismatch(joined(spark, data_dir, "genre_id_text_mismatch"))

# -- recommendations -------------------------------------------------------

def genre_overlap_pairs(spark, data_dir):
    """Every ordered pair of rated films sharing a genre tag."""
    return SIM.overlap_pairs(joined(spark, data_dir, "genre_overlap_pairs"))


def similar_top_k(spark, data_dir):
    """Each rated film's three most similar films, one row per rank."""
    return SIM.similar_top_k(joined(spark, data_dir, "similar_top_k"))


def similar_titles(spark, data_dir):
    """The similar-titles list of every joined row."""
    j = joined(spark, data_dir, "similar_titles")
    return SIM.similar_titles(j).select("tmdb_id", "Genre", "imdbRating", "recommended_similar")


def similar_titles_reference_order(spark, data_dir):
    """The similar-titles list with float ratings, the unknown tag kept and no id collapse."""
    j = joined(spark, data_dir, "similar_titles_reference_order")
    return (SIM.similar_titles(j, ignore_tags=(), collapse_ids=False, float_ratings=True)
            .select("tmdb_id", "Genre", "imdbRating", "recommended_similar"))


def approx_similar_titles(spark, data_dir):
    """A similar-titles list for callers that accept inexact ones; uses all tags of each film."""
    j = joined(spark, data_dir, "approx_similar_titles")
    return (SIM.approximate_similar(j)
            .select("tmdb_id", "Genre", "imdbRating", "recommended_similar"))


# -- enrichment and publishing ---------------------------------------------

def enrich_catalog(spark, data_dir):
    """The newest date's enriched table."""
    return enriched(spark, data_dir, "enrich_catalog")[0]


def kpi_report(spark, data_dir):
    """Ids, titles, ratings and KPIs of every enriched row."""
    return E.kpi_report(enriched(spark, data_dir, "kpi_report")[0])


def conform_to_mapping(spark, data_dir):
    """The enriched rows cast to the serving mapping's types."""
    table, _ = enriched(spark, data_dir, "conform_to_mapping")
    mapping = S.read_mapping(_land(spark, data_dir).index_fields)
    return S.conform_to_mapping(table, mapping)


def split_accepted_rejected(spark, data_dir):
    """Every enriched row flagged accepted or rejected, with the fields that failed."""
    return stored(spark, data_dir, "split_accepted_rejected").flagged


def publish_serving(spark, data_dir):
    """The serving table of the newest date."""
    return published(spark, data_dir, "publish_serving").serving


def serving_field_coverage(spark, data_dir):
    """Per serving field of the newest date's published rows: how many documents carry a value."""
    return R.field_coverage(stored(spark, data_dir, "serving_field_coverage").serving)


def sparse_documents(spark, data_dir):
    """One sparse JSON document per serving row."""
    return published(spark, data_dir, "sparse_documents").documents


def bulk_export(spark, data_dir):
    """Bulk action and document lines of every serving row."""
    return published(spark, data_dir, "bulk_export").bulk


def document_ids(spark, data_dir):
    """Each enriched film id with its document id text."""
    table, _ = enriched(spark, data_dir, "document_ids")
    return table.select("tmdb_id").distinct().select("tmdb_id",
                                                     P.document_id("tmdb_id").alias("doc_id"))


def iso_date_text(spark, data_dir):
    """Distinct release timestamps of the enriched rows as ISO-8601 text."""
    table, _ = enriched(spark, data_dir, "iso_date_text")
    ts = (table.select(F.col("release_date").alias("ts"))
          .unionByName(table.select(F.col("Released").alias("ts")))
          .where(F.col("ts").isNotNull()).distinct())
    return ts.select("ts", P.iso_date_text("ts").alias("text"))


def full_refresh_serving(spark, data_dir):
    """The serving table after publishing the oldest date and then the newest."""
    land = _land(spark, data_dir)
    job = "full_refresh_serving"
    out = _out(spark, data_dir, job)
    for day in (jobs.least_date(land.pages), jobs.greatest_date(land.pages)):
        catalog, details = formatted(spark, data_dir, job, day)
        table, _ = jobs.enrich_table(catalog, details, out)
        serving = jobs.publish(spark, table, land.index_fields, out).serving
    return serving


def load_reconciliation(spark, data_dir):
    """The load report of publishing the newest date."""
    return published(spark, data_dir, "load_reconciliation").report


def stage_counts(spark, data_dir):
    """Row counts at each stage of the newest date's run."""
    job = "stage_counts"
    catalog, details = formatted(spark, data_dir, job)
    table, counts = jobs.enrich_table(catalog, details, _out(spark, data_dir, job))
    p = jobs.store_serving(table, _land(spark, data_dir).index_fields, _out(spark, data_dir, job))
    return R.stage_counts(counts, table, p.flagged, p.serving)


def typed_preview(spark, data_dir):
    """Three formatted details rows, smallest ids first."""
    return R.typed_preview(formatted(spark, data_dir, "typed_preview")[1])


def reject_sample(spark, data_dir):
    """The first five rejected rows of the newest publish."""
    return R.reject_sample(stored(spark, data_dir, "reject_sample").rejected)


def top_by_score(spark, data_dir):
    """The five serving rows with the highest popularity score."""
    return R.top_by_score(stored(spark, data_dir, "top_by_score").serving)


def raw_to_serving(spark, data_dir):
    """The newest date from raw landings to the serving table in one run."""
    land = _land(spark, data_dir)
    return jobs.raw_to_serving(spark, land, _out(spark, data_dir, "raw_to_serving")).serving


def backfill_enriched_history(spark, data_dir):
    """The enriched table of every landed date."""
    land = _land(spark, data_dir)
    return jobs.backfill_enriched_history(spark, land,
                                          _out(spark, data_dir, "backfill_enriched_history"))



def serving_coverage_history(spark, data_dir):
    """Per date and serving field, the share of enriched rows with a value."""
    land = _land(spark, data_dir)
    # No serving field holds recommendations, so the history is joined without them.
    catalog, details = jobs.typed_history(land.pages, land,
                                          _out(spark, data_dir, "serving_coverage_history"))
    return R.coverage_history(jobs.join_with_kpis(catalog, details, scope=("snapshot_date",)),
                              list(S.read_mapping(land.index_fields)))


def enriched_day_changes(spark, data_dir):
    """Films whose KPIs or similar-titles list changed between the two newest enriched dates."""
    land = _land(spark, data_dir)
    newest = jobs.greatest_date(land.pages)
    previous = None
    if newest is not None:
        previous = jobs.greatest_date(land.pages.where(F.col("snapshot_date") < F.lit(newest)))
    days = [d for d in (previous, newest) if d is not None]
    history = jobs.backfill_enriched_history(
        spark, land, _out(spark, data_dir, "enriched_day_changes"), days=days)
    return R.enriched_day_changes(history, newest, previous)


def refresh_enriched_history(spark, data_dir):
    """What a week of new landings changes in the enriched history, of which only affected dates are built again."""
    land, out = _land(spark, data_dir), _out(spark, data_dir, "refresh_enriched_history")
    newest = jobs.greatest_date(land.pages)
    known = (newest or dt.date(1970, 1, 8)) - dt.timedelta(days=7)
    jobs.backfill_enriched_history(spark, land.landed_by(known), out)
    return jobs.refresh_enriched_history(spark, land, out, known)


def trace_served_films(spark, data_dir):
    """Per published film of every date, the page, lookup and response that its serving row came from."""
    return jobs.trace_served_films(spark, _land(spark, data_dir), _out(spark, data_dir, "trace_served_films"))


def incremental_publish(spark, data_dir):
    """The index and delete actions that bring the served films from the previous date to the newest."""
    return jobs.publish_changes(spark, _land(spark, data_dir), _out(spark, data_dir, "incremental_publish"))


def cumulative_catalog(spark, data_dir):
    """One lasting record per film ever listed, with the latest known value of every field."""
    return jobs.cumulative_catalog(spark, _land(spark, data_dir), _out(spark, data_dir, "cumulative_catalog"))


def dashboard_facets(spark, data_dir):
    """Per date, the published films by genre, language, country, age rating and year."""
    return FACETS.dashboard_facets(jobs.serving_history(spark, _land(spark, data_dir),
                                                        _out(spark, data_dir, "dashboard_facets")))


def text_search_index(spark, data_dir):
    """The postings of a full-text index over the newest date's published films."""
    return jobs.index_text(spark, _land(spark, data_dir), _out(spark, data_dir, "text_search_index"))


def estimate_ratings(spark, data_dir):
    """Every published film with a rating estimated from its other data."""
    return jobs.estimate_ratings(spark, _land(spark, data_dir), _out(spark, data_dir, "estimate_ratings"))[0]


# -- reports ---------------------------------------------------------------

def recover_dropped_films(spark, data_dir):
    """Listed films that a failed lookup or response dropped, with the details known before."""
    land = _land(spark, data_dir)
    return R.recover_dropped_films(land.pages, land.links, land.responses)


def details_versions(spark, data_dir):
    """Each film's details as dated versions, a new one whenever a descriptive field changes."""
    return HISTORY.details_versions(read_table(spark, data_dir, "detail_responses"))


def trending_history(spark, data_dir):
    """Each film's history on the trending list across all dates."""
    return R.trending_history(read_table(spark, data_dir, "trending_pages"))


def trending_changes(spark, data_dir):
    """Films that entered or left the list between the two newest dates."""
    return R.trending_changes(read_table(spark, data_dir, "trending_pages"))


def details_upsert(spark, data_dir):
    """The details table after merging every response, newest success per id."""
    from marquee.streaming import upserts as U
    responses = read_table(spark, data_dir, "detail_responses")
    return U.merge_details(spark, responses, f"{_out(spark, data_dir, 'details_upsert')}/table")


def crosswalk_upsert(spark, data_dir):
    """The crosswalk table after merging every lookup, latest known id per film."""
    from marquee.streaming import upserts as U
    links = read_table(spark, data_dir, "id_links")
    return U.merge_crosswalk(spark, links, f"{_out(spark, data_dir, 'crosswalk_upsert')}/table")


def rank_movement(spark, data_dir):
    """Each film's best rank on the two newest dates and how far it moved."""
    return R.rank_movement(read_table(spark, data_dir, "trending_pages"))


def person_profiles(spark, data_dir):
    """Films, roles, ratings and revenue of every credited director, writer and actor."""
    return R.person_profiles(read_table(spark, data_dir, "detail_responses"))


def rating_drift(spark, data_dir):
    """Per external id, how its rating and vote count moved across usable responses."""
    return R.rating_drift(read_table(spark, data_dir, "detail_responses"))


def retry_storms(spark, data_dir):
    """Per external id and request day: responses, rate-limited refusals and lookups."""
    return R.retry_storms(read_table(spark, data_dir, "detail_responses"),
                          read_table(spark, data_dir, "id_links"))


def vote_velocity(spark, data_dir):
    """Per film and listed date: votes, popularity and growth since its previous listing."""
    return R.vote_velocity(read_table(spark, data_dir, "trending_pages"))


def approx_distinct_films_daily(spark, data_dir):
    """Estimated distinct films landed per snapshot date."""
    return R.approx_distinct_films_daily(read_table(spark, data_dir, "trending_pages"))


def detail_field_quality(spark, data_dir):
    """Null, sentinel, unparseable and parsed counts of the six parsed fields per day."""
    return R.detail_field_quality(read_table(spark, data_dir, "detail_responses"))


def unmatched_entries(spark, data_dir):
    """The newest date's listed films that never get a details record, with the reason."""
    land = _land(spark, data_dir)
    return R.unmatched_entries(land.pages, land.links, land.responses, _date(land))


def lookup_failure_summary(spark, data_dir):
    """Detail responses per landing day and outcome."""
    return R.lookup_failure_summary(read_table(spark, data_dir, "detail_responses"))


def crosswalk_changes(spark, data_dir):
    """Films whose external id changed between lookups."""
    return R.crosswalk_changes(read_table(spark, data_dir, "id_links"))


def late_landings(spark, data_dir):
    """Landing runs that arrived after their day, and whether they were replaced."""
    return R.late_landings(read_table(spark, data_dir, "trending_pages"))


def complete_snapshot_dates(spark, data_dir):
    """Which snapshot dates have both feeds landed."""
    land = _land(spark, data_dir)
    return R.complete_snapshot_dates(land.pages, land.responses)


def daily_catalog_counts(spark, data_dir):
    """Per date: landings, and the size and cleanliness of the current landing."""
    return R.daily_catalog_counts(read_table(spark, data_dir, "trending_pages"))


def parquet_overwrite(spark, data_dir):
    """The catalog table after writing the oldest date's rows, then the newest's."""
    land = _land(spark, data_dir)
    path = f"{_out(spark, data_dir, 'parquet_overwrite')}/catalog"
    table = None
    for day in (jobs.least_date(land.pages), jobs.greatest_date(land.pages)):
        table = lake.overwrite_parquet(FMT.format_catalog(land.pages, day), path)
    return table


# -- streams ---------------------------------------------------------------

def stream_catalog_landing(spark, data_dir):
    """The landed feed state after streaming every landed page."""
    from marquee.streaming import landing as SL
    out = _out(spark, data_dir, "stream_catalog_landing")
    return SL.stream_landing(spark, data_dir, out, files="trending_pages*.parquet")


def stream_details_upsert(spark, data_dir):
    """The details table after streaming every detail response."""
    from marquee.streaming import upserts as U
    out = _out(spark, data_dir, "stream_details_upsert")
    return U.stream_details(spark, data_dir, out, files="detail_responses*.parquet")


def stream_crosswalk_upsert(spark, data_dir):
    """The crosswalk table after streaming every lookup."""
    from marquee.streaming import upserts as U
    out = _out(spark, data_dir, "stream_crosswalk_upsert")
    return U.stream_crosswalk(spark, data_dir, out, files="id_links*.parquet")


def stream_daily_counts(spark, data_dir):
    """Per-date landing counts after streaming every landed page."""
    from marquee.streaming import landing as SL
    out = _out(spark, data_dir, "stream_daily_counts")
    return SL.stream_daily_counts(spark, data_dir, out, files="trending_pages*.parquet")


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "dt", "DataFrame", "SparkSession", "Window", "F", "P", "E", "FMT", "LD", "L", "R", "S",
    "SIM", "FACETS", "HISTORY", "jobs", "lake", "genre_tags", "BODY_FIELDS", "JOINED_COLUMNS", "read_table",
    "annotations", "formatted", "joined", "enriched", "published", "stored"}]
