"""The jobs: format, assemble, enrich, publish, raw-to-serving and backfill.

Each job reads landed or written tables, runs as DataFrame operators, and
overwrites its own output folder under a work root, then returns the table
read back.  Reading written tables back cuts lineage, so later stages never
recompute earlier ones and a lost executor costs only the current stage.
Every write replaces its target wholly (or one date partition of it), so a
rerun after a stop at any stage converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes as CH
from marquee.operators import enrich as E
from marquee.operators import estimates as EST
from marquee.operators import formatting as FMT
from marquee.operators import history as HIST
from marquee.operators import landing as LD
from marquee.operators import lookups as L
from marquee.operators import search as SEARCH
from marquee.operators import serving as S
from marquee.operators import similar as SIM
from marquee.sources import lake, raw_json, versions
from marquee.sources.tables import DETAILS_RECORD_SCHEMA, JOINED_COLUMNS, RECOMMENDATION_COLUMN, read_table
from marquee.streaming import upserts as U

log = logging.getLogger(__name__)

INDEX_NAME = "movies"


@dataclass(frozen=True)
class Landings:
    """The landed tables of one lake folder."""

    pages: DataFrame
    links: DataFrame
    responses: DataFrame
    index_fields: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Landings:
        return cls(*(read_table(spark, data_dir, n) for n in
                     ("trending_pages", "id_links", "detail_responses", "index_fields")))

    def landed_by(self, day: dt.date) -> Landings:
        """The rows that had landed when ``day`` ended (UTC)."""
        end = CH.end_of_day(day)
        return Landings(self.pages.where(F.col("fetched_at") < end), self.links.where(F.col("looked_up_at") < end),
                        self.responses.where(F.col("landed_date") <= F.lit(day)), self.index_fields)


def greatest_date(df: DataFrame, column: str = "snapshot_date") -> dt.date | None:
    """The greatest value of a date column (a one-row aggregate), or None."""
    return lake.greatest_value(df, column)


def least_date(df: DataFrame, column: str = "snapshot_date") -> dt.date | None:
    return df.agg(F.min(column)).first()[0]


def choose_date(pages: DataFrame, day: dt.date | None) -> dt.date | None:
    """``day``, or the greatest landed snapshot date when not given."""
    return day if day is not None else greatest_date(pages)


def require_landing(pages: DataFrame, day: dt.date) -> None:
    """Fail clearly when the feed has no landing for ``day``."""
    if pages.where(F.col("snapshot_date") == F.lit(day)).limit(1).count() == 0:
        raise LookupError(f"trending feed has no landing for snapshot date {day}")


# -- format ----------------------------------------------------------------

def format_catalog_table(spark: SparkSession, pages: DataFrame, day: dt.date | None,
                         out: str) -> DataFrame | None:
    """Overwrite ``out/catalog`` with the typed catalog of ``day`` (default: newest).

    Returns the table read back, or None (skipping the feed) when nothing is landed.
    """
    day = choose_date(pages, day)
    if day is None:
        log.warning("no trending snapshot landed; catalog formatting skipped")
        return None
    table = FMT.format_catalog(pages, day)
    return lake.overwrite_parquet(table, f"{out}/catalog")


def assemble_details_snapshot(spark: SparkSession, land: Landings, day: dt.date,
                              out: str, fmt: str = "parquet") -> DataFrame:
    """Write the details records of ``day`` as its dated snapshot, replacing only ``day``.

    The payload is stored nested under ``omdb``, as Parquet or, with ``fmt="json"``, as JSON
    lines.  Returns that day's snapshot read back (with ``snapshot_date``).
    """
    if day is None:
        raise LookupError("trending feed has no landings")
    records = L.details_records(land.pages, land.links, land.responses, day)
    path = f"{out}/details_snapshots"
    lake.write_dated_snapshot(records.select(*DETAILS_RECORD_SCHEMA.fieldNames()), path, day, fmt=fmt)
    return (lake.read_dated_snapshots(spark, path, DETAILS_RECORD_SCHEMA, fmt=fmt)
            .where(F.col("snapshot_date") == F.lit(day)))


def format_details_table(records: DataFrame, out: str) -> DataFrame:
    """Overwrite ``out/details`` with the typed details of a snapshot's records."""
    return lake.overwrite_parquet(FMT.format_details(records), f"{out}/details")


# -- enrich ----------------------------------------------------------------

def join_with_kpis(catalog: DataFrame, details: DataFrame, *, scope=()) -> DataFrame:
    """The catalog-details join with the three KPIs added."""
    key = [*scope, "tmdb_id"]
    columns = [*scope, *JOINED_COLUMNS]
    return E.add_kpis(E.join_sources(catalog, details, key=key, columns=columns))


def enrich(catalog: DataFrame, details: DataFrame, *, k: int = 3, scope=(),
           staging: str | None = None) -> DataFrame:
    """Join, KPIs and the similar-titles list, as one DataFrame.

    The recommender reads the joined rows three times (as rows, as queries and
    as candidates).  With ``staging`` the join is written there once and read
    back, so it is computed once and later stages restart from the written
    table instead of recomputing the join.
    """
    joined = join_with_kpis(catalog, details, scope=scope)
    if staging is not None:
        joined = lake.overwrite_parquet(joined, staging)
    return SIM.similar_titles(joined, k=k, scope=scope)


def enrich_table(catalog: DataFrame, details: DataFrame, out: str, *, k: int = 3):
    """Overwrite ``out/enriched``; returns ``(enriched, counts)``.

    ``counts`` is a small DataFrame of the row counts of both inputs and the join.
    """
    enriched = lake.overwrite_parquet(enrich(catalog, details, k=k, staging=f"{out}/joined"),
                                      f"{out}/enriched")
    counts = (E.stage_count(catalog, "catalog")
              .unionByName(E.stage_count(details, "details"))
              .unionByName(E.stage_count(catalog.sparkSession.read.parquet(f"{out}/joined"), "joined")))
    return enriched, lake.overwrite_parquet(counts, f"{out}/stage_counts")


# -- publish ---------------------------------------------------------------

@dataclass(frozen=True)
class Stored:
    """The serving table, and how each enriched row fared on its way there."""

    serving: DataFrame
    rejected: DataFrame
    flagged: DataFrame


@dataclass(frozen=True)
class Published(Stored):
    documents: DataFrame
    bulk: DataFrame
    report: DataFrame


def store_serving(enriched: DataFrame, index_fields: DataFrame, out: str) -> Stored:
    """Conform an enriched table to the serving mapping and replace the serving table.

    Rejected rows never fail the run.  Ids missing from this run vanish.
    """
    mapping = S.read_mapping(index_fields)
    accepted, rejected, flagged = S.split_accepted_rejected(enriched, mapping)
    flagged = lake.overwrite_parquet(flagged, f"{out}/publish_flags")
    rejected = lake.overwrite_parquet(rejected, f"{out}/rejected")
    accepted = lake.overwrite_parquet(accepted, f"{out}/accepted")
    serving = lake.overwrite_parquet(S.collapse_by_key(accepted), f"{out}/serving")
    return Stored(serving, rejected, flagged)


def publish(spark: SparkSession, enriched: DataFrame, index_fields: DataFrame, out: str,
            index_name: str = INDEX_NAME, max_records_per_file: int = 50_000) -> Published:
    """Publish an enriched table to serving rows, documents, bulk lines and a report."""
    stored = store_serving(enriched, index_fields, out)
    documents = lake.overwrite_parquet(S.sparse_documents(stored.serving), f"{out}/documents")
    bulk = S.bulk_lines(documents, index_name)
    S.write_bulk_lines(bulk, f"{out}/bulk", max_records_per_file)
    report = lake.overwrite_parquet(S.load_report(stored.flagged, stored.serving), f"{out}/load_report")
    return Published(stored.serving, stored.rejected, stored.flagged, documents, bulk, report)


# -- whole runs ------------------------------------------------------------

def raw_to_serving(spark: SparkSession, land: Landings, out: str,
                   day: dt.date | None = None, index_name: str = INDEX_NAME) -> Published:
    """One snapshot date from raw landings to the serving table, both feeds of one date.

    Fails before writing anything when the feed has no landing for the date.
    Each stage overwrites its own output, so a rerun converges.
    """
    day = choose_date(land.pages, day)
    if day is None:
        raise LookupError("trending feed has no landings")
    require_landing(land.pages, day)
    records = assemble_details_snapshot(spark, land, day, out)
    catalog = format_catalog_table(spark, land.pages, day, out)
    details = format_details_table(records, out)
    enriched, _ = enrich_table(catalog, details, out)
    return publish(spark, enriched, land.index_fields, out, index_name)


def typed_history(pages: DataFrame, land: Landings, out: str, span: tuple | None = None,
                  entry_origin: Sequence[str] = (), record_origin: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The typed catalog and details of every date in ``pages``, each with its date.

    ``span`` is the pages' time span, which limits the lookups and responses read.  The origins
    name columns of :func:`landing.current_entries` and :func:`lookups.lookup_details` to keep.
    """
    catalog = FMT.type_entries(LD.current_entries(pages, None), ["snapshot_date", *entry_origin])
    resolved = L.resolve_ids(pages, land.links, None, span=span)
    found = L.lookup_details(resolved.drop("label"), land.responses, span=span)
    records = (found.where(L.usable_payload("body"))
               .select("snapshot_date", *record_origin, "tmdb_id", "imdb_id", F.col("body").alias("omdb")))
    records = lake.overwrite_parquet(records, f"{out}/history_records")
    return catalog, _format_details_scoped(records, ["snapshot_date", *record_origin])


def enriched_days(land: Landings, out: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The enriched rows of ``days`` (default: all landed dates), date first.

    All dates run together: every key is scoped by ``snapshot_date``, so each date uses its
    own landing, details and recommendations.
    """
    pages, span = land.pages, None
    if days is not None:
        pages = pages.where(F.col("snapshot_date").isin(list(days)))
        span = L.time_span(pages)
    catalog, details = typed_history(pages, land, out, span)
    # Similar titles need few columns. They are found first, and wide rows are then moved once, for all joins.
    scope = ["snapshot_date"]
    key = [*scope, "tmdb_id"]
    rated = lake.overwrite_parquet(E.join_sources(LD.listed_titles(pages), details, key=key,
                                                  columns=[*key, "title", "imdbRating", "Genre"]), f"{out}/history_rated")
    joined = join_with_kpis(catalog, details, scope=scope)
    return (joined.join(SIM.similar_lists(rated, scope=scope), key, "left")
            .select(*joined.columns, SIM.titles_of_row().alias(RECOMMENDATION_COLUMN)))


def backfill_enriched_history(spark: SparkSession, land: Landings, out: str,
                              days: list[dt.date] | None = None) -> DataFrame:
    """The enriched table of every landed date in one job, partitioned by date.

    Every date in scope is replaced at once, also by nothing; with ``days`` the files of the
    other stored dates stay.
    """
    enriched = enriched_days(land, out, days)
    if days is None:  # one row per date
        days = [r[0] for r in land.pages.select("snapshot_date").distinct().collect()]
    return versions.switch_dates(enriched, f"{out}/enriched_history", days)


def refresh_enriched_history(spark: SparkSession, land: Landings, out: str, known: dt.date) -> DataFrame:
    """Bring the stored history up to date with rows that landed after the day ``known``.

    Only the dates that such rows can affect are built again, and the files of the others stay.
    Returns, per date that changed, how many rows it had and has, and how many are gone and new.
    This report is written before the new rows are shown, all at once.  After a stop, run it again.
    """
    path = f"{out}/enriched_history"
    affected = CH.affected_dates(land.pages, land.links, land.responses, known)
    days = [r[0] for r in affected.collect()]  # one row per date
    fresh = enriched_days(land, out, days)
    folder = versions.add_dates(fresh, path)
    stored = versions.current_dates(spark, path, fresh.schema).where(F.col("snapshot_date").isin(days))
    changes = lake.overwrite_parquet(
        CH.row_changes(stored, versions.dates_in(spark, path, folder, fresh.schema)), f"{out}/history_changes")
    versions.show_dates(spark, path, folder, days)
    return changes


def serving_history(spark: SparkSession, land: Landings, out: str, days: list[dt.date] | None = None,
                    recommend: bool = False) -> DataFrame:
    """The serving rows of every date, or of ``days``, as publishing each of them gives.

    Without ``recommend`` the similar-titles list is left out, which no serving field needs.
    """
    if recommend:
        enriched = backfill_enriched_history(spark, land, out, days)
    else:
        pages = land.pages if days is None else land.pages.where(F.col("snapshot_date").isin(list(days)))
        catalog, details = typed_history(pages, land, out, None if days is None else L.time_span(pages))
        enriched = join_with_kpis(catalog, details, scope=("snapshot_date",))
    accepted, _, _ = S.split_accepted_rejected(enriched, S.read_mapping(land.index_fields))
    return lake.overwrite_parquet(S.collapse_by_key(accepted, "snapshot_date", "tmdb_id"), f"{out}/serving_history")


def trace_served_films(spark: SparkSession, land: Landings, out: str) -> DataFrame:
    """Per published film of every date, the landed rows that its serving row was made from.

    These are the place of its catalog entry (``run_id``, ``page``, ``position``), the time of the
    lookup and the response.  If several pairs of entry and response give the same serving row, the first is named.
    """
    entry, record = ["page", "position"], ["looked_up_at", "response_id"]
    catalog, details = typed_history(land.pages, land, out, entry_origin=entry, record_origin=record)
    columns = ["snapshot_date", *JOINED_COLUMNS]
    joined = E.add_kpis(E.join_sources(catalog, details, key=["snapshot_date", "tmdb_id"],
                                       columns=[*columns, *entry, *record]))
    accepted, _, _ = S.split_accepted_rejected(joined, S.read_mapping(land.index_fields))
    # The greatest row is served.  Among equal ones the greatest negated origin is the first.
    served = [c for c in accepted.columns if c not in {*entry, *record}]
    origin = {"page": F.col("page").cast("bigint"), "position": F.col("position").cast("bigint"),
              "looked_up_at": F.unix_micros("looked_up_at"), "response_id": F.col("response_id")}
    greatest = F.max(F.struct(*served, *[(-c).alias(f"_{name}") for name, c in origin.items()]))
    first = accepted.groupBy("snapshot_date", "tmdb_id").agg(greatest.alias("row")).select(
        "snapshot_date", "tmdb_id", (-F.col("row._page")).cast("int").alias("page"),
        (-F.col("row._position")).cast("int").alias("position"),
        F.timestamp_micros(-F.col("row._looked_up_at")).alias("looked_up_at"),
        (-F.col("row._response_id")).alias("response_id"))
    runs = LD.current_landing(land.pages.select("snapshot_date", "page", "run_id", "fetched_at")).drop("fetched_at")
    traced = (first.join(runs, ["snapshot_date", "page"])
              .join(land.responses.select("response_id", "requested_at"), "response_id"))
    return lake.overwrite_parquet(
        traced.select("snapshot_date", "tmdb_id", "run_id", *entry, *record, "requested_at"), f"{out}/origins")


def publish_changes(spark: SparkSession, land: Landings, out: str, day: dt.date | None = None,
                    index_name: str = INDEX_NAME) -> DataFrame:
    """Bring the stored serving table to ``day`` (default: newest) and return the actions this took.

    The actions start from the date before, whose rows are stored first if there is no table yet.
    They are written as bulk lines, then the table is switched.  After a stop, run it again.
    """
    day = choose_date(land.pages, day)
    if day is None:
        raise LookupError("trending feed has no landings")
    require_landing(land.pages, day)
    before = greatest_date(land.pages.where(F.col("snapshot_date") < F.lit(day)))
    served = serving_history(spark, land, out, [d for d in (before, day) if d is not None], recommend=True)
    rows = lambda d: served.where(F.col("snapshot_date").eqNullSafe(F.lit(d))).drop("snapshot_date")
    path = f"{out}/serving_versions"
    stored = versions.current_table(spark, path)
    if stored is None:
        stored = versions.switch_table(rows(before), path)
    changes = lake.overwrite_parquet(S.table_changes(stored, rows(day)), f"{out}/changes")
    S.write_bulk_lines(S.change_lines(changes, index_name), f"{out}/change_lines")
    versions.switch_table(S.apply_changes(stored, changes), path)
    return changes


def merge_listed_films(spark: SparkSession, land: Landings, out: str, days: list[dt.date] | None = None) -> DataFrame:
    """Merge ``days`` (default: all landed dates) into the stored listings; return one row per film and date.

    A date merged again replaces what it said before, so dates may come late and in any order.
    """
    pages = land.pages if days is None else land.pages.where(F.col("snapshot_date").isin(list(days)))
    if days is None:  # one row per date
        days = [r[0] for r in pages.select("snapshot_date").distinct().collect()]
    entries = FMT.type_entries(LD.current_entries(pages, None), ["snapshot_date", "page", "position"])
    listed = HIST.latest_known(entries.where(LD.valid_film_id("tmdb_id")), ["snapshot_date", "tmdb_id"], ["page", "position"])
    return versions.switch_dates(listed, f"{out}/listed_films", days)


def cumulative_catalog(spark: SparkSession, land: Landings, out: str, days: list[dt.date] | None = None) -> DataFrame:
    """Overwrite ``out/cumulative`` with one lasting record per film ever listed, and return it.

    First merges ``days`` into the stored listings.  Every column has its latest known value,
    the details those of the film's latest external id.  KPIs and similar titles follow from
    these rows, and ``last_listed`` is the film's last date.
    """
    listed = merge_listed_films(spark, land, out, days)
    films = (HIST.latest_known(listed, ["tmdb_id"], ["snapshot_date"])
             .join(listed.groupBy("tmdb_id").agg(F.max("snapshot_date").alias("last_listed")), "tmdb_id"))
    links = U.crosswalk_rows(land.links)
    films = films.join(L.last_write_wins(links, U.CROSSWALK_KEY, U.CROSSWALK_ORDER).drop("resolved_at"), "tmdb_id", "left")
    # The id column carries the order of the responses through the typing.
    order = F.struct("requested_at", "response_id").alias("tmdb_id")
    typed = FMT.format_details(land.responses.where(L.usable_payload()).select(order, "imdb_id", "body"), "body")
    details = HIST.latest_known(typed.withColumnRenamed("Title", "details_title"), ["imdb_id"], ["tmdb_id"], ("", "N/A"))
    joined = E.add_kpis(films.join(details, "imdb_id", "left").select(*JOINED_COLUMNS, "last_listed"))
    joined = lake.overwrite_parquet(joined, f"{out}/cumulative_joined")
    similar = SIM.similar_titles(joined)
    return lake.overwrite_parquet(similar.select(*[c for c in similar.columns if c != "last_listed"], "last_listed"),
                                  f"{out}/cumulative")


def latest_published(spark: SparkSession, land: Landings, out: str) -> DataFrame:
    """Each film's serving row of the last date that published it, with that ``snapshot_date``."""
    return L.last_write_wins(serving_history(spark, land, out), ["tmdb_id"], ["snapshot_date"])


def estimate_ratings(spark: SparkSession, land: Landings, out: str) -> tuple[DataFrame, DataFrame]:
    """``(estimates, error)``: every published film with an estimated rating, and how far off these are."""
    films = lake.overwrite_parquet(latest_published(spark, land, out), f"{out}/films")
    estimates = lake.overwrite_parquet(
        EST.estimate_ratings(films).select("tmdb_id", "snapshot_date", "imdbRating", "estimated_rating"),
        f"{out}/estimates")
    return estimates, lake.overwrite_parquet(EST.rating_error(estimates), f"{out}/error")


def index_text(spark: SparkSession, land: Landings, out: str, day: dt.date | None = None) -> DataFrame:
    """Write the full-text index of the films published on ``day`` (default: newest) and return its postings."""
    day = choose_date(land.pages, day)
    served = serving_history(spark, land, out, [day] if day else [])
    fields = [name for name, kind in S.read_mapping(land.index_fields).items() if kind == "text"]
    return SEARCH.write_index(SEARCH.text_postings(served, fields), f"{out}/text_index")


def import_json_archive(spark: SparkSession, archive: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Load a folder of dated raw JSON files and join the two feeds day by day.

    Writes both typed feeds below ``out``, partitioned by date.  Returns the joined rows
    and the files that hold invalid JSON; those are left out and the other days load.
    """
    pages, records = raw_json.read_catalog_files(spark, archive), raw_json.read_details_files(spark, archive)
    entries = (LD.explode_results(raw_json.valid(pages), keep=("snapshot_date",))
               .select("snapshot_date", *LD.element_columns()))
    catalog = lake.overwrite_by_date(FMT.type_entries(entries, ["snapshot_date"]), f"{out}/catalog")
    details = lake.overwrite_by_date(_format_details_scoped(raw_json.valid(records)), f"{out}/details")
    faulty = raw_json.faulty_files(pages, "results").unionByName(
        raw_json.faulty_files(records, "tmdb_id"))
    joined = E.join_sources(catalog, details, key=["snapshot_date", "tmdb_id"],
                            columns=["snapshot_date", *JOINED_COLUMNS])
    return joined, lake.overwrite_parquet(faulty, f"{out}/faulty_files")


def _format_details_scoped(records: DataFrame, keep: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """``format_details`` with the columns ``keep`` of each record first."""
    typed = FMT.format_details(records.withColumn("tmdb_id", F.struct(*keep, "tmdb_id")))
    return typed.select("tmdb_id.*", *[c for c in typed.columns if c != "tmdb_id"])
