"""The film queries over a small built lake, with results worked out by hand.

On the newest date film 1 is listed on both pages and film 5 on the second.  Films 2, 3 and 4
and the film with id 0 never get details, each for another reason.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from marquee.operators import landing as LD
from marquee.functions import kpis
from marquee.operators import reports as R
from marquee.plans import queries as Q
from marquee.sources.raw_json import FILM_SCHEMA
from marquee.sources.tables import BODY_FIELDS, BODY_SCHEMA, JOINED_COLUMNS

DAY, BEFORE = dt.date(2026, 9, 1), dt.date(2026, 8, 31)


def at(minute: int, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 12, minute, tzinfo=dt.timezone.utc)


def film(id, title=None, **fields):
    values = {"id": id, "title": title, "release_date": "2020-05-05", "vote_average": 7.8,
              "popularity": 100.0, "genre_ids": [18]} | fields
    return tuple(values.get(f) for f in FILM_SCHEMA.fieldNames())


def body(**fields):
    return tuple(fields.get(f) for f in BODY_FIELDS)


ALPHA = body(Title="Alpha", Year="2019", Released="05 May 2020", Runtime="90 min",
             Genre="Drama, Comedy", imdbRating="7.5", imdbVotes="1,000", BoxOffice="$12,345",
             Metascore="N/A", Response="True", Director="Ann Lee", Writer="Ann Lee, Bo Ek , N/A",
             Actors="Cy Day,, Cy Day")
EPSILON = body(Title="Epsilon", Director="N/A", Actors="Ann Lee", Year="2019–2021", Genre="drama", imdbRating="N/A",
               BoxOffice="$3,000,000,000", Response="True")


@pytest.fixture(scope="module")
def built(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = [
        (DAY, 1, 1, at(0), [film(9, "Replaced")]),
        (DAY, 1, 2, at(5), [film(1, "Alpha"), film(2, "Beta"), film(0, "No id"),
                            film(3, None, name="Gamma"), film(4, "Delta")]),
        (DAY, 2, 1, at(0), [film(1, "Alpha"), film(5, "Epsilon", vote_average=8.25, popularity=10.0,
                                                   release_date="2023-02-30")]),
        (BEFORE, 1, 1, at(0, BEFORE), [film(8, "Older")]),
    ]
    links = [(1, "tt1", at(1)), (1, "tt1", at(6)), (2, "tt2", at(6)), (3, "", at(6)),
             (4, "tt4", at(6)), (5, "tt5", at(3))]
    responses = [(10, "tt1", at(7), DAY, ALPHA), (11, "tt1", at(2), DAY, ALPHA),
                 (12, "tt2", at(7), DAY, body(Response="False", Error="Not found")),
                 (13, "tt5", at(4), DAY, EPSILON)]
    fields = [("tmdb_id", "integer", 1), ("title", "text", 2), ("BoxOffice", "integer", 3)]
    films, payload = FILM_SCHEMA.simpleString(), BODY_SCHEMA.simpleString()
    tables = {
        "trending_pages": (pages, "snapshot_date date, page int, run_id bigint, fetched_at timestamp, "
                                  f"results array<{films}>"),
        "id_links": (links, "tmdb_id bigint, imdb_id string, looked_up_at timestamp"),
        "detail_responses": (responses, "response_id bigint, imdb_id string, requested_at timestamp, "
                                        f"landed_date date, body {payload}"),
        "index_fields": (fields, "field_name string, field_type string, position int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_format_catalog_types_the_current_landing(spark, built):
    got = Q.format_catalog(spark, built)
    assert rows(got, "tmdb_id", "title") == sorted(
        [(1, "Alpha"), (1, "Alpha"), (2, "Beta"), (0, "No id"), (3, None), (4, "Delta"),
         (5, "Epsilon")], key=repr)
    dates = dict(rows(got.selectExpr("tmdb_id", "string(release_date)")))
    assert dates[1] == "2020-05-05 00:00:00"
    assert dates[5] is None, "an impossible date"


def test_details_follow_their_lookups(spark, built):
    expected = [(1, "tt1", "Alpha"), (1, "tt1", "Alpha"), (5, "tt5", "Epsilon")]
    assert rows(Q.assemble_details(spark, built), "tmdb_id", "imdb_id", "Title") == expected
    assert rows(Q.nest_detail_record(spark, built), "tmdb_id", "imdb_id", "Title") == expected


def test_flatten_keeps_every_response_and_text(spark, built):
    got = Q.flatten_detail_records(spark, built)
    assert rows(got, "response_id", "Title", "Year", "BoxOffice") == [
        (10, "Alpha", "2019", "$12,345"), (11, "Alpha", "2019", "$12,345"),
        (12, None, None, None), (13, "Epsilon", "2019–2021", "$3,000,000,000")]
    assert not {"Writer", "Type", "Response", "Error"} & set(got.columns)


def test_format_details_parses_each_field_by_its_own_rule(spark, built):
    got = Q.format_details(spark, built).selectExpr(
        "tmdb_id", "Year", "string(Released)", "Runtime", "imdbRating", "imdbVotes", "BoxOffice",
        "Metascore").distinct()
    assert rows(got) == [
        (1, 2019, "2020-05-05 00:00:00", 90, Decimal("7.5"), 1000, 12345, "N/A"),
        (5, None, None, None, None, None, 3_000_000_000, None)]


def test_join_multiplies_repeated_films_and_keeps_the_catalog_title(spark, built):
    got = Q.join_sources(spark, built)
    assert tuple(got.columns) == JOINED_COLUMNS
    assert rows(got, "tmdb_id", "title") == [(1, "Alpha")] * 4 + [(5, "Epsilon")]
    assert rows(Q.duplicate_key_report(spark, built)) == [(1, 2, 2, 4)]


def test_kpis_of_joined_rows(spark, built):
    columns = ("tmdb_id", "rating_diff", "popularity_score")
    assert rows(Q.kpi_report(spark, built), *columns) == [(1, 0.3, 35.37)] * 4 + [(5, None, 6.3)]
    assert rows(Q.box_office_per_vote(spark, built), "tmdb_id", "box_office_per_vote") == (
        [(1, 12.35)] * 4 + [(5, None)])


def test_kpi_arithmetic_is_exact(spark):
    cases = [  # vote average, popularity, rating, then the difference and the score
        (8.25, 10.0, 8.0, 0.25, 8.7), (6.0, None, 6.0, 0.0, 4.2), (None, None, None, None, 0.0),
        (None, 10.016666666666666, None, None, 3.0), (0.0, 1e20, 0.0, 0.0, 3e19)]
    df = spark.createDataFrame(cases, "v double, p double, r double, diff double, score double")
    for row in df.select("*", kpis.rating_difference("v", "r").alias("d"),
                         kpis.weighted_score("v", "p", "r").alias("s")).collect():
        assert (row["d"], row["s"]) == (row["diff"], pytest.approx(row["score"], rel=1e-12)), row
    quotients = spark.createDataFrame(
        [(1, 8, 0.13), (100, 3, 33.33), (2923706026, 10, 292370602.6), (0, 5, 0.0), (5, 0, None),
         (5, -1, None), (None, 5, None)], "b bigint, n bigint, expected double")
    for row in quotients.select("*", kpis.box_office_per_vote("b", "n").alias("q")).collect():
        assert row["q"] == row["expected"], row


def test_unmatched_films_name_the_first_reason(spark, built):
    assert rows(Q.unmatched_entries(spark, built)) == [
        (1, 2, 2, "failed_response"), (1, 3, 0, "no_id"), (1, 4, 3, "no_external_id"),
        (1, 5, 4, "no_response")]


def test_tag_counts_are_of_films_not_rows(spark, built):
    assert rows(Q.genre_tag_counts(spark, built)) == [("comedy", 1, 1), ("drama", 2, 1)]


def test_field_quality_counts_add_up(spark, built):
    got = {r["field"]: tuple(r)[2:] for r in Q.detail_field_quality(spark, built).collect()}
    assert got == {  # responses, null, N/A, unparseable, parsed
        "imdbRating": (3, 0, 1, 0, 2), "imdbVotes": (3, 1, 0, 0, 2), "Runtime": (3, 1, 0, 0, 2),
        "BoxOffice": (3, 0, 0, 0, 3), "Year": (3, 0, 0, 1, 2), "Released": (3, 1, 0, 0, 2)}


def test_previews(spark, built):
    assert [tuple(r) for r in Q.typed_preview(spark, built).collect()] == (
        [(1, "tt1", "Alpha", Decimal("7.5"), 1000, 90, 12345)] * 2
        + [(5, "tt5", "Epsilon", None, None, None, 3_000_000_000)])
    assert rows(Q.reject_sample(spark, built)) == [(5, "Epsilon", ["BoxOffice"])]


def test_stage_counts(spark, built):
    assert dict(rows(Q.stage_counts(spark, built))) == {
        "catalog": 7, "details": 3, "joined": 5, "enriched": 5, "accepted": 4, "rejected": 1,
        "stored": 1}


def test_coverage_of_each_date(spark, built):
    assert rows(Q.serving_coverage_history(spark, built)) == [
        (DAY, "BoxOffice", 5, 5, 1.0), (DAY, "title", 5, 5, 1.0), (DAY, "tmdb_id", 5, 5, 1.0)]


def test_coverage_counts_nulls_and_missing_fields(spark):
    history = spark.createDataFrame([(DAY, 1, None), (DAY, 2, "N/A"), (BEFORE, 3, None)],
                                    "snapshot_date date, tmdb_id int, Plot string")
    assert rows(R.coverage_history(history, ["Plot", "Awards"])) == [
        (BEFORE, "Awards", 1, 0, 0.0), (BEFORE, "Plot", 1, 0, 0.0),
        (DAY, "Awards", 2, 0, 0.0), (DAY, "Plot", 2, 1, 0.5)]


def test_people_count_each_film_once(spark, built):
    assert rows(Q.person_profiles(spark, built)) == [
        # films, directed, written, acted, mean rating, revenue, first and last year
        ("Ann Lee", 2, 1, 1, 1, 7.5, Decimal(3_000_012_345), 2019, 2019),
        ("Bo Ek", 1, 0, 1, 0, 7.5, Decimal(12345), 2019, 2019),
        ("Cy Day", 1, 0, 0, 1, 7.5, Decimal(12345), 2019, 2019)]


def test_current_landing_leaves_dealt_pages_in_place(spark, capsys):
    pages = spark.createDataFrame([(1, 1, 1, 5), (1, 1, 2, 6)], "snapshot_date int, page int, run_id int, fetched_at int")
    landed = LD.current_landing(pages.repartition("snapshot_date"))
    assert landed.collect() == [(1, 1, 2, 6)]
    landed.groupBy("snapshot_date").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1
