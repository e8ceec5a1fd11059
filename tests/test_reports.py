"""List ranks of the current landings, against a brute-force ranking."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marquee.operators import reports as R

DAY = dt.date(2026, 10, 1)
T0 = dt.datetime(2026, 10, 1, 6, 0, tzinfo=dt.timezone.utc)


def random_pages(seed, n=80):
    """Made-up pages: gaps in page numbers, reruns, exact copies, null and empty results.

    A page's landings differ in (fetched_at, run_id) unless they are exact copies.
    """
    rng = random.Random(seed)
    rows, seen = [], set()
    for _ in range(n):
        day = DAY + dt.timedelta(days=rng.randrange(3))
        page = rng.choice([-3, 0, 1, 2, 3, 5, 8, 9, 40, 41, 1000])
        run, fetched = rng.randrange(3), T0 + dt.timedelta(minutes=rng.randrange(4))
        if (day, page, run, fetched) in seen:
            continue
        seen.add((day, page, run, fetched))
        size = rng.choice([None, 0, 1, 2, 5])
        results = None if size is None else [
            {"id": rng.choice([0, 1, 2, 3, 7, 11, None])} for _ in range(size)]
        row = (day, page, run, fetched, results)
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    return rows


def brute_ranks(rows):
    """(date, page, position, rank, id) of each date's current landing."""
    current = {}
    for day, page, run, fetched, results in rows:
        key = (day, page)
        if key not in current or (fetched, run) > current[key][:2]:
            current[key] = (fetched, run, results)
    out = []
    for day in {d for d, _ in current}:
        rank = 0
        for page in sorted(p for d, p in current if d == day):
            for pos, el in enumerate(current[(day, page)][2] or [], start=1):
                rank += 1
                out.append((day, page, pos, rank, el["id"]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block", [1, 2, 16, 1024])
def test_ranked_entries_match_brute_force(spark, seed, block):
    rows = random_pages(seed)
    schema = ("snapshot_date date, page int, run_id bigint, fetched_at timestamp, "
              "results array<struct<id: bigint>>")
    pages = spark.createDataFrame(rows, schema)
    got = R.ranked_entries(pages, block).collect()
    got = sorted(((r.snapshot_date, r.page, r.position, r.list_rank, r.tmdb_id) for r in got),
                 key=repr)
    assert got == brute_ranks(rows)


def _responses(spark, rows):
    """Detail responses from (response_id, imdb_id, requested_at, body fields or None)."""
    from pyspark.sql import Row
    from pyspark.sql import types as T

    from marquee.sources.tables import BODY_FIELDS, BODY_SCHEMA

    schema = T.StructType([T.StructField("response_id", T.LongType()),
                           T.StructField("imdb_id", T.StringType()),
                           T.StructField("requested_at", T.TimestampType()),
                           T.StructField("body", BODY_SCHEMA)])
    data = [(rid, imdb, at, None if f is None else Row(**{k: f.get(k) for k in BODY_FIELDS}))
            for rid, imdb, at, f in rows]
    return spark.createDataFrame(data, schema)


def test_rating_drift_orders_by_time_then_response_id(spark):
    minute = dt.timedelta(minutes=1)
    # Made-up responses: a tie in request time, unparseable and sentinel values, a failure.
    rows = [
        (1, "tt1", T0, {"imdbRating": "7.0", "imdbVotes": "1,000", "Response": "True"}),
        (3, "tt1", T0 + minute, {"imdbRating": "7.4", "imdbVotes": "1,200"}),
        (2, "tt1", T0 + minute, {"imdbRating": "7.2", "imdbVotes": "N/A"}),
        (4, "tt1", T0 + 2 * minute, {"imdbRating": "7.5/10", "imdbVotes": "1,300"}),
        (5, "tt1", T0 + 3 * minute, {"Response": "False", "Error": "Request limit reached!"}),
        (6, "tt2", T0, {"imdbRating": "N/A", "Title": "x"}),
        (7, "tt3", T0, None),
    ]
    got = {r.imdb_id: r for r in R.rating_drift(_responses(spark, rows)).collect()}
    assert set(got) == {"tt1", "tt2"}
    a = got["tt1"]
    assert (a.responses, a.rated_responses, a.distinct_ratings) == (4, 3, 3)
    assert (float(a.first_rating), float(a.last_rating), float(a.rating_change)) == (7.0, 7.4, 0.4)
    assert (float(a.min_rating), float(a.max_rating)) == (7.0, 7.4)
    assert (a.first_votes, a.last_votes, a.vote_growth) == (1000, 1300, 300)
    assert a.rating_corrected
    assert a.last_requested_at == (T0 + 2 * minute).replace(tzinfo=None)
    b = got["tt2"]
    assert (b.responses, b.rated_responses, b.first_rating, b.vote_growth) == (1, 0, None, None)
    assert b.distinct_ratings == 0 and not b.rating_corrected


def test_retry_storms_counts_refusals_against_lookups(spark):
    day = dt.timedelta(days=1)
    refusal = {"Response": "False", "Error": "Request limit reached!"}
    # Made-up responses and lookups: one id retried on a day, one looked up but never answered.
    rows = [(1, "tt1", T0, {"Title": "a"}), (2, "tt1", T0, refusal), (3, "tt1", T0, refusal),
            (4, "tt1", T0 + day, None), (5, "tt2", T0, {"Title": "b"})]
    links = spark.createDataFrame(
        [(1, "tt1", T0), (2, "tt2", T0), (3, "tt3", T0), (4, "", T0), (5, None, T0)],
        "tmdb_id bigint, imdb_id string, looked_up_at timestamp")
    got = {(r.imdb_id, r.request_day): r
           for r in R.retry_storms(_responses(spark, rows), links).collect()}
    d0, d1 = T0.date(), (T0 + day).date()
    assert set(got) == {("tt1", d0), ("tt1", d1), ("tt2", d0), ("tt3", d0)}
    a = got[("tt1", d0)]
    assert (a.responses, a.failed, a.rate_limited, a.lookups) == (3, 2, 2, 1)
    assert a.rate_limited_share == pytest.approx(2 / 3) and a.responses_per_lookup == 3.0
    b = got[("tt1", d1)]
    assert (b.responses, b.failed, b.rate_limited, b.lookups, b.responses_per_lookup) == (
        1, 1, 0, 0, None)
    c = got[("tt3", d0)]
    assert (c.responses, c.rate_limited_share, c.lookups, c.responses_per_lookup) == (
        0, None, 1, 0.0)


def test_genre_id_text_mismatch_compares_distinct_counts(spark):
    # Made-up joined rows: repeated and null ids, messy genre text, the unknown sentinel.
    rows = [
        (1, "tt1", "same", [28, 12], "Action, Adventure"),
        (2, "tt2", "repeats", [28, 28, None], " action ,ACTION"),
        (3, "tt3", "more ids", [28, 12, 16], "Action"),
        (4, "tt4", "more text", [28], "Action,\tDrama, drama, Crime"),
        (5, "tt5", "no ids", None, "Drama"),
        (6, "tt6", "no text", [18], "N/A"),
        (7, "tt7", "both empty", [], None),
    ]
    joined = spark.createDataFrame(
        rows, "tmdb_id bigint, imdb_id string, title string, genre_ids array<bigint>, Genre string")
    got = {r.tmdb_id: (r.genre_id_count, r.genre_tag_count, r.difference, r.side)
           for r in R.genre_id_text_mismatch(joined).collect()}
    assert got == {3: (3, 1, 2, "more_ids"), 4: (1, 3, -2, "more_text"),
                   5: (0, 1, -1, "no_ids"), 6: (1, 0, 1, "no_text")}


def brute_day_changes(rows, newest, previous):
    """(id, previous score, newest score, kpis changed, similar changed) by set comparison."""
    state = {}
    for day, fid, rd, bo, score, similar in rows:
        if day not in (newest, previous):
            continue
        s = state.setdefault(fid, {newest: (set(), set(), []), previous: (set(), set(), [])})
        s[day][0].add((rd, bo, score))
        s[day][1].add(None if similar is None else tuple(similar))
        s[day][2].append(score)
    out = []
    for fid, s in state.items():
        if not s[newest][0] or not s[previous][0]:
            continue
        kpis, similar = s[newest][0] != s[previous][0], s[newest][1] != s[previous][1]
        if kpis or similar:
            best = [max((x for x in s[d][2] if x is not None), default=None)
                    for d in (previous, newest)]
            out.append((fid, *best, kpis, similar))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_enriched_day_changes_match_brute_force(spark, seed):
    rng = random.Random(seed)
    days = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=3)]
    # Made-up enriched rows: repeated rows, null KPIs and lists, an older date that is ignored.
    rows = []
    for _ in range(120):
        row = (rng.choice(days), rng.randrange(12), rng.choice([None, -0.5, 0.0, 1.25]),
               rng.choice([None, 10.0]), rng.choice([None, 3.0, 4.5]),
               rng.choice([None, [], ["a"], ["a", "b"], ["b", "a"]]))
        rows.append(row)
        if rng.random() < 0.3:
            rows.append(row)
    history = spark.createDataFrame(
        rows, "snapshot_date date, tmdb_id bigint, rating_diff double, "
              "box_office_per_vote double, popularity_score double, "
              "recommended_similar array<string>")
    got = R.enriched_day_changes(history, days[2], days[1]).collect()
    assert all((r.previous_date, r.newest_date) == (days[1], days[2]) for r in got)
    got = sorted(((r.tmdb_id, r.previous_score, r.newest_score, r.kpis_changed,
                   r.similar_changed) for r in got), key=repr)
    assert got == brute_day_changes(rows, days[2], days[1])


def test_vote_velocity_uses_current_landings_and_daily_maxima(spark):
    d1, d2, d4 = DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=3)
    later = T0 + dt.timedelta(minutes=5)

    def el(fid, votes, pop):
        return {"id": fid, "vote_count": votes, "popularity": pop}

    # Made-up landings: a rerun that replaces a page, a film on two pages, ids 0 and null.
    rows = [
        (d1, 1, 1, T0, [el(7, 100, 1.0), el(0, 5, 9.0)]),
        (d1, 1, 2, later, [el(7, 120, 2.0), el(None, 1, 1.0)]),
        (d1, 2, 1, T0, [el(7, 90, 3.0), el(8, 10, None)]),
        (d2, 1, 1, T0, [el(7, 150, 1.5)]),
        (d2, 2, 1, T0, None),
        (d4, 1, 1, T0, [el(7, 130, 1.0), el(8, 40, 2.0)]),
    ]
    pages = spark.createDataFrame(
        rows, "snapshot_date date, page int, run_id bigint, fetched_at timestamp, "
              "results array<struct<id: bigint, vote_count: bigint, popularity: double>>")
    got = {(r.tmdb_id, r.snapshot_date): (r.vote_count, r.popularity, r.previous_date,
                                          r.days_since, r.vote_gain, r.votes_per_day)
           for r in R.vote_velocity(pages).collect()}
    assert got == {
        (7, d1): (120, 3.0, None, None, None, None),
        (7, d2): (150, 1.5, d1, 1, 30, 30.0),
        (7, d4): (130, 1.0, d2, 2, -20, -10.0),
        (8, d1): (10, None, None, None, None, None),
        (8, d4): (40, 2.0, d1, 3, 30, 10.0),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_approx_distinct_films_daily_exact_when_small(spark, seed):
    rows = random_pages(seed)
    schema = ("snapshot_date date, page int, run_id bigint, fetched_at timestamp, "
              "results array<struct<id: bigint>>")
    got = {r.snapshot_date: r.approx_films
           for r in R.approx_distinct_films_daily(spark.createDataFrame(rows, schema)).collect()}
    want = {}
    for day, _, _, _, results in rows:
        ids = want.setdefault(day, set())
        ids.update(el["id"] for el in results or [] if el["id"] not in (None, 0))
    # The sketch keeps exact hashes while small, so few ids give the exact count.
    assert got == {day: float(len(ids)) for day, ids in want.items()}


def test_field_coverage_counts_non_null_values(spark):
    # Made-up serving rows: null text, an empty list (present) and a null list.
    serving = spark.createDataFrame(
        [(1, "a", [1]), (2, None, []), (3, "c", None), (4, "", None)],
        "tmdb_id bigint, title string, genres array<int>")
    got = [tuple(r) for r in R.field_coverage(serving).orderBy("position").collect()]
    assert got == [(1, "tmdb_id", 4, 4, 1.0), (2, "title", 4, 3, 0.75),
                   (3, "genres", 4, 2, 0.5)]
    empty = R.field_coverage(serving.limit(0)).collect()
    assert [(r.field, r.documents, r.present, r.coverage) for r in empty] == [
        ("tmdb_id", 0, 0, None), ("title", 0, 0, None), ("genres", 0, 0, None)]
