"""Versions of details against reading each film's responses one by one."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import groupby

from pyspark.sql import types as T

from marquee.operators.history import TRACKED_FIELDS, details_versions, latest_known
from marquee.plans import jobs
from marquee.plans import queries as Q
from marquee.sources.tables import BODY_FIELDS, BODY_SCHEMA

START = dt.datetime(2026, 9, 1)


def test_versions_of_one_busy_film_and_others(spark):
    rng, responses = random.Random(6), []
    for i in range(1500):
        film = "tt1" if rng.random() < 0.7 else f"tt{rng.randrange(2, 30)}"
        fields = dict.fromkeys(BODY_FIELDS)
        fields[rng.choice(["Title", "Year"])] = rng.choice(["A", "A", "A", "A", "a", "N/A"])
        fields["imdbVotes"] = str(i)
        if rng.random() < 0.1:
            fields["Response"] = "False"
        at = START + dt.timedelta(minutes=rng.randrange(500))
        responses.append((rng.randrange(10**9), film, at, tuple(fields[f] for f in BODY_FIELDS)))
    schema = T.StructType(T.StructType.fromDDL("response_id bigint, imdb_id string, requested_at timestamp").fields
                          + [T.StructField("body", BODY_SCHEMA)])
    got = sorted(map(tuple, details_versions(spark.createDataFrame(responses, schema).repartition(4)).collect()),
                 key=lambda r: r[:2])
    want = []
    state = lambda r: tuple(r[3][BODY_FIELDS.index(f)] for f in TRACKED_FIELDS)
    usable = sorted((r for r in responses if r[3][BODY_FIELDS.index("Response")] != "False"), key=lambda r: (r[1], r[2], r[0]))
    for film, own in groupby(usable, key=lambda r: r[1]):
        runs = [list(run) for _, run in groupby(own, key=state)]
        for n, (run, after) in enumerate(zip(runs, [*runs[1:], None]), 1):
            want.append((film, n, run[0][2], after and after[0][2], len(run), *state(run[0])))
    assert got == want


def test_latest_known_values(spark):
    rows = [(1, 1, "a", [1], 5), (1, 3, "", [], None), (1, 2, "N/A", None, 7), (2, 1, None, None, None)]
    df = spark.createDataFrame(rows, "id int, at int, name string, tags array<int>, votes int")
    known = lambda *args: {r.id: tuple(r)[1:] for r in latest_known(df, ["id"], ["at"], *args).collect()}
    assert known() == {1: ("N/A", [1], 7), 2: (None, None, None)}
    assert known(("", "N/A")) == {1: ("a", [1], 7), 2: (None, None, None)}


def test_cumulative_catalog_in_any_order(spark, small_lake):
    land, out = jobs.Landings.read(spark, small_lake), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    whole = Q.cumulative_catalog(spark, small_lake)
    days = sorted(r[0] for r in land.pages.select("snapshot_date").distinct().collect())
    for some in (days[5:], days[:10]):  # late dates, some of them merged twice
        parts = jobs.cumulative_catalog(spark, land, out, some)
    assert rows(parts) == rows(whole)

    latest, last = {}, {}
    for e in jobs.LD.current_entries(land.pages, None).orderBy("snapshot_date", "page", "position").collect():
        if e.id:
            last[e.id] = e.snapshot_date
            for field in ("title", "vote_count", "genre_ids"):
                if getattr(e, field) not in (None, "", []):
                    latest[e.id, field] = getattr(e, field)
    films = whole.collect()
    assert {f.tmdb_id: f.last_listed for f in films} == last
    for f in films:
        assert (f.title, f.vote_count, f.genre_ids) == tuple(
            latest.get((f.tmdb_id, field)) for field in ("title", "vote_count", "genre_ids"))
