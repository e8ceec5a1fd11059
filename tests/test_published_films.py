"""What is made of the published films: facets, a search index, estimated ratings and their changes."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators import estimates, facets, search
from marquee.operators import serving as S
from marquee.plans import jobs
from marquee.sources import lake

DAYS = [dt.date(2026, 9, 1), dt.date(2026, 9, 2)]


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_facets(spark):
    films = [(DAYS[0], "en", "movie", "PG", None, " Drama,drama ,Comedy", "English, French,English", "", 1.0, 8.0, 2**62),
             (DAYS[0], "en", "", "N/A", "2001", None, "French ,, ", "Chad", 2.0, None, 2**62),
             (DAYS[1], "fr", None, "PG", "2001", "drama", None, None, 4.0, None, None)]
    names = "original_language media_type Rated Year Genre Language Country".split()
    df = spark.createDataFrame(films, f"snapshot_date date, {', '.join(f'{n} string' for n in names)}, "
                                      "popularity_score float, imdbRating float, BoxOffice bigint")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in facets.dashboard_facets(df).collect()}
    a, b = DAYS
    assert found == {
        (a, "original_language", "en"): (2, 1.5, 8.0, 2**63), (a, "media_type", "movie"): (1, 1.0, 8.0, 2**62),
        (a, "Rated", "PG"): (1, 1.0, 8.0, 2**62), (a, "Rated", "N/A"): (1, 2.0, None, 2**62),
        (a, "Year", "2001"): (1, 2.0, None, 2**62), (a, "Genre", "drama"): (1, 1.0, 8.0, 2**62),
        (a, "Genre", "comedy"): (1, 1.0, 8.0, 2**62), (a, "Language", "English"): (1, 1.0, 8.0, 2**62),
        (a, "Language", "French"): (2, 1.5, 8.0, 2**63), (a, "Country", "Chad"): (1, 2.0, None, 2**62),
        (b, "original_language", "fr"): (1, 4.0, None, None), (b, "Rated", "PG"): (1, 4.0, None, None),
        (b, "Year", "2001"): (1, 4.0, None, None), (b, "Genre", "drama"): (1, 4.0, None, None)}


def split_terms(text):
    letters = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " "
                      for c in (text or "").lower())
    return letters.split()


def test_search_index(spark):
    rng = random.Random(2)
    pool = ["the", "The", "quiet", "Río", "N/A", "ÉTÉ", "x2", "²", "ét", "don't", "漢字", "--"]
    texts = [" ".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(60)] + [None, "", "?!"]
    df = spark.createDataFrame([(i, t, t and t[:20]) for i, t in enumerate(texts)], "tmdb_id int, title string, Plot string")
    path = folder()
    index = search.write_index(search.text_postings(df, ["title", "Plot"]), path, shards=8)
    want = {}
    for field, values in (("title", texts), ("Plot", [t and t[:20] for t in texts])):
        films = {i: Counter(split_terms(t)) for i, t in enumerate(values) if split_terms(t)}
        mean = sum(sum(c.values()) for c in films.values()) / len(films)
        holders = Counter(term for c in films.values() for term in c)
        for i, counts in films.items():
            for term, f in counts.items():
                n, length = holders[term], sum(counts.values())
                want[field, term, i] = (f, math.log(1 + (len(films) - n + 0.5) / (n + 0.5)) * 2.2 * f
                                        / (f + 1.2 * (0.25 + 0.75 * length / mean)))
    got = {(r.field_name, r.term, r.tmdb_id): (r.occurrences, r.weight) for r in index.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)

    scores = defaultdict(float)
    for (field, term, i), (_, weight) in want.items():
        scores[i] += weight * (field == "title" and term in ("río", "quiet"))
    best = sorted(((-round(s, 9), i) for i, s in scores.items() if s))[:4]
    found = search.search(spark, path, "Río, QUIET", shards=8, fields=["title"], k=4)
    assert [(-round(r.score, 9), r.tmdb_id) for r in found.collect()] == best
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*shard", plan), "only the shards of the words are read"


def test_estimates_ignore_own_rating(spark, lake):
    land = jobs.Landings.read(spark, lake)
    films = jobs.latest_published(spark, land, folder())
    films = films.select(*films.columns).checkpoint()
    made = {r.tmdb_id: r for r in estimates.estimate_ratings(films).collect()}
    assert len(made) == films.count() and all(math.isfinite(r.estimated_rating) for r in made.values())
    one = next(i for i, r in made.items() if r.imdbRating is not None)
    other = films.withColumn("imdbRating", F.when(F.col("tmdb_id") == one, F.lit(0.1)).otherwise(F.col("imdbRating")))
    changed = {r.tmdb_id: r.estimated_rating for r in estimates.estimate_ratings(other).collect()}
    assert changed[one] == pytest.approx(made[one].estimated_rating)
    assert any(abs(changed[i] - r.estimated_rating) > 1e-9 for i, r in made.items()), "others learn from it"

    known = [r for r in made.values() if r.imdbRating is not None and r.vote_average is not None]
    mean = sum(r.imdbRating for r in known) / len(known)
    error = lambda guess: math.sqrt(sum((guess(r) - r.imdbRating) ** 2 for r in known) / len(known))
    assert error(lambda r: r.estimated_rating) <= 1.2 * min(error(lambda r: r.vote_average), error(lambda r: mean))


def test_estimates_without_ratings(spark):
    films = spark.createDataFrame([(1, None, None), (2, float("nan"), "N/A")], "tmdb_id int, vote_average double, Metascore string")
    films = films.withColumns({c: F.lit(None).cast("string") for c in (
        "vote_count", "popularity", "imdbVotes", "BoxOffice", "Runtime", "Year", "Genre", "original_language")})
    films = films.withColumn("imdbRating", F.lit(None).cast("float"))
    assert {r.estimated_rating for r in estimates.estimate_ratings(films).collect()} == {5.0}


SERVED = "tmdb_id int, title string, genre_ids array<int>, popularity float, Released timestamp"


def test_changes_turn_old_into_new(spark):
    old = spark.createDataFrame([(1, "Same", [1, None], None, None), (2, "Old", None, 1.0, None), (3, "Gone", [], 0.0, None),
                                 (4, None, [2, 1], None, None)], SERVED)
    new = spark.createDataFrame([(1, "Same", [1, None], None, None), (2, "old", None, 1.0, None),
                                 (4, None, [1, 2], None, None), (5, "New", None, None, None)], SERVED)
    changes = S.table_changes(old, new)
    assert {r.tmdb_id: (r.action, r.title) for r in changes.collect()} == {
        2: ("index", "old"), 3: ("delete", None), 4: ("index", None), 5: ("index", "New")}
    once = S.apply_changes(old, changes)
    assert rows(once) == rows(new) == rows(S.apply_changes(once, changes))
    path = folder() + "/lines"
    S.write_bulk_lines(S.change_lines(changes, "films"), path)
    lines = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert sum("delete" in line for line in lines) == 1 and len(lines) == 1 + 2 * 3
    assert {"delete": {"_index": "films", "_id": "3"}} in lines


def test_json_snapshots(spark, small_lake):
    land, out = jobs.Landings.read(spark, small_lake), folder()
    days = [jobs.least_date(land.pages), jobs.greatest_date(land.pages)]
    for day in [*days, days[0]]:
        as_json = jobs.assemble_details_snapshot(spark, land, day, f"{out}/json", fmt="json")
        assert rows(as_json) == rows(jobs.assemble_details_snapshot(spark, land, day, f"{out}/parquet"))
    stored = lake.read_dated_snapshots(spark, f"{out}/json/details_snapshots", as_json.drop("snapshot_date").schema, fmt="json")
    assert {r[0] for r in stored.select("snapshot_date").distinct().collect()} <= set(days)


def test_history_writes_wide_rows_once(spark, small_lake):
    out = folder()
    history = jobs.backfill_enriched_history(spark, jobs.Landings.read(spark, small_lake), out)
    assert "overview" in history.columns
    wide = [table for table in os.listdir(out) if table not in ("enriched_history", "history_records")
            and "overview" in spark.read.parquet(f"{out}/{table}").columns]
    assert wide == []
