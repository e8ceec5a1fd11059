"""The as-of join, and what is recovered with it, against looking through all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import reports as R
from marquee.operators.asof import latest_before
from marquee.plans import jobs

START = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("inclusive", [True, False])
def test_one_key_with_most_rows(spark, inclusive):
    rng = random.Random(8)
    key = lambda: 7 if rng.random() < 0.8 else rng.choice([1, 2, None])
    at = lambda: START + dt.timedelta(seconds=rng.randrange(600))
    lefts = [(i, key(), at()) for i in range(800)]
    # The last keys have rights long before their lefts, with none in between.
    lefts += [(800 + i, 50 + i, START + dt.timedelta(days=900)) for i in range(5)]
    rights = [(key(), at(), rng.choice(["a", "b", None])) for _ in range(300)] + [(50 + i, START, "old") for i in range(4)]
    left = spark.createDataFrame(lefts, "id int, key int, t timestamp").repartition(5)
    right = spark.createDataFrame(rights, "key int, rt timestamp, tie string").repartition(5)
    found = latest_before(left, right, left_key="key", right_key="key", until=F.unix_micros("t"), right_time="rt",
                          tie_order=("tie",), inclusive=inclusive).select("id", "_match.rt", "_match.tie").collect()
    assert len(found) == len(lefts)
    micros = lambda t: None if t is None else t.timestamp()
    got = {r.id: (micros(r.rt), r.tie) for r in found}
    for i, k, t in lefts:
        earlier = [(rt, (tie is not None, tie or "")) for key, rt, tie in rights
                   if key == k and k is not None and (rt < t or inclusive and rt == t)]
        best = max(earlier, default=None)
        assert got[i] == ((None, None) if best is None else (best[0].timestamp(), best[1][1] or None)), i


def test_recovered_films(spark, small_lake):
    land = jobs.Landings.read(spark, small_lake)
    dropped = R.dropped_entries(land.pages, land.links, land.responses, None).collect()
    found = R.recover_dropped_films(land.pages, land.links, land.responses)
    got = {(r.snapshot_date, r.page, r.position): (r.imdb_id, r.response_id, r.Title) for r in found.collect()}
    links = land.links.where("imdb_id <> ''").collect()
    responses = R.L.error_payload_filter(land.responses).collect()
    want = {}
    for e in dropped:
        if e.reason == "no_id":
            continue
        known = [(k.looked_up_at, k.imdb_id) for k in links if k.tmdb_id == e.tmdb_id and k.looked_up_at < e.fetched_at]
        imdb_id = e.imdb_id or max(known, default=(None, None))[1]
        usable = [(r.requested_at, r.response_id, r.Title) for r in responses
                  if r.imdb_id == imdb_id and r.requested_at < e.fetched_at]
        if usable:
            want[e.snapshot_date, e.page, e.position] = (imdb_id, *max(usable)[1:])
    assert got == want and want
