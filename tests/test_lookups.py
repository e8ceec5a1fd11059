"""Time-bounded lookups, payload filters and last-write-wins, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row

from marquee.operators import lookups as L

BASE = dt.datetime(2026, 9, 1, 12, 0, 0)
HORIZON = dt.timedelta(minutes=10)


def brute_latest_within(lefts, rights, horizon=HORIZON):
    """For each left (id, key, t): the right (key, t, tie) with the greatest (t, tie)
    in [t, t + horizon], or None."""
    out = {}
    for lid, key, t in lefts:
        best = None
        for rkey, rt, tie in rights:
            if key is None or rkey != key or not (t <= rt <= t + horizon):
                continue
            cand = (rt, (tie is not None, tie))
            if best is None or cand > best[0]:
                best = (cand, (rt, tie))
        out[lid] = best[1] if best else None
    return out


def random_case(seed, n_left=60, n_right=120):
    rng = random.Random(seed)
    keys = [1, 2, 3, None]
    lefts = [(i, rng.choice(keys), BASE + dt.timedelta(seconds=rng.randrange(0, 3600)))
             for i in range(n_left)]
    # Right times cluster near left times, with exact ties, bucket edges and misses.
    rights = []
    for _ in range(n_right):
        _, key, t = rng.choice(lefts)
        offset = rng.choice([0, 1, 599, 600, 601, -1, rng.randrange(-900, 900)])
        rights.append((key if rng.random() < 0.9 else rng.choice(keys),
                       t + dt.timedelta(seconds=offset), rng.choice(["a", "b", None])))
    return lefts, rights


def run_latest_within(spark, lefts, rights, prune_right=True):
    left = spark.createDataFrame(lefts, "lid int, key int, t timestamp")
    right = spark.createDataFrame(rights, "key int, rt timestamp, tie string")
    found = L.latest_within(left, right, left_key="key", right_key="key", left_time="t",
                            right_time="rt", tie_order=("tie",), prune_right=prune_right)
    return {r["lid"]: (None if r["_match"] is None else (r["_match"]["rt"], r["_match"]["tie"]))
            for r in found.collect()}, found.count()


def test_latest_within_matches_brute_force(spark):
    for seed in range(4):
        lefts, rights = random_case(seed)
        got, n = run_latest_within(spark, lefts, rights, prune_right=seed % 2 == 0)
        assert n == len(lefts), "every left row is kept exactly once"
        assert got == brute_latest_within(lefts, rights)


def test_latest_within_window_edges(spark):
    lefts = [(1, 7, BASE), (2, 7, BASE + dt.timedelta(hours=1)), (3, None, BASE)]
    rights = [(7, BASE - dt.timedelta(seconds=1), "before"),
              (7, BASE + HORIZON, "edge"),
              (7, BASE + HORIZON + dt.timedelta(microseconds=1), "after"),
              (None, BASE, "nullkey")]
    got, _ = run_latest_within(spark, lefts, rights)
    assert got == {1: (BASE + HORIZON, "edge"), 2: None, 3: None}


def test_valid_key_filter(spark):
    rows = [(1, "tt1"), (0, "tt2"), (3, ""), (4, None), (5, " ")]
    df = spark.createDataFrame(rows, "tmdb_id bigint, imdb_id string")
    assert sorted(r["tmdb_id"] for r in L.valid_key_filter(df).collect()) == [1, 5]


def body(**fields):
    from marquee.sources.tables import BODY_FIELDS
    return Row(**{f: fields.get(f) for f in BODY_FIELDS})


def test_usable_payload(spark):
    from marquee.sources.tables import BODY_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("response_id", T.LongType()),
                           T.StructField("body", BODY_SCHEMA)])
    rows = [
        (1, body(Title="A", Response="True")),
        (2, body(Title="B")),                                    # Response null: usable
        (3, body(Response="False", Error="Request limit reached!")),
        (4, body()),                                             # every field null
        (5, None),                                               # no payload
        (6, body(Response="false", Title="C")),                  # only exact 'False' fails
    ]
    df = spark.createDataFrame(rows, schema)
    kept = sorted(r["response_id"] for r in df.where(L.usable_payload()).collect())
    assert kept == [1, 2, 6]


def test_last_write_wins(spark):
    rows = [("tt1", 1, 10, "old"), ("tt1", 2, 10, "tie-later-id"), ("tt1", 3, 5, "earlier"),
            ("tt2", 4, None, "null-order"), ("tt2", 5, 1, "newest"), ("tt3", 6, 1, "only")]
    df = spark.createDataFrame(rows, "k string, id int, t int, v string")
    got = {r["k"]: r["v"] for r in L.last_write_wins(df, ["k"], ["t", "id"]).collect()}
    assert got == {"tt1": "tie-later-id", "tt2": "newest", "tt3": "only"}
