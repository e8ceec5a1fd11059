"""Refreshing the stored history and tracing published films, against plain computations."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from marquee.operators import changes
from marquee.plans import jobs
from marquee.plans import queries as Q

START = dt.datetime(2026, 9, 1)


def test_followed_within_horizon(spark):
    rng = random.Random(4)
    minute = lambda: START + dt.timedelta(minutes=rng.randrange(3000))
    left = [(i, rng.choice([1, 1, 1, 2, 3, None]), minute()) for i in range(300)]
    right = [(rng.choice([1, 2, 2, None]), rng.choice([minute(), None])) for _ in range(60)]
    found = changes.followed(spark.createDataFrame(left, "n int, k int, a timestamp"),
                             spark.createDataFrame(right, "k int, b timestamp"), "k", "a", "b")
    near = lambda a, b: b is not None and a <= b <= a + dt.timedelta(minutes=10)
    assert sorted(r.n for r in found.collect()) == [
        n for n, k, a in left if k is not None and any(k == j and near(a, b) for j, b in right)]


def test_row_changes(spark):
    old = [(1, "a", [1]), (1, "a", [1]), (1, None, None), (2, "x", None), (3, "y", [None])]
    new = [(1, "a", [1]), (1, None, None), (1, "A", [1]), (2, "x", None), (4, "z", [])]
    make = lambda rows: spark.createDataFrame(rows, "snapshot_date int, t string, g array<int>")
    assert {tuple(r) for r in changes.row_changes(make(old), make(new)).collect()} == {
        (1, 3, 3, 1, 1), (3, 1, 0, 1, 0), (4, 0, 1, 0, 1)}


def test_traced_rows_give_the_published_values(spark, small_lake):
    land = jobs.Landings.read(spark, small_lake)
    traced = Q.trace_served_films(spark, small_lake)
    served = jobs.serving_history(spark, land, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    key = ["snapshot_date", "tmdb_id"]
    assert traced.count() == served.count() == traced.join(served, key).count()
    entries = jobs.LD.unnest_entries(land.pages).dropDuplicates(["run_id", "page", "position"])
    votes = entries.select("run_id", "page", "position", F.col("tmdb_id").alias("film"), F.col("title").alias("entry_title"),
                           F.col("vote_count").alias("entry_votes"))
    plots = land.responses.select("response_id", F.col("imdb_id").alias("found_id"), F.col("body.Plot").alias("found_plot"))
    both = traced.join(served, key).join(votes, ["run_id", "page", "position"]).join(plots, "response_id")
    assert both.count() == served.count()
    same = (F.col("film").eqNullSafe(F.col("tmdb_id")) & F.col("entry_title").eqNullSafe(F.col("title"))
            & F.col("entry_votes").eqNullSafe(F.col("vote_count")) & F.col("found_id").eqNullSafe(F.col("imdb_id"))
            & F.col("found_plot").eqNullSafe(F.col("Plot")))
    assert both.where(~same).count() == 0
