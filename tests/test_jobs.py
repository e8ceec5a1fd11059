"""Whole jobs over a small lake: reruns converge, per-date and all-dates runs agree."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans import queries as Q
from marquee.operators import reports as R


def rows(df, cols=None):
    df = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_raw_to_serving_rerun_converges(spark, small_lake):
    land = jobs.Landings.read(spark, small_lake)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = rows(jobs.raw_to_serving(spark, land, out).serving)
    second = jobs.raw_to_serving(spark, land, out)
    assert rows(second.serving) == first
    report = second.report.collect()[0]
    assert report["balanced"]
    assert report["rows_stored"] == len(first)
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids)), "one serving row per film id"


def test_top_by_score_order(spark, small_lake):
    land = jobs.Landings.read(spark, small_lake)
    serving = jobs.raw_to_serving(spark, land, tempfile.mkdtemp(prefix="run-", dir="/tmp")).serving
    top = R.top_by_score(serving).collect()
    everything = sorted(serving.select("tmdb_id", "popularity_score").collect(),
                        key=lambda r: (r["popularity_score"] is None,
                                       -(r["popularity_score"] or 0), r["tmdb_id"]))
    assert [r["rank"] for r in top] == list(range(1, min(5, len(everything)) + 1))
    assert [r["tmdb_id"] for r in top] == [r["tmdb_id"] for r in everything[:5]]


def test_backfill_agrees_with_single_date_run(spark, small_lake):
    history = Q.backfill_enriched_history(spark, small_lake)
    newest = history.agg(F.max("snapshot_date")).first()[0]
    single = Q.enrich_catalog(spark, small_lake)
    cols = [c for c in single.columns]
    assert rows(history.where(F.col("snapshot_date") == newest), cols) == rows(single, cols)


def test_full_refresh_drops_missing_ids(spark, small_lake):
    serving = Q.full_refresh_serving(spark, small_lake)
    newest_only = Q.publish_serving(spark, small_lake)
    assert rows(serving) == rows(newest_only)


def test_stage_counts_follow_the_run(spark, small_lake):
    counts = {r[0]: r[1] for r in Q.stage_counts(spark, small_lake).collect()}
    serving = Q.publish_serving(spark, small_lake).count()
    assert serving in counts.values()
