"""Keyed upserts and landings: idempotent, independent of batch split, same as a stream."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators import landing as LD
from marquee.plans import queries
from marquee.sources.tables import read_table
from marquee.streaming import landing as SL
from marquee.streaming import upserts as U


def fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_details_merge_is_split_free_and_idempotent(spark, small_lake):
    responses = read_table(spark, small_lake, "detail_responses")
    once = f"{fresh_folder()}/details"
    whole = as_set(U.merge_details(spark, responses, once))

    split = f"{fresh_folder()}/details"
    late = responses.where(F.col("landed_date") >= "2026-09-15")
    early = responses.where(F.col("landed_date") < "2026-09-15")
    U.merge_details(spark, late, split)        # newer responses arrive first
    assert as_set(U.merge_details(spark, early, split)) == whole
    # A replayed merge changes nothing.
    assert as_set(U.merge_details(spark, responses, split)) == whole


def test_merge_that_stops_half_way_loses_nothing(spark, small_lake):
    responses = read_table(spark, small_lake, "detail_responses")
    path = f"{fresh_folder()}/details"
    early, late = (responses.where(F.col("landed_date") < "2026-09-15"),
                   responses.where(F.col("landed_date") >= "2026-09-15"))
    before = as_set(U.merge_details(spark, early, path))
    broken = late.withColumn("response_id", F.when(F.rand() >= 0, F.raise_error("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        U.merge_details(spark, broken, path)
    assert as_set(U.merge_details(spark, early.limit(0), path)) == before
    whole = as_set(U.merge_details(spark, responses, f"{fresh_folder()}/details"))
    assert as_set(U.merge_details(spark, late, path)) == whole


def test_merge_of_failures_alone_gives_an_empty_table(spark, small_lake):
    failed = read_table(spark, small_lake, "detail_responses").where("body.Response = 'False'")
    merged = U.merge_details(spark, failed, f"{fresh_folder()}/details")
    assert merged.columns == list(U.DETAILS_COLUMNS) and merged.count() == 0


def test_streams_read_tables_stored_as_folders(spark, small_lake):
    folder = fresh_folder()
    links = read_table(spark, small_lake, "id_links")
    links.repartition(3).write.parquet(f"{folder}/id_links.parquet")
    streamed = U.stream_crosswalk(spark, folder, fresh_folder(), "id_links.parquet")
    assert as_set(streamed) == as_set(U.merge_crosswalk(spark, links, f"{fresh_folder()}/crosswalk"))


def test_results_of_two_runs_are_both_readable(spark, small_lake):
    first = queries.crosswalk_upsert(spark, small_lake)
    second = queries.crosswalk_upsert(spark, small_lake)
    assert as_set(first) == as_set(second)


def test_details_merge_keeps_newest_success(spark, small_lake):
    responses = read_table(spark, small_lake, "detail_responses")
    merged = U.merge_details(spark, responses, f"{fresh_folder()}/details")
    usable = responses.where(
        F.col("body").isNotNull() & ~F.col("body.Response").eqNullSafe("False")
        & F.coalesce(*[F.col("body").getField(f) for f in
                       responses.schema["body"].dataType.fieldNames()]).isNotNull())
    newest = (usable.groupBy("imdb_id")
              .agg(F.max_by("response_id", F.struct("requested_at", "response_id"))
                   .alias("response_id")))
    assert as_set(merged.select("imdb_id", "response_id")) == as_set(newest)


def test_crosswalk_failures_never_erase(spark):
    rows = [(1, "tt1", "2026-09-01 10:00:00", 200), (1, None, "2026-09-02 10:00:00", 503),
            (1, "", "2026-09-03 10:00:00", 404), (2, "tt2", "2026-09-01 10:00:00", 200),
            (2, "tt9", "2026-09-05 10:00:00", 200), (3, None, "2026-09-01 10:00:00", 429)]
    links = (spark.createDataFrame(rows, "tmdb_id bigint, imdb_id string, t string, "
                                         "http_status int")
             .select("tmdb_id", "imdb_id", F.to_timestamp("t").alias("looked_up_at"),
                     "http_status"))
    got = {r["tmdb_id"]: r["imdb_id"] for r in
           U.merge_crosswalk(spark, links, f"{fresh_folder()}/crosswalk").collect()}
    assert got == {1: "tt1", 2: "tt9"}


def test_page_landing_split_by_run_matches_whole(spark, small_lake):
    pages = read_table(spark, small_lake, "trending_pages")
    whole = as_set(LD.landed_elements(pages))
    path = f"{fresh_folder()}/landed"
    runs = sorted(r["run_id"] for r in pages.select("run_id").distinct().collect())
    cut = runs[len(runs) // 2]
    SL.merge_pages(spark, pages.where(F.col("run_id") >= cut), path)   # later runs first
    SL.merge_pages(spark, pages.where(F.col("run_id") < cut), path)
    assert as_set(SL.landed_view(spark, path)) == whole


def test_streams_match_batch(spark, small_lake):
    landing = fresh_folder()
    responses = read_table(spark, small_lake, "detail_responses")
    # Two arriving files: the stream sees them as separate batches or one.
    responses.where(F.col("landed_date") < "2026-09-15").write.parquet(f"{landing}/a")
    responses.where(F.col("landed_date") >= "2026-09-15").write.parquet(f"{landing}/b")
    inbox = f"{landing}/inbox"
    os.makedirs(inbox)
    for part in ("a", "b"):
        for name in os.listdir(f"{landing}/{part}"):
            if name.endswith(".parquet"):
                os.link(f"{landing}/{part}/{name}", f"{inbox}/{part}-{name}")
    out = fresh_folder()
    streamed = U.stream_details(spark, inbox, out)
    batch = U.merge_details(spark, responses, f"{fresh_folder()}/details")
    assert as_set(streamed) == as_set(batch)
    # A restart over the same inbox resumes from its progress and changes nothing.
    assert as_set(U.stream_details(spark, inbox, out)) == as_set(batch)


def test_stream_landing_and_counts(spark, small_lake):
    out = fresh_folder()
    landed = SL.stream_landing(spark, small_lake, out, files="trending_pages*.parquet")
    pages = read_table(spark, small_lake, "trending_pages")
    assert as_set(landed) == as_set(LD.landed_elements(pages))
    counts = SL.stream_daily_counts(spark, small_lake, fresh_folder(),
                                    files="trending_pages*.parquet")
    want = pages.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("pages_landed"))
    assert as_set(counts.select("snapshot_date", "pages_landed")) == as_set(want)
