"""Landing the trending feed by snapshot date and page, in batch and as a stream.

The landed state keeps, per ``(snapshot_date, page)``, the landing with the
greatest ``fetched_at`` (ties: greater ``run_id``).  Landings are only added, as page
rows partitioned by ``snapshot_date``, and resolved when read, so a landing that stops
half way loses nothing.  No lateness bound is applied: a run arriving days after its
date still merges into that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reports as R
from marquee.operators.landing import current_landing, element_columns, explode_results
from marquee.sources import lake

PAGE_SCHEMA = (
    "snapshot_date date, page int, run_id bigint, fetched_at timestamp, total_results int, "
    "results array<struct<id: bigint, title: string, name: string, original_title: string, "
    "overview: string, release_date: string, vote_average: double, vote_count: bigint, "
    "popularity: double, genre_ids: array<bigint>, original_language: string, "
    "media_type: string, adult: boolean>>"
)
PAGE_COLUMNS = ("snapshot_date", "page", "run_id", "fetched_at", "total_results", "results")


def merge_pages(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Add landed pages to the page table at ``path``."""
    (current_landing(pages.select(*PAGE_COLUMNS)).write.mode("append")
     .partitionBy("snapshot_date").parquet(path))


def landed_view(spark: SparkSession, path: str) -> DataFrame:
    """The landed page table as one row per element (empty pages as one null row)."""
    pages = current_landing(lake.read_or_empty(spark, path, PAGE_SCHEMA).select(*PAGE_COLUMNS))
    return (explode_results(pages, keep=("snapshot_date", "page", "run_id", "fetched_at",
                                         "total_results"), outer=True)
            .select("snapshot_date", "page", "run_id", "fetched_at", "total_results",
                    "position", *element_columns()))


def land_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Land ``pages`` into the page table at ``path`` and return the landed state."""
    merge_pages(spark, pages, path)
    return landed_view(spark, path)


def page_stream(spark: SparkSession, folder: str, files: str = "*.parquet") -> DataFrame:
    """Landed pages arriving as Parquet files named like ``files`` in ``folder``."""
    return lake.stream_table(spark, PAGE_SCHEMA, folder, files)


def stream_landing(spark: SparkSession, folder: str, out: str,
                   files: str = "*.parquet") -> DataFrame:
    """Stream landed pages from files ``files`` in ``folder`` into the page table under ``out``.

    Progress lives in ``out/_progress``: a restart resumes after the last
    committed batch, and a replayed batch merges to the same state.
    """
    table = f"{out}/landed"
    stream = page_stream(spark, folder, files)
    query = (stream.writeStream
             .foreachBatch(lambda batch, _id: merge_pages(spark, batch, table))
             .option("checkpointLocation", f"{out}/_progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return landed_view(spark, table)


def stream_daily_counts(spark: SparkSession, folder: str, out: str,
                        files: str = "*.parquet") -> DataFrame:
    """Running per-date landing counts as a stateful streaming aggregation.

    The aggregate state lives in the checkpoint, so a restart never counts a
    row twice; every date is kept (no watermark), so late runs still count.
    Each batch rewrites the small per-date result table.
    """
    table = f"{out}/counts"
    stream = page_stream(spark, folder, files)
    counts = R.daily_landing_counts(stream)

    def publish(batch: DataFrame, _id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out}/_progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)
