"""Importing dated raw JSON files: layouts, empty days and files that are not valid JSON."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import pathlib
import tempfile

from marquee.plans import jobs
from marquee.sources.tables import JOINED_COLUMNS


def archive(files: dict[str, str]) -> str:
    folder = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def load(spark, files):
    return jobs.import_json_archive(spark, archive(files), tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_days_join_by_themselves_and_a_broken_file_costs_only_its_day(spark):
    films = {"page": 1, "results": [{"id": 1, "title": "Amélie", "vote_average": 7, "popularity": 10.016666666666666},
                                    {"title": None, "id": 2}]}
    details = [{"imdb_id": "tt1", "tmdb_id": 1, "omdb": {"Title": "x", "imdbRating": "7.5", "Writer": None}}]
    joined, faulty = load(spark, {
        "trending_2026-09-01.json": json.dumps(films, indent=2, ensure_ascii=False),
        "details_2026-09-01.json": json.dumps(details, indent=2),
        "trending_2026-09-02.json": json.dumps(films),
        "details_2026-09-02.json": "[]",
        "trending_2026-09-03.json": json.dumps(films),
        "details_2026-09-03.json": json.dumps(details)[:-9],  # cut short for the test
    })
    assert joined.columns == ["snapshot_date", *JOINED_COLUMNS]
    got = joined.select("snapshot_date", "tmdb_id", "title", "vote_average", "popularity").collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 9, 1), 1, "Amélie", 7.0, 10.016666666666666)]
    assert [r["file"] for r in faulty.collect()] == ["details_2026-09-03.json"]


def test_empty_files_keep_every_column(spark):
    for catalog, details in [("", ""), ('{"results": []}', "[]")]:
        joined, faulty = load(spark, {"trending_2026-09-01.json": catalog, "details_2026-09-01.json": details})
        assert joined.columns == ["snapshot_date", *JOINED_COLUMNS]
        assert joined.count() == 0 and faulty.count() == 0


def test_compressed_files_load_beside_plain_ones(spark):
    films = json.dumps({"results": [{"id": 1, "title": "Amélie"}]}, indent=2, ensure_ascii=False)
    details = json.dumps([{"tmdb_id": 1, "imdb_id": "tt1", "omdb": {"Title": "x"}}], indent=2)
    folder = archive({"trending_2026-09-01.json": films, "details_2026-09-02.json": details})
    for name, text in {"details_2026-09-01.json.gz": details, "trending_2026-09-02.json.gz": films,
                       "trending_2026-09-03.json.gz": films, "details_2026-09-03.json.gz": details[:-9]}.items():
        (pathlib.Path(folder) / name).write_bytes(gzip.compress(text.encode()))  # the last is cut short for the test
    joined, faulty = jobs.import_json_archive(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = joined.select("snapshot_date", "tmdb_id", "title", "imdb_id").orderBy("snapshot_date").collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 9, day), 1, "Amélie", "tt1") for day in (1, 2)]
    assert [r["file"] for r in faulty.collect()] == ["details_2026-09-03.json.gz"]
