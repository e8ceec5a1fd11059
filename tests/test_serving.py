"""Serving conformance, rejects, key collapse, sparse documents, bulk lines and the report."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from marquee.operators import serving as S

MAPPING_ROWS = [
    ("tmdb_id", "integer", False, 1), ("title", "text", True, 2),
    ("vote_count", "integer", False, 3), ("popularity", "float", False, 4),
    ("genre_ids", "integer", False, 5), ("BoxOffice", "long", False, 6),
    ("Year", "keyword", False, 7), ("Released", "date", False, 8),
]
ENRICHED = ("tmdb_id bigint, title string, vote_count bigint, popularity double, "
            "genre_ids array<bigint>, BoxOffice bigint, Year int, Released timestamp, "
            "recommended_similar string")
DAY = dt.datetime(2020, 5, 5)


def mapping(spark):
    fields = spark.createDataFrame(MAPPING_ROWS, "field_name string, field_type string, "
                                                 "keyword_subfield boolean, position int")
    return S.read_mapping(fields)


def enriched(spark):
    rows = [
        (1, "One", 10, 1.5, [1, 2], 5_000_000_000, 2019, DAY, "Two"),
        (2, "Two", 3_000_000_000, 2.0, [1], None, None, None, "N/A"),      # vote_count overflows
        (3, "Three", 0, 0.0, [1, 3_000_000_000], 0, 2020, None, ""),       # element overflows
        (None, "No id", 1, 1.0, [], 1, 2000, None, "N/A"),                  # null key
        (4, "", 5, None, None, None, None, None, "N/A"),
        (4, "Four", 5, 1.0, [], None, 1999, DAY, "N/A"),                    # repeated key
        (2_500_000_000, "Big id", 1, 1.0, [], None, None, None, "N/A"),    # key overflows
    ]
    return spark.createDataFrame(rows, ENRICHED)


def test_conform_types_and_values(spark):
    out = S.conform_to_mapping(enriched(spark), mapping(spark))
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"tmdb_id": "int", "title": "string", "vote_count": "int",
                     "popularity": "float", "genre_ids": "array<int>", "BoxOffice": "bigint",
                     "Year": "string", "Released": "timestamp", "recommended_similar": "string"}
    rows = out.collect()
    assert len(rows) == 7, "one row per input row, repeats kept"
    assert rows[0]["Year"] == "2019" and rows[0]["BoxOffice"] == 5_000_000_000
    assert rows[1]["vote_count"] is None
    assert rows[2]["genre_ids"] == [1, None]


def test_split_names_failed_fields(spark):
    accepted, rejected, flagged = S.split_accepted_rejected(enriched(spark), mapping(spark))
    flags = sorted(((r["title"], tuple(r["failed_fields"]), r["accepted"])
                    for r in flagged.collect()))
    assert flags == sorted([
        ("One", (), True), ("Two", ("vote_count",), False), ("Three", ("genre_ids",), False),
        ("No id", ("tmdb_id",), False), ("", (), True), ("Four", (), True),
        ("Big id", ("tmdb_id",), False)])
    assert sorted(r["title"] for r in rejected.collect()) == ["Big id", "No id", "Three", "Two"]
    assert accepted.count() == 3


def test_collapse_keeps_greatest_row(spark):
    accepted, _, _ = S.split_accepted_rejected(enriched(spark), mapping(spark))
    serving = S.collapse_by_key(accepted)
    got = {r["tmdb_id"]: r["title"] for r in serving.collect()}
    # Id 4 has titles '' and 'Four'; the greatest row (columns left to right) wins.
    assert got == {1: "One", 4: "Four"}


def test_sparse_documents_and_bulk_lines(spark):
    accepted, _, _ = S.split_accepted_rejected(enriched(spark), mapping(spark))
    docs = S.sparse_documents(S.collapse_by_key(accepted))
    by_id = {r["tmdb_id"]: json.loads(r["document"]) for r in docs.collect()}
    assert by_id[1] == {"tmdb_id": 1, "title": "One", "vote_count": 10, "popularity": 1.5,
                        "genre_ids": [1, 2], "BoxOffice": 5_000_000_000, "Year": "2019",
                        "Released": "2020-05-05T00:00:00", "recommended_similar": "Two"}
    # Null members are left out; zeros, empty text and empty arrays stay.
    assert by_id[4] == {"tmdb_id": 4, "title": "Four", "vote_count": 5, "popularity": 1.0,
                        "genre_ids": [], "Year": "1999", "Released": "2020-05-05T00:00:00",
                        "recommended_similar": "N/A"}
    assert list(by_id[1]) == [f for f, *_ in MAPPING_ROWS] + ["recommended_similar"]

    bulk = S.bulk_lines(docs, "movies")
    actions = {r["tmdb_id"]: r["action"] for r in bulk.collect()}
    assert actions[1] == '{"index":{"_index":"movies","_id":"1"}}'

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.write_bulk_lines(bulk, f"{folder}/bulk", max_records_per_file=1)
    lines = []
    parts = sorted(p for p in os.listdir(f"{folder}/bulk") if p.startswith("part-"))
    for p in parts:
        with open(f"{folder}/bulk/{p}") as fh:
            file_lines = fh.read().splitlines()
        assert len(file_lines) <= 2, "at most one record (two lines) per file"
        lines.extend(file_lines)
    assert len(lines) == 4
    pairs = {json.loads(a)["index"]["_id"]: json.loads(d) for a, d in zip(lines[::2], lines[1::2])}
    assert pairs == {str(k): v for k, v in by_id.items()}


def test_load_report_balances(spark):
    accepted, _, flagged = S.split_accepted_rejected(enriched(spark), mapping(spark))
    stored = S.collapse_by_key(accepted)
    report = S.load_report(flagged, stored).collect()
    assert [r.asDict() for r in report] == [{
        "rows_read": 7, "rows_converted": 7, "rows_accepted": 3, "rows_rejected": 4,
        "rows_stored": 2, "duplicates_collapsed": 1, "balanced": True}]
