"""Text parsers: each odd form the landings carry, parsed or turned into null."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions import parsers as P
from marquee.functions.tags import genre_tags


def parse_all(spark, values, parse, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"raw {type_}")
    return [r["out"] for r in df.select(parse(F.col("raw")).alias("out")).collect()]


def test_rating(spark):
    values = ["7.5", " 7.5 ", "7", ".5", "-1.25", "+3", "7.", "N/A", "", "nan", "inf",
              "7.5/10", None, "1.2345675", "8,5", "٧"]
    want = [Decimal("7.5"), Decimal("7.5"), Decimal("7"), Decimal("0.5"), Decimal("-1.25"),
            Decimal("3"), Decimal("7"), None, None, None, None, None, None,
            Decimal("1.234568"), None, None]
    got = parse_all(spark, values, P.parse_rating)
    assert got == want
    out = spark.createDataFrame([("1",)], "raw string").select(P.parse_rating("raw").alias("r"))
    assert out.schema["r"].dataType.simpleString() == "decimal(18,6)"


def test_votes(spark):
    values = ["1,234,567", "0", " 42 ", "12.5", "1_0", "N/A", "", None, "-5",
              "9,223,372,036,854,775,807", "9,223,372,036,854,775,808"]
    want = [1234567, 0, 42, None, None, None, None, None, -5, 9223372036854775807, None]
    assert parse_all(spark, values, P.parse_votes) == want


def test_runtime(spark):
    values = ["142 min", " 90 min", "1 h 30 min", "90min", "", "N/A", None, "3000000000 min",
              "-5 min"]
    want = [142, 90, 1, None, None, None, None, None, -5]
    assert parse_all(spark, values, P.parse_runtime) == want


def test_box_office(spark):
    values = ["$2,500,000", "$2,923,706,026", "€100", "$1.50", "$12.50", "N/A", "", None,
              " $7 ", "$99,999,999,999"]
    want = [2500000, 2923706026, None, None, None, None, None, None, 7, 99999999999]
    assert parse_all(spark, values, P.parse_box_office) == want


def test_year(spark):
    values = ["2020", " 1999 ", "2019–2021", "2019-2021", "N/A", "", None, "99999999999"]
    want = [2020, 1999, None, None, None, None, None, None]
    assert parse_all(spark, values, P.parse_year) == want


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_release_date_is_utc_midnight_in_any_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        values = ["2024-02-29", "2023-02-30", "", None, " 2020-01-01", "2020-1-01",
                  "2020/01/01", "0999-12-31"]
        df = spark.createDataFrame([(v,) for v in values], "raw string")
        got = [r["s"] for r in df.select(F.unix_seconds(P.parse_release_date("raw"))
                                         .alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    def day(*ymd):
        return (dt.date(*ymd) - dt.date(1970, 1, 1)).days * 86400

    assert got == [day(2024, 2, 29), None, None, None, None, None, None, day(999, 12, 31)]


def test_released(spark):
    values = ["05 May 2020", "5 May 2020", "31 Feb 2020", "N/A", "", None, "05 Sept 2020"]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r["s"] for r in df.select(F.unix_seconds(P.parse_released("raw")).alias("s"))
           .collect()]
    assert got == [(dt.date(2020, 5, 5) - dt.date(1970, 1, 1)).days * 86400,
                   None, None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_iso_date_text(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        seconds = [0, 1588636800, 1588636800 + 3723, -62135596800 + 86400 * 400]
        df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
        got = [r["t"] for r in df.select(P.iso_date_text(F.timestamp_seconds("s")).alias("t"))
               .collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["1970-01-01T00:00:00", "2020-05-05T00:00:00", "2020-05-05T01:02:03",
                   "0002-02-05T00:00:00"]


def test_sentinel_to_null(spark):
    values = ["N/A", "n/a", "N/A ", "", None, "7.5"]
    assert parse_all(spark, values, P.sentinel_to_null) == [None, "n/a", "N/A ", "", None, "7.5"]


def test_genre_tags(spark):
    # Only spaces, tabs, carriage returns and line feeds are trimmed; a no-break
    # space stays part of the tag, and tags sort by code point.
    values = ["Drama, action ,DRAMA", "\tCrime", " , ", "N/A", None, "Sci-Fi, War",
              "Sci-Fi,\u00a0War", "b,a,c,a"]
    want = [["action", "drama"], ["crime"], [], ["n/a"], [], ["sci-fi", "war"],
            ["sci-fi", "\u00a0war"], ["a", "b", "c"]]
    assert parse_all(spark, values, genre_tags) == want


def test_label_fallback(spark):
    rows = [("Title", "Name"), ("", "Name"), (None, "Name"), ("  ", "Name"), (None, None)]
    df = spark.createDataFrame(rows, "title string, name string")
    got = [r["l"] for r in df.select(P.label_fallback("title", "name").alias("l")).collect()]
    assert got == ["Title", "Name", "Name", "  ", None]


def test_int32_elements(spark):
    rows = [([1, None, 3_000_000_000, 1],), ([],), (None,)]
    df = spark.createDataFrame(rows, "raw array<bigint>")
    got = [r["ids"] for r in df.select(P.int32_elements("raw").alias("ids")).collect()]
    assert got == [[1, None, None, 1], [], None]
    assert df.select(P.int32_elements("raw").alias("ids")).schema["ids"].dataType \
        .simpleString() == "array<int>"


def test_document_id(spark):
    df = spark.createDataFrame([(2000495,), (-7,)], "id bigint")
    assert [r["d"] for r in df.select(P.document_id("id").alias("d")).collect()] == \
        ["2000495", "-7"]
