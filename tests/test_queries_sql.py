"""Queries whose result SQL states plainly, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from marquee.plans import queries as Q
from marquee.plans.reference_sql import QUERIES

TABLES = ("trending_pages", "id_links", "detail_responses", "index_fields")


def canonical(value):
    """A comparable form of one value, the same for Spark and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return str(value.normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    return value


def rows_of(records):
    return sorted((tuple(canonical(v) for v in r) for r in records),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}"
                    f".parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, folder, duck, name):
    df = getattr(Q, name)(spark, folder)
    got = rows_of(tuple(r) for r in df.collect())
    cursor = duck.execute(QUERIES[name])
    names = [d[0] for d in cursor.description]
    want = rows_of(cursor.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    assert len(got) == len(want)
    assert got == want
