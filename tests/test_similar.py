"""The similar-titles recommender against a brute-force ranking of every pair."""

from __future__ import annotations

import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import similar as SIM

SCHEMA = "tmdb_id bigint, title string, imdbRating decimal(18,6), Genre string"


def tags_of(genre, ignore=("n/a",)):
    if genre is None:
        return []
    pieces = {p.strip(" \t\r\n").lower() for p in genre.split(",")}
    return sorted(p for p in pieces if p and p not in ignore)


def nulls_first(v):
    return (v is not None, v)


def collapsed(rows):
    """One candidate per id: its least (title, rating, tags) row, nulls first."""
    best = {}
    for tid, title, rating, genre in rows:
        if tid is None:
            continue
        key = (nulls_first(title), nulls_first(rating), tags_of(genre))
        if tid not in best or key < best[tid][0]:
            best[tid] = (key, title, rating, tags_of(genre))
    return [(tid, title if title is not None else str(tid), rating, tags)
            for tid, (_, title, rating, tags) in best.items()
            if rating is not None and tags]


def ranked(qid, qrating, qtags, candidates):
    scored = []
    for cid, name, rating, tags in candidates:
        if cid == qid:
            continue
        shared = len(set(qtags) & set(tags))
        if shared:
            scored.append((-shared, abs(rating - qrating), name, cid))
    return sorted(scored)


def brute_similar_titles(rows, k=3):
    cands = collapsed(rows)
    out = []
    for tid, _title, rating, genre in rows:
        qtags = tags_of(genre)
        if tid is None or rating is None or not qtags:
            out.append("N/A")
            continue
        top = ranked(tid, rating, qtags, cands)[:k]
        out.append(", ".join(name for _, _, name, _ in top) if top else "N/A")
    return out


def random_rows(seed, n=40):
    rng = random.Random(seed)
    genres = ["Drama", "drama, COMEDY", "Comedy,Horror", " Action ,\tdrama", "N/A", None,
              "Horror, Mystery, Drama", "Music", "comedy, action, mystery", "", "Drama, N/A"]
    titles = ["Marble", "Quiet", "Ñandú Rojo", "Şehir", "Zeta", "alpha", None, "Marble",
              "The Mile", "Iron"]
    ratings = [Decimal(x) for x in ("5.0", "5.5", "6.0", "7.2", "7.25", "9.0", "1.0")] + [None]
    rows = []
    for _ in range(n):
        rows.append((rng.randrange(1, 26), rng.choice(titles), rng.choice(ratings),
                     rng.choice(genres)))
    rows.append((None, "No id", Decimal("5.0"), "Drama"))
    return rows


def test_five_film_example(spark):
    rows = [(1, "A", Decimal("5.0"), "Drama"), (2, "B", Decimal("9.0"), "Drama"),
            (3, "C", Decimal("7.0"), "Drama"), (4, "D", Decimal("6.0"), "Drama"),
            (5, "E", Decimal("5.5"), "Drama")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["tmdb_id"]: r["recommended_similar"] for r in SIM.similar_titles(df).collect()}
    assert got[1] == "E, D, C"


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_similar_titles_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("_order", F.monotonically_increasing_id())
    out = SIM.similar_titles(df).orderBy("_order")
    got = [r["recommended_similar"] for r in out.collect()]
    assert len(got) == len(rows), "one output row per input row, repeats kept"
    assert got == brute_similar_titles(rows)


@pytest.mark.parametrize("seed", [3, 4])
def test_similar_top_k_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["film_id"], r["rank"], r["candidate_id"], r["candidate_title"], r["shared"],
                  r["gap"]) for r in SIM.similar_top_k(df, k=3).collect())
    cands = collapsed(rows)
    want = []
    for qid, _name, qrating, qtags in cands:
        for rank, (neg, gap, name, cid) in enumerate(ranked(qid, qrating, qtags, cands)[:3], 1):
            want.append((qid, rank, cid, name, -neg, gap))
    assert got == sorted(want)


def test_overlap_pairs_matches_brute_force(spark):
    rows = random_rows(5)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["film_id"], r["candidate_id"], r["shared"], r["gap"])
                 for r in SIM.overlap_pairs(df).collect())
    cands = collapsed(rows)
    want = sorted((a[0], b[0], len(set(a[3]) & set(b[3])), abs(a[2] - b[2]))
                  for a in cands for b in cands
                  if a[0] != b[0] and set(a[3]) & set(b[3]))
    assert got == want


def test_overlap_pairs_with_rare_tags(spark, monkeypatch):
    rows = random_rows(6)
    df = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(SIM.overlap_pairs(df).collect())
    for frequent in (0, 1, 3):
        monkeypatch.setattr(SIM, "FREQUENT_TAGS", frequent)
        assert sorted(SIM.overlap_pairs(df).collect()) == whole


def test_overlap_pairs_are_spread_over_tasks(spark):
    rows = [(i, f"T{i}", Decimal("5.5"), "Drama") for i in range(200)]
    pairs = SIM.overlap_pairs(spark.createDataFrame(rows, SCHEMA), part_size=20)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 200 * 199
    assert max(per_task) < 200 * 199 / 4


def as_float32(d):
    return struct.unpack("f", struct.pack("f", float(d)))[0]


def brute_reference_order(rows, k=3):
    """Every row a candidate, ratings as 32-bit floats, 'n/a' an ordinary tag."""
    cands = [(tid, title, as_float32(rating), tags_of(genre, ignore=()))
             for tid, title, rating, genre in rows
             if tid is not None and rating is not None and tags_of(genre, ignore=())]
    out = []
    for tid, _title, rating, genre in rows:
        qtags = tags_of(genre, ignore=())
        if tid is None or rating is None or not qtags:
            out.append("N/A")
            continue
        top = ranked(tid, as_float32(rating), qtags, cands)[:k]
        out.append(", ".join(name for _, _, name, _ in top) if top else "N/A")
    return out


def test_reference_order_variant(spark):
    rng = random.Random(7)
    titles = ["Marble", "Quiet", "Zeta", "alpha", "Iron", "Marble"]
    genres = ["Drama", "N/A", "drama, comedy", "Comedy", "n/a, Horror"]
    ratings = [Decimal(x) for x in ("7.1", "7.2", "7.3", "5.0", "6.6")]
    rows = [(rng.randrange(1, 12), rng.choice(titles), rng.choice(ratings), rng.choice(genres))
            for _ in range(30)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("_order", F.monotonically_increasing_id())
    out = SIM.similar_titles(df, ignore_tags=(), collapse_ids=False, float_ratings=True)
    got = [r["recommended_similar"] for r in out.orderBy("_order").collect()]
    assert got == brute_reference_order(rows)


def test_films_with_many_tags_match_brute_force(spark):
    rng = random.Random(11)
    names = [f"g{i:02}" for i in range(32)]
    rows = [(i, f"T{i % 9}", Decimal(rng.randrange(50, 60)) / 10,
             ", ".join(rng.sample(names[:size + 2], size)))
            for i, size in enumerate([13, 20, 30, 13, 20, 30, 1, 2, 3, 14, 29, 30] * 3, start=1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("_order", F.monotonically_increasing_id())
    got = [r["recommended_similar"] for r in SIM.similar_titles(df).orderBy("_order").collect()]
    assert got == brute_similar_titles(rows)


def test_approximate_similar_keeps_every_row(spark):
    rows = random_rows(8)
    df = spark.createDataFrame(rows, SCHEMA)
    out = SIM.approximate_similar(df).collect()
    assert len(out) == len(rows)
    exact = dict(zip(range(len(rows)), brute_similar_titles(rows)))
    got = SIM.approximate_similar(df.withColumn("_o", F.monotonically_increasing_id()))
    assert [r["recommended_similar"] for r in got.orderBy("_o").collect()] == \
        [exact[i] for i in range(len(rows))]


def test_approximate_similar_uses_common_tags_of_films_with_many(spark):
    common, rare = [f"C{i}" for i in range(8)], [f"R{i}" for i in range(6)]
    films = [(common + rare, "7.0"), (common, "1.0")] + [(rare[:2], "7.0")] * 2 + [(common[:3], "7.0")] * 9
    values = {"tmdb_id": range(1, 99), "title": [f"Film {i}" for i in range(99)]}
    rows = [(values["tmdb_id"][i], values["title"][i], Decimal(rating), ", ".join(tags))
            for i, (tags, rating) in enumerate(films)]
    df = spark.createDataFrame(rows, "tmdb_id long, title string, imdbRating decimal(3,1), Genre string")
    got = {r["tmdb_id"]: r["recommended_similar"] for r in SIM.approximate_similar(df, k=1).collect()}
    assert got[1] == "Film 1"


def many_tags(spark, n, seed=4):
    """Films with ten of 40 tags each, some tags far more common than others."""
    rng, tags = random.Random(seed), [f"t{i}" for i in range(40)]
    rows = []
    for i in range(n):
        own = set()
        while len(own) < 10:
            own.add(tags[int(40 * rng.random() ** 2)])
        rows.append((i + 1, f"Film {i}", Decimal(rng.randrange(10, 100)) / 10, ",".join(sorted(own))))
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_approximate_lists_share_nearly_as_many_tags_as_exact_ones(spark):
    rows, df = many_tags(spark, 400)
    tags = {title: set(genre.split(",")) for _, title, _, genre in rows}
    shared = lambda title, listed: sum(len(tags[title] & tags[t]) for t in listed.split(", "))
    best = sum(shared(r[1], names) for r, names in zip(rows, brute_similar_titles(rows)))
    found = sum(shared(r["title"], r["recommended_similar"]) for r in SIM.approximate_similar(df).collect())
    assert found >= 0.9 * best


def test_overlap_pairs_of_split_tags(spark):
    df = spark.createDataFrame(random_rows(3), SCHEMA)
    whole, split = SIM.overlap_pairs(df), SIM.overlap_pairs(df, part_size=3)
    assert whole.count() == split.count() and whole.exceptAll(split).isEmpty()


def test_films_with_ten_tags(spark):
    rows, df = many_tags(spark, 150, seed=5)
    rows += [(900, "Long", Decimal("5.5"), ",".join(f"t{i}" for i in range(15))), (901, "Two", Decimal("5.5"), "t39,new")]
    df = df.union(spark.createDataFrame(rows[-2:], SCHEMA))
    got = {r["tmdb_id"]: r["recommended_similar"] for r in SIM.similar_titles(df).collect()}
    assert got == dict(zip([r[0] for r in rows], brute_similar_titles(rows)))
