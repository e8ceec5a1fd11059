"""SimHash fingerprints and their components against a plain computation of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from marquee.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_components(ids, prints):
    root = dict(zip(ids, ids))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if (a ^ b).bit_count() <= 4:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_documents_match_all_pairs(documents):
    rng = random.Random(5)
    base = [" ".join(rng.choice(["Än", "b", "CAT", "dog", "e"]) + str(rng.randrange(99)) for _ in range(400))
            for _ in range(12)]
    texts = [t + end for t in base for end in ("", " more", " other words at the end", "  ")]
    texts += ["", None, " \n", "one two", "ONE  two", "x" * 5000]
    prints = [plain_fingerprint(t) for t in texts]
    ids = list(range(len(texts)))
    rows = simhash.near_duplicates(documents(texts, ids)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(zip(ids, prints))
    assert {r.doc_id: r.component_id for r in rows} == plain_components(ids, prints)


def test_links_match_all_pairs(spark, monkeypatch):
    """Random points around a few centres; small shards force the split into parts."""
    monkeypatch.setattr(simhash, "SHARD", 40)
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = random.Random(6)
    points = set()
    for _ in range(30):
        centre = rng.getrandbits(64)
        points |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(20)}
    points = sorted(int(np.uint64(p).astype(np.int64)) for p in points)
    expected = plain_components(points, [p % 2**64 for p in points])
    prints = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    found = {r.node: r.root for r in simhash.connected(simhash.links(prints)).collect()}
    assert {p: found.get(p, p) for p in points} == expected


def test_repeated_rows_null_ids_and_empty_table(documents):
    docs = documents(["a b", "a b", "a b", "c d e f g"], [4, 4, None, None])
    rows = sorted(((r.doc_id or 0), (r.component_id or 0)) for r in simhash.near_duplicates(docs).collect())
    assert rows == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash.near_duplicates(docs.filter("false")).count() == 0
