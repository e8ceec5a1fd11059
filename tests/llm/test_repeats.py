"""Repeated windows of bytes and words against counting every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.suffix_sort import remove_repeated_bytes


def brute(sequences, length):
    """Which units of each sequence a window covers that starts more than once."""
    seen = Counter(tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        hit = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i:i + length])] > 1:
                hit[i:i + length] = [True] * length
        out.append(hit)
    return out


def odd_texts(seed):
    """Made-up texts with copies, near copies, shared passages of many lengths and loops."""
    rng = random.Random(seed)
    words = [rng.choice(["an", "bé", "cat", "dö", "x"]) + str(rng.randrange(300)) for _ in range(900)]
    texts = []
    for _ in range(40):
        own = [rng.choice(words) for _ in range(rng.randrange(0, 160))]
        for _ in range(rng.randrange(3)):
            at, start = rng.randrange(len(own) + 1), rng.randrange(700)
            own[at:at] = words[start:start + rng.randrange(20, 140)]
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    near = texts[5].split()
    for i in range(0, len(near), 50):
        near[i] = "changed"
    loop = "round and " * 200
    return [*texts, texts[3], texts[3], " ".join(near), loop, "a" * 900, "", None, " ", texts[5] + " end",
            "word " * 34, " ".join(words)]


def test_repeated_words(documents):
    for seed in (1, 2):
        texts = odd_texts(seed)
        words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
        expected = {i: (len(w), sum(h), " ".join(x for x, gone in zip(w, h) if not gone))
                    for i, (w, h) in enumerate(zip(words, brute(words, 35)))}
        rows = remove_repeated_passages(documents(texts)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected


def test_repeated_bytes(documents):
    texts = odd_texts(3)
    data = [(t or "").encode() for t in texts]
    rows = {r.doc_id: r for r in remove_repeated_bytes(documents(texts)).collect()}
    for i, (d, h) in enumerate(zip(data, brute(data, 400))):
        kept = bytes(x for x, gone in zip(d, h) if not gone)
        spans = sum(b and not a for a, b in zip([False, *h], h))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (
            len(d), sum(h), spans, kept)


def test_rows_that_repeat_or_lack_an_id(documents):
    long = " ".join(f"w{i}" for i in range(120))
    docs = documents([long, long, long + " x", "alone", None, None], [7, 7, None, 8, None, None])
    rows = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert rows == [(-1, 0, 0), (-1, 0, 0), (-1, 121, 120), (7, 120, 120), (7, 120, 120), (8, 1, 0)]


def test_empty_table(documents, spark):
    docs = documents(["x"]).filter("false")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_repeated_bytes(docs).count() == 0
