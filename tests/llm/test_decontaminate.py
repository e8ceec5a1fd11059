"""Benchmark passages against comparing every window."""

from __future__ import annotations

import random
import re

from marquee.llm import decontaminate


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items, length=10):
    out = {}
    for i, text in enumerate(texts):
        words, hit, named = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(length, len(own))
            for at in range(len(own) - size + 1 if own else 0):
                for start in range(len(words) - size + 1):
                    if words[start:start + size] == own[at:at + size]:
                        hit |= set(range(start, start + size))
                        named.add(str(item))
        out[i] = (len(words), sorted(hit), sorted(named))
    return out


def test_matches_every_window(documents, spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: rng.choice(["Ab", "cé", "d1", "e"]) + str(rng.randrange(40))
    items = [(i, ", ".join(word() for _ in range(rng.randrange(1, 40)))) for i in range(20)]
    items += [(90, "Ab1"), (91, None), (92, "!?"), (3, items[3][1])]
    texts = []
    for _ in range(30):
        own = [word() for _ in range(rng.randrange(60))]
        passage = words_of(rng.choice(items[:20])[1])
        start = rng.randrange(len(passage))
        texts.append(" ".join(own + passage[start:] + [word()]).upper())
    texts += [items[0][1], None, "", "the end", (items[1][1] + " ") * 3]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**9, 300):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
        rows = decontaminate.find_benchmark(documents(texts), benchmark).collect()
        # The comparison lower-cases ASCII letters only, like the search.
        assert {r.doc_id: (r.n_words, r.words, r["items"]) for r in rows} == expected(texts, items)


def test_longest_match_and_empty_tables(documents, spark):
    item = " ".join(f"w{i}" for i in range(30))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(["a " + " ".join(f"w{i}" for i in range(4, 21)) + " b", item])
    rows = decontaminate.find_benchmark(docs, benchmark).collect()
    assert {r.doc_id: r.longest for r in rows} == {0: 17, 1: 30}
    assert decontaminate.find_benchmark(docs.filter("false"), benchmark).count() == 0
    rows = decontaminate.find_benchmark(docs, benchmark.filter("false")).collect()
    assert {tuple(r.words) for r in rows} == {()}
