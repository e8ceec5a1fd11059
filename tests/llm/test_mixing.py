"""Mixes of sources against their targets, computed step by step."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm.mixing import mix, repeat_copies, word_count

ROW = "doc_id long, text string, source string, liking double, size int, target string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    # Source "a" holds a third of all documents, "c" one long text, and null is a source too.
    sources = ["a"] * 300 + ["b"] * 200 + [None] * 200 + ["ä"] * 200 + ["c"]
    sizes = [rng.choice([0, 1, 5, 20, 60]) for _ in sources[:-1]] + [3000]
    return spark.createDataFrame([(i, "w " * n if n else rng.choice([None, "", " \t"]), s, float(1 + i % 2 * 8), 1, "x")
                                  for i, (s, n) in enumerate(zip(sources, sizes))], ROW).repartition(5)


def targets(sizes: dict, weights: tuple, share: float, most: float) -> dict:
    """Deal the words out by weight; what exceeds a limit is dealt again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {s: weights[i % len(weights)] for i, s in enumerate(names)}, {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        rest = [s for s in names if s not in full]
        dealt = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: most * sizes[s] for s in rest if dealt[s] > most * sizes[s]}
        if not over:
            return full | dealt
        full |= over


@pytest.mark.parametrize("weights, share", [((5, 2, 1), 1.5), ((1,), 0.3), ((1, 9), 2.0), ((3, 1), 1.0)])
def test_sources_reach_their_targets(docs, weights, share):
    rows = mix(docs, weights, share).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = targets(sizes, weights, share, 2)
    assert len(rows) == 901
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source in sizes:
        # A source of one long text can only be taken whole.
        near = 3000 if source == "c" else 60
        assert abs(taken[source] - want[source]) <= near, source


def test_mix_is_repeatable_and_follows_preferences(docs):
    plain = mix(docs, (1,), 0.5)
    assert plain.exceptAll(mix(docs.repartition(2), (1,), 0.5)).isEmpty()
    liked = mix(docs, (1,), 0.5, preference="liking").groupBy((F.col("doc_id") % 2).alias("odd")).agg(
        F.sum("copies").alias("n"))
    copies = {r.odd: r.n for r in liked.collect()}
    assert copies[1] > 1.5 * copies[0]
    assert repeat_copies(plain).count() == plain.agg(F.sum("copies")).first()[0]


def test_odd_tables(docs, spark):
    assert mix(docs.filter("false")).count() == 0
    empty = mix(docs.filter("size(split(trim(text), ' ')) = 0 or text is null")).collect()
    assert empty and all(r.target == 0 and r.copies == 0 for r in empty)
    texts = ["a\x0bb\x0cc", "\x1ca \x85b", " x", "x ", "\r\n", "é漢 🙂"]
    counted = spark.createDataFrame([(t,) for t in texts], "text string").select("text", word_count("text").alias("n"))
    assert {r.text: r.n for r in counted.collect()} == {t: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts}
