"""Repaired conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm.repair import Costs, find_edits, repair, summarize

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
ROW = "conv_id long, turn long, role string, text string, id int, place string, code int"


def plainly(rows, costs: Costs):
    """Cost, letters and lines of the cheapest repair, from the best way to each last role."""
    def inserts(ways):
        for _ in range(4):
            for last, (cost, letters, lines) in list(ways.items()):
                role = FOLLOWS[last]
                way = (cost + costs.insert, letters + "I", (*lines, NAMES[role] + ":"))
                ways[role] = min(ways.get(role, way), way)
        return ways

    ways, seen = inserts({"": (0, "", ())}), set()
    for role, text in rows:
        said = (text or "").strip(" \t\n\x0b\f\r")
        gone, late = not said or (role, text) in seen, costs.truncated if said and said[-1] not in ".!?" else 0
        seen.add((role, text))
        after = {}
        for last, (cost, letters, lines) in ways.items():
            choices = [(costs.delete, "D", last, ())]
            if not gone:
                to, initial = FOLLOWS[last], (role or "")[:1]
                if initial == to or (last, initial) == ("", "s"):
                    choices.append((late, "K", initial, (f"{role}:{text}",)))
                choices.append((late + costs.relabel, "R", to, (f"{NAMES[to]}:{text}",)))
            for more, letter, to, line in choices:
                way = (cost + more, letters + letter, lines + line)
                after[to] = min(after.get(to, way), way)
        ways = inserts(after)
    return min(ways[last] for last in ("", "a") if last in ways)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns with faults; the first conversation holds a third of them."""
    rng = random.Random(9)
    rows = []
    for conv, size in [(0, 1500), *((c, rng.randrange(1, 12)) for c in range(1, 500)), (None, 7)]:
        for turn in range(size):
            text = rng.choice(["", " \n", "again.", None, f"cut {conv} {turn}", *[f"Said {conv} {turn}!"] * 9])
            role = rng.choice(["system", "tool", "", None, *["user", "assistant"] * 9]) if rng.random() < .3 else (
                "user", "assistant")[turn % 2]
            rows.append((conv, turn if turn else None, role, text, 1, "x", 2))
    return rows


@pytest.mark.parametrize("costs", [Costs(), Costs(delete=4, relabel=3, insert=1, truncated=1)])
def test_cheapest_edits(spark, conversations, costs):
    # Small batches cut even short conversations into chunks.
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "5")
    try:
        edited = find_edits(spark.createDataFrame(conversations, ROW).repartition(6), costs)
        found = {r.conv_id: r for r in summarize(edited).collect()}
    finally:
        spark.conf.set(batch, before)
    grouped = defaultdict(list)
    for conv, _, role, text, *_ in conversations:
        grouped[conv].append((role, text))
    assert found.keys() == grouped.keys()
    for conv, rows in grouped.items():
        cost, letters, lines = plainly(rows, costs)
        r = found[conv]
        assert (r.cost, r.audit) == (cost, letters), conv
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest(), conv
        initials = [(role or " ")[:1] or " " for role, _ in rows]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.blank == sum(not (text or "").strip() for _, text in rows)


def test_repaired_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hi!"), (1, 2, "user", "Hi!"),
            (1, 5, "user", "Bye."), (2, 0, "user", ""), (3, 0, "user", "Only one."), (1, 6, "assistant", "Bye.")]
    made = repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), Costs(delete=9))
    said = [(r.conv_id, r.role, r.text) for r in made.orderBy("conv_id", "place", "step").collect()]
    assert said == [(1, "system", "Be kind."), (1, "user", "Hello."), (1, "assistant", "Hi!"), (1, "user", "Bye."),
                    (1, "assistant", "Bye."), (3, "user", "Only one."), (3, "assistant", "")]
    edited = find_edits(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {r.conv_id: r.gaps for r in summarize(edited).collect()} == {1: 2, 2: 0, 3: 0}
    nothing = find_edits(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert summarize(nothing).count() == 0
