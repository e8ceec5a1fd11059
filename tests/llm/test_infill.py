"""Rearranged documents against a plain version over Python strings."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from marquee.llm.infill import Characters, infill, restored

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "character": r"(?s:.)"}


def plainly(doc_id, text, unit, rate=50):
    text, numbers = text or "", hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(numbers[i:i + 8], 16) for i in range(0, 32, 8))
    units = re.findall(UNITS[unit], text)
    if not text or re.search("<[PSM]>", text) or three % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    first, form = (f"<P>{prefix}<S>{suffix}", "psm") if four % 100 >= 80 else (f"<S>{suffix}<P>{prefix}", "spm")
    return len(units), form, len(prefix), len(middle), f"{first}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice("ab .<>PSM\n\x0b\x1c\x85éß漢🙂") for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*made, None, "", " ", "\t\n", "a <P> b", "x<M>", "same text", "same text", "é🙂 " * 40000, "🙂"]


@pytest.mark.parametrize("unit", UNITS)
def test_matches_plain_version(documents, texts, unit):
    made = infill(documents(texts), rate=90, unit=unit)
    rows = made.withColumn("text", restored()).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == plainly(r.doc_id, texts[r.doc_id], unit, 90)
        assert r.text == (texts[r.doc_id] or "")


def test_positions_convert_both_ways():
    for text in ("", "plain", "é", "aé漢🙂b🙂🙂é"):
        characters = Characters(np.frombuffer(text.encode(), np.uint8))
        places, sizes = np.arange(len(text) + 1), np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
        assert characters.to_bytes(places).tolist() == sizes.tolist()
        assert characters.at_bytes(sizes).tolist() == places.tolist()


def test_odd_tables(documents):
    assert infill(documents(["x"]).filter("false")).count() == 0
    rows = infill(documents(["a b c d e"] * 3, [None, None, 7])).collect()
    assert len(rows) == 3 and len({(r.form, r.output) for r in rows if r.doc_id is None}) == 1
