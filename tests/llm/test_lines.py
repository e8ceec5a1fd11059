"""Line removal against comparing every line with all earlier ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from marquee.llm.hashing import Powers
from marquee.llm.lines import PARTS, line_spans, remove_repeated_lines, variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def near(a, b, min_chars=16, min_words=7):
    words = a.split(), b.split()
    return min(len(a), len(b)) >= min_chars and (
        one_edit(a, b) or min(map(len, words)) >= min_words and one_edit(*words))


def plain(texts):
    earlier, out = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            if not any(line == e or near(line, e) for e in earlier):
                kept.append(line)
            earlier.append(line)
        out.append(None if text is None else "\n".join(kept))
    return dict(enumerate(out))


def test_matches_comparing_all_lines(documents):
    rng = random.Random(9)
    base = ["".join(rng.choice("abé ü.") for _ in range(rng.randrange(10, 40))) for _ in range(40)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line))
                line[at:at + rng.randrange(2)] = rng.choice(["", "a", "é"])
            lines.append("".join(line))
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", "a" * 40, "a" * 41, "a" * 42, texts[1]]
    docs = documents(texts)
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert {r.doc_id: r.text for r in result.collect()} == plain(texts)


def test_long_lines_without_a_copy_stay(documents):
    # The Thue-Morse word and its complement differ everywhere, but not modulo a power of two.
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [word, word.translate(str.maketrans("ab", "ba")), word]
    kept = {r.doc_id: r.text for r in remove_repeated_lines(documents(texts)).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: ""}


def test_repeated_rows_null_ids_and_empty_table(documents):
    line = "a line that is long enough"
    docs = documents([line, line, line, line + "!"], [3, 3, None, 9])
    rows = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs).collect())
    assert rows == [(0, line), (3, ""), (3, ""), (9, "")]
    assert remove_repeated_lines(docs.filter("false")).count() == 0


def test_short_copies_go_and_blank_lines_stay(documents):
    docs = documents(["Share\n\n \nShare\nShore", "Share\n\n \nx", "x"])
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {
        0: "Share\n\n \nShore", 1: "\n \nx", 2: ""}


def test_replaced_words_match_comparing_all_lines(documents):
    rng = random.Random(4)
    words = ["on", "the", "river", "a", "was", "seventeen", "boats", "\u00e9t\u00e9", "of"]
    base = [[rng.choice(words) for _ in range(rng.randrange(4, 14))] for _ in range(40)]
    texts = []
    for _ in range(150):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(line))
            line[at:at + rng.randrange(2)] = rng.choice([[], ["considerably"], ["x"]])
        line = " ".join(line)
        at = rng.randrange(len(line))
        if line[at] == " " and rng.random() < 0.7:  # joined, linked or spaced words
            line = line[:at] + rng.choice(["", "-", "  ", "\u00a0"]) + line[at + 1:]
        texts.append(line)
    texts += ["It was sold in Leeds by the owner", "It was sold in Birmingham by the owner"]
    result = {r.doc_id: r.text for r in remove_repeated_lines(documents(texts)).collect()}
    assert result == plain(texts) and result[len(texts) - 1] == ""


def test_a_line_has_variants_only_where_it_may_differ():
    text = "".join(random.Random(5).choices("abcdef", k=1600))
    chars, _, start, end, *_ = line_spans([text, text[:305] + text[306:]], Powers())
    lines = pa.RecordBatch.from_pydict({"slots": pa.array([[3, 3 + PARTS], [3]], pa.list_(pa.int8()))})
    row, short, at, value = variants(chars, start, end, lines)
    assert len(row) == 303  # a sixteenth of each line, once more for the longer one, and both whole lines
    whole = value[short & (row == 1)]
    assert np.isin(value[~short & (row == 0) & (at == -1)], whole).any()
