"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from marquee.llm.tokenize import Vocabulary, decode, encode, round_trip


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(7)
    pools = ["abcdefgh the of", "éèüßñ«»—", " \t\n\r  \x1c\x85​", "0123٣४²½", "漢字かな한글", "🙂👩‍👧é",
             "'s't're<|endoftext|>", "()[]{}!?.,;:"]
    texts = ["".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(120))) for _ in range(400)]
    return [*texts, "", " ", "a" * 3000, "ab" * 700 + "!" * 900, "x <|endoftext|> y<|endoftext|>", "we're I'LL it's",
            "supercalifragilistic" * 9, "\x00\x01 �"]


def test_words_match_the_library(path):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        packed = vocabulary.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert vocabulary.decode(packed) == library.decode(ids, skip_special_tokens=False), text


def test_new_words_of_many_texts_are_merged_together(path, monkeypatch):
    with open(path, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    texts = [*odd_texts(), None]
    alone = [vocabulary.encode(text or "") for text in texts]
    vocabulary.clear()
    merges, merge = [], vocabulary.merge_short
    monkeypatch.setattr(vocabulary, "merge_short", lambda ids: merges.append(len(ids)) or merge(ids))
    assert vocabulary.encode_all(texts) == alone
    assert len(merges) <= 64 < sum(merges)  # one for each length in bytes


def test_table_round_trip(documents, path):
    texts = [*odd_texts()[:60], None, "same", "same"]
    rows = decode(encode(documents(texts), path), path).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    both = round_trip(documents(texts), path).collect()
    assert {(r.doc_id, bytes(r.ids), r.decoded) for r in both} == {(r.doc_id, bytes(r.ids), r.text) for r in rows}
    assert encode(documents(["x"]).filter("false"), path).count() == 0
