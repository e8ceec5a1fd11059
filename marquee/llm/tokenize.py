"""Byte-level BPE encoding and decoding with a vocabulary file in the ``tokenizers`` format.

The new words of many texts are encoded together, as rows of an array of part ids beside the
ranks of adjacent parts.  Each step joins the two parts of lowest rank in every row and looks up
the two neighbouring ranks again.  The rare long words use a heap each.  Tasks remember the short
words that they have encoded.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .rows import small_batches

# How byte-level vocabularies split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT, REMEMBERED, CHARS = 64, 250_000, 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary(dict):
    """Encodes words to packed little-endian 32-bit ids, remembering them as dictionary entries."""

    def __init__(self, model: str) -> None:
        spec, alphabet = json.loads(model), byte_alphabet()
        raw = lambda token: bytes(alphabet[c] for c in token)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.byte_ids = np.array([self.ids.get(bytes([b]), -1) for b in range(256)])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        # Pairs of ids in order, each with its rank and the id of both together.
        joined = sorted((self.ids[a] << 32 | self.ids[b], i, self.ids[a + b]) for (a, b), i in self.ranks.items())
        self.pairs, self.pair_ranks, self.pair_ids = np.array([*joined, (2**62, len(self.ranks), 0)], np.int64).T.copy()
        self.words = regex.compile(SPLIT)
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        """A word that is not remembered: a special token or a long word."""
        ids = [self.special[word]] if word in self.special else [self.ids[p] for p in self.merge_long(word.encode())]
        return np.array(ids, dtype="<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the ids of all short words among ``words``."""
        new = {w for w in words if w not in self}
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = words
        sizes = defaultdict(list)
        for word in new.difference(self.special):
            sizes[len(word.encode())].append(word)
        for size, same in sizes.items():
            if size > SHORT:
                continue
            ids = self.byte_ids[np.frombuffer("".join(same).encode(), np.uint8)].reshape(-1, size)
            if (ids < 0).any():
                raise KeyError("the vocabulary lacks a byte of the text")
            for rows, found in self.merge_short(ids):
                packed, width = found.astype("<u4").tobytes(), 4 * found.shape[1]
                self.update(zip([same[i] for i in rows.tolist()],
                                [packed[i:i + width] for i in range(0, len(packed), width)]))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where ``pairs`` has the pairs of ids, or its last place for pairs that never join."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, at, len(self.pairs) - 1)

    def merge_short(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each row of ids; yields the numbers of finished rows with their ids."""
        row, none = np.arange(len(ids)), len(self.pairs) - 1
        near = self.look_up(ids[:, :-1], ids[:, 1:])
        while len(row) and near.shape[1]:
            at = self.pair_ranks[near].argmin(axis=1)
            pair = near[np.arange(len(row)), at]
            going = pair < none
            yield row[~going], ids[~going]
            row, ids, near, at, pair = (x[going] for x in (row, ids, near, at, pair))
            each, width = np.arange(len(row)), ids.shape[1] - 1
            ids[each, at] = self.pair_ids[pair]
            ids = ids[np.arange(width + 1) != at[:, None] + 1].reshape(len(row), width)
            near = near[np.arange(width) != at[:, None]].reshape(len(row), width - 1)
            for side, rows in ((at - 1, at > 0), (at, at < width - 1)):
                r, i = each[rows], side[rows]
                near[r, i] = self.look_up(ids[r, i], ids[r, i + 1])
        yield row, ids

    def merge_long(self, data: bytes) -> list[bytes]:
        """The same merges from a heap of (rank, position), for words too long to scan."""
        end = list(range(1, len(data) + 1))  # of the part that starts at each position
        start = list(range(len(data)))  # of the part that ends before each position + 1
        heap = []

        def offer(a: int) -> None:
            if a >= 0 and end[a] < len(data):
                b = end[a]
                rank = self.ranks.get((data[a:b], data[b:end[b]]))
                if rank is not None:
                    heapq.heappush(heap, (rank, a, b, end[b]))

        for a in range(len(data)):
            offer(a)
        alive = [True] * len(data)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if alive[a] and end[a] == b and alive[b] and end[b] == c:
                end[a], alive[b], start[c - 1] = c, False, a
                offer(start[a - 1] if a else -1)
                offer(a)
        return [data[a:end[a]] for a in range(len(data)) if alive[a]]

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens written out in it are found first."""
        if not self.marks.search(text):
            return self.words.findall(text)
        out, at = [], 0
        for mark in self.marks.finditer(text):
            out += [*self.words.findall(text[at:mark.start()]), mark[0]]
            at = mark.end()
        return out + self.words.findall(text[at:])

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        out, group, size = [], [], 0
        for i, text in enumerate(texts, 1):
            group.append(self.split(text or ""))
            size += len(text or "")
            if size >= CHARS or i == len(texts):
                self.learn(set().union(*group))
                out += [b"".join([self[w] for w in words]) for words in group]
                group, size = [], 0
        return out

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join([self.tokens[i] for i in ids]).decode("utf-8", "replace")


def convert(table: DataFrame, path: str, source: str, steps: dict) -> DataFrame:
    """``doc_id``, ``source`` and one column per step, each made from the one before it.

    ``steps`` maps a column to its Spark type and to a function of the vocabulary and a list of values.
    The vocabulary file is read here and sent to each worker once.
    """
    with open(path, encoding="utf-8") as file:
        model = table.sparkSession.sparkContext.broadcast(file.read())
    arrow = {"binary": pa.binary(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        for batch in batches:
            columns, values = batch.columns, batch.column(source).to_pylist()
            for kind, function in steps.values():
                values = function(vocabulary, values)
                columns = [*columns, pa.array(values, arrow[kind])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", source, *steps])

    kept = small_batches(table).select("doc_id", source)
    made = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, (kind, _) in steps.items()))
    return kept.mapInArrow(run, T.StructType(kept.schema.fields + made.fields))


ENCODE = ("binary", lambda vocabulary, texts: vocabulary.encode_all(texts))
DECODE = ("string", lambda vocabulary, rows: [vocabulary.decode(ids or b"") for ids in rows])


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each whole text as packed little-endian 32-bit integers.

    ``path`` names the vocabulary file.  A null text is empty and has no ids.
    """
    return convert(docs, path, "text", {"ids": ENCODE}).select("doc_id", "ids")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they spell; invalid UTF-8 becomes U+FFFD."""
    return convert(encoded, path, "ids", {"text": DECODE})


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each text and ``decoded``, the text that they spell, in one pass."""
    return convert(docs, path, "text", {"ids": ENCODE, "decoded": DECODE}).select("doc_id", "ids", "decoded")
