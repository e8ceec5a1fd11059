"""Fill-in-middle transformation: documents cut in three, with the middle moved to the end.

Texts are cut as UTF-8 bytes, while training code counts characters.  ``Characters`` converts
between both from a sparse list of exceptions: the characters that take more than one byte, and
how many bytes beyond one they add up to.  A binary search in that list finds what a cut has
to add; text without such characters needs none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import NON_SPACE, byte_rows, word_spans
from .rows import small_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class Characters:
    """Converts between byte and character positions of one UTF-8 text."""

    def __init__(self, data: np.ndarray) -> None:
        heads = np.flatnonzero(data >= 0xC0)  # first bytes of characters with more than one
        extra = 1 + (data[heads] >= 0xE0).astype(np.int64) + (data[heads] >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.starts = heads
        self.places = heads - self.excess[:-1]

    def at_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte position (the start of a character, or the end)."""
        return cuts - self.excess[np.searchsorted(self.starts, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return cuts + self.excess[np.searchsorted(self.places, cuts)]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions after each word with the white space before it; trailing white space is one more."""
    ends = word_spans(data, NON_SPACE)[1]
    return ends if not len(data) or NON_SPACE[data[-1]] else np.append(ends, len(data))


def draws(seed: int, doc_id) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def infill(docs: DataFrame, rate: int = 50, suffix_first: int = 80, unit: str = "word", seed: int = 42) -> DataFrame:
    """Documents rearranged so that a model learns to fill in their middle.

    ``rate`` percent of the documents are cut at two random places, between words or, with
    ``unit="character"``, anywhere.  ``suffix_first`` percent of these become ``<S>suffix<P>prefix<M>middle``
    (form ``spm``), the others ``<P>prefix<S>suffix<M>middle`` (``psm``).  All else stays as it is
    (``plain``), and so do empty texts and those that hold one of the three marks.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (null
    if plain) and ``output``.  Other columns are left behind.  A null text is empty.  Places depend
    on the id, so rows that share an id are cut alike.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit must be word or character, not {unit}")

    def cut(data: np.ndarray, doc_id) -> tuple:
        one, two, three, four = draws(seed, doc_id)
        text, characters = data.tobytes(), Characters(data)
        ends = word_ends(data) if unit == "word" else None
        n = len(ends) if unit == "word" else int(characters.at_bytes(np.array(len(data))))
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or three % 100 >= rate:
            return n, "plain", None, None, text
        cuts = np.sort([one % (n + 1), two % (n + 1)])
        cuts = characters.to_bytes(cuts) if ends is None else np.append(0, ends)[cuts]
        prefix, middle, suffix = text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]
        before, upto = characters.at_bytes(cuts).tolist()
        if four % 100 < suffix_first:
            return n, "spm", before, upto - before, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
        return n, "psm", before, upto - before, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            made = [cut(data, i) for data, i in zip(byte_rows(batch.column("text")), ids.to_pylist())]
            *columns, output = zip(*made) if made else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, columns, types), pa.array(output, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kept = small_batches(docs).select("doc_id", "text")
    return kept.mapInArrow(run, T.StructType([kept.schema["doc_id"], *T.StructType.fromDDL(
        "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string").fields]))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that was rearranged, from the output and its form alone."""
    parts = F.split(output, "<[PSM]>")  # the first is empty, since a mark leads
    whole = lambda *order: F.concat(*[parts[i] for i in order])
    return F.when(F.col(form) == "psm", whole(1, 3, 2)).when(F.col(form) == "spm", whole(2, 3, 1)).otherwise(F.col(output))
