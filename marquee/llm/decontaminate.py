"""Detection of benchmark passages in a corpus through suffix arrays of the corpus.

Each task sorts the word suffixes of its shard of documents into a suffix array, and every
suffix of the benchmark items is binary-searched in it.  A match of ``length`` words marks
those words, and matches that follow each other in both texts give the longest verbatim one.
Suffixes whose first words start no benchmark suffix cannot match and are left out of the
array.  The corpus is never shuffled.  Benchmark items travel to the tasks in blocks of
bounded size, one search after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import LOWER, WORD_BYTES, Powers, byte_rows, mix, word_spans, word_values
from .rows import small_batches

BLOCK_CHARS = 32_000_000
HEAD = 3  # words that decide whether a suffix enters the array
FOUND = "words array<int>, items array<string>, longest int"


def text_words(data: np.ndarray, table: Powers) -> np.ndarray:
    """Values of the lower-cased words: runs of ASCII letters, digits and non-ASCII bytes."""
    data = LOWER[data]
    return word_values(data, *word_spans(data, WORD_BYTES), table)


def heads(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the first ``size`` words of every suffix that has as many."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = mix(out + values[i:i + n])
    return out >> np.uint64(42)


def suffix_keys(values: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words from each position as byte strings that sort like the words."""
    padded = np.concatenate([values, np.zeros(length, np.uint64)])
    words = padded[at[:, None] + np.arange(length)].astype(">u8")
    return np.ascontiguousarray(words).view(f"S{8 * length}").ravel()


def benchmark_suffixes(items: list, length: int) -> dict:
    """Search keys of every window of the items, with its item and place."""
    table, keys, ends, item, place, sizes = Powers(), [], [], [], [], []
    known = [np.zeros(1 << 22, dtype=bool) for _ in range(HEAD)]
    for number, (_, text) in enumerate(items):
        values = text_words(np.frombuffer((text or "").encode(), np.uint8), table)
        if not len(values):
            continue
        size = min(length, len(values))
        at = np.arange(len(values) - size + 1)
        head = min(size, HEAD)
        known[head - 1][heads(values, head)[:len(at)]] = True
        low = suffix_keys(values, at, size)
        keys.append(low.astype(f"S{8 * length}"))
        # The greatest key that starts with the same words.
        ends += [k.ljust(8 * size, b"\0") + b"\xff" * (8 * (length - size)) for k in low.tolist()]
        item.append(np.full(len(at), number))
        place.append(at)
        sizes.append(np.full(len(at), size))
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return {"ids": [str(i) if i is not None else "" for i, _ in items], "known": known,
            "low": joined(keys, f"S{8 * length}"), "high": np.array(ends, dtype=f"S{8 * length}"),
            "item": joined(item, np.int64), "place": joined(place, np.int64),
            "size": joined(sizes, np.int64)}


def search_shard(texts: list[np.ndarray], suffixes: dict, length: int):
    """Matches (document, word, suffix number) of the benchmark suffixes in a shard's texts."""
    first = np.cumsum([0, *map(len, texts)])
    # A gap of ``length`` empty words after each text keeps suffixes inside it.
    values = np.concatenate([np.concatenate([t, np.zeros(length, np.uint64)]) for t in texts])
    wanted = np.zeros(len(values), dtype=bool)
    for head, known in enumerate(suffixes["known"], start=1):
        if known.any():
            found = known[heads(values, head)]
            wanted[:len(found)] |= found
    at = np.flatnonzero(wanted & (values != 0))
    keys = suffix_keys(values, at, length)
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    low = np.searchsorted(keys, suffixes["low"], "left")
    count = np.searchsorted(keys, suffixes["high"], "right") - low
    suffix = np.repeat(np.arange(len(count)), count)
    hit = at[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(suffix))]
    starts = first + length * np.arange(len(first))
    row = np.searchsorted(starts, hit, "right") - 1
    return row, hit - starts[row], suffix


def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of ``length`` words of a benchmark item.

    An item of fewer words counts as one passage.  Returns ``doc_id``, ``n_words``, ``words``
    (sorted positions of the hit words), ``items`` (sorted ids of the items found, as text)
    and ``longest`` (words of the longest verbatim match), one row per row of ``docs``.
    Null texts have no words; a null item id is written as an empty text; items that repeat
    an id are named once.
    """
    benchmark = benchmark.select("item_id", "text")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    out = small_batches(docs).select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                      *(F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(FOUND)))
    for number in range(blocks):
        # Bounded: about BLOCK_CHARS characters at a time.
        items = [tuple(r) for r in benchmark.filter(block == number).collect()]
        out = search_block(out, docs.sparkSession.sparkContext.broadcast(items), length)
    return out.drop("text")


def search_block(docs: DataFrame, items, length: int) -> DataFrame:
    """``docs`` with the matches of one block of items added to the earlier ones."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, suffixes = Powers(), benchmark_suffixes(items.value, length)
        for batch in batches:
            texts = [text_words(data, table) for data in byte_rows(batch.column("text"))]
            if not texts:
                continue
            row, word, suffix = search_shard(texts, suffixes, length)
            order = np.argsort(row, kind="stable")
            row, word, suffix = row[order], word[order], suffix[order]
            bounds = np.searchsorted(row, np.arange(len(texts) + 1))
            earlier = [batch.column(name).to_pylist() for name in ("words", "items", "longest")]
            found = []
            for i in range(len(texts)):
                old = [column[i] for column in earlier]
                own = slice(bounds[i], bounds[i + 1])
                found.append(merge(old, word[own], suffix[own], suffixes, len(texts[i])))
            columns = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(next(columns), pa.list_(pa.int32())), pa.array(next(columns), pa.list_(pa.string())),
                 pa.array(next(columns), pa.int32())],
                names=["doc_id", "text", "n_words", "words", "items", "longest"])

    return docs.mapInArrow(search, docs.schema)


def merge(old: list, word: np.ndarray, suffix: np.ndarray, suffixes: dict, n: int):
    """Hit words, item ids and the longest match of one document, earlier blocks included."""
    words, items, longest = old[0] or [], old[1] or [], old[2] or 0
    sizes = suffixes["size"]
    if not len(word):
        return words, items, longest
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, word, 1)
    np.add.at(steps, word + sizes[suffix], -1)
    hit = np.cumsum(steps[:n]) > 0
    hit[words] = True
    item, shift = suffixes["item"][suffix], word - suffixes["place"][suffix]
    order = np.lexsort((word, shift, item))
    item, shift, word, size = item[order], shift[order], word[order], sizes[suffix][order]
    new = np.flatnonzero(np.concatenate(
        [[True], (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(word) != 1)]))
    last = np.concatenate([new[1:], [len(word)]]) - 1
    longest = max(longest, int((word[last] + size[last] - word[new]).max()))
    named = {suffixes["ids"][i] for i in np.unique(item).tolist()}
    return np.flatnonzero(hit).astype(np.int32).tolist(), sorted({*items, *named}), longest
