"""Removal of passages that a corpus repeats word for word, found by fixed-block anchors.

Texts are cut into non-overlapping reference blocks.  Any window of ``length`` words holds
a whole block of just over half that size, so a passage that occurs twice shows as a block
of one occurrence that equals a rolling block of the other.  Every rolling block probes the
index of reference blocks, and hits are extended to the full windows around them, whose
union gives the maximal exact repeats.

A screen runs first: blocks are only cut and probed where the smallest short gram of the
windows occurs elsewhere, and not where a longer passage is already known to be a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.lake import ensure_checkpoint_dir
from .hashing import NON_SPACE, Powers, RangeHash, word_spans, word_values
from .repeats import (all_covered, counted, covered_spans, first_records, lists, mix_kind, record_schema,
                      records, settled)
from .rows import documents_of, join_documents, packed_documents, unpacked

GRAM = 6


def word_sequence(data: np.ndarray, table: Powers) -> np.ndarray:
    return word_values(data, *word_spans(data, NON_SPACE), table)


def marked(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Positions below ``size`` that lie in any of the ranges."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, np.clip(starts, 0, size), 1)
    np.add.at(steps, np.clip(ends, 0, size), -1)
    return np.flatnonzero(np.cumsum(steps[:-1]) > 0)


def probe(packed: DataFrame, found: DataFrame, width: int, places) -> DataFrame:
    """Hashes of the ``width``-word ranges that start where ``places(found, n)`` says.

    ``found`` has the list ``open`` per document.  ``whole`` marks the ranges that are reference
    blocks, which start at multiples of the width.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Powers()
        for batch in batches:
            rows, parts = [], []
            for i, (text, own) in enumerate(zip(unpacked(batch), lists(batch.column("open")))):
                if not len(own["low"]):
                    continue
                values = word_sequence(np.frombuffer(text, np.uint8), table)
                at = places(own, len(values) - width + 1)
                rows.append(i)
                parts.append((mix_kind(RangeHash(values, table).exact(at, at + width)), at % width == 0, at, at, at))
            yield records(batch, rows, parts)

    return join_documents(packed, found, "inner").mapInArrow(emit, record_schema(packed))


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every word covered by a ``length``-word window that also starts anywhere else.

    Words are runs without ASCII white space.  Returns ``doc_id``, ``n_words``, ``n_removed``
    and ``kept`` (the other words, joined by one space), one row per row of ``docs``.  A null
    text has no words; shorter texts stay whole; repeated rows are repeats of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = documents_of(docs)
    packed = packed_documents(docs)
    width = (length + 1) // 2
    screened = settled(counted(first_records(docs, word_sequence, length, GRAM)), length).checkpoint()

    def rolling(own: dict, size: int) -> np.ndarray:
        return marked(own["low"], own["high"] + length - width + 1, size)

    def around(own: dict, size: int) -> np.ndarray:
        return marked(own["low"] - (length - width), own["low"] + 1, max(size, 0))

    blocks = probe(packed, screened, width, rolling)
    index = (blocks.groupBy("hash").agg(F.count("*").alias("n"), F.max("whole").alias("indexed"))
             .filter("indexed AND n > 1").select(F.bitwise_not("hash").alias("seen")))
    # The inverted key gives both sides exchanges of their own, which Spark splits at hot hashes.
    hits = (blocks.join(index, F.bitwise_not("hash") == index["seen"], "left_semi")
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("low")).alias("open")))
    windows = counted(probe(packed, hits, length, around).withColumn("whole", F.lit(True)))
    states = [screened, settled(windows, length)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for text, own in zip(unpacked(batch), lists(batch.column("found"))):
                starts, ends = word_spans(np.frombuffer(text, np.uint8), NON_SPACE)
                keep = np.ones(len(starts), dtype=bool)
                for start, end in zip(*covered_spans(own, 0)):
                    keep[start:end] = False
                words = [text[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
                kept.append(b" ".join(words))
                counts.append((len(starts), len(starts) - len(words)))
            columns = np.array(counts, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_words bigint, n_removed bigint, kept string").fields])
    return (join_documents(packed, all_covered(states), "left")
            .mapInArrow(cut, schema))
