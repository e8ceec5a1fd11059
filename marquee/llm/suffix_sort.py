"""Removal of byte strings that a corpus repeats, by a depth-limited radix sort of suffixes.

Two suffixes matter to each other only through their first ``length`` bytes, so they are
told apart in passes from the most significant digit on and never sorted further.  A digit
is a block of the string: first its smallest short gram, then the bytes that neighbouring
suffixes share, last the rest.  After each pass only groups of two or more go on, and
neighbouring suffixes travel as one record until a digit tells them apart.  The groups that
remain equal to the end are exactly the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..sources.lake import ensure_checkpoint_dir
from .hashing import BYTE_VALUES
from .repeats import all_covered, counted, covered_spans, first_records, lists, settled, split_records
from .rows import documents_of, join_documents, packed_documents, unpacked

# Bytes of the first digit, and how many neighbouring suffixes share the later ones.
GRAM, STEPS = 32, (16, 1)


def byte_sequence(data: np.ndarray, table) -> np.ndarray:
    return BYTE_VALUES[data]


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (binary, as a cut can fall inside a character), one row per row of ``docs``.
    A null text is empty; shorter texts stay whole; repeated rows are repeats of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = documents_of(docs)
    packed = packed_documents(docs)
    states = [settled(counted(first_records(docs, byte_sequence, length, GRAM)), length).checkpoint()]
    for step in STEPS:
        found = counted(split_records(packed, states[-1], byte_sequence, length, GRAM, step))
        states.append(settled(found, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for text, own in zip(unpacked(batch), lists(batch.column("found"))):
                starts, ends = covered_spans(own, 0)
                bounds = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
                kept.append(b"".join([text[a:b] for a, b in bounds]))
                counts.append((len(text), len(text) - len(kept[-1]), len(starts)))
            columns = np.array(counts, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").fields])
    return join_documents(packed, all_covered(states), "left").mapInArrow(cut, schema)
