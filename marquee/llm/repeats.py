"""Exact search for windows of a sequence that occur more than once in a corpus.

Neighbouring windows travel as one record until something tells them apart.  Every window
is filed under its smallest short gram (its *anchor*), which depends on the window alone,
so equal windows share an anchor at the same offset.  A record is a run of windows with
one anchor, and has two hashes:

* ``core``: units that all its windows share.  If no other record has it, no window of
  the run occurs elsewhere.
* ``whole``: all units that its windows cover.  If another record has it, every window of
  the run occurs elsewhere.

Only runs with a known core and a part that is still open are split and looked at again.
One of each group of equal runs goes on with them as its witness, so that windows of other
records can still meet it.  Counts are combined in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import RangeHash, Powers, byte_rows
from .rows import join_documents, unpacked

RUN = "whole boolean, anchor int, low int, high int"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each ``width`` consecutive ones."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:][:n])


def anchored_runs(hashes: RangeHash, n: int, window: int, gram: int):
    """Anchor, first and last start of each run of windows that share their smallest gram."""
    at = np.arange(n - gram + 1)
    # Hash above, position below: the leftmost of equal grams is the smallest.
    ranked = (hashes.of(at, at + gram) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (sliding_min(ranked, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    return anchor[low], low, np.concatenate([low[1:], [n - window + 1]]) - 1


def split_runs(anchor: np.ndarray, low: np.ndarray, high: np.ndarray, step: int):
    """Cut runs where the distance to the anchor reaches a multiple of ``step``."""
    first, last = (anchor - high) // step, (anchor - low) // step
    count = last - first + 1
    row = np.repeat(np.arange(len(anchor)), count)
    part = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    a = anchor[row]
    return a, np.maximum(low[row], a - part * step - step + 1), np.minimum(high[row], a - part * step), part


def lists(column: pa.ListArray):
    """Each row's list of structs as a dictionary of arrays; a null row has empty ones."""
    flat = column.flatten()
    fields = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
        yield {name: values[start:end] for name, values in fields.items()}


def open_runs(found: dict[str, np.ndarray]) -> np.ndarray:
    """Runs (anchor, low, high) to split further, from the counted records of one document."""
    cores, wholes = np.flatnonzero(~found["whole"]), np.flatnonzero(found["whole"])
    low, at = np.unique(found["low"][cores], return_index=True)
    cores = cores[at]
    whole_low, at = np.unique(found["low"][wholes], return_index=True)
    wholes = wholes[at]
    keep = ~np.isin(low, whole_low)
    if len(wholes):
        match = wholes[np.minimum(np.searchsorted(whole_low, low), len(wholes) - 1)]
        keep |= found["leads"][match] & (found["n"][cores] > found["n"][match])
    cores = cores[keep]
    return np.stack([found[k][cores].astype(np.int64) for k in ("anchor", "low", "high")])


def records(batch: pa.RecordBatch, rows: list, parts: list) -> pa.RecordBatch:
    """A batch of records; ``parts`` has (hash, whole, anchor, low, high) per source row."""
    sizes = [len(p[0]) for p in parts]
    row = pa.array(np.repeat(np.array(rows, dtype=np.int64), sizes))
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(5)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(row), batch.column("text_hash").take(row),
         pa.array(columns[0].astype(np.uint64).view(np.int64)), pa.array(columns[1].astype(bool)),
         *(pa.array(c.astype(np.int32)) for c in columns[2:])],
        names=["doc_id", "text_hash", "hash", "whole", "anchor", "low", "high"])


def record_schema(docs: DataFrame) -> T.StructType:
    ids = T.StructType([docs.schema["doc_id"], docs.schema["text_hash"]])
    return T.StructType(ids.fields + T.StructType.fromDDL("hash bigint, " + RUN).fields)


def record_hashes(hashes: RangeHash, window: int, gram: int, anchor, low, high, part=None, step=0):
    """Core and whole records of runs; single windows need no core."""
    if part is None:
        core_low, core_high = anchor, anchor + gram
    else:
        core_low, core_high = anchor - part * step, anchor - part * step - step + 1 + window
    whole = mix_kind(hashes.exact(low, high + window))
    if step == 1:
        return whole, np.ones(len(low), bool), anchor, low, high
    both = [np.concatenate([x, x]) for x in (anchor, low, high)]
    return (np.concatenate([hashes.exact(core_low, core_high), whole]),
            np.repeat([False, True], len(low)), *both)


def mix_kind(h: np.ndarray) -> np.ndarray:
    """Keep hashes of whole runs apart from those of cores."""
    return h * np.uint64(0xA0761D6478BD642F) + np.uint64(1)


def counted(found: DataFrame) -> DataFrame:
    """Records whose hash occurs more than once, with the count and whether each leads its group."""
    place = F.xxhash64("doc_id", "text_hash", "low")
    seen = (found.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("leader"))
            .filter("n > 1").select(F.bitwise_not("hash").alias("seen"), "n", "leader"))
    # The inverted key gives both sides exchanges of their own, which Spark splits at hot hashes.
    return (found.join(seen, F.bitwise_not("hash") == seen["seen"])
            .select("doc_id", "text_hash", "whole", "anchor", "low", "high", "n",
                    (place == F.col("leader")).alias("leads")))


def settled(found: DataFrame, window: int) -> DataFrame:
    """What counted records say about each document; its size is bounded by the document's.

    ``covered`` has the disjoint spans of units whose windows occur elsewhere, and ``open`` the
    runs to split further.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered, still_open = [], []
            for own in lists(batch.column("found")):
                covered.append(np.stack(covered_spans(own, window)))
                still_open.append(open_runs(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"),
                 struct_lists(covered, ["low", "high"]), struct_lists(still_open, ["anchor", "low", "high"])],
                names=["doc_id", "text_hash", "covered", "open"])

    ids = T.StructType([found.schema["doc_id"], found.schema["text_hash"]])
    schema = T.StructType(ids.fields + T.StructType.fromDDL(
        "covered array<struct<low:int,high:int>>, open array<struct<anchor:int,low:int,high:int>>").fields)
    return (found.groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("whole", "anchor", "low", "high", "n", "leads")).alias("found"))
            .mapInArrow(settle, schema))


def struct_lists(rows: list[np.ndarray], names: list[str]) -> pa.ListArray:
    """A list column of integer structs from one array (fields x items) per row."""
    ends = np.cumsum([0, *(r.shape[1] for r in rows)]).astype(np.int32)
    flat = np.concatenate(rows, axis=1).astype(np.int32) if rows else np.zeros((len(names), 0), np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(map(pa.array, flat)), names))


def first_records(docs: DataFrame, sequence: Callable, window: int, gram: int) -> DataFrame:
    """Core and whole records of all runs of windows of every document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Powers()
        for batch in batches:
            rows, parts = [], []
            for i, data in enumerate(byte_rows(batch.column("text"))):
                values = sequence(data, table)
                if len(values) >= window:
                    hashes = RangeHash(values, table)
                    rows.append(i)
                    parts.append(record_hashes(
                        hashes, window, gram, *anchored_runs(hashes, len(values), window, gram)))
            yield records(batch, rows, parts)

    return docs.mapInArrow(emit, record_schema(docs))


def split_records(packed: DataFrame, state: DataFrame, sequence: Callable, window: int, gram: int,
                  step: int) -> DataFrame:
    """Records of the runs that ``state`` leaves open, cut into parts of up to ``step`` windows."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Powers()
        for batch in batches:
            rows, parts = [], []
            for i, (text, own) in enumerate(zip(unpacked(batch), lists(batch.column("open")))):
                if len(own["low"]):
                    runs = (own[k].astype(np.int64) for k in ("anchor", "low", "high"))
                    anchor, low, high, part = split_runs(*runs, step)
                    rows.append(i)
                    values = sequence(np.frombuffer(text, np.uint8), table)
                    parts.append(record_hashes(RangeHash(values, table), window, gram, anchor, low, high,
                                               part, step))
            yield records(batch, rows, parts)

    return join_documents(packed, state, "inner").mapInArrow(emit, record_schema(packed))


def covered_spans(found: dict[str, np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint, maximal spans of units that repeated windows cover, in order.

    ``found`` has first and last starts of windows, or plain spans if ``window`` is 0.
    """
    low, high = found["low"].astype(np.int64), found["high"].astype(np.int64) + window
    if "whole" in found:
        low, high = low[found["whole"]], high[found["whole"]]
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order])
    if not len(low):
        return low, reach
    new = np.flatnonzero(np.concatenate([[True], low[1:] > reach[:-1]]))
    return low[new], reach[np.concatenate([new[1:], [len(low)]]) - 1]


def all_covered(states: list[DataFrame]) -> DataFrame:
    """Per document, the covered spans of all passes in one list."""
    every = reduce(DataFrame.union, (s.select("doc_id", "text_hash", "covered") for s in states))
    return every.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("covered")).alias("found"))
