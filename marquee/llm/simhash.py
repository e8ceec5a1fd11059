"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Fingerprints that differ in at most ``distance`` bits agree in at least one of
``distance + 1`` bit blocks, so each fingerprint is sent to one shard per block.  Inside a
shard a vantage-point tree splits the points by their Hamming distance to a vantage point.
Pairs across a split are only compared where both sides lie within the search distance of
the boundary, as the triangle inequality rules out the others.  The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.lake import ensure_checkpoint_dir
from .components import connected
from .hashing import LOWER, NON_SPACE, byte_rows, word_spans
from .rows import small_batches

BITS, LEAF, SHARD = 64, 256, 20_000


def shingle_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` lower-cased words, joined by one space."""
    data = LOWER[data]
    starts, ends = word_spans(data, NON_SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64)
    keep = NON_SPACE[data]
    gaps = ends[ends < len(data)]
    data[gaps], keep[gaps] = 0x20, True
    text = data[keep].tobytes()
    ends = np.cumsum(ends - starts + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(starts))
    digest = xxhash.xxh64_intdigest
    return np.array([digest(text[a:b], 42) for a, b in zip(
        starts[:len(starts) - size + 1].tolist(), ends[size - 1:].tolist())], dtype=np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of ``hashes``."""
    lanes, counts = np.uint64(0x0101010101010101), np.zeros((8, 8), dtype=np.int64)
    blocks = np.arange(0, len(hashes), 255)
    if not len(hashes):
        return 0
    for bit in range(8):
        # A byte lane counts up to 255 hashes without overflow.
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, blocks)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * counts > len(hashes)).ravel(), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint``; zero for a text without words or a null."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [majority(shingle_hashes(data, shingle)) for data in byte_rows(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return small_batches(docs).select("doc_id", "text").mapInArrow(compute, schema)


def compare(points: np.ndarray, left: np.ndarray, right: np.ndarray, distance: int):
    """Index pairs of ``left`` and ``right`` within the distance, in blocks of bounded size."""
    step = max(1, 100_000 // max(1, len(right)))
    for at in range(0, len(left), step):
        rows = left[at:at + step]
        i, j = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[right]) <= distance)
        yield rows[i], right[j]


def tree_pairs(points: np.ndarray, distance: int):
    """Index pairs of distinct ``points`` within the distance, from a vantage-point tree."""
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            yield from compare(points, rows, rows, distance)
            continue
        away = np.bitwise_count(points[rows] ^ points[rows[0]]).astype(np.int64)
        middle = min(int(np.median(away)), int(away.max()) - 1)
        inner = away <= middle
        todo += [rows[inner], rows[~inner]]
        yield from compare(points, rows[inner & (away > middle - distance)],
                           rows[~inner & (away <= middle + distance)], distance)


def stars(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point that has a link, with the smallest point that it reaches inside the shard."""
    root = np.arange(len(points))
    for i, j in tree_pairs(points, distance):
        while True:
            i, j = root[i], root[j]
            apart = i != j
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(points)))
    return points[linked], points[root[linked]]


def sorted_groups(batches: Iterator[pa.RecordBatch], key: list[str]):
    """The tables of consecutive rows with equal ``key`` columns."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if not len(held):
            continue
        columns = [held[k].to_numpy() for k in key]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = [0, *cuts.tolist()]
        for start, end in zip(bounds, bounds[1:]):
            yield held.slice(start, end - start)
        held = held.slice(bounds[-1])
    if held is not None and len(held):
        yield held


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    Links are stars inside a shard, not all pairs.  A shard of more than ``SHARD`` points is
    cut into parts and every two parts meet in a task of their own, so no task grows with it.
    """
    blocks = distance + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    value = [F.struct(F.lit(i).alias("block"),
                      F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
             for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    sharded = prints.select("fingerprint", F.explode(F.array(*value)).alias("s")).select("fingerprint", "s.*")
    large = (sharded.groupBy("block", "value").count().filter(F.col("count") > SHARD)
             .select("block", "value", F.ceil(F.col("count") / SHARD).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    shards = (sharded.join(large, ["block", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("own", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("fingerprint", "block", "value", F.least("own", "other").alias("part"),
                      F.greatest("own", "other").alias("with_part")))
    key = ["block", "value", "part", "with_part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in sorted_groups(batches, key):
            if len(group) > 1:
                found.append(stars(group["fingerprint"].to_numpy().view(np.uint64), distance))
            if len(found) >= 1000:
                yield pairs(found)
                found = []
        yield pairs(found)

    def pairs(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)]).view(np.int64))
             for i in (0, 1)], names=["a", "b"])

    return shards.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``distance`` differing
    bits reach.  Equal fingerprints are linked; texts without words share fingerprint zero.
    A component whose ids are all null has a null one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected(links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
