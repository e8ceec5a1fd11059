"""Near-duplicate vectors found by sorting them along random projections.

In each pass the vectors are ordered by the concatenated signs of random projections, so
vectors at a small angle tend to stand close together.  Each is compared with those in a
window around it, and the window grows while its far end still holds links.  Every link is
verified by its cosine in double precision.  Passes use projections of their own and their
links are united, so a pair that one pass parts is found by another.  The number of passes
follows from how well signs split the table and from the recall to aim for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.lake import ensure_checkpoint_dir
from .components import connected
from .simhash import sorted_groups

SIGNS = 48


def matrix(column) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column as unit rows, padded with zeros, and their lengths."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True), sizes


def signatures(vectors: np.ndarray, number: int) -> np.ndarray:
    """Signs of the projections of pass ``number``, joined to one integer per vector."""
    # Row by row, so that padding does not change the projections.
    planes = np.random.default_rng(number).standard_normal((vectors.shape[1], SIGNS))
    return (vectors @ planes > 0) @ (1 << np.arange(SIGNS, dtype=np.int64))


def window_links(vectors: np.ndarray, sizes: np.ndarray, threshold: float, window: int):
    """Index pairs of sorted vectors whose cosine reaches the threshold."""
    for at in range(0, len(vectors), window):
        own = slice(at, at + window)
        for other in range(at, len(vectors), window):
            cosine = vectors[own] @ vectors[other:other + window].T
            i, j = np.nonzero((cosine >= threshold) & (sizes[own, None] == sizes[other:other + window]))
            yield i[i + at < j + other] + at, j[i + at < j + other] + other
            if other > at and not len(i):
                break


def signs_to_fit(sizes: list[float], window: int) -> float:
    """Leading signs until a vector shares them with a window of others, from their number per sign."""
    at = next((i for i, size in enumerate(sizes) if size <= window), len(sizes) - 1)
    if at == 0 or sizes[at] > window:
        return at
    return at - 1 + math.log(sizes[at - 1] / window) / math.log(sizes[at - 1] / sizes[at])


def leading_signs(vectors: DataFrame, window: int) -> float:
    """How many leading signs it takes until groups of equal signs fit a window, weighted by rows.

    Vectors that share a common direction agree in most signs, which then split them little.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit, _ = matrix(batch.column("embedding"))
                yield pa.RecordBatch.from_arrays([pa.array(signatures(unit, 0))], names=["signature"])

    signs = F.explode(F.sequence(F.lit(0), F.lit(SIGNS))).alias("signs")
    found = (vectors.select("embedding").mapInArrow(project, "signature bigint")
             .groupBy("signature").count().select("signature", "count", signs)
             .groupBy("signs", F.expr(f"shiftright(signature, {SIGNS} - signs)").alias("lead"))
             .agg(F.sum("count").cast("double").alias("n"))
             .groupBy("signs").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("size")))
    return signs_to_fit([row["size"] for row in found.orderBy("signs").collect()] or [0.0], window)


def passes_needed(signs: float, threshold: float, recall: float) -> int:
    """Passes until a pair at the threshold has met with the chance ``recall``.

    Two vectors meet in a window if they agree in the leading ``signs``.
    """
    agree = 1 - math.acos(threshold) / math.pi
    meet = min(agree ** max(1.0, signs), 0.999)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def near_links(vectors: DataFrame, threshold: float, passes: int, window: int) -> DataFrame:
    """Distinct links (a, b) between the ``key`` values of usable, distinct vectors."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit, _ = matrix(batch.column("embedding"))
            for number in range(passes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), number, np.int32)), pa.array(signatures(unit, number)),
                     batch.column("key"), batch.column("embedding")],
                    names=["pass", "signature", "key", "embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["pass"]):
            key = group["key"].to_numpy()
            for i, j in window_links(*matrix(group["embedding"]), threshold, window):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(key[i], key[j])), pa.array(np.maximum(key[i], key[j]))], names=["a", "b"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return (vectors.select("key", "embedding")
            .mapInArrow(project, f"pass int, signature bigint, key bigint, embedding {kind}")
            .repartitionByRange("pass", "signature").sortWithinPartitions("pass", "signature")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999,
                           window: int = 1024) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold`` that were
    found, ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks that
    vector.  ``recall`` is the chance to aim for that a link right at the threshold is found.
    Vectors that are null, zero or hold a null or non-finite component link with nothing.  Equal vectors are compared as one and counted each; rows that repeat an id and a
    vector count once.  Vectors of different lengths never link.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.filter(finite & F.exists("embedding", lambda x: x != 0)).distinct()
    groups = (usable.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
              .withColumn("key", F.monotonically_increasing_id()).checkpoint())
    passes = passes_needed(leading_signs(groups, window), threshold, recall)
    links = near_links(groups, threshold, passes, window).checkpoint()
    both = links.union(links.select("b", "a"))
    weight = groups.select(F.col("key").alias("b"), "copies")
    counts = both.join(weight, "b").groupBy("a").agg(F.sum("copies").alias("others"))
    rooted = (groups.join(connected(links), groups["key"] == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "key")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = (rooted.join(smallest, "root").join(counts, rooted["key"] == counts["a"], "left")
             .select("embedding", "component_id",
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (vectors.join(found, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
