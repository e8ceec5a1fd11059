"""Toxicity scores from a logistic regression trained with FTRL-proximal updates.

Features are the hashed words, word pairs and skip-grams (pairs with one word between them)
that a text contains.  Each coordinate has its own learning rate, and L1 regularisation keeps
most weights at exactly zero, so the model is a short list of coordinates and weights whose
size the hash width bounds.  It is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import WORD_BYTES, Powers, byte_rows, mix, word_spans, word_values
from .rows import small_batches

WIDTH = 22  # bits of a coordinate; the last one is the bias
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 3.0, 0.1, 3


def coordinates(data: np.ndarray, table: Powers) -> np.ndarray:
    """The distinct coordinates of a lower-cased text's features, and the bias."""
    words = word_values(data, *word_spans(data, WORD_BYTES), table)
    pairs = mix(words[:-1]) + words[1:]
    skips = mix(words[:-2] + np.uint64(7)) + words[2:]
    hashed = mix(np.concatenate([words, pairs, skips])) >> np.uint64(64 - WIDTH)
    return np.append(np.unique(hashed.astype(np.int64) % ((1 << WIDTH) - 1)), (1 << WIDTH) - 1)


def lower_rows(column: pa.Array):
    return byte_rows(pc.utf8_lower(column))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights learnt from (coordinates, label) pairs in the order given."""
    z, n = np.zeros(1 << WIDTH), np.zeros(1 << WIDTH)

    def weights(at):
        own = z[at]
        return np.where(np.abs(own) <= L1, 0.0,
                        (np.sign(own) * L1 - own) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            gradient = sigmoid(w.sum()) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    used = np.flatnonzero(np.abs(z) > L1)
    return used, weights(used)


def linear(at: np.ndarray, used: np.ndarray, weight: np.ndarray) -> float:
    """The sum of a text's weights, looked up in the sorted coordinates of the model."""
    if not len(used):
        return 0.0
    place = np.minimum(np.searchsorted(used, at), len(used) - 1)
    return float(weight[place[used[place] == at]].sum())


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on up to ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored.
    Only the bounded sample meets in one task, and only the weights reach the driver.
    """
    sample = (labels.select("doc_id", F.col("toxic").cast("int").alias("label")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (small_batches(docs).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "text", "label").dropDuplicates(["doc_id"]))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, examples = Powers(), []
        for batch in batches:
            examples += zip((coordinates(d, table).astype(np.int32) for d in lower_rows(batch.column("text"))),
                            batch.column("label").to_pylist())
        used, weight = fit(examples) if examples else (np.zeros(0, np.int64), np.zeros(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weight)], names=["at", "weight"])

    order = F.xxhash64("doc_id", F.lit(1))
    model = (rows.repartition(1).sortWithinPartitions(order, "doc_id")
             .mapInArrow(learn, "at bigint, weight double").toPandas().sort_values("at"))
    return model["at"].to_numpy(), model["weight"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``score``, the probability that each whole text is toxic.

    A null text scores like an empty one.  A column that is named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [n for n in docs.columns if n != "score"]
    schema = T.StructType([*docs.select(*names).schema.fields, T.StructField("score", T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (used, weight) = Powers(), shared.value
        for batch in batches:
            scores = [sigmoid(linear(coordinates(d, table), used, weight)) for d in lower_rows(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*names, "score"])

    return small_batches(docs).select(*names).mapInArrow(apply, schema)
