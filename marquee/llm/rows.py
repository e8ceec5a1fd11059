"""Rows of a document table as the operators see them.

A document is known by its ``doc_id`` and a hash of its text.  Rows that repeat both are
separate documents with equal results, and rows that share an id but not a text stay apart.
Null ids are ids of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def small_batches(table: DataFrame) -> DataFrame:
    """``table``, in a session that hands texts to Python workers a thousand rows at a time.

    Texts can be long, and a worker holds several copies of its batch.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return table


def documents_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the text's hash; other columns are left behind."""
    return small_batches(docs).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def join_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with the per-document columns of ``found`` (one row per id and text hash)."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = (docs["doc_id"].eqNullSafe(found["found_id"])
            & (docs["text_hash"] == found["found_hash"]))
    return docs.join(found, same, how).drop("found_id", "found_hash")


def packed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each text compressed, for texts that are shuffled; ``unpacked`` restores them.

    ``n_bytes`` is the text's size, null for a null text.
    """
    others = docs.drop("text")
    names = others.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer() if t.is_valid else None for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names),
                 pa.array([None if t is None else len(t) for t in texts], pa.int64()),
                 pa.array([pa.compress(t or b"", codec="zstd", asbytes=True) for t in texts], pa.binary())],
                names=[*names, "n_bytes", "packed"])

    return docs.mapInArrow(pack, T.StructType(
        others.schema.fields + T.StructType.fromDDL("n_bytes bigint, packed binary").fields))


def unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a packed batch; a null text has none."""
    for packed, size in zip(batch.column("packed"), batch.column("n_bytes").to_pylist()):
        yield pa.decompress(packed.as_buffer(), size or 0, codec="zstd", asbytes=True)
