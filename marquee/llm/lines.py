"""Removal of repeated and nearly repeated lines by a deletion-neighbourhood join.

Two lines are one edit apart if deleting one character from either gives the same text, or
if one of them is what the other leaves after a deletion.  Each line therefore emits a hash
of itself and of its variants, equal variants are joined, and the edit distance of the
pairs is verified.  Longer lines do the same over their words, so that a replaced word of any
length joins them.  Exact copies are folded first.  A line can only have a neighbour if it
shares its first or last half with another line, and all but a small part of itself, so variants
are made only of lines that do, and only within such parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.lake import ensure_checkpoint_dir, overwrite_parquet, run_folder
from .hashing import Powers, RangeHash, mix
from .repeats import lists
from .rows import documents_of, join_documents, packed_documents, unpacked

PARTS, CHARS = 16, 100_000
SPACES = np.array([chr(c).isspace() for c in range(0x3002)])


def grouped(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in groups of about ``CHARS`` characters, each with the row of its first.

    Texts are short, so hashing many at once saves most of the time.
    """
    first, group, size = 0, [], 0
    for row, text in enumerate(column.to_pylist(), 1):
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARS or row == len(column):
            yield first, group
            first, group, size = row, [], 0


def line_spans(texts: list[str], table: Powers):
    """Hashes over the characters of all texts, and over their words.

    Also the start and end of each line, in characters and in words.
    """
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.flatnonzero(codes == 10)
    chars = RangeHash(mix(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), table)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~SPACES[np.minimum(codes, len(SPACES) - 1)]
    edges = np.flatnonzero(np.diff(inside))
    words = RangeHash(chars.of(edges[::2], edges[1::2]), table)
    start, end = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(codes)]])
    return chars, words, start, end, *np.searchsorted(edges[::2], [start, end])


def halves(hashes: RangeHash, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the first and last half of each line, also of the halves of a line shorter by one.

    Lines one edit apart agree before or after the edit, and so in one of these.  The last two
    repeat the others if the length is odd.
    """
    out = []
    for shorter in (0, 1):
        half = (end - start - shorter) // 2
        salt = mix(half.astype(np.uint64) + np.uint64(1))
        out += [hashes.of(start, start + half) ^ salt, hashes.of(end - half, end) ^ ~salt]
    return np.stack(out, axis=1)


def line_halves(chars: RangeHash, words: RangeHash, start, end, low, high, min_chars: int, min_words: int):
    """The different halves of each line of at least ``min_chars`` characters, as lists.

    Lines of ``min_words`` words or more are halved between words.  An edited space changes the
    number of words by one, so lines just below that bound are halved both ways.
    """
    n, size = end - start, high - low
    few, many = (n >= min_chars) & (size < min_words), (n >= min_chars) & (size >= min_words - 1)
    used = np.repeat(np.stack([few, few & (n % 2 == 0), many, many & (size % 2 == 0)], axis=1), 2, axis=1)
    values = np.concatenate([halves(chars, start, end), halves(words, low, high)], axis=1)[used]
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def place_of_line() -> F.Column:
    return F.struct("doc_id", "line", "text_hash")


def read_lines(docs: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """One row per line that is not blank: its place, its hash and those of its halves."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Powers()
        for batch in batches:
            for first, texts in grouped(batch.column("text")):
                chars, words, *spans = line_spans(texts, table)
                count = np.array([text.count("\n") + 1 for text in texts])
                row = np.repeat(np.arange(len(texts)), count)
                line = np.arange(len(row)) - (np.cumsum(count) - count)[row]
                filled = np.flatnonzero(spans[3] > spans[2])
                spans = [s[filled] for s in spans]
                row = pa.array(row[filled] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("text_hash").take(row),
                     pa.array(line[filled].astype(np.int32)), pa.array(chars.exact(*spans[:2]).view(np.int64)),
                     line_halves(chars, words, *spans, min_chars, min_words)],
                    names=["doc_id", "text_hash", "line", "hash", "halves"])

    schema = T.StructType([docs.schema["doc_id"], docs.schema["text_hash"],
                           *T.StructType.fromDDL("line int, hash bigint, halves array<bigint>").fields])
    return docs.mapInArrow(emit, schema)


def line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` (``first``, ``hash``) with their text as ``content``."""
    wanted = lines.groupBy("first.doc_id", "first.text_hash").agg(
        F.collect_list(F.struct("first.line", "hash")).alias("found"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, numbers = [], []
            for text, own in zip(unpacked(batch), lists(batch.column("found"))):
                split = text.split(b"\n")
                content += [split[line] for line in own["line"].tolist()]
                numbers += own["hash"].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(content, pa.binary()).cast(pa.string())],
                names=["hash", "content"])

    return (join_documents(packed_documents(docs), wanted, "inner")
            .mapInArrow(emit, "hash bigint, content string").dropDuplicates(["hash"])
            .join(lines.select("hash", "first"), "hash"))


def keyed(texts: DataFrame, by_word: bool, kept: list[str], made: str, compute) -> DataFrame:
    """The columns ``kept`` of ``texts`` beside the columns ``made`` that ``compute`` derives from each content.

    ``compute(hashes, start, end, lines)`` has the contents' hashes and spans, in words or in
    characters.  It returns the row that each result belongs to, then the results' columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Powers()
        for batch in batches:
            for first, group in grouped(batch.column("content")):
                lines = batch.slice(first, len(group))
                chars, words, start, end, low, high = line_spans(group, table)
                row, *values = compute(*((words, low, high) if by_word else (chars, start, end)), lines)
                yield pa.RecordBatch.from_arrays(
                    [*(lines.column(name).take(pa.array(row)) for name in kept), *map(pa.array, values)],
                    names=[*kept, *new.names])

    new = T.StructType.fromDDL(made)
    return texts.mapInArrow(run, T.StructType([*(texts.schema[name] for name in kept), *new.fields]))


def frames(hashes: RangeHash, start: np.ndarray, end: np.ndarray, _):
    """Hashes of all of a line but one of its parts, also as cut in a line shorter by one.

    Lines one edit apart agree outside the part that holds the edit.
    """
    out, part = [], np.arange(PARTS)
    start, end = start[:, None], end[:, None]
    for size in (end - start, end - start - 1):
        before, after = part * size // PARTS, size - (part + 1) * size // PARTS
        salt = mix((size + 1).astype(np.uint64) * np.uint64(PARTS) + part.astype(np.uint64))
        out.append(mix(hashes.of(start, start + before) + salt) + hashes.of(end - after, end))
    return (np.repeat(np.arange(len(start)), 2 * PARTS), np.tile(np.arange(2 * PARTS, dtype=np.int8), len(start)),
            np.concatenate(out, axis=1).ravel().view(np.int64))


def variants(hashes: RangeHash, start: np.ndarray, end: np.ndarray, lines: pa.RecordBatch):
    """Hashes of each line without one of its units, for the units in the parts that ``slots`` names.

    A variant is keyed with the position deleted, where lines with a replaced unit meet, or with -1,
    where a line meets those that have one unit more.  It is the whole line then (``short``).
    """
    slots = lines.column("slots")
    row = np.repeat(np.arange(len(lines)), slots.value_lengths().to_numpy())
    shorter, part = np.divmod(slots.flatten().to_numpy().astype(np.int64), PARTS)
    size = (end - start)[row] - shorter
    low = part * size // PARTS
    count = (part + 1) * size // PARTS - low + shorter
    slot = np.repeat(np.arange(len(row)), count)
    at = low[slot] + np.arange(len(slot)) - (np.cumsum(count) - count)[slot]
    line, whole = row[slot], np.unique(row[shorter == 0])
    first, cut = start[line], start[line] + at
    without = mix((hashes.sums[cut] - hashes.sums[first]) * hashes.down[first]
                  + (hashes.sums[end[line]] - hashes.sums[cut + 1]) * hashes.down[first + 1])
    return (np.concatenate([line, whole]), np.repeat([False, True], [len(line), len(whole)]),
            np.concatenate([np.where(shorter[slot], -1, at), np.full(len(whole), -1)]).astype(np.int32),
            np.concatenate([without, hashes.of(start[whole], end[whole])]).view(np.int64))


def sharing(rows: DataFrame, key: str) -> DataFrame:
    """The rows of lines that share their value of ``key`` with a different line."""
    shared = (rows.groupBy(key).agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
              .filter("least < most").select(F.bitwise_not(key).alias("seen")))
    # The inverted key gives both sides exchanges of their own, which Spark splits at hot values.
    return rows.join(shared, F.bitwise_not(key) == shared["seen"], "left_semi")


def one_word_apart(pairs: DataFrame) -> DataFrame:
    """The pairs whose ``content`` and ``earlier`` differ by at most one word."""

    def close(a: list[str], b: list[str]) -> bool:
        a, b = sorted((a, b), key=len)
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("content").to_pylist(), batch.column("earlier").to_pylist())
            yield batch.filter(pa.array([close(a.split(), b.split()) for a, b in both], pa.bool_()))

    return pairs.mapInArrow(check, pairs.schema)


def neighbours(texts: DataFrame, by_word: bool) -> DataFrame:
    """Hashes of the lines of ``texts`` that are one character or one word away from an earlier one."""
    shared = sharing(keyed(texts, by_word, ["hash"], "slot tinyint, frame bigint", frames), "frame")
    texts = texts.join(shared.groupBy("hash").agg(F.collect_set("slot").alias("slots")), "hash").checkpoint()
    every = keyed(texts, by_word, ["hash", "first"], "short boolean, at int, variant bigint", variants)
    place = F.struct("first", "hash")
    groups = every.groupBy("variant", "at").agg(
        F.min(F.when(F.col("short"), place)).alias("short_one"),
        F.min(F.when(~F.col("short"), place)).alias("long_one"),
        F.min("hash").alias("least"), F.max("hash").alias("most")).filter("least < most")
    # Lines with the same words but other white space meet as whole lines.
    partner = (F.when(F.col("at") >= 0, F.col("long_one"))
               .when(F.col("short"), F.least("long_one", "short_one")).otherwise(F.col("short_one")))
    pairs = (every.join(groups, ["variant", "at"]).withColumn("partner", partner)
             .filter(F.col("partner.first") < F.col("first"))
             .select("hash", F.col("partner.hash").alias("other")).distinct())
    content = texts.select("hash", "content")
    pairs = (pairs.join(content, "hash")
             .join(content.select(F.col("hash").alias("other"), F.col("content").alias("earlier")), "other"))
    pairs = one_word_apart(pairs) if by_word else pairs.filter(F.levenshtein("content", "earlier", 1) >= 0)
    return pairs.select("hash")


def near_copies(docs: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """Hashes of the distinct lines that are one edit away from an earlier one."""
    alike = sharing(lines.select("hash", F.explode("halves").alias("half")), "half").select("hash").distinct()
    found = lines.join(alike, "hash", "left_semi").groupBy("hash").agg(F.min(place_of_line()).alias("first")).checkpoint()
    texts = line_texts(docs, found).checkpoint()

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([len(c.as_py().split()) >= min_words for c in batch.column("content")],
                                        pa.bool_()))

    by_word = neighbours(texts.mapInArrow(longer, texts.schema), True)
    return neighbours(texts, False).union(by_word).distinct()


def remove_repeated_lines(docs: DataFrame, min_chars: int = 16, min_words: int = 7) -> DataFrame:
    """``docs`` without lines that repeat an earlier line or are one edit away from one.

    An edit adds, drops or replaces a character or, between lines of at least ``min_words`` words,
    a word.

    Earlier means a smaller ``doc_id`` (null first), then a smaller line number.  A line goes if
    any earlier line is that close, whether or not that one stays.  Lines of fewer than
    ``min_chars`` characters go only as exact copies, as chance makes them alike, and blank lines
    stay.  All rows and columns stay, null texts stay null, and rows that repeat an id and text
    keep the same lines.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    slim = documents_of(docs)
    # Parquet takes half the space of a checkpoint here: a document's lines share their first columns.
    lines = overwrite_parquet(read_lines(slim, min_chars, min_words), run_folder(spark, "lines", "repeated_lines"))
    near = near_copies(slim, lines, min_words).withColumn("first", F.lit(None))
    copied = lines.groupBy("hash").agg(F.min(place_of_line()).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Of a copied line the first one stays; a near copy goes wherever it is.
    removed = (lines.drop("halves").join(copied.select("hash", "first").union(near), "hash")
               .filter(~place_of_line().eqNullSafe(F.col("first")))
               .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("line")).alias("removed_lines")))
    others = [n for n in docs.columns if n != "text"]
    whole = packed_documents(docs.select(F.struct(*others).alias("row"), "doc_id", "text",
                                         F.xxhash64("text").alias("text_hash")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, size, gone in zip(unpacked(batch), batch.column("n_bytes"),
                                        lists(batch.column("removed_lines"))):
                gone = set(gone["line"].tolist())
                if gone:
                    text = b"\n".join([line for i, line in enumerate(text.split(b"\n")) if i not in gone])
                kept.append(text if size.is_valid else None)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["row", "text"])

    kept = join_documents(whole, removed, "left").mapInArrow(
        cut, T.StructType([whole.schema["row"], docs.schema["text"]]))
    return kept.select(*(F.col("text") if n == "text" else F.col("row")[n].alias(n) for n in docs.columns))
