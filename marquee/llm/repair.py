"""Conversation structure repair: the cheapest edits that make the roles of a conversation alternate.

A repaired conversation is empty, or an optional system message and pairs of a user's and an
assistant's message.  Reading messages in order is a walk over four states, and the cheapest
edits are its shortest path, found by Viterbi's algorithm from the last message to the first.

Long conversations are solved in parallel.  Each chunk of messages starts from a guess of the
costs behind it.  Chunks whose guess differs from what the chunk behind them found run again,
until old and new costs differ by a constant only, since a constant doesn't change a choice.
That happens within a few messages, so chunks seldom run more than twice.  The costs then lead
from front to back: each chunk tells in which state it is left for each one in which it can be
entered, and with the right one every message gets its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..sources.lake import ensure_checkpoint_dir

SPACE = " \t\n\x0b\f\r"
# States: the role of the last message kept.  A message's role has the same numbers, 0 for any other.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)  # the role wanted after each state
FAULTS = (None, "truncated", "duplicate", "blank")
# Messages of one turn are read by role and text, of which the first characters nearly always tell.
OPENING = 40
ORDER = ("conv_id", "turn", "role", "opening", "h1", "h2", "id")
PIECE = 10  # messages are put together 2**PIECE at a time


@dataclass(frozen=True)
class Costs:
    """Costs of the edits; keeping a message is free.  ``truncated`` is added for one that stays."""

    delete: int = 2
    relabel: int = 1
    insert: int = 5
    truncated: int = 5


class Edits:
    """The choices at each message.  ``code`` is four times the role's number plus that of the fault."""

    def __init__(self, costs: Costs) -> None:
        self.costs = costs
        self.behind = lru_cache(None)(self.behind)
        self.choose = lru_cache(None)(self.choose)

    def options(self, code: int, state: int) -> Iterator[tuple[str, int, int]]:
        """Edits of one message in the order of their letters, with their costs and the state after them."""
        role, fault = divmod(code, 4)
        yield "D", self.costs.delete, state
        if FAULTS[fault] in (None, "truncated"):
            stays = self.costs.truncated if fault else 0
            if role == FOLLOWS[state] or (role, state) == (SYSTEM, NOTHING):
                yield "K", stays, role
            yield "R", stays + self.costs.relabel, FOLLOWS[state]

    def with_inserts(self, costs: list[int]) -> tuple[int, ...]:
        for _ in costs:
            costs = [min(c, self.costs.insert + costs[FOLLOWS[s]]) for s, c in enumerate(costs)]
        return tuple(costs)

    @cached_property
    def end(self) -> tuple[int, ...]:
        """Cost of ending in each state: an open pair has to be completed."""
        return self.with_inserts([0, 1 << 30, 1 << 30, 0])

    def exact(self, after: tuple[int, ...], code: int) -> tuple[int, ...]:
        return self.with_inserts([min(cost + after[to] for _, cost, to in self.options(code, state))
                                  for state in range(4)])

    def behind(self, after: tuple[int, ...], code: int) -> tuple[int, ...]:
        """Cost from each state before a message, given those after it, less the lowest of them."""
        costs = self.exact(after, code)
        return tuple(c - min(costs) for c in costs)

    def choose(self, after: tuple[int, ...], code: int, state: int) -> tuple[str, int, int]:
        """Cheapest edits at one message, first by letter, their cost, and the state after them.

        Each edit is a letter and the initial of the role that it gives, ``-`` for none.
        """
        left, edits, spent = self.exact(after, code), "", 0
        while True:
            choices = [("I", self.costs.insert, FOLLOWS[state], left[FOLLOWS[state]]),
                       *((letter, cost, to, after[to]) for letter, cost, to in self.options(code, state))]
            letter, cost, to, _ = min(c for c in choices if c[1] + c[3] == left[state])
            edits, spent = edits + letter + ("-" if letter == "D" else "-sua"[to]), spent + cost
            state = to
            if letter != "I":
                return edits, spent, state

    def complete(self, state: int) -> tuple[str, int]:
        """Inserts after the last message."""
        edits = ""
        while self.end[state]:
            state = FOLLOWS[state]
            edits += "I" + "-sua"[state]
        return edits, len(edits) // 2 * self.costs.insert

    def costs_before(self, codes: bytes, after: tuple[int, ...], old: tuple[int, ...] | None = None,
                     old_result: tuple[int, ...] | None = None) -> tuple[int, ...]:
        """Costs before a chunk.  Stops where they agree with those of an earlier guess but for a constant."""
        for code in reversed(codes):
            after = self.behind(after, code)
            if old is not None:
                old = self.behind(old, code)
                if old == after:
                    return old_result
        return after

    def walk(self, codes: bytes, after: tuple[int, ...], state: int) -> Iterator[tuple[str, int, int]]:
        """Edits, cost and next state at each message of a chunk that is entered in ``state``."""
        costs = [after]
        for code in reversed(codes[1:]):
            costs.append(self.behind(costs[-1], code))
        for code in codes:
            edits, spent, state = self.choose(costs.pop(), code, state)
            yield edits, spent, state


def coded(messages: DataFrame) -> DataFrame:
    """``id``, ``code`` and the columns that put the messages of a conversation in order, without texts.

    The first fault counts: blank, then equal to an earlier message in role and text, then
    without a mark that ends a sentence.
    """
    said, initial = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), F.substring("role", 1, 1)
    role = F.when(initial != "", F.position(initial, F.lit("sua"))).otherwise(0)
    fields = messages.select(
        "id", "conv_id", "turn", "role", F.left("text", F.lit(OPENING)).alias("opening"), F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"),
        (role * 4).alias("code"), (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"))
    first = (fields.groupBy("conv_id", "role", "h1", "h2").agg(F.min(F.struct("turn", "id"))["id"].alias("id"))
             .select("id", F.lit(True).alias("first")))
    fault = F.when(F.col("blank"), 3).when(F.col("first").isNull(), 2).when(~F.col("ended"), 1).otherwise(0)
    return fields.join(first, "id", "left").select(*ORDER, (F.col("code") + fault).alias("code"))


def chunked(codes: DataFrame) -> DataFrame:
    """Chunks of consecutive messages of one conversation, without texts.

    ``place`` is that of the first message, ``ids`` and ``codes`` are those of all, and ``last`` is the
    role of the last one.  Messages are dealt to tasks by range, which spreads a long conversation.
    """
    placed = (codes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
              .select("conv_id", F.monotonically_increasing_id().alias("place"), "id", "code"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                runs = pc.run_end_encode(batch.column("conv_id"))
                ends = runs.run_ends.to_pylist()
                spans = list(zip([0, *ends], ends))
                places, ids, codes = (batch.column(c).to_pylist() for c in ("place", "id", "code"))
                yield pa.RecordBatch.from_arrays(
                    [runs.values, pa.array([places[a] for a, _ in spans], pa.int64()),
                     pa.array([ids[a:b] for a, b in spans], pa.list_(pa.int64())),
                     pa.array([bytes(codes[a:b]) for a, b in spans], pa.binary()),
                     pa.array([codes[b - 1] // 4 for _, b in spans], pa.int32())],
                    names=["conv_id", "place", "ids", "codes", "last"])

    return placed.mapInArrow(run, T.StructType([placed.schema["conv_id"], *T.StructType.fromDDL(
        "place bigint, ids array<bigint>, codes binary, last int").fields]))


def with_results(chunks: DataFrame, costs: Costs, function: Callable, inputs: Sequence[str], results: str) -> DataFrame:
    """``chunks`` with the columns ``results``, which ``function`` returns for the columns ``inputs`` of each."""
    made = T.StructType.fromDDL(results)
    fields = to_arrow_schema(made)
    others = [c for c in chunks.columns if c not in made.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = Edits(costs)
        for batch in batches:
            rows = [function(edits, *values) for values in zip(*(batch.column(c).to_pylist() for c in inputs))]
            columns = zip(*rows) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), *(pa.array(c, f.type) for c, f in zip(columns, fields))],
                names=[*others, *fields.names])

    return chunks.mapInArrow(run, T.StructType([*(chunks.schema[c] for c in others), *made.fields]))


def first_pass(edits, codes):
    return edits.end, edits.costs_before(codes, edits.end), True


def next_pass(edits, codes, found, after, before):
    """Costs before a chunk from those found behind it; ``changed`` if they differ from the last pass."""
    found, after, before = tuple(found or edits.end), tuple(after), tuple(before)
    now = before if found == after else edits.costs_before(codes, found, after, before)
    return found, now, now != before


def settle(chunks: DataFrame, costs: Costs) -> DataFrame:
    """``chunks`` with ``after``, the costs behind each, and ``role``, that of the message before it.

    All chunks first run as if they ended their conversation.  Then each takes the costs that the
    one behind it found, until a pass changes nothing.
    """
    results = "after array<int>, before array<int>, changed boolean"
    chunks = with_results(chunks, costs, first_pass, ["codes"], results).checkpoint()
    order = Window.partitionBy("conv_id").orderBy("place")  # over one small row for each chunk
    while True:
        beside = chunks.select("place", F.lead("before").over(order).alias("found"), F.lag("last").over(order).alias("role"))
        chunks = with_results(chunks.drop("found", "role").join(beside, "place"), costs, next_pass,
                              ["codes", "found", "after", "before"], results).checkpoint()
        if chunks.filter("changed").isEmpty():
            return chunks


def exits(edits, codes, after):
    """The state behind a chunk for each state in which it can be entered."""
    return [[state for *_, state in edits.walk(codes, tuple(after), start)][-1] for start in range(4)],


def enter(chunks: DataFrame, costs: Costs) -> DataFrame:
    """``place`` of each chunk and the ``state`` in which the cheapest way enters it."""
    ways = with_results(chunks.select("conv_id", "place", "codes", "after"), costs, exits, ["codes", "after"],
                        "exits array<int>").select("conv_id", "place", "exits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), NOTHING
        for batch in batches:
            states = []
            for conv, ends in zip(batch.column("conv_id").to_pylist(), batch.column("exits").to_pylist()):
                states.append(state if conv == conversation else NOTHING)
                conversation, state = conv, ends[states[-1]]
            yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(states, pa.int32())], ["place", "state"])

    return (ways.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(run, "place bigint, state int"))


def edits_of(edits, place, ids, codes, found, role, after, state):
    """What is found out about each message of a chunk."""
    rows = []
    for at, (message, code, (made, cost, state)) in enumerate(zip(ids, codes, edits.walk(codes, tuple(after), state))):
        if found is None and at == len(codes) - 1:
            more, more_cost = edits.complete(state)
            made, cost = made + more, cost + more_cost
        before, role = role, code // 4
        misplaced = before is not None and (before == NOTHING or role != FOLLOWS[before])
        rows.append((message, place + at, FAULTS[code % 4], misplaced, cost, made))
    return rows,


def find_edits(messages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest edits that repair each conversation, message by message.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left behind.
    Messages are read by turn, nulls first, then by role and text.  Roles count by their initial.

    Adds ``place`` (the order within a conversation), ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or null), ``misplaced`` (its role can't follow the one before), ``cost`` and ``edits``:
    pairs of a letter and the initial of the role that it gives.  K keeps, R relabels, D deletes (always
    blank and duplicate messages) and I inserts an empty message before this one or after the last.
    Of equally cheap edits the first by letters are chosen.  A null text is blank, a null or unknown
    role is never kept, and messages with a null ``conv_id`` are one conversation.
    """
    if costs.insert < 1:
        raise ValueError("inserting must cost at least 1")
    ensure_checkpoint_dir(messages.sparkSession)
    messages = (messages.select("conv_id", "turn", "role", "text")
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    chunks = settle(chunked(coded(messages)), costs)
    found = with_results(chunks.join(enter(chunks, costs), "place"), costs, edits_of,
                         ["place", "ids", "codes", "found", "role", "after", "state"],
                         "rows array<struct<id: bigint, place: bigint, fault: string, misplaced: boolean, "
                         "cost: bigint, edits: string>>")
    return messages.join(found.select(F.inline("rows")), "id").drop("id")


def repaired_messages() -> Column:
    """The messages that stand in place of one after its edits, as an array of ``role`` and ``text``."""
    kept = F.filter(F.regexp_extract_all("edits", F.lit(".."), F.lit(0)), lambda e: ~e.startswith("D"))
    role = lambda e: F.when(e.endswith("u"), "user").otherwise("assistant")
    return F.transform(kept, lambda e: F.struct(
        F.when(e.startswith("K"), F.col("role")).otherwise(role(e)).alias("role"),
        F.when(e.startswith("I"), "").otherwise(F.col("text")).alias("text")))


def repair(messages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place``, ``step`` (their order), ``role`` and ``text``."""
    return (find_edits(messages, costs).select("conv_id", "place", F.posexplode(repaired_messages()).alias("step", "said"))
            .select("conv_id", "place", "step", "said.role", "said.text"))


def summarize(edited: DataFrame) -> DataFrame:
    """One row per conversation of ``find_edits``: its faults, gaps between turns, cost and edits.

    ``audit`` holds the letters of all edits in order, and ``repaired_sha256`` hashes the repaired
    conversation, written as ``role:text`` lines.
    """
    lines = F.array_join(F.transform(repaired_messages(), lambda m: F.concat_ws(":", m["role"], m["text"])), "\n")
    said = F.struct("place", F.regexp_replace("edits", "(.).", "$1").alias("letters"),
                    F.when(F.regexp_like("edits", F.lit("[KRI]")), lines).alias("lines"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    # A hash is computed from front to back; long conversations reach its task as a few large pieces.
    pieces = (edited.groupBy("conv_id", F.shiftright("place", PIECE).alias("piece"))
              .agg(F.array_sort(F.collect_list(said)).alias("said"), F.min("turn").alias("first"), F.max("turn").alias("last"),
                   F.size(F.collect_set("turn")).alias("turns"),
                   *[F.count_if(F.col("fault") == f).alias(f) for f in counts[:3]],
                   F.count_if("misplaced").alias("illegal"), F.sum("cost").alias("cost"))
              .select("conv_id", "piece", "first", "last", "turns", F.array(*counts).alias("counts"),
                      F.array_join("said.letters", "").alias("letters"),
                      F.size(F.array_compact("said.lines")).alias("n"), F.array_join("said.lines", "\n").alias("lines"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "piece"))
    schema = T.StructType([pieces.schema["conv_id"], *T.StructType.fromDDL(
        f"gaps bigint, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string").fields])
    fields = to_arrow_schema(schema)

    def summary(conversation, parts) -> tuple:
        digest, letters, totals, mark = hashlib.sha256(), [], [0] * len(counts), b""
        start = end = None
        turns = 0
        for _, _, first, last, distinct, numbers, some, n, lines in parts:
            if first is not None:  # pieces follow each other by turn and can share one
                turns += distinct - (first == end)
                start, end = first if start is None else start, last
            totals = [a + b for a, b in zip(totals, numbers)]
            letters.append(some)
            if n:
                digest.update(mark + lines.encode())
                mark = b"\n"
        gaps = 0 if start is None else end - start + 1 - turns
        return conversation, gaps, *totals, "".join(letters), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made = (summary(*group) for group in groupby(rows, key=lambda row: row[0]))
        while some := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), fields)], schema=fields)

    return pieces.mapInArrow(run, schema)
