"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` are quoted, one level per mark.  Each run of lines of one level
is a passage.  Its normalised text is hashed and joined to the message of the same
conversation that first said it, which makes the quoting message a reply to it.  A passage
that nobody said as a whole is looked up by its paragraphs and lines.  The quotes are then dropped, and replies are ordered into threads.  Everything is built-in column
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.lake import ensure_checkpoint_dir

MARKS = r"^(?:[ \t]*>)+"


def normalised(text: Column) -> Column:
    """Case and white space do not tell passages apart."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passages(text: Column) -> Column:
    """The runs of lines with one quote level, as structs of ``level`` and ``body``."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("body")))

    def runs(lines: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | (
            F.get(lines, i)["level"] != F.get(lines, i - 1)["level"]))
        return F.transform(starts, lambda start, n: F.struct(
            F.get(lines, start)["level"].alias("level"),
            F.array_join(F.transform(F.slice(lines, start + 1, F.coalesce(
                F.get(starts, n + 1), F.size(lines)) - start), lambda x: x["body"]), "\n").alias("body")))

    # One-element array: the lines are computed once and then named.
    return F.flatten(F.transform(F.array(lines), runs))


def thread_roots(replies: DataFrame) -> DataFrame:
    """The first message of each reply's thread and the number of steps to it.

    Every round doubles the distance looked back, so a thread of n replies takes log(n) rounds.
    Replies that have reached the first message take no part in later ones.
    """
    ahead = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"),
                           F.lit(True).alias("moved")).checkpoint()
    while ahead.filter("moved").limit(1).count():
        back = ahead.select(F.col("conv_id").alias("c"), F.col("turn").alias("t"),
                            F.col("thread").alias("further"), F.col("depth").alias("more"))
        step = ahead.filter("moved").join(back, F.expr("conv_id = c AND thread = t"), "left").select(
            "conv_id", "turn", F.coalesce("further", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("further").isNotNull().alias("moved"))
        ahead = step.union(ahead.filter("NOT moved")).checkpoint()
    return ahead.drop("moved")


def said_in_parts(passages: DataFrame, said: DataFrame) -> DataFrame:
    """The first message (``original``) that holds every paragraph of a passage, whole or by its lines.

    ``passages`` has ``conv_id``, ``hash`` and ``body``, and ``said`` has a row per conversation,
    message (``own``) and ``hash`` of a part of it.
    """
    filled = lambda parts: F.array_distinct(F.filter(F.transform(parts, normalised), lambda p: p != ""))
    split = (passages.select("conv_id", F.col("hash").alias("passage"),
                             F.filter(F.split("body", r"\n[ \t]*\n"), lambda p: normalised(p) != "").alias("all"))
             .select("conv_id", "passage", F.size("all").alias("paragraphs"), F.posexplode("all").alias("at", "one"))
             .withColumn("lines", filled(F.split("one", "\n"))).withColumn("needed", F.size("lines")))
    # A whole paragraph counts as much as all its lines.
    parts = split.select("conv_id", "passage", "paragraphs", "at", "needed", F.explode(F.concat(
        F.array(F.struct(normalised(F.col("one")).alias("part"), F.col("needed").alias("weight"))),
        F.transform("lines", lambda line: F.struct(line.alias("part"), F.lit(1).alias("weight"))))).alias("p"))
    parts = parts.select("*", F.xxhash64("p.part").alias("hash"), "p.weight").drop("p")
    held = (parts.join(said, ["conv_id", "hash"])
            .groupBy("conv_id", "passage", "paragraphs", "at", "needed", "own")
            .agg(F.sum("weight").alias("found"), F.min("turn").alias("turn")).filter("found >= needed")
            .groupBy("conv_id", "passage", "paragraphs", "own")
            .agg(F.count("*").alias("n"), F.min("turn").alias("turn")).filter("n = paragraphs"))
    return held.groupBy("conv_id", F.col("passage").alias("hash")).agg(F.min("turn").alias("original"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages (``conv_id``, ``turn``, ``role``, ``text``) without quotes, ordered by reply.

    Returns, one row per row of ``messages``: ``conv_id``, ``turn``, ``role``, ``text`` (own
    lines only), ``n_quotes`` and ``n_linked`` passages, ``deepest`` quote level, ``reply_to``
    (turn of the latest message quoted at the lowest linked level), ``thread`` (turn of the first
    message that replies lead back to, its own turn without one) and ``depth`` (replies between
    them).  Sorting a conversation by ``thread`` and ``turn`` puts each reply after its original.

    A passage links to the first earlier message of its conversation that holds it as its whole
    own text, one of its paragraphs or one of its lines, or else to the first that holds all of
    the passage's paragraphs or their lines.  Null texts are empty.  Messages with a
    null conversation or turn link to nothing; rows that repeat both share their links.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    read = (messages.select("conv_id", "turn", "role", passages(F.col("text")).alias("passages"))
            .withColumn("text", F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0),
                                                         lambda p: p["body"]), "\n"))
            .withColumn("text", F.regexp_replace("text", r"^\s+|\s+$", ""))
            .withColumn("quotes", F.transform(
                F.filter("passages", lambda p: (p["level"] > 0) & (normalised(p["body"]) != "")),
                lambda p: F.struct(p["level"].alias("level"), F.xxhash64(normalised(p["body"])).alias("hash"),
                                   p["body"].alias("body")))))
    said = F.array_distinct(F.transform(
        F.concat(F.array("text"), F.split("text", r"\n[ \t]*\n"), F.split("text", "\n")), normalised))
    # Messages that say the same count as one, said at the first of their turns.
    said = (read.select("conv_id", "turn", F.xxhash64("text").alias("own"), F.explode(said).alias("said"))
            .filter("said <> ''").groupBy("conv_id", "own", F.xxhash64("said").alias("hash"))
            .agg(F.min("turn").alias("turn")))
    originals = said.groupBy("conv_id", "hash").agg(F.min("turn").alias("original"))
    quotes = read.select("conv_id", "turn", F.explode("quotes").alias("q")).select("conv_id", "turn", "q.*")
    quoted = quotes.drop("body").distinct()
    whole = quoted.join(originals, ["conv_id", "hash"], "left").withColumn(
        "whole", F.coalesce(F.col("original") < F.col("turn"), F.lit(False))).checkpoint()
    rest = whole.filter("NOT whole").drop("original")
    bodies = (quotes.join(rest.select("conv_id", "hash").distinct(), ["conv_id", "hash"], "left_semi")
              .groupBy("conv_id", "hash").agg(F.min("body").alias("body")))
    in_parts = rest.join(said_in_parts(bodies, said), ["conv_id", "hash"]).filter("original < turn")
    linked = whole.filter("whole").unionByName(in_parts)
    replies = linked.groupBy("conv_id", "turn").agg(
        F.max(F.struct(-F.col("level"), "original"))["original"].alias("reply_to"),
        F.count_distinct("hash", "level").alias("n_linked")).checkpoint()
    threads = replies.join(thread_roots(replies), ["conv_id", "turn"])
    return read.join(threads, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", F.size("quotes").alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).cast("int").alias("n_linked"),
        F.coalesce(F.array_max(F.transform("quotes", lambda q: q["level"])), F.lit(0)).alias("deepest"),
        "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
